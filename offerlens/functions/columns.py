"""Column helpers built from Spark built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merged_offer_id(value: str = "value") -> Column:
    """The payload's offer id: ``offer_id`` when present, else the spelling with a space."""
    v = F.col(value)
    return F.coalesce(v.getField("offer_id"), v.getField("offer id"))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a zero or null denominator is replaced by 1."""
    d = col(den)
    return col(num) / F.when(d != 0, d).otherwise(F.lit(1.0))


def positive_guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a denominator that is not above 0 is replaced by 1."""
    d = col(den)
    return col(num) / F.when(d > 0, d).otherwise(F.lit(1.0))


def rate_half_up(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` of two non-negative integer counts, rounded half up exactly.

    Integer arithmetic avoids the binary rounding of ``round(double)``; null when
    the denominator is 0.
    """
    scale = 10**places
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    scaled = (F.lit(2 * scale) * n + d).cast("long")
    q = F.when(d > 0, F.floor(scaled / (F.lit(2) * d)))
    return (q / F.lit(float(scale))).cast("double")


def round_half_up(x: str | Column, places: int) -> Column:
    """Round a double half up (away from zero) to ``places`` decimals, as Spark's ``round`` does."""
    return F.round(col(x), places)


def band_label(x: str | Column, edges: Sequence[float], labels: Sequence[str], below: str, top: str) -> Column:
    """Label left-closed bands: below ``edges[0]`` -> ``below``; ``[edges[i], edges[i+1])`` -> ``labels[i]``;
    at or above the last edge, or null, -> ``top``."""
    c = col(x)
    expr = F.when(c < edges[0], F.lit(below))
    for lo_hi, label in zip(zip(edges[:-1], edges[1:]), labels):
        expr = expr.when(c < lo_hi[1], F.lit(label))
    return expr.otherwise(F.lit(top))


def seeded_hash32(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Portable, seeded 32-bit hash in [0, 2^32): the first 8 hex digits of
    ``md5('<purpose>:<seed>:' || key)``. Independent of partitioning and reproducible in SQL."""
    parts = [F.coalesce(col(k).cast("string"), F.lit("")) for k in keys]
    s = F.concat(F.lit(f"{purpose}:{seed}:"), F.concat_ws("|", *parts))
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")


def float32_points(prob: str | Column, scale: int = 1000) -> Column:
    """Integer score ``floor(float32(p) * float32(scale))`` with the product in 32-bit floats."""
    return F.floor(col(prob).cast("float") * F.lit(scale).cast("float")).cast("int")
