"""Allow and block rules for URLs, looked up by each rule's rarest token.

A rule names a host and the beginning of a path (``example.org/en/``). It becomes
a regular expression, filed under the one of its whole words that the fewest URLs
contain. A URL's words fetch the rules filed under them, and only those are
matched. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table

_WORD = "[A-Za-z0-9]+"

#: Policy for crawled pages: verdict and rule, host first, then the beginning of the path.
CRAWL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from driver-side values, of a size that Spark knows."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _words(address: Column) -> Column:
    return F.array_union(F.split(address, "[^A-Za-z0-9]+"), F.array(F.lit("")))


def _index(addresses: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as regular expressions, each with the word it is filed under."""
    spark = addresses.sparkSession
    # The last word of a path may go on in the URL, so it counts only if a separator follows.
    words = {rule: sorted(set(re.findall(f"{_WORD}(?=[^A-Za-z0-9])", rule))) for _, rule in rules}
    wanted = _rows(spark, [{"word": w} for w in sorted(set().union(*words.values()))], "word string") if rules else _rows(spark, [], "word string")
    seen = addresses.select(F.explode(_words(F.col("address"))).alias("word")).join(wanted, "word").groupBy("word").count()
    counts = {r["word"]: r["count"] for r in seen.collect()}  # at most the words of the rules
    filed = [
        {
            "word": min(words[rule], key=lambda w: (counts.get(w, 0), w), default=""),
            "pattern": "^([^/]*\\.)?" + re.escape(rule),
            "rule": rule,
            "verdict": verdict,
        }
        for verdict, rule in rules
    ]
    return _rows(spark, filed, "word string, pattern string, rule string, verdict string")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains of it, if the path starts with the rule's. The
    longest fitting rule decides (of equal ones the last in text order); without one, ``rule`` is null and the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path and fits no rule.
    Input columns named like the new ones are replaced. Rows may repeat.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    rows = pages.select(
        F.monotonically_increasing_id().alias("at"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("row"),
        host_of(F.col(url_col)).alias("host"),
        path_of(F.col(url_col)).alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    fits = F.struct(F.length("rule").alias("n"), "rule", "verdict")
    found = (
        rows.withColumn("word", F.explode(_words(F.col("address"))))
        .join(_index(rows.select("address"), rules), "word", "left")
        .withColumn("fit", F.when(F.expr("address rlike pattern"), fits))
        .groupBy("at")
        .agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("fit").alias("fit"))
    )
    return found.select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl policy on every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
