"""Raw JSON sources: discovery below a landing root, the manifest check, and an exact
round trip from Parquet to JSON lines and back through the declared schemas."""

from __future__ import annotations

import os
import tempfile

from offerlens.operators.conversions import interim_plan
from offerlens.plans import stages
from offerlens.schemas import SOURCES
from offerlens.sources.tables import KEPT_VERSIONS, read_json, read_source, read_stage, write_stage
from oracle import norm


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _landing_copy(spark, tables_dir: str) -> str:
    """Write the three raw tables as JSON-lines folders below a fresh landing root."""
    root = tempfile.mkdtemp(prefix="offerlens-landing-json-")
    for name in ("offers", "profiles", "account_events"):
        read_source(spark, tables_dir, name).write.mode("overwrite").json(f"{root}/raw/{name}.json")
    return root


def test_json_round_trip_and_interim(spark, data_root):
    for sub in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root, sub)
        root = _landing_copy(spark, tables_dir)
        back = {n: read_json(spark, f"{root}/raw/{n}.json", SOURCES[n]) for n in ("offers", "profiles", "account_events")}
        for n, df in back.items():
            assert _rows(df) == _rows(read_source(spark, tables_dir, n)), n
        from_json = interim_plan(back["offers"], back["profiles"], back["account_events"])
        from_parquet = interim_plan(*(read_source(spark, tables_dir, n) for n in ("offers", "profiles", "account_events")))
        assert _rows(from_json, drop=("index",)) == _rows(from_parquet, drop=("index",))


def test_top_level_array_gives_one_row_per_element(spark):
    d = tempfile.mkdtemp(prefix="offerlens-json-array-")
    # A made-up two-offer catalogue written as one JSON array on a single line.
    with open(os.path.join(d, "offers.json"), "w") as f:
        f.write(
            '[{"id": "a", "offer_type": "bogo", "channels": ["web"], "min_value": 5, "discount_value": 5, "duration": 7.0},'
            ' {"id": "b", "offer_type": "informational", "channels": null, "min_value": 0, "discount_value": 0, "duration": 3.0}]\n'
        )
    rows = read_json(spark, d, SOURCES["offers"]).orderBy("id").collect()
    assert [r.id for r in rows] == ["a", "b"]
    assert rows[0].channels == ["web"] and rows[1].channels is None


def test_a_new_version_replaces_a_stage_table_in_one_step(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_stage(spark.range(3), path)
    before = read_stage(spark, path)
    write_stage(before.selectExpr("id + 10 as id"), path)  # from its own earlier version
    assert sorted(r.id for r in before.collect()) == [0, 1, 2]  # a reader that had begun
    assert sorted(r.id for r in read_stage(spark, path).collect()) == [10, 11, 12]
    spark.range(1).write.parquet(f"{path}/data-unfinished")  # a run that was stopped before it was done
    assert read_stage(spark, path).count() == 3
    for n in range(4, 8):
        write_stage(spark.range(n), path)
    assert read_stage(spark, path).count() == 7
    assert len(os.listdir(f"{path}/_versions")) <= 2 * KEPT_VERSIONS  # with checksum files
    assert len([f for f in os.listdir(path) if f.startswith("data-")]) == KEPT_VERSIONS + 1


def test_building_twice_leaves_one_table(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    first = stages.build_interim_table(spark, tables_dir).count()
    assert stages.build_interim_table(spark, tables_dir).count() == first == stages.interim_rows(spark, tables_dir).count()
    assert read_stage(spark, f"{stages.stage_home(spark, tables_dir)}/interim").count() == first
