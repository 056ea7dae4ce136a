"""Delimited files, the layer store, the audit table and layer round trips."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.builders import AUDIT_SCHEMA, OBSERVATION_SCHEMA
from tests.helpers import assert_same_rows
from tidemark.plans import bronze, jobs
from tidemark.sources.audit import append_audit
from tidemark.sources.delimited import normalize_header, read_delimited, write_delimited
from tidemark.sources.layers import EmptyInputError, LayerStore


def test_normalize_header():
    assert normalize_header("  footnote codes\t ") == "footnote_codes"
    assert normalize_header("Series\tID") == "Series_ID"


def test_delimited_round_trip_keeps_every_field(spark, tmp_path):
    rows = [("S1   ", " 2019\t", " q02 ", "  1,204.5", ""), ("S1", None, "Q01", "-", None), ("x\ty", "2019", "", " . ", "P,R")]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    path = str(tmp_path / "pr.data.0.Current")
    write_delimited(df.toDF(*[f" {c.replace('_', ' ')} " for c in df.columns]), path)
    back = read_delimited(spark, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_load_raw_files_rejects_empty_file_and_keeps_others(spark, tmp_path):
    store = str(tmp_path / "store")
    write_delimited(spark.createDataFrame([("S1", "2019", "Q01", "1", None)], OBSERVATION_SCHEMA), str(tmp_path / "raw" / "obs"))
    write_delimited(spark.createDataFrame([], "sector_code string, sector_name string"), str(tmp_path / "raw" / "sector"))
    with pytest.raises(EmptyInputError):
        bronze.load_raw_files(spark, str(tmp_path / "raw"), store, {"pr_data_current": "obs", "pr_sector": "sector"})
    assert LayerStore(spark, store).read("bronze", "pr_data_current").count() == 1
    assert LayerStore(spark, store).try_read("bronze", "pr_sector") is None


def test_layer_roundtrip_equals_fact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = bronze.layer_roundtrip(spark, folder)
    again = bronze.layer_roundtrip(spark, folder)
    fact = jobs.datasets_for(spark, folder).fact_productivity
    assert again.schema.simpleString() == fact.schema.simpleString()
    assert first.count() == again.count() == fact.count()
    assert_same_rows(again.collect(), fact.collect())


def test_layer_roundtrip_stores_compactly(spark, data_dir):
    files = bronze.layer_roundtrip(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and all(".zstd." in name for name in files)


def test_append_audit_upgrades_and_appends_by_name(spark, tmp_path):
    t = datetime(2024, 3, 1)
    old = spark.createDataFrame([("f1", "u", t, t, 200, "SUCCESS", None, None, "r1")], AUDIT_SCHEMA).drop("change_type")
    location = str(tmp_path / "audit")
    old.write.parquet(location)
    batch = spark.createDataFrame([("f2", "u", t, t, 404, "FAILED", "NEW", "404", "r2")], AUDIT_SCHEMA)
    stored = append_audit(spark, batch.select(*reversed(batch.columns)), "audit_upgrade_test", location)
    assert stored.columns[-1] == "change_type"
    got = {r["file_name"]: r["change_type"] for r in stored.collect()}
    assert got == {"f1": None, "f2": "NEW"}
    again = append_audit(spark, batch.limit(0), "audit_upgrade_test", location)
    assert again.count() == 2
