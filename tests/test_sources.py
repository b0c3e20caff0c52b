"""Table reads, versioned upserts and text files: round trips in fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortkit import schemas
from cohortkit.sources import (
    RejectedBatch,
    SchemaMismatch,
    TableStore,
    VersionedTable,
    cached,
    read_lines,
    write_lines,
)


def test_declared_schema_read_and_pruning(spark, data_dir):
    store = TableStore(spark, f"{data_dir}/sf0.001")
    df = store.read("pat_results")
    assert df.schema.fieldNames() == schemas.PAT_RESULTS.fieldNames()
    pruned = store.read("encounter_registry", ["patient_id", "encounter_start_date"])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<patient_id:string,encounter_start_date:bigint>" in plan


def test_missing_column_or_wrong_type_fails(spark, scratch):
    spark.createDataFrame([(1, "a")], "result_id int, patient_id string").write.parquet(f"{scratch}/pat_results.parquet")
    with pytest.raises(SchemaMismatch) as err:
        TableStore(spark, scratch).read("pat_results")
    assert "result_id is int" in str(err.value) and "missing column test_name" in str(err.value)


def test_cached_scan_serves_several_consumers(spark, data_dir):
    df = TableStore(spark, f"{data_dir}/sf0.001").read("pat_encounters", ["length_of_stay"])
    with cached(df) as enc:
        a = enc.where(F.col("length_of_stay") >= 5).count()
        b = enc.count()
        assert enc.is_cached
    assert not enc.is_cached
    assert 0 < a < b


def _table(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint")


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "v").collect())


def test_upsert_replaces_adds_and_keeps(spark, scratch):
    _table(spark, [("a", 1), ("b", 2)]).write.parquet(f"{scratch}/base")
    table = VersionedTable(spark, f"{scratch}/versions", base=f"{scratch}/base")
    batch = _table(spark, [("b", 9), ("c", 3)])
    first = table.upsert(batch, ["k"])
    second = table.upsert(batch, ["k"])
    assert second == first + 1
    assert _rows(table.read()) == [("a", 1), ("b", 9), ("c", 3)]
    assert _rows(table.read(first)) == _rows(table.read(second))
    assert _rows(table.read(0)) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("bad", [[("b", 9), (None, 1)], [("b", 9), ("b", 8)]])
def test_batches_with_null_or_repeated_keys_change_nothing(spark, scratch, bad):
    table = VersionedTable(spark, f"{scratch}/versions")
    table.upsert(_table(spark, [("a", 1)]), ["k"])
    with pytest.raises(RejectedBatch):
        table.upsert(_table(spark, bad), ["k"])
    assert table.versions() == [1]
    assert _rows(table.read()) == [("a", 1)]


def test_every_upsert_writes_a_whole_version(spark, scratch):
    spark.range(1000).selectExpr("CAST(id AS STRING) AS `a key`", "0 AS v").write.parquet(f"{scratch}/base")
    table = VersionedTable(spark, f"{scratch}/versions", base=f"{scratch}/base")
    want = {str(i): 0 for i in range(1000)}
    kept = {}
    for i in range(1, 4):
        assert table.upsert(spark.createDataFrame([(str(i % 2), i), (f"new {i}", i)], "`a key` string, v int"), ["a key"]) == i
        want |= {str(i % 2): i, f"new {i}": i}
        kept[i] = dict(want)
        # The newest folder alone holds the table.
        assert dict(map(tuple, spark.read.parquet(f"{scratch}/versions/v{i:08d}").collect())) == want
    assert dict(map(tuple, table.read().collect())) == want
    assert dict(map(tuple, table.read(2).collect())) == kept[2]
    with pytest.raises(FileNotFoundError):
        table.read(9)


def test_failed_write_leaves_previous_version_readable(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/versions")
    table.publish(_table(spark, [("a", 1)]))
    failing = _table(spark, [("b", 2)]).withColumn("v", F.assert_true(F.col("v") < 0).cast("bigint"))
    with pytest.raises(Exception):
        table.publish(failing)
    assert table.versions() == [1]
    assert _rows(table.read()) == [("a", 1)]
    assert table.publish(_table(spark, [("c", 3)])) == 3  # the abandoned folder is skipped


def test_text_lines_round_trip(spark, scratch):
    # Made-up lines with the awkward characters a text dump holds.
    lines = ["plain", "", "   ", "tab\there", "trailing cr\r", "a😀", "<row Body=\"&lt;p&gt;\" />"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = f"{scratch}/lines"
    write_lines(df.coalesce(1).sortWithinPartitions("i"), "line", out)
    back = [r.line for r in read_lines(spark, out).collect()]
    assert back == ["plain", "", "   ", "tab\there", "trailing cr", "a😀", "<row Body=\"&lt;p&gt;\" />"]


def test_text_sink_writes_numbers_and_nulls_and_never_overwrites(spark, scratch):
    df = spark.createDataFrame([(4,), (None,), (2147488281,)], "n bigint")
    out = f"{scratch}/numbers"
    write_lines(df, "n", out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["", "2147488281", "4"]
    with pytest.raises(Exception):
        write_lines(df, "n", out)
    assert os.path.exists(out)


def test_embedded_carriage_return_splits_a_line(spark, scratch):
    df = spark.createDataFrame([("a\rb",)], "line string")
    write_lines(df, "line", f"{scratch}/cr")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/cr").collect()) == ["a", "b"]
