from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortkit.llm.sharding import assign_shards, write_shards
from tests.llm.helpers import documents


def shards(rows, limit, spark, schema="doc_id long, bytes long"):
    df = documents(spark, rows, schema)
    return assign_shards(df, F.col("doc_id"), F.col("bytes"), limit).collect()


def check_directory(found, limit):
    """Shards fit the limit, report their sizes, and no name is the beginning of another."""
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    for name, rows in by_shard.items():
        total = sum(r.bytes or 0 for r in rows)
        assert {(r.shard_bytes, r.shard_rows) for r in rows} == {(total, len(rows))}
        assert total <= limit or len(rows) == 1
        assert not any(other != name and other.startswith(name) for other in by_shard)
    return by_shard


def test_only_overfull_buckets_split(spark):
    found = shards([(i, 10) for i in range(1000)], 400, spark)
    assert len(found) == 1000
    by_shard = check_directory(found, 400)
    for name, rows in by_shard.items():
        # The bucket one bit up held more than the limit, or it would not have split.
        above = sum(len(r) for n, r in by_shard.items() if n.startswith(name[:-1]))
        assert above * 10 > 400


def test_one_shard_when_all_fits(spark):
    assert {r.shard for r in shards([(1, 5), (2, None), (None, 5)], 10, spark)} == {""}


def test_a_key_with_most_rows_splits_by_row(spark):
    rows = [(7, 10)] * 300 + [(i, 10) for i in range(200)] + [(None, 10)] * 50
    found = shards(rows, 100, spark)
    assert len(found) == 550
    check_directory(found, 100)


def test_a_row_over_the_limit_is_alone(spark):
    by_shard = check_directory(shards([(i, 1000 if i == 3 else 10) for i in range(40)], 100, spark), 100)
    assert [3] in [[r.doc_id for r in rows] for rows in by_shard.values()]


def test_empty_table_and_clashing_columns(spark):
    assert shards([], 10, spark) == []
    df = documents(spark, [(1, 5, "mine", 9)], "doc_id long, bytes long, shard string, bits long")
    row = assign_shards(df, F.col("doc_id"), F.col("bytes"), 10).first()
    assert (row.shard, row.bits) == ("", 9)


def test_written_shards_hold_the_documents(spark, scratch):
    docs = documents(spark, [(i, "x" * 50) for i in range(60)] + [(99, None)])
    write_shards(docs, f"{scratch}/out", byte_limit=500)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert len([d for d in os.listdir(f"{scratch}/out") if d.startswith("shard=s")]) >= 6
