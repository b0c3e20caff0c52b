"""Exact deduplication by a tree-merge of sorted digest runs.

Each input partition is a run of text digests.  In every round, runs whose numbers
agree but for their last bits are merged, equal digests collapse to one entry with
the identifier to keep, and the number of runs shrinks by the fan-in, until one run
is left.  A text that fills a third of the corpus therefore sends one entry per run,
never its copies.  A 64-bit digest orders the runs; the length and the SHA-256 of the
text verify that equal digests mean equal texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.work_tables import stored, told_apart

FAN_IN = 16
DIGEST = ("digest", "n_bytes", "sha256")

EXACT_COPIES_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays (a null id is smallest).
    Rows that repeat both id and text count in ``group_size``, and only one of them is
    kept.  Null texts equal empty ones.  An empty table gives no rows.
    """
    text = normalised(F.col("text"))
    rows = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.unhex(F.sha2(text, 256)).alias("sha256"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    groups = merge_runs(rows).filter("copies > 1")
    lone = F.col("copies").isNull()
    return rows.join(groups, list(DIGEST), "left").select(
        "doc_id",
        F.when(lone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (lone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One entry per text (``digest, n_bytes, sha256, copies, keep``) from all runs of ``rows``."""
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.select("run", *DIGEST, F.lit(1).cast("long").alias("copies"), F.struct("doc_id", "row").alias("keep"))
    while True:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *DIGEST).agg(
            F.sum("copies").alias("copies"), F.max("keep").alias("keep")
        )
        if runs <= fan_in:
            return merged.drop("run")
        runs = -(-runs // fan_in)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns kept."""
    key = F.struct("doc_id", F.unhex("text_sha256").alias("sha256")).alias("key")
    found = stored(exact_copies(docs).select(key, "keep_id", "kept"), "exact-copies")
    rows = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("sha256")).alias("key")
    )
    certain, open_ = told_apart(rows, F.col("key"), found)
    # Null ids are equal within structs.  A key that stays can have rows that go: repeats of its id and text.
    rest = open_.join(found.filter("NOT kept AND NOT key.doc_id <=> keep_id").select("key"), "key", "left_anti")
    repeats = stored(found.filter("NOT kept AND key.doc_id <=> keep_id").select("key").distinct(), "repeated-rows")
    if not repeats.isEmpty():
        once = rest.join(repeats, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
        rest = rest.join(repeats, "key", "left_anti").unionByName(once)
    return certain.select("row.*").unionByName(rest.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of ``folder``."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
