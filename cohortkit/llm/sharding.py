"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash.  A bucket over the
byte limit splits on one more bit, and all others stay whole.  A shard is named by
its prefix, such as ``0110``, and new data later splits only the buckets it overfills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.work_tables import stored

SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ("shard", "shard_bytes", "shard_rows")


def assign_shards(rows: DataFrame, key: Column, size: Column, byte_limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (hash prefix), ``shard_bytes`` and ``shard_rows``.

    Every shard holds at most ``byte_limit`` bytes by ``size``, except that a single
    row above the limit has a shard of its own.  A null ``size`` counts as 0, a null
    ``key`` hashes like any other value, and an empty table gives no rows.  Rows with
    equal keys stay together unless they overfill a shard; they then split by row
    number.  A column of ``rows`` with the name of a result column is replaced.
    """
    if byte_limit < 1:
        raise ValueError("byte_limit must be positive")
    kept = [c for c in rows.columns if c.lower() not in SHARD_COLUMNS]
    sized = rows.select(
        F.struct(*kept).alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"),
        F.xxhash64(key).alias("bits"),
        F.monotonically_increasing_id().alias("number"),
        F.lit("").alias("prefix"),
    )
    # Stored before anything is split, so that the row numbers hold.
    unplaced = stored(sized, "shard-sizes")
    placed = []
    while (largest := _largest_bucket(unplaced)) is not None:
        depth = min(20, max(4, math.ceil(math.log2(max(1, largest / byte_limit))) + 2))
        round_ = stored(_split(unplaced, depth, byte_limit), "shard-round")
        placed.append(round_.filter("shard IS NOT NULL"))
        unplaced = round_.filter("shard IS NULL").select("row", "bytes", "bits", "number", "prefix")
    if not placed:
        placed = [
            unplaced.select("*", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(0).cast("long").alias("shard_rows"))
        ]
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result.select(*[F.col("row").getField(c).alias(c) for c in kept], *SHARD_COLUMNS)


def _largest_bucket(rows: DataFrame) -> int | None:
    """Bytes of the largest bucket still to be placed; None when there is none."""
    return rows.groupBy("prefix").agg(F.sum("bytes").alias("b")).agg(F.max("b")).first()[0]


def _split(rows: DataFrame, depth: int, byte_limit: int) -> DataFrame:
    """Place rows in the shallowest bucket, up to ``depth`` more bits, that fits the limit.

    Rows of buckets that still don't fit come back with a longer prefix and no shard.
    """
    cell = F.shiftrightunsigned("bits", 64 - depth)
    cells = rows.groupBy("prefix", cell.alias("cell")).agg(
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("rows"),
        (F.min("bits") == F.max("bits")).alias("one_hash"),
    )
    # The directory: each cell's buckets, from no further bit to all of them, and their sizes.
    buckets = cells.withColumn("used", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.expr(f"CAST(floor(cell / power(2, {depth} - used)) AS BIGINT)")
    )
    at = ["prefix", "used", "bucket"]
    sizes = buckets.groupBy(*at).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    sizes = sizes.filter((F.col("bytes") <= byte_limit) | (F.col("rows") == 1) | (F.col("used") == depth))
    buckets = buckets.select(*at, "cell", "one_hash").join(sizes, at)
    directory = (
        buckets.groupBy("prefix", "cell")
        .agg(F.min(F.struct("used", "bucket", "bytes", "rows", "one_hash")).alias("at"))
        .select(
            "prefix",
            "cell",
            F.expr("concat(prefix, lpad(bin(at.bucket), at.used, '0'))").alias("longer"),
            F.col("at.bytes").alias("shard_bytes"),
            F.col("at.rows").alias("shard_rows"),
            F.col("at.one_hash").alias("one_hash"),
        )
    )
    fits = (F.col("shard_bytes") <= byte_limit) | (F.col("shard_rows") == 1)
    # Where all rows share one hash, its bits can't part them: go on with the row numbers.
    next_bits = F.when(F.col("one_hash"), F.xxhash64("number")).otherwise(F.shiftleft("bits", depth))
    return (
        rows.withColumn("cell", cell)
        .join(directory, ["prefix", "cell"])
        .select(
            "row",
            "bytes",
            next_bits.alias("bits"),
            "number",
            F.col("longer").alias("prefix"),
            F.when(fits, F.col("longer")).alias("shard"),
            "shard_bytes",
            "shard_rows",
        )
    )


def write_shards(docs: DataFrame, folder: str, byte_limit: int = SHARD_BYTES) -> None:
    """Write whole documents to ``folder``, one subfolder ``shard=s<prefix>`` per shard."""
    text = F.octet_length("text")
    sharded = assign_shards(docs, F.col("doc_id"), text, byte_limit).drop("shard_bytes", "shard_rows")
    sharded.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: ``doc_id``, its text's ``bytes``, and the shard's name and size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("bytes"))
    return assign_shards(sized, F.col("doc_id"), F.col("bytes"))
