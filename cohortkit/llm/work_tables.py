"""Intermediate results kept as Parquet in the cluster's shared folder.

A stored table cuts the lineage: when an executor is lost, later stages read the
files again instead of repeating the work that made them.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import work_path

#: Slots that ``told_apart`` hashes keys into; 64 of them make one broadcast row of three longs.
SLOTS = 1 << 26

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    path = work_path(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def noted(folders: list[str]) -> Iterator[None]:
    """Note in ``folders`` where ``stored`` writes inside the block, for ``removed``."""
    token = _made.set(folders)
    try:
        yield
    finally:
        _made.reset(token)


def removed(spark: SparkSession, folders: list[str]) -> None:
    """Delete the tables that ``noted`` found and forget them.  Nothing may read them any more."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as structs in the column ``row``, each with a ``number`` that is the same at every read."""
    return stored(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), name)


def without(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The columns of ``numbered`` rows whose ``number`` isn't in ``dropped``.

    The numbers are stored first, so that Spark knows how many there are: it sends a few to
    where the rows are, and shuffles the rows only if there are many.
    """
    return rows.join(stored(dropped.select("number").distinct(), name), "number", "left_anti").select("row.*")


def told_apart(rows: DataFrame, key: Column, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that stay for certain, and those that still have to be looked up; all others go.

    ``decisions`` has the ``key`` of every row and whether it is ``kept``.  Each key is
    hashed to a slot, which notes whether a row there goes and whether one stays.  Only a
    slot with both leaves its rows open, so that few rows are shuffled to decide on them.
    The slots are broadcast: ``SLOTS / 64`` rows at most, however many rows there are.  Once
    more rows go than there are slots, most rows are looked up.
    """

    def place(of: Column) -> tuple[Column, Column]:
        slot = F.xxhash64(of).bitwiseAND(F.lit(SLOTS - 1))
        return F.shiftright(slot, 6).alias("_word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit")

    bit = F.expr("shiftleft(1L, _bit)")
    slots = (
        decisions.select(*place(F.col("key")), "kept")
        .groupBy("_word")
        .agg(F.bit_or(F.when(~F.col("kept"), bit)).alias("_goes"), F.bit_or(F.when(F.col("kept"), bit)).alias("_stays"))
        .filter("_goes IS NOT NULL")
    )
    placed = rows.select("*", *place(key)).join(F.broadcast(stored(slots, "slots")), "_word", "left")
    goes, stays = (F.coalesce(F.expr(f"getbit({bits}, _bit)"), F.lit(0)) == 1 for bits in ("_goes", "_stays"))
    return placed.filter(~goes).select(*rows.columns), placed.filter(goes & stays).select(*rows.columns)


def ranked(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with each row's ``place`` in ``order`` within its ``group`` (never null), from 0, and the group's ``size``.

    The rows are sorted across the cluster, so a group with most of them fills many tasks.
    """
    in_order = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id holds the partition's number above bit 33 and the row's place in it below.
    rows = stored(in_order.withColumn("_id", F.monotonically_increasing_id()), "ranked-rows")
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    whole = Window.partitionBy(group)
    parts = (
        rows.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .withColumn("size", F.sum("_n").over(whole))
        .withColumn("_before", F.sum("_n").over(whole.orderBy("_part")) - F.col("_n"))
        .drop("_n")
    )
    placed = rows.join(stored(parts, "ranked-parts"), [group, "_part"])
    return placed.withColumn("place", F.col("_before") + F.col("_id") - F.col("_first")).drop("_id", "_part", "_first", "_before")
