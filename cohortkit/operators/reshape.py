"""Row-shape operators: concatenation, explosion, positional zip, population fill."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import split_on_spaces
from cohortkit.session import work_path


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates (SQL ``UNION ALL``)."""
    if not dfs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def conform(df: DataFrame, schema: T.StructType, try_casts: bool = False) -> DataFrame:
    """Pick, order and type the fields of ``schema`` from ``df``.

    Each field is cast to its declared type; a field missing from ``df`` raises.
    Casts are strict (a value that does not fit fails the job) unless
    ``try_casts``, which turns such values into null, for lenient raw input.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cols = [
        (F.col(f.name).try_cast(f.dataType) if try_casts else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def copies_per_match(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """The ``UNION ALL`` of ``df.where(p)`` for every predicate, in one pass.

    Each row is emitted once per predicate it satisfies (a null predicate does
    not count), so the result equals the union of the filters while the input
    is scanned and decoded once.
    """
    tags = F.array(*[F.when(p, F.lit(i)) for i, p in enumerate(predicates)])
    matched = F.filter(tags, lambda t: t.isNotNull())
    cols = df.columns
    return (
        df.select(*cols, matched.alias("_tags"))
        .where(F.size("_tags") > 0)
        .select(*cols, F.explode("_tags").alias("_tag"))
        .drop("_tag")
    )


def flatten_rows(df: DataFrame, array: str, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``array``; empty and null arrays give no rows."""
    return df.select(*keep, F.explode(F.col(array)).alias(name))


def split_words(df: DataFrame, text: str = "line", keep: Sequence[str] = (), word: str = "word", pos: str | None = None) -> DataFrame:
    """One row per space-separated word of ``text`` (see ``split_on_spaces``).

    With ``pos`` the 0-based position of the word in its line is kept too.
    """
    arr = split_on_spaces(text)
    if pos is None:
        return df.select(*keep, F.explode(arr).alias(word))
    return df.select(*keep, F.posexplode(arr).alias(pos, word))


def fill_population(
    points: DataFrame,
    population: DataFrame,
    key: str,
    value: str = "points",
) -> DataFrame:
    """Total ``value`` per key, with 0 for population members that have no rows.

    Keys outside the population keep their totals (a full outer combination), a
    repeated member adds nothing, and a null key on the point side is one row.
    It is a union and one grouped sum, so it needs no join.
    """
    members = population.select(F.col(key), F.lit(0).cast("long").alias(value))
    scored = points.select(F.col(key), F.col(value).cast("long").alias(value))
    return members.unionByName(scored).groupBy(key).agg(F.sum(value).alias(value))


class LengthMismatch(ValueError):
    """The two sides of a positional zip have different lengths."""


class RepeatedOrder(ValueError):
    """Rows can't be numbered by a column in which a value repeats."""


def number_rows(df: DataFrame, order: str, pos: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (nulls first), which must be unique.

    The rows are sorted across the cluster and written once, each with its place in its
    partition.  The rows of earlier partitions, one count per partition, are added by a
    join, so the driver handles no rows and no cut points.  A repeated order value
    raises ``RepeatedOrder``.
    """
    spark = df.sparkSession
    if not df.groupBy(order).count().where("count > 1").isEmpty():
        raise RepeatedOrder(f"{order} has a value more than once")
    path = work_path(spark, "numbered-rows")
    # The id holds the partition's number above bit 33 and the row's place in it below.
    df.orderBy(F.col(order).asc_nulls_first()).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    return rows.join(before, "_part").withColumn(pos, F.col("_before") + place).drop("_part", "_id", "_before")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: str, right_order: str, pos: str = "pos") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Each side is numbered by its own unique order column (see ``number_rows``)
    and the order columns are dropped; the sides are joined on the position.
    Sides of different lengths raise ``LengthMismatch`` before any row is joined.
    """
    lcount, rcount = left.count(), right.count()
    if lcount != rcount:
        raise LengthMismatch(f"left has {lcount} rows, right has {rcount}")
    lpos = number_rows(left, left_order, pos).drop(left_order)
    return lpos.join(number_rows(right, right_order, pos).drop(right_order), pos)
