"""Named tables in a folder: declared-schema reads, pruned column reads and caching."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit import schemas

# Formats whose files carry their own schema, so it can be checked against the declared one.
_SELF_DESCRIBING = {"parquet", "orc"}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its declared type.

    Nullability is not compared: the files say nothing reliable about it.  Extra
    stored columns are allowed; they are pruned away by the reader.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))


class TableStore:
    """A folder of tables, one ``<name>.<suffix>`` path per table, in one format.

    ``fmt`` and ``options`` go straight to ``spark.read.format(fmt).options(...)``,
    so the same code reads Parquet, ORC, JSON or CSV tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
        suffix: str | None = None,
        declared: dict[str, T.StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.suffix = fmt if suffix is None else suffix
        self.declared = schemas.TABLES if declared is None else declared

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.suffix}" if self.suffix else f"{self.root}/{table}"

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read ``table`` with its declared schema, keeping only ``columns`` if given.

        Self-describing formats are checked against the declared schema first
        (a footer read, not a scan).  The projection is pushed into the scan, so
        a two-column read only decodes two columns.
        """
        declared = self.declared.get(table)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if declared is None:
            df = reader.load(self.path(table))
        elif self.fmt in _SELF_DESCRIBING:
            df = reader.load(self.path(table))
            check_schema(df.schema, declared, table)
            df = df.select(*declared.fieldNames())
        else:
            df = reader.schema(declared).load(self.path(table))
        if columns is not None:
            df = df.select(*columns)
        return df


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one named table of a folder with its declared schema."""
    return TableStore(spark, root, fmt=fmt, options=options).read(table, columns)


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep one computation of ``df`` for several consumers inside the block.

    Partitions spill to local disk rather than being dropped, and a lost executor's
    blocks are recomputed from lineage.  The storage is released on exit.
    """
    persisted = df.persist(level)
    try:
        yield persisted
    finally:
        persisted.unpersist()
