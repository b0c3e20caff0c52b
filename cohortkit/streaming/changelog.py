"""A keyed table kept current by a streaming query.

A stateful streaming aggregation in ``update`` mode emits, for every key that
changed in a micro-batch, that key's full current row.  ``KeyedChangelog`` stores
each micro-batch's rows in its own folder ``batch=<id>``, and the current table is,
per key, the row of the newest batch.  A micro-batch that is replayed after a failure
overwrites its own folder with the same rows, so a restart neither loses nor repeats
anything.  Each write touches only the keys that changed, never the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.versioned import path_exists

BATCH = "batch"
_VARIABLE_SIZE = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)


class KeyedChangelog:
    """Rows keyed by ``keys`` under ``root``; the newest batch's row wins per key.

    ``settle`` replaces that rule: it gets all stored rows and returns one for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: T.StructType,
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.settle = settle

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch of current rows (use as ``foreachBatch``); the same batch again replaces itself."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")

    def read(self) -> DataFrame:
        """The current table: per key, the row of the newest batch holding it."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])).parquet(self.root)
        if self.settle:
            return self.settle(rows.drop(BATCH)).select(*self.schema.fieldNames())
        values = [f for f in self.schema.fields if f.name not in self.keys]
        if not values:
            return rows.select(*self.keys).distinct()
        if not any(isinstance(f.dataType, _VARIABLE_SIZE) for f in values):
            # Buffers of fixed size keep this a hash aggregate, which sorts nothing.
            current = rows.groupBy(*self.keys).agg(*[F.max_by(f.name, BATCH).alias(f.name) for f in values])
        else:
            newest = F.max_by(F.struct(*[f.name for f in values]), F.col(BATCH))
            current = rows.groupBy(*self.keys).agg(newest.alias("_v")).select(*self.keys, "_v.*")
        return current.select(*self.schema.fieldNames())
