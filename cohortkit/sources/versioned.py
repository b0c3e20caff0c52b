"""Tables published as numbered, immutable versions on a shared file system.

Plain file tables cannot be merged into in place, and overwriting a path that
the same plan reads destroys it.  So every write puts the whole table into a new
folder ``<root>/v<NNNNNNNN>``; Spark's committer drops a ``_SUCCESS`` marker in it once
all tasks have committed, and readers take the newest folder with that marker.
A failed or interrupted write leaves a folder without the marker, which readers
ignore, so the previous version stays readable.  One writer per table at a time.

File system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v"
_DIGITS = 8


class RejectedBatch(ValueError):
    """An upsert batch has a null key or a key more than once."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A table whose versions live in numbered sub-folders of ``root``.

    ``base`` optionally names an existing table (any path ``spark.read`` accepts in
    ``fmt``) that serves as version 0 until the first version is published here.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.fmt = fmt

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_DIGITS}d}"

    def _folders(self) -> list[int]:
        """Numbers of all version folders, finished or not."""
        fs, jroot = _fs(self.spark, self.root)
        if not fs.exists(jroot):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(jroot) if s.isDirectory()]
        return sorted(int(n.removeprefix(_PREFIX)) for n in names if n.removeprefix(_PREFIX).isdigit())

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v in self._folders() if path_exists(self.spark, f"{self._version_path(v)}/_SUCCESS")]

    def latest_version(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def exists(self) -> bool:
        return self.latest_version() is not None or self.base is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, or the newest committed version, or the base table (version 0)."""
        if version is None:
            version = self.latest_version() or 0
        elif version and version not in self.versions():
            raise FileNotFoundError(f"version {version} of {self.root} is not committed")
        path = self._version_path(version) if version else self.base
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.format(self.fmt).load(path)

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number, which is past any abandoned folder."""
        version = max(self._folders(), default=0) + 1
        df.write.format(self.fmt).mode("errorifexists").save(self._version_path(version))
        return version

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> int:
        """Replace rows whose ``keys`` match ``batch``, add new keys, keep the rest.

        Writes the merged table as a new complete version.  A batch with a null or
        repeated key raises ``RejectedBatch`` and publishes nothing.  Repeating an upsert
        yields the same table.  Columns that the table has keep its types, so it stays
        readable under its schema.  ``batch`` is evaluated up to three times, for the check,
        the join and the write: cache it if that is costly.
        """
        keys = list(keys)
        reject_bad_keys(batch, keys)
        if not self.exists():
            return self.publish(batch)
        current = self.read()
        stored = {f.name: f.dataType for f in current.schema.fields}
        batch = batch.select(*[F.col(c).cast(stored[c]).alias(c) if c in stored else c for c in batch.columns])
        kept = current.join(batch.select(*keys), on=keys, how="left_anti").select(*current.columns)
        return self.publish(kept.unionByName(batch, allowMissingColumns=True))


def reject_bad_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``RejectedBatch`` if a key column is null or a key occurs twice.

    One grouped pass with map-side counting; at most one offending key reaches
    the driver.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise RejectedBatch(f"batch key {bad[0].asDict()} is null or repeated")
