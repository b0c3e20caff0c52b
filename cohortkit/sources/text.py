"""Text files as tables of lines, and tables written back as lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read every file under ``path`` as one row per line.

    A line ends at ``\\n``, ``\\r`` or ``\\r\\n``; the terminator is not part of the
    line, no row comes from the end of a file, and empty lines are rows.  Markup
    such as XML is not parsed.  Files are split across tasks by size, so one big
    file does not become one task.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value").alias(column))
    )


def write_lines(df: DataFrame, column: str | Column, path: str) -> None:
    """Write one line per row of ``column`` to a new folder ``path``.

    Values are written as their string form; a null becomes an empty line.  The
    write fails if ``path`` already exists, so nothing is ever overwritten.
    """
    col = F.col(column) if isinstance(column, str) else column
    (
        df.select(F.coalesce(col.cast("string"), F.lit("")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
