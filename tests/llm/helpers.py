"""Small tables that the tests of the corpus jobs build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string"


def documents(spark: SparkSession, rows: list[tuple], schema: str = DOCS) -> DataFrame:
    """``rows`` of ids and texts, filled up with nulls to the schema's columns."""
    width = schema.count(",") + 1
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def words(seed: int, n: int) -> list[str]:
    """``n`` made-up words that depend on the seed."""
    out, state = [], seed * 7919 + 17
    for _ in range(n):
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        out.append("".join("abdegiklmnoprstu"[(state >> s) & 15] for s in range(20, 44, 4)))
    return out
