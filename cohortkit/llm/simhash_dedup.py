"""Near-duplicates by SimHash, found with deletion-variant signatures.

Fingerprints within three bits of each other differ by at most one bit in one of
their two 32-bit halves.  Each half is indexed 32 times, each time with another bit
wiped out.  Two fingerprints that share such a variant are candidates, and the
number of differing bits decides.  Documents with one fingerprint are one entry of
the index, so copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import component_roots
from cohortkit.llm.work_tables import numbered, stored, without

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CROWDED = 2000
_WORDS_AT_ONCE = 1 << 16
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but space and U+0009 to U+000D, A-Z lower-cased.  A
    text shorter than a shingle counts as one.  A bit is set when it is set in over
    half of the XXH64 values, repeated shingles included.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, _WORDS_AT_ONCE):
        part = words[start : start + _WORDS_AT_ONCE + shingle_words - 1]
        columns = [part[i:] for i in range(shingle_words)] if len(part) >= shingle_words else [[w] for w in part]
        values = (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*columns)))
        bits = np.unpackbits(np.fromiter(values, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` (the fingerprint as a signed long) of every row; null texts count as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t or "", shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", of("text").alias("print"))


def _variants(value: str, bits: int, tag: int) -> str:
    """SQL array of a ``bits`` wide value's variants, each with one bit wiped out and the variant's number above."""
    wiped = (f"shiftleft({tag + i}L, 32) | ({value} & {((1 << bits) - 1) ^ (1 << i)}L)" for i in range(bits))
    return ", ".join(wiped)


def close_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints (column ``print``, distinct) at most ``MAX_BITS`` bits apart.

    An index entry shared by more than ``crowded`` fingerprints is split again by
    variants of the other half's two 16-bit parts: a pair still meets, because those
    parts differ by three bits at most and so one of them by at most one.
    """
    low, high = "(print & 4294967295L)", "shiftrightunsigned(print, 32)"
    index = prints.select(
        "print", F.explode(F.expr(f"array({_variants(low, 32, 0)}, {_variants(high, 32, 32)})")).alias("entry")
    )
    full = index.groupBy("entry").count().filter(F.col("count") > crowded).select("entry")
    full = stored(full, "crowded-entries")
    if full.isEmpty():
        return _verified(index, ["entry"])
    other = f"(CASE WHEN shiftright(entry, 32) < 32 THEN {high} ELSE {low} END)"
    parts = f"array({_variants(f'({other} & 65535L)', 16, 0)}, {_variants(f'shiftright({other}, 16)', 16, 16)})"
    split = index.join(full, "entry", "left_semi").withColumn("part", F.explode(F.expr(parts)))
    return _verified(index.join(full, "entry", "left_anti"), ["entry"]).unionByName(
        _verified(split, ["entry", "part"]).distinct()
    )


def _verified(index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join equal index entries and keep the pairs that are close, each at one entry only.

    Spark takes an exploded table for as small as its source and would broadcast the whole
    index through the driver, so the join is told to shuffle both sides.
    """
    left = index.withColumnRenamed("print", "a")
    right = index.withColumnRenamed("print", "b").hint("merge")
    pairs = left.join(right, list(keys)).filter(f"a < b AND bit_count(a ^ b) <= {MAX_BITS}")
    # The entry that counts: the first half with at most one differing bit, at that bit (or at bit 0).
    low, high, variant = "((a ^ b) & 4294967295L)", "shiftrightunsigned(a ^ b, 32)", "CAST(shiftright(entry, 32) AS INT)"
    at_bit = "({0} = shiftleft(1L, {1} % 32) OR ({0} = 0 AND {1} % 32 = 0))"
    own = F.expr(
        f"CASE WHEN {variant} < 32 THEN {at_bit.format(low, variant)} "
        f"ELSE bit_count({low}) > 1 AND {at_bit.format(high, variant)} END"
    )
    return pairs.filter(own).select("a", "b")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents are linked when their fingerprints differ in three bits at most.
    ``component_id`` is the smallest ``doc_id`` reachable over links; it is null only
    when all ids there are null.  Texts without words all have fingerprint 0 and are
    linked like any others.  Repeated rows each give a row; an empty table gives none.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = component_roots(close_pairs(prints.select("print")))
    linked = prints.join(roots.withColumnRenamed("node", "print"), "print")
    component = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    moved = linked.join(component, "root").select("print", "component_id")
    known = stored(
        prints.join(moved, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id")),
        "components",
    )
    return rows.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Every row counts on its own, whether or not it has an id or shares it with others.
    Rows without an id stay only when no row of their group has one.
    """
    rows = numbered(docs, "near-copy-rows")
    id_ = F.col("row.doc_id")
    order = F.struct(id_.isNull().alias("unnamed"), id_.alias("doc_id"), "number")
    found = near_copies(rows.select(order.alias("doc_id"), F.col("row.text").alias("text")))
    dropped = found.filter(F.col("doc_id.number") != F.col("component_id.number")).select("doc_id.number")
    return without(rows, dropped, "near-copies")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents of ``folder``."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
