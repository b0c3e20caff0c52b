"""A Merkle manifest of a dataset: one root digest vouches for every document.

Documents are leaves.  Per source, in order of their ids, every 16 neighbouring nodes become
one parent, until one node is left; the sources' nodes become the root in the same way.  Each
level is stored as records from a digest to the digests of its children.  To prove that a
document belongs to the dataset, its request descends from the root: at each level the digits
of its rank pick a child, and the digests of the others are collected.  In reverse they are the
siblings from which the root can be computed again.

Requests descend together as long as they share a path, so one row stands for 16 documents or
more at every level above the leaves, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.work_tables import ranked, stored

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(text: str = "text") -> Column:
    """SHA-256 over a document's fields, with the column ``text`` as its text.

    Each field counts as its length in bytes, a colon and its value, or as ``-`` if it is null.
    """
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Tree:
    """Trees over leaves: ``records[h]`` holds the nodes of height ``h + 1`` with their ``children``.

    ``tops`` has ``tree, digest, height`` of the one node that is left of each tree.
    """

    leaves: DataFrame
    records: list[DataFrame]
    tops: DataFrame


def build_tree(rows: DataFrame, *order: str) -> Tree:
    """One tree over the ``digest`` of the rows of each ``tree``, in ``order``; other columns stay with the leaves."""
    leaves = stored(ranked(rows, "tree", *order), "manifest-level")
    extra = [c for c in rows.columns if c not in ("tree", "digest")]
    records: list[DataFrame] = []
    level = leaves
    tops = leaves.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        child = F.struct("place", "digest", *(extra if level is leaves else []))
        parents = (
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / FAN).alias("place"))
            .agg(F.array_sort(F.collect_list(child)).alias("children"), F.ceil(F.first("size") / FAN).alias("size"))
        )
        level = stored(parents.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "manifest-level")
        records.append(level)
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        most = -(-most // FAN)
    return Tree(leaves, records, stored(tops, "manifest-tops"))


def descend(tree: Tree, start: DataFrame) -> DataFrame:
    """The leaves of ``tree`` with their ``path``: the siblings ``before`` and ``after`` at each level, from the top.

    ``start`` has the ``tree``, the ``path`` so far and further columns that are kept.
    """
    kept = [c for c in start.columns if c not in ("tree", "path")]
    requests = tree.tops.join(start, "tree").withColumn("place", F.lit(0).cast("long"))
    current = requests.where("false").drop("height")
    for height in range(len(tree.records), 0, -1):
        current = current.unionByName(requests.where(F.col("height") == height).drop("height"))
        found = current.join(tree.records[height - 1].select("tree", "place", "digest", "children"), ["tree", "place", "digest"])
        siblings = F.col("children.digest")
        segment = F.struct(
            F.array_join(F.slice(siblings, 1, F.col("_i")), "").alias("before"),
            F.array_join(F.slice(siblings, F.col("_i") + 2, FAN), "").alias("after"),
        )
        current = found.select("tree", "path", *kept, "children", F.posexplode("children").alias("_i", "_child")).select(
            "tree", *kept, F.concat("path", F.array(segment)).alias("path"), "_child.*"
        )
        if height > 1:
            current = stored(current, "manifest-requests")
    lone = requests.where("height = 0").drop("place", "height").join(tree.leaves.drop("size"), ["tree", "digest"])
    return current.unionByName(lone, allowMissingColumns=True) if tree.records else lone


def audited(docs: DataFrame, received: str = "text") -> DataFrame:
    """Check each document's text in the column ``received`` against a manifest of ``docs``.

    One row per document: ``doc_id, leaf, subroot`` (of its source), ``root, proof_sha256`` (over
    its siblings from the leaf's level up to the root), ``folded_root`` (computed from the received
    text and the siblings) and ``verified``, whether that is the root.

    Null sources are one source and come first, and null ids come first in theirs.  Rows that
    share an id are ordered by their digests; repeated rows each are a leaf.  Null and empty
    texts differ.  An empty table gives no rows.
    """
    source = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    rows = docs.select(source.alias("tree"), "doc_id", leaf_digest().alias("digest"), leaf_digest(received).alias("received"))
    documents = build_tree(stored(rows, "manifest-digests"), "doc_id", "digest")
    subroots = documents.tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = build_tree(subroots, "source")
    root = sources.tops.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    start = descend(sources, root).select(F.col("source").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    found = descend(documents, stored(start, "manifest-sources")).withColumn("path", F.reverse("path"))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    folded = F.aggregate("path", F.col("received"), lambda digest, p: F.sha2(F.concat(p["before"], digest, p["after"]), 256))
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
