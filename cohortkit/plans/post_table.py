"""The posts of a dump as a typed table, read from its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore
from cohortkit.sources.versioned import VersionedTable

#: Characters that the five named references stand for.
NAMED = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
_PIECE = r"(&(?:lt|gt|quot|apos|amp|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});|[^&]+|&)"


def attribute(line: Column, name: str) -> Column:
    """The raw value of the attribute ``name`` of a ``<row .../>`` line; null when it is missing."""
    pattern = rf'^\s*<row(?:\s+[^\s="]+="[^"]*")*?\s+{name}="([^"]*)"'
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def unescaped(text: Column) -> Column:
    """``text`` with character references replaced by their characters, once."""

    def character(piece: Column) -> Column:
        hexadecimal = piece.rlike("^&#[xX]")
        digits = F.regexp_extract(piece, "([0-9a-fA-F]+);$", 1)
        code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("long")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        decoded = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        result = F.when(piece.rlike("^&#.+;$"), F.when(valid, decoded).otherwise(piece))
        for reference, character_ in NAMED.items():
            result = result.when(piece == reference, F.lit(character_))
        return result.otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(1))
    return F.when(F.instr(text, "&") > 0, F.array_join(F.transform(pieces, character), "")).otherwise(text)


def read_posts(lines: DataFrame) -> DataFrame:
    """One row per post line: ``line_id, line`` and the typed ``post_id, post_type, created_at, score, body``.

    A missing attribute, or a number or time that can't be read, is null.  Times are UTC.
    """
    line = F.col("line")
    trimmed = F.regexp_replace(line, r"^\s+|\s+\z", "")
    posts = lines.select("line_id", "line").where(trimmed.startswith("<row ") & trimmed.endswith("/>"))
    created = F.regexp_replace(attribute(line, "CreationDate"), "Z$", "")
    return posts.select(
        "line_id",
        "line",
        attribute(line, "Id").try_cast("long").alias("post_id"),
        attribute(line, "PostTypeId").try_cast("int").alias("post_type"),
        F.coalesce(F.concat(created, F.lit("Z")).try_cast("timestamp"), F.concat(created, F.lit("T00:00:00Z")).try_cast("timestamp")).alias("created_at"),
        attribute(line, "Score").try_cast("int").alias("score"),
        unescaped(attribute(line, "Body")).alias("body"),
    )


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``, from its last line."""
    columns = ["post_type", "created_at", "score", "body"]
    last = F.max_by(F.struct(*columns), "line_id").alias("_post")
    return posts.where("post_id IS NOT NULL").groupBy("post_id").agg(last).select("post_id", "_post.*")


def posts_load_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ``posts`` table, and the post lines ``without_id`` beside it; read the posts back."""
    out = out or work_path(spark, "posts")
    posts = read_posts(TableStore(spark, root).read("post_lines", ["line_id", "line"]))
    table = VersionedTable(spark, f"{out}/posts")
    table.publish(latest_posts(posts))
    VersionedTable(spark, f"{out}/without_id").publish(posts.where("post_id IS NULL").select("line_id", "line"))
    return table.read()
