"""Text statistics over the lines of a posts dump.

Lines are plain text; XML markup is never parsed.  Words come from splitting a
line on the single space U+0020 the way the JVM's ``String.split(" ")`` does (see
``split_on_spaces``), so case, punctuation and empty words are kept.  Lengths are
UTF-16 code units, as the JVM counts them.

Word counts are a hash aggregate with a map-side partial step, so a frequent
word costs one partial row per task before the shuffle.  Every line is processed
whole, however long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_all, text_length
from cohortkit.operators.aggregates import approx_distinct_by, total
from cohortkit.operators.reshape import split_words
from cohortkit.sources.tables import TableStore

# The two terms a line must hold, as case-sensitive substrings, to count as a keyword line.
KEYWORDS = ("chain", "rule")


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct word over all lines."""
    return split_words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words, ties by word in code point order.

    Spark keeps the best ``k`` rows of each partition and merges them, so no
    step sorts all words; the rank is numbered over the ``k`` rows left.
    """
    order = [F.col("n").desc(), F.col("word").asc_nulls_first()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "word", "n")


def vocabulary(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row ``n``: the number of distinct words."""
    return split_words(lines, text).agg(F.count_distinct("word").alias("n"))


def keyword_lines(lines: DataFrame, terms: Sequence[str] = KEYWORDS, text: str = "line") -> DataFrame:
    """One row ``n``: lines holding every term (each line counts once)."""
    return lines.agg(F.count_if(contains_all(text, terms)).alias("n"))


def line_lengths(lines: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Each line's length in UTF-16 code units."""
    return lines.select(*keep, text_length(text).alias("length"))


def text_stats(lines: DataFrame, words: DataFrame, terms: Sequence[str] = KEYWORDS, text: str = "line") -> DataFrame:
    """One row: keyword lines, distinct words and total length in UTF-16 units.

    ``words`` is the ``(word, n)`` table of the same lines.  The line counters
    and a 1 per distinct word are concatenated and summed in one global
    aggregate, so no result passes through the driver and nothing is joined.
    """
    per_line = lines.select(
        F.when(contains_all(text, terms), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("keyword_lines"),
        F.lit(0).cast("long").alias("distinct_words"),
        text_length(text).alias("total_length"),
    )
    per_word = words.select(
        F.lit(0).cast("long").alias("keyword_lines"),
        F.lit(1).cast("long").alias("distinct_words"),
        F.lit(0).cast("long").alias("total_length"),
    )
    both = per_line.unionByName(per_word)
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("keyword_lines", "distinct_words", "total_length")]
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def _lines(spark: SparkSession, root: str, columns=("line",)) -> DataFrame:
    return TableStore(spark, root).read("post_lines", list(columns))


def lines_with_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding both ``chain`` and ``rule``."""
    return _lines(spark, root, ["line_id", "line"]).where(contains_all("line", KEYWORDS))


def keyword_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines holding both ``chain`` and ``rule``."""
    return keyword_lines(_lines(spark, root))


def words_of_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per word of each line, with its position in the line."""
    return split_words(_lines(spark, root, ["line_id", "line"]), "line", keep=["line_id"], pos="pos")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return word_counts(_lines(spark, root))


def most_frequent_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 most frequent words of the posts, with their counts."""
    return top_words(word_counts(_lines(spark, root)), k)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct words."""
    return vocabulary(_lines(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    words = split_words(_lines(spark, root), "line")
    return approx_distinct_by(words, [], "word", name="estimate")


def line_length(spark: SparkSession, root: str) -> DataFrame:
    """Each line's length in UTF-16 code units."""
    return line_lengths(_lines(spark, root, ["line_id", "line"]))


def total_text_length(spark: SparkSession, root: str) -> DataFrame:
    """Total length of all lines in UTF-16 code units."""
    return total(_lines(spark, root).select(text_length("line").alias("length")), "length")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB).  DuckDB's ``length`` counts code points, so a
# character above U+FFFF adds one more UTF-16 unit.

_UTF16_LENGTH = "(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

_WORDS = """
SELECT line_id, unnest(CASE WHEN line = '' THEN ['']
                            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM post_lines
"""

CONTAINS_ALL_FILTER_SQL = "SELECT line_id, line FROM post_lines WHERE contains(line, 'chain') AND contains(line, 'rule')"

KEYWORD_LINE_COUNT_SQL = (
    "SELECT COUNT(*)::BIGINT AS n FROM post_lines WHERE contains(line, 'chain') AND contains(line, 'rule')"
)

SPLIT_WORDS_SQL = """
SELECT line_id, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word FROM (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS w
  FROM post_lines
)
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*)::BIGINT AS n FROM ({_WORDS}) GROUP BY word"

MOST_FREQUENT_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20
"""

VOCABULARY_SIZE_SQL = f"SELECT COUNT(DISTINCT word)::BIGINT AS n FROM ({_WORDS})"

LINE_LENGTH_SQL = f"SELECT line_id, {_UTF16_LENGTH}::BIGINT AS length FROM post_lines"

TOTAL_TEXT_LENGTH_SQL = f"SELECT COALESCE(SUM({_UTF16_LENGTH}), 0)::BIGINT AS total FROM post_lines"

POSTS_TEXT_STATS_SQL = f"""
SELECT (SELECT COUNT(*) FROM post_lines WHERE contains(line, 'chain') AND contains(line, 'rule'))::BIGINT
         AS keyword_lines,
       (SELECT COUNT(DISTINCT word) FROM ({_WORDS}))::BIGINT AS distinct_words,
       (SELECT COALESCE(SUM({_UTF16_LENGTH}), 0) FROM post_lines)::BIGINT AS total_length
"""
