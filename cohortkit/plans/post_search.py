"""Searching the posts: an index of their words, and ranked answers from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.plans.post_table import latest_posts, read_posts
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore
from cohortkit.sources.versioned import VersionedTable

SEARCH_WORDS = ("chain", "rule", "derivative")
MOST_POSTS = 100
FEWEST_PHRASES = 10
#: How soon further occurrences of a word stop adding to the relevance, and how much long posts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words_of(text: Column) -> Column:
    """The runs of letters and digits of ``text`` outside tags (from ``<`` to the next ``>``), in lower case."""
    plain = F.regexp_replace(text, "<[^>]*>", "\n")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


@dataclass(frozen=True)
class PostIndex:
    """An index of posts: ``entries`` has a row per word and post, ``totals`` one row on all posts."""

    entries: VersionedTable
    totals: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> PostIndex:
        return cls(VersionedTable(spark, f"{root}/entries"), VersionedTable(spark, f"{root}/totals"))

    def build(self, posts: DataFrame) -> None:
        """Index the ``body`` of ``posts`` by ``post_id``; posts without a body are no posts here.

        The entries lie in order of their words, so a search reads only the parts of the files
        that hold its words.  A very common word is spread over several files.
        """
        lengths = posts.where("body IS NOT NULL").select("post_id", words_of(F.col("body")).alias("words"))
        self.totals.publish(lengths.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("words")).alias("mean_length")))
        entries = (
            lengths.select("post_id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .groupBy("word", "post_id")
            .agg(F.count(F.lit(1)).alias("n"), F.first("length").alias("length"))
        )
        self.entries.publish(entries.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id"))

    def search(self, words: Sequence[str], most: int = MOST_POSTS) -> DataFrame:
        """The ``most`` relevant posts that have one of ``words``: ``rank, post_id, relevance`` (BM25).

        A word counts more the fewer posts have it and the more often a post has it for its
        length.  On a tie the smaller ``post_id`` comes first.
        """
        found = self.entries.read().where(F.col("word").isin([w.lower() for w in words]))
        totals = self.totals.read()
        n_posts, mean_length = totals.select("posts").scalar(), totals.select("mean_length").scalar()
        rarity = F.log(1 + (n_posts - F.col("_posts") + 0.5) / (F.col("_posts") + 0.5))
        held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
        relevance = F.sum(rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + held_back))
        best = (
            found.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("_posts")), "word")
            .groupBy("post_id")
            .agg(F.round(relevance, 6).alias("relevance"))
            .orderBy(F.desc("relevance"), "post_id")
            .limit(most)
        )
        return best.select(F.row_number().over(Window.orderBy(F.desc("relevance"), "post_id")).alias("rank"), "post_id", "relevance")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return latest_posts(read_posts(TableStore(spark, root).read("post_lines", ["line_id", "line"])))


def post_search_run(spark: SparkSession, root: str, words: Sequence[str] = SEARCH_WORDS, out: str | None = None) -> DataFrame:
    """Write an index of the posts and answer a search from it; ``PostIndex.at`` opens it for further ones."""
    index = PostIndex.at(spark, out or work_path(spark, "post_index"))
    index.build(_posts(spark, root))
    return index.search(words)


def phrases(posts: DataFrame, fewest: int = FEWEST_PHRASES) -> DataFrame:
    """Neighbouring words of the posts with their number and how many times more often they meet than by chance.

    Two words are neighbours when only spaces stand between them.  Output: ``first_word,
    second_word, n, times_expected`` of each pair that occurs ``fewest`` times or more.  The
    expected number takes all pairs into account, rare ones too.
    """
    plain = F.regexp_replace("body", "<[^>]*>", "\n")
    runs = F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+(?: +[\p{L}\p{Nd}]+)+"), F.lit(0))
    words = F.split(F.lower("run"), " +")
    pairs = (
        posts.select(F.explode(runs).alias("run"))
        .select(F.explode(F.arrays_zip(F.slice(words, 1, F.size(words) - 1).alias("a"), F.slice(words, 2, F.size(words) - 1).alias("b"))).alias("_p"))
        .groupBy(F.col("_p.a").alias("first_word"), F.col("_p.b").alias("second_word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("_second"))
    total = pairs.agg(F.sum("n")).scalar()
    return (
        pairs.where(F.col("n") >= fewest)
        .join(firsts, "first_word")
        .join(seconds, "second_word")
        .select("first_word", "second_word", "n", (F.col("n") * total / (F.col("_first").cast("double") * F.col("_second"))).alias("times_expected"))
    )


def post_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Fixed phrases of the posts, such as 'chain rule'."""
    return phrases(_posts(spark, root))
