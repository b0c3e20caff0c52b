"""Spelling variants grouped under their most frequent form, found by permuterm rotations.

A word with a terminator is rotated until the character in question stands last.  Words that
differ in it agree in all that stands before, and the word without it is that prefix itself.
So in the sorted rotations, the words that differ by one replaced, inserted or deleted
character stand together as one prefix.  A prefix has at most one word per letter of the
alphabet and one without a letter; a single pass over it tells each word how many neighbours
it has there and which of them is most frequent.  No pairs are made.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.work_tables import ranked, stored

SHORTEST = 5
FEWEST = 3
TIMES_MORE = 2
TERMINATOR = "$"
#: Rotations of this many characters are only kept as hashes.
LONG = 64
_ROWS = 1 << 14
#: Of a text, this many characters (and the rest of the word there) are split at once.
_PART = 1 << 20
#: Different words that a task counts before it hands them on.
_COUNTED_WORDS = 1 << 18
_RUN = re.compile("[a-zÀ-ÿ]+")
_BREAK = re.compile("[^a-zÀ-ÿ]")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def word_runs(text: str) -> Counter[str]:
    """The runs of ASCII and Latin-1 letters of ``text`` with their numbers, A-Z in lower case."""
    text = text.encode().translate(_LOWER).decode()
    found: Counter[str] = Counter()
    start = 0
    while start < len(text):
        stop = _BREAK.search(text, start + _PART)
        end = stop.start() if stop else len(text)
        found.update(_RUN.findall(text, start, end))
        start = end
    return found


Change = Callable[[object, Counter[str]], Iterable[tuple[str, int]]]


def word_counts(docs: DataFrame, change: Change | None = None) -> DataFrame:
    """``word, n`` over all texts of ``docs``; null texts have no words.

    ``change`` gets a ``doc_id`` and the counted words of its text, and gives the words to
    count in their place.  Each task adds up its words before they are shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if text.is_valid:
                    words = word_runs(text.as_py())
                    if change is None:
                        total.update(words)
                    else:
                        for word, n in change(doc_id.as_py(), words):
                            total[word] += n
                    if len(total) > _COUNTED_WORDS:
                        yield rows()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix, id, cut, first`` of ``words`` (``word, id``) shorter than ``LONG``.

    Every rotation is a prefix itself, and with its last character ``cut`` unless that is the
    terminator.  Deleting any of several equal neighbours gives the same word, so only the
    ``first`` of them counts as deleted.
    """
    turned = F.concat(F.expr("substring(word, i + 1)"), F.lit(TERMINATOR), F.expr("left(word, i)"))
    again = F.expr("i > 1 AND substring(word, i, 1) = substring(word, i - 1, 1)")
    ends = F.array(F.lit(False), F.lit(True))
    every = words.select("word", "id", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("i"))
    both = every.select("id", "i", turned.alias("turned"), again.alias("again"), F.explode(ends).alias("cut")).where("i > 0 OR NOT cut")
    prefix = F.when(F.col("cut"), F.expr("left(turned, char_length(turned) - 1)")).otherwise(F.col("turned"))
    return both.select(prefix.alias("prefix"), "id", "cut", (F.col("cut") & ~F.col("again")).alias("first"))


def _long_rotations(words: DataFrame) -> DataFrame:
    """The same for longer words, such as encoded data, with a 127-bit hash for each prefix of ``LONG`` characters or more.

    The hash is put together from those of the parts before and after the character, so the
    work and the room for a word grow with its length, not with its square.
    """
    prime, base = (1 << 127) - 1, 0x5BD1E9955BD1E995_9E3779B97F4A7C15

    def of_word(word: str) -> Iterator[tuple[str, bool, bool]]:
        before, after = [1], [1]
        for c, d in zip(word, reversed(word)):
            before.append((before[-1] * base + ord(c)) % prime)
            after.append((after[-1] * base + ord(d)) % prime)
        after.reverse()
        for i in range(len(word) + 1):
            yield f"{(before[i] * 31 + after[i] * 37) % prime:x}", False, False
        for i, c in enumerate(word):
            short = len(word) < LONG
            key = word[i + 1 :] + TERMINATOR + word[:i] if short else f"{(before[i] * 31 + after[i + 1] * 37) % prime:x}"
            yield key, True, i == 0 or word[i - 1] != c

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, id_ in zip(batch.column(0), batch.column(1)):
                rows = of_word(word.as_py())
                while part := list(itertools.islice(rows, _ROWS)):
                    prefixes, cut, first = zip(*part)
                    ids = pa.array([id_.as_py()] * len(part), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(prefixes), ids, pa.array(cut), pa.array(first)], ["prefix", "id", "cut", "first"])

    return words.select("word", "id").mapInArrow(turn, "prefix string, id long, cut boolean, first boolean")


def nearest_forms(words: DataFrame) -> DataFrame:
    """``id, n_near, form_id`` of those of ``words`` (``word, id``) that differ from others by one character.

    ``n_near`` counts the others and ``form_id`` is the smallest ``id`` among them.
    """
    long = F.char_length("word") >= LONG - 1
    rotations = _rotations(words.where(~long)).unionByName(_long_rotations(words.where(long)))
    group = Window.partitionBy("prefix").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = rotations.withColumns(
        {
            "least": F.first("id").over(group),
            "second": F.nth_value("id", 2).over(group),
            "replaced": F.count_if("cut").over(group),
            "longer": F.count_if("first").over(group),
            "shorter": F.count_if(~F.col("cut")).over(group),
        }
    ).where("second IS NOT NULL")
    near = F.expr("CASE WHEN NOT cut THEN longer WHEN first THEN replaced - 1 + shorter ELSE replaced - 1 END")
    other = F.when(F.col("least") == F.col("id"), F.col("second")).otherwise(F.col("least"))
    return scanned.groupBy("id").agg(F.sum(near).alias("n_near"), F.min(other).alias("form_id"))


def spelling_variants(
    docs: DataFrame,
    change: Change | None = None,
    shortest: int = SHORTEST,
    fewest: int = FEWEST,
    times_more: float = TIMES_MORE,
) -> DataFrame:
    """Group the words of all texts under their usual spelling.

    Words have at least ``shortest`` characters and ``fewest`` occurrences.  One row per word:
    ``word, form`` (the most frequent word that differs by one character, if it occurs at least
    ``times_more`` times as often, else null), ``root`` (where the forms lead to in the end; the
    word itself without a form), ``n, n_near`` (words that differ by one character) and
    ``form_n``.  Null texts have no words, repeated rows count each time, and an empty table
    gives no rows.  A text is split in parts, so a very long one needs room for its characters
    and its different words only.
    """
    counted = word_counts(docs, change).where((F.char_length("word") >= shortest) & (F.col("n") >= fewest))
    # Numbered by frequency, so that the smallest of several numbers is the most frequent word.
    numbered = ranked(stored(counted, "words").select("word", "n", F.lit(0).alias("all"), (-F.col("n")).alias("less")), "all", "less", "word")
    words = stored(numbered.select(F.col("place").alias("id"), "word", "n"), "numbered-words")
    form = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    usual = F.col("form_n") >= times_more * F.col("n")
    found = words.join(nearest_forms(words), "id", "left").join(form, "form_id", "left")
    forms = found.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(usual, F.col(c)).alias(c) for c in ("form_id", "form", "form_n")]
    )
    forms = stored(forms, "word-forms")
    # Each round follows twice as many forms at once; numbers grow along them, so there is no circle.
    roots = forms.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    more = not roots.isEmpty()
    while more:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        followed = stored(roots.join(further, "root_id", "left"), "word-roots")
        more = not followed.where("next IS NOT NULL").isEmpty()
        roots = followed.select("id", F.coalesce("next", "root_id").alias("root_id"))
    names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return (
        forms.join(roots, "id", "left")
        .join(names, "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
