"""Benchmark passages in documents, found by their templates.

Numbers, names and units become typed placeholders, so that a question asked again with
other values has the same template.  A second template keeps names as words, so that
copies in other letter case are found too.  Neither depends on what stands before a passage.
Windows of eight template words are hashed on both sides and joined.  The values in the
placeholders then have to correspond: within one passage, the same benchmark value always
stands for the same document value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.html_text import STOP_WORDS
from cohortkit.llm.work_tables import numbered, stored, without

WINDOW = 8
SHORTEST_ITEM = 5
LEAST_SHARE = 0.5
ENOUGH_WINDOWS = 16
COMMON = 3
#: Window hashes that one pass over the documents looks up (8 bytes each in every task).
HASHES_PER_PASS = 4_000_000

#: Units of measure and currency, as they stand after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
    "tonne tonnes lb lbs oz pound pounds ml l litre litres liter liters gallon gallons s sec second seconds min minute "
    "minutes h hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents "
    "eur usd gbp mph kmh hz khz mhz ghz kb mb gb tb w kw v volt volts degree degrees".split()
)

#: Words that are no names although a sentence starts with them.
PLAIN_WORDS = STOP_WORDS | frozenset(
    "what how why where whose whom do does did can could should would may might must if then there these those we our "
    "your my all any both each every few many more most much no one only other some such two three after before during "
    "while until since because although so than through under over between into out up down about calculate compute "
    "consider determine evaluate explain find give given let name prove show solve suppose write "
    "was wer wie wo wann warum wieso welche welcher welches wem wen wenn man ich wir ihr kann "
    "quel quelle quels quelles quoi quand comment combien pourquoi où si je tu nous vous ils elles "
    "qué quién quiénes cuál cuáles cuándo cuánto cuánta cuántos cuántas cómo dónde si yo él ellos ellas".split()
)

_ENDING = ".!?:"
_TOKEN = re.compile(r"[^\W_]+(?:[.,:]\d+)*[.!?:]?")
_NUMBER = re.compile(r"\d+(?:[.,:]\d+)*")
_ENDS, _CAPITAL, _NUMERIC, _UNIT = 1, 2, 4, 8
_FLAGS = np.uint64(15)
_NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT = (np.uint64(16 * i) for i in (1, 2, 3))
_CACHED_WORDS = 1_000_000


class _Codes(dict):
    """Token to 64-bit code: a hash of the lower-cased word, with its flags in the last four bits."""

    def __missing__(self, token: str) -> int:
        word = token.rstrip(_ENDING)
        flags = _ENDS if word != token else 0
        if _NUMBER.fullmatch(word):
            flags |= _NUMERIC
        elif word[0].isupper() and word[1:].islower() and word.lower() not in PLAIN_WORDS:  # not in a text all in capitals
            flags |= _CAPITAL
        if word.lower() in UNITS:
            flags |= _UNIT
        code = self[token] = xxhash.xxh64_intdigest(word.lower()) & ~15 | flags
        return code


_codes = _Codes()


class Template:
    """A text's template words and their places among its tokens."""

    def __init__(self, tokens: list[str], codes: np.ndarray, named: bool) -> None:
        self.tokens = tokens
        flags = codes & _FLAGS
        words = codes & ~_FLAGS
        numbers = (flags & np.uint64(_NUMERIC)) > 0
        follows = np.zeros(len(codes), bool)
        follows[1:] = (flags[:-1] & np.uint64(_ENDS)) == 0
        units = (flags & np.uint64(_UNIT)) > 0
        units &= follows
        units[1:] &= numbers[:-1]
        again = np.zeros(len(codes), bool)
        if named:
            # A capital makes a name, and so does a run of them inside a sentence.
            names = (flags & np.uint64(_CAPITAL)) > 0
            words[names] = _NAME_SLOT
            again[1:] = names[1:] & names[:-1] & follows[1:]
        words[numbers], words[units] = _NUMBER_SLOT, _UNIT_SLOT
        self.places = np.flatnonzero(~again)
        self.words = words[self.places]
        self.slots = self.words < 64

    def windows(self, length: int) -> np.ndarray:
        """A hash of every ``length`` consecutive template words."""
        count = max(0, len(self.words) - length + 1)
        hashes = np.zeros(count, np.uint64)
        for i in range(length):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + self.words[i : i + count]
            hashes ^= hashes >> np.uint64(29)
        return hashes

    def values(self, start: int, length: int) -> list[str]:
        """The texts in the placeholders of one window, lower-cased, in order.

        A run of names at either end may reach beyond the passage.  Only its word next to the
        rest of the window is given then, after a space that marks it as a part.
        """
        values = []
        for i in range(start, start + length):
            if self.slots[i]:
                end = self.places[i + 1] if i + 1 < len(self.places) else len(self.tokens)
                value = [t.rstrip(_ENDING).lower() for t in self.tokens[self.places[i] : end]]
                if len(value) > 1 and i in (start, start + length - 1):
                    value = ["", value[-1] if i == start else value[0]]
                values.append(" ".join(value))
        return values


def templates(text: str) -> Iterator[tuple[bool, Template]]:
    """The template with placeholders for names (marked true) and the one with names as words."""
    if len(_codes) > _CACHED_WORDS:
        _codes.clear()
    tokens = _TOKEN.findall(text)
    codes = np.fromiter(map(_codes.__getitem__, tokens), np.uint64, len(tokens))
    for named in (True, False):
        yield named, Template(tokens, codes, named)


_WINDOW_COLUMNS = "named boolean, length int, hash long, place int, slots array<string>"
_WINDOW_TYPES = [pa.bool_(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string())]
_WINDOW_NAMES = ["named", "length", "hash", "place", "slots"]


def _window_rows(frame: DataFrame, key: str, windows_of: Any) -> DataFrame:
    """Rows ``key`` plus window columns; ``windows_of(named, template)`` yields ``(length, hash, place)``."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, text in zip(batch.column(0), batch.column(1)):
                for named, template in templates(text.as_py() or ""):
                    for length, hash_, place in windows_of(named, template):
                        out.append((id_.as_py(), named, length, hash_, place, template.values(place, length)))
            if out:
                types = [batch.schema.field(0).type, *_WINDOW_TYPES]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [key, *_WINDOW_NAMES])

    id_type = frame.schema[key].dataType.simpleString()
    return frame.select(key, "text").mapInArrow(rows, f"{key} {id_type}, {_WINDOW_COLUMNS}")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of the benchmark items that hold at least as many plain words as placeholders."""

    def windows_of(named: bool, template: Template) -> Iterator[tuple[int, int, int]]:
        length = min(WINDOW, len(template.words))
        if length < SHORTEST_ITEM:
            return
        for place, hash_ in enumerate(template.windows(length).view(np.int64).tolist()):
            if 2 * template.slots[place : place + length].sum() <= length:
                yield length, hash_, place

    return _window_rows(benchmark, "item_id", windows_of)


def telling_windows(windows: DataFrame) -> DataFrame:
    """``windows`` without those that ``COMMON`` times as many items have as the rarest of the same item.

    An instruction with which many items begin thus proves nothing, while items that are copies
    or variants of each other keep all their windows.
    """
    kind = ["named", "length", "hash"]
    spread = windows.groupBy(*kind).agg(F.greatest(F.count_distinct("item_id"), F.lit(1)).alias("items"))
    rarest = F.min("items").over(Window.partitionBy("item_id", "named"))
    return windows.join(spread, kind).withColumn("rarest", rarest).filter(F.col("items") < COMMON * F.col("rarest")).drop("items", "rarest")


def _shared_windows(docs: DataFrame, known: dict[tuple[bool, int], np.ndarray]) -> DataFrame:
    """The windows of ``docs`` whose hash is among the sorted ``known`` ones of its template and length."""
    bits = {}
    for kind, hashes in known.items():
        bits[kind] = np.zeros(1 << 22, bool)
        bits[kind][hashes >> np.uint64(42)] = True

    def windows_of(named: bool, template: Template) -> Iterator[tuple[int, int, int]]:
        for (of_names, length), hashes in known.items():
            if of_names != named:
                continue
            found = template.windows(length)
            places = np.flatnonzero(bits[named, length][found >> np.uint64(42)])
            at = np.searchsorted(hashes, found[places])
            places = places[hashes[np.minimum(at, len(hashes) - 1)] == found[places]]
            for place, hash_ in zip(places.tolist(), found[places].view(np.int64).tolist()):
                yield length, hash_, place

    return _window_rows(docs, "doc_id", windows_of)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a long passage of one.

    One row per ``doc_id`` and ``item_id``: ``windows`` in common and ``item_windows`` in all,
    by the template that has more of them in common, and ``reparameterised``, true when some
    number, name or unit differs.  Only ``telling_windows`` count.  A pair is returned
    when half of the item's windows, or ``ENOUGH_WINDOWS`` of them, are in the document with
    corresponding values.  Items under ``SHORTEST_ITEM`` words and null texts match nothing;
    repeated rows count once.
    """
    items = stored(telling_windows(stored(benchmark_windows(benchmark), "benchmark-windows")), "telling-windows")
    hashes = items.select("named", "length", "hash").distinct()
    passes = max(1, -(-hashes.count() // HASHES_PER_PASS))
    shared = None
    for i in range(passes):
        part: dict[tuple[bool, int], list[int]] = {}
        for row in hashes.filter(F.pmod(F.xxhash64("hash"), F.lit(passes)) == i).toLocalIterator():
            part.setdefault((row.named, row.length), []).append(row.hash)
        found = _shared_windows(docs, {k: np.sort(np.array(h, np.int64).view(np.uint64)) for k, h in part.items()})
        shared = found if shared is None else shared.unionByName(found)
    item = items.select(
        "named", "length", "hash", "item_id", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    # Windows of one passage lie at the same distance from those of the item.
    passage = ["doc_id", "item_id", "named", "shift"]
    pairs = shared.join(item, ["named", "length", "hash"]).withColumn("shift", F.col("place") - F.col("item_place"))
    pairs = pairs.withColumn("values", F.arrays_zip("item_slots", "slots"))
    passages = pairs.groupBy(*passage).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    whole = F.filter("values", lambda v: ~v["item_slots"].startswith(" ") & ~v["slots"].startswith(" "))
    corresponding = F.size(F.array_distinct(whole["item_slots"])) == F.size(whole)
    totals = items.groupBy("item_id", "named").agg(F.count_distinct("place").alias("item_windows"))
    return (
        passages.filter(corresponding)
        .withColumn("changed", F.exists("values", lambda v: F.ltrim(v["item_slots"]) != F.ltrim(v["slots"])))
        .select("doc_id", "item_id", "named", "changed", F.explode("places").alias("place"))
        .groupBy("doc_id", "item_id", "named", "place")
        .agg(F.min("changed").alias("changed"))
        .groupBy("doc_id", "item_id", "named")
        .agg(F.count("*").alias("windows"), F.max("changed").alias("changed"))
        .join(totals, ["item_id", "named"])
        .filter((F.col("windows") >= LEAST_SHARE * F.col("item_windows")) | (F.col("windows") >= ENOUGH_WINDOWS))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(F.struct(F.col("windows") / F.col("item_windows"), "windows", "item_windows")).alias("most"),
            F.max("changed").alias("reparameterised"),
        )
        .select("doc_id", "item_id", "most.windows", "most.item_windows", "reparameterised")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold benchmark passages, all columns kept.

    Every row counts on its own, whether or not it has an id or shares it with others.
    """
    rows = numbered(docs, "benchmark-rows")
    found = contaminated(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), benchmark)
    return without(rows, found.select(F.col("doc_id").alias("number")), "benchmark-copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of ``folder``."""
    read = spark.read.parquet
    return contaminated(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
