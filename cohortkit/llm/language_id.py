"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF.  Document
frequencies cover every labelled document.  The weights are trained with
follow-the-regularised-leader and elastic-net penalties on a bounded sample, and a
temperature fitted on a held-back part of it calibrates the probabilities.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
#: Of each text in the sample, this many of its most frequent n-grams are used (6 bytes each).
SAMPLE_NGRAMS = 1 << 12
UNDETERMINED = "und"
LEAST_SCORE = 0.5
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_ORDERS = 3
_CHARS_AT_ONCE = 1 << 20
#: TF-IDF values are shares of a text; this brings them near 1 for the learning rate.
_SCALE = 100.0


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a lower-cased text, in arrays of bounded length."""
    text = text.lower()
    for start in range(0, len(text), _CHARS_AT_ONCE):
        part = text[start : start + _CHARS_AT_ONCE + _ORDERS - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
        gram = np.zeros(len(chars), np.uint32)
        for order in range(_ORDERS):
            gram = gram[: len(chars) - order] * np.uint32(0x01000193) ^ chars[order:]
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(32 - _BUCKET_BITS))[:_CHARS_AT_ONCE]


def _counts(text: str) -> np.ndarray:
    counts = np.zeros(_BUCKETS, np.int64)
    for buckets in ngram_buckets(text):
        counts += np.bincount(buckets, minlength=_BUCKETS)
    return counts


def frequent_buckets(counts: np.ndarray, most: int = SAMPLE_NGRAMS) -> np.ndarray:
    """The ``most`` fullest buckets that aren't empty, in order; of equally full ones the first."""
    buckets = np.flatnonzero(counts)
    return np.sort(buckets[np.argsort(-counts[buckets], kind="stable")[:most]])


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Trained weights: one row per hash bucket, one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total, scores = 0, np.zeros(len(self.languages))
        for buckets in ngram_buckets(text):
            total += len(buckets)
            scores += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        chances = softmax((scores * (_SCALE / total) + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of ``texts`` (column ``text``) each bucket occurs; the last value counts the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += _counts(text.as_py()) > 0
                found[-1] += 1
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found[buckets])], ["bucket", "texts"])

    parts = texts.select("text").mapInArrow(count, "bucket long, texts long")
    total = np.zeros(_BUCKETS + 1, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toLocalIterator():
        total[row.bucket] = row.texts
    return total


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows where either is null are left out.

    Document frequencies cover all rows.  The classifier is fitted on about
    ``sample_rows`` different texts, shared evenly by the languages and chosen by a hash of
    the text; of each, the ``SAMPLE_NGRAMS`` most frequent n-grams come to the driver, about
    100 MB in all at most.  Without labelled rows the model gives ``und`` for every text.
    """
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    rows = {r.lang: r["count"] for r in different.groupBy("lang").count().collect()}
    if not rows:
        return LanguageModel((), np.zeros((_BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    texts = document_frequencies(labelled)
    idf = np.log((1 + texts[-1]) / (1 + texts[:-1])) + 1
    languages = tuple(sorted(rows))
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, sample_rows / len(languages) / rows[lang])])
    chosen = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53) < share[F.col("lang")]

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, bytes, bytes]] = []
            for text, lang in zip(batch.column(0), batch.column(1)):
                counts = _counts(text.as_py())
                buckets = frequent_buckets(counts)
                values = counts[buckets] * (_SCALE / max(1, counts.sum()))
                out.append((lang.as_py(), buckets.astype(np.uint16).tobytes(), values.astype(np.float32).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["lang", "buckets", "tf"])

    sample = labelled.filter(chosen).distinct().mapInArrow(vectors, "lang string, buckets binary, tf binary").collect()
    sample.sort(key=lambda r: (bytes(r.buckets[:64]), len(r.buckets), r.lang))
    examples = []
    for r in np.random.default_rng(1).permutation(len(sample)):
        buckets = np.frombuffer(sample[r].buckets, np.uint16).astype(np.int64)
        examples.append((buckets, np.frombuffer(sample[r].tf, np.float32) * idf[buckets], languages.index(sample[r].lang)))
    kept_back = examples[: len(examples) // 5]
    weights, bias = fit(examples[len(kept_back) :], len(languages))
    temperature = calibrate([(v @ weights[b] + bias, y) for b, v, y in kept_back])
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    rate: float = 0.1,
    l1: float = 0.01,
    l2: float = 0.1,
    passes: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by per-coordinate FTRL-proximal with L1 and L2 penalties."""
    sums, squares = np.zeros((_BUCKETS + 1, classes)), np.zeros((_BUCKETS + 1, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for buckets, values, label in examples:
            at, x = np.append(buckets, _BUCKETS), np.append(values, 1.0)
            z, n = sums[at], squares[at]
            w = solved(z, n)
            slope = softmax(x @ w)
            slope[label] -= 1
            step = x[:, None] * slope
            more = n + step * step
            sums[at] = z + step - (np.sqrt(more) - np.sqrt(n)) / rate * w
            squares[at] = more
    learned = solved(sums, squares)
    return learned[:-1], learned[-1]


def calibrate(scored: list[tuple[np.ndarray, int]]) -> float:
    """The temperature under which the held-back labels are most likely; 1 without any.

    The labels count as slightly unsure, or a faultless model would become ever surer.
    """
    if not scored:
        return 1.0
    scores, labels = np.array([s for s, _ in scored]), np.array([y for _, y in scored])

    sure = (len(labels) + 1) / (len(labels) + 2)

    def loss(temperature: float) -> float:
        right = np.clip(softmax(scores / temperature)[np.arange(len(labels)), labels], 1e-12, 1 - 1e-12)
        return -float((sure * np.log(right) + (1 - sure) * np.log(1 - right)).mean())

    return float(min(np.geomspace(0.1, 10, 81), key=loss))


def prediction(model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``lang_pred, score`` for the whole text in column ``text``."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)


def held_out() -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    The model learns from the labelled rows that aren't held out and sees only texts when
    it predicts.  A null text or one without a letter gives ``und`` with score 0.  A null
    id counts as not held out.
    """
    apart = F.coalesce(held_out(), F.lit(False))
    model = train(docs.filter(~apart))
    rows = docs.select("doc_id", apart.alias("held_out"), prediction(model).alias("of"))
    return rows.select("doc_id", "held_out", "of.lang_pred", "of.score")


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs``, all columns kept, without texts whose language can't be told.

    Those are null texts, texts without a letter, and texts whose most likely language has
    a probability under ``least_score``.
    """
    model = train(docs.filter(~F.coalesce(held_out(), F.lit(False))))
    whole = docs.select(F.struct(*docs.columns).alias("row"), prediction(model).alias("of"))
    sure = (F.col("of.lang_pred") != UNDETERMINED) & (F.col("of.score") >= least_score)
    return whole.filter(sure).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of ``folder``."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
