"""Toxicity scores by a convolutional text classifier, trained on all labelled texts.

Words are hashed, and the hashes that several training texts share have an embedding.  Filters
over one, two and three neighbouring words are pooled by their maximum, so a few words decide
wherever they stand in a text.  Since a filter is linear, its share for every word and position
is computed once after training, and a text needs only look-ups, sums and maxima.

Spark deals the texts to parts of bounded size.  Every part trains the same network on its own
texts, and the mean of what the parts changed is where the next round begins.

Languages differ in how strongly their texts excite the filters.  Each gets its own threshold
from labelled texts that the filters didn't learn from, and its scores are shifted so that the
threshold becomes ``THRESHOLD``.  The language of a text is told from its words.
"""

from __future__ import annotations

import dataclasses
import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.language_id import held_out
from cohortkit.llm.work_tables import stored, told_apart

PART_TEXTS = 4000
PART_WORDS = 8_000_000
#: Words with an embedding of their own; if there are more, the rarer ones share ``SHARED`` others.
OWN_WORDS = 1 << 17
SHARED = 1 << 14
THRESHOLD = 0.3
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
LEAST_TEXTS = 3
ROUNDS = 2
PASSES = 2
_STEPS = 1 << 24
_OTHER_ROWS = sum(WIDTHS) * DIMENSIONS + 2 * len(WIDTHS) + 1
_WORDS_AT_ONCE = 1 << 15
_CHARS_AT_ONCE = 1 << 20
_CACHED_WORDS = 1_000_000
_WORD = re.compile(r"[^\W\d_]+")
_BREAK = re.compile(r"[\W\d_]")


class _Hashes(dict):
    """Word to 32-bit hash."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh32_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text, lower-cased, four bytes each."""
    text, start = text.lower(), 0
    parts = [np.zeros(0, np.uint32)]
    while start < len(text):
        if len(_hashes) > _CACHED_WORDS:
            _hashes.clear()
        stop = _BREAK.search(text, start + _CHARS_AT_ONCE)
        end = stop.start() if stop else len(text)
        words = _WORD.findall(text, start, end)
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint32, len(words)))
        start = end
    return np.concatenate(parts)


@dataclasses.dataclass
class Network:
    """Embeddings, filters and output weights; row 0 of ``embeddings`` stands for unknown words."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Network:
        """Views of one table with ``FILTERS`` (as many as ``DIMENSIONS``) columns: first the embeddings, then the rest."""
        sizes = [len(values) - _OTHER_ROWS, *(width * DIMENSIONS for width in WIDTHS), len(WIDTHS), len(WIDTHS)]
        embeddings, *filters, biases, output, offset = np.split(values, np.cumsum(sizes))
        return cls(embeddings, [f.reshape(-1, DIMENSIONS, FILTERS) for f in filters], biases, output.reshape(-1), offset[0, :1].reshape(()))

    def shares(self) -> list[np.ndarray]:
        """For each width, what every word adds to the filters at each of its places: place, word, filter."""
        return [np.einsum("wd,pdf->pwf", self.embeddings, weights).astype(np.float32) for weights in self.filters]

    def logit(self, pooled: np.ndarray) -> float:
        return float(np.maximum(pooled + self.biases, 0).ravel() @ self.output + self.offset)


def strongest(ids: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The largest value of each filter of one width over a text; words past its end count as unknown."""
    width = len(shares)
    best = np.full(shares.shape[2], -np.inf, np.float32)
    for start in range(0, len(ids), _WORDS_AT_ONCE):
        part = ids[start : start + _WORDS_AT_ONCE + width - 1]
        count = min(len(part), _WORDS_AT_ONCE)
        total = shares[0].take(part[:count], axis=0)
        for place in range(1, width):
            after = part[place : place + count]
            total[: len(after)] += shares[place].take(after, axis=0)
        np.maximum(best, total.max(axis=0), out=best)
    return best


def untrained(odds: np.ndarray) -> np.ndarray:
    """The values of a network to start from.

    ``odds`` has the logarithm of how much likelier each word is in toxic texts.  It is the first
    value of the word's embedding at the start, so that pooling picks telling words from the first text on.
    """
    random = np.random.default_rng(1)
    values = np.zeros((len(odds) + _OTHER_ROWS, FILTERS))
    net = Network.of(values)
    net.embeddings[:] = random.normal(0, 0.05, net.embeddings.shape)
    net.embeddings[:, 0] = odds / 4
    net.embeddings[0] = 0
    for weights in net.filters:
        weights[:] = random.normal(0, 0.05, weights.shape)
        weights[:, 0] += 1 / len(weights)
    net.output[:] = 0.2
    net.offset[...] = -2
    return values


def fit(values: np.ndarray, gradients: np.ndarray, examples: Sequence[tuple[np.ndarray, int]], passes: int = PASSES, rate: float = 0.05) -> None:
    """Train ``values`` in place on word numbers and labels by stochastic gradient descent with adapted rates.

    ``gradients`` has the sum of the squared gradients of every value so far.
    """
    random = np.random.default_rng(1)
    net, seen = Network.of(values), Network.of(gradients)
    filters = net.filters

    def step(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, at: object = ...) -> None:
        squares[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(squares[at])

    for _ in range(passes):
        for number in random.permutation(len(examples)):
            ids, label = examples[number]
            ids = np.append(ids, 0)
            places, pooled = [], np.empty((len(WIDTHS), FILTERS))
            vectors = net.embeddings[ids].T
            for i, weights in enumerate(filters):
                at_places = (weights.transpose(0, 2, 1).reshape(-1, DIMENSIONS) @ vectors).reshape(len(weights), FILTERS, -1)
                found = at_places[0]
                for place in range(1, len(weights)):
                    found[:, :-place] += at_places[place, :, place:]
                places.append(found.argmax(axis=1))
                pooled[i] = found[np.arange(FILTERS), places[-1]]
            active = pooled + net.biases
            fired = np.maximum(active, 0).ravel()
            error = 1 / (1 + np.exp(-np.clip(fired @ net.output + net.offset, -30, 30))) - label
            back = (error * net.output).reshape(active.shape) * (active > 0)
            step(net.output, seen.output, error * fired)
            step(net.biases, seen.biases, back)
            step(net.offset, seen.offset, error)
            picked, gradients_of = [], []
            for i, weights in enumerate(filters):
                at = places[i] + np.arange(len(weights))[:, None]
                words = ids[np.minimum(at, len(ids) - 1)]  # the last one is 0
                picked.append(words.ravel())
                gradients_of.append((back[i][:, None] * weights.transpose(0, 2, 1)).reshape(-1, DIMENSIONS))
                step(weights, seen.filters[i], (back[i][:, None] * net.embeddings[words]).transpose(0, 2, 1))
            words, which = np.unique(np.concatenate(picked), return_inverse=True)
            total = (which == np.arange(len(words))[:, None]) @ np.concatenate(gradients_of)
            step(net.embeddings, seen.embeddings, total[words > 0], words[words > 0])


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its word hashes (sorted), and each language's word weights and threshold."""

    hashes: np.ndarray
    network: Network | None
    languages: np.ndarray
    thresholds: np.ndarray
    shared: bool = False

    @functools.cached_property
    def shares(self) -> list[np.ndarray]:
        """Those of the network, worked out where texts are scored: they are three times as large as what they come from."""
        return self.network.shares()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The embedding row of each hash; 0 for unknown ones, unless rare words share rows."""
        rows = self._rows(hashes)
        if self.shared:
            rare = rows == 0
            rows[rare] = self._rows(hashes[rare] % SHARED)
        return rows

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def measure(self, ids: np.ndarray) -> tuple[float, int]:
        """The network's output for a text of these words, and the number of its language."""
        pooled = np.stack([strongest(np.append(ids, 0), shares) for shares in self.shares])
        counts = np.bincount(ids, minlength=len(self.languages)) if len(ids) > len(self.languages) else None
        votes = self.languages.take(ids, axis=0).sum(axis=0) if counts is None else counts @ self.languages
        return self.network.logit(pooled), int(votes.argmax())

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic, shifted so that its language's threshold is ``THRESHOLD``."""
        logit, language = self.measure(self.numbers(word_hashes(text or "")))
        return float(1 / (1 + np.exp(-np.clip(logit - self.thresholds[language] + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30))))


def best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the best F1 score on weighted examples, in the middle of the gap it lies in."""
    order = np.argsort(-logits)
    logits, hits = logits[order], (labels * weights)[order].cumsum()
    f1 = 2 * hits / (weights[order].cumsum() + (labels * weights).sum())
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    return float((logits[best] + logits[best + 1]) / 2 if best + 1 < len(logits) else logits[best] - 1)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, toxic, words, number`` of every different text that ``labels`` marks with 0 or 1, whatever its length.

    ``words`` are the hashes of all its words and ``number`` is a hash of the row.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    ids = docs.select(F.col("doc_id").alias("key")).join(marked.withColumnRenamed("doc_id", "key"), "key", "left")
    texts = docs.filter("text IS NOT NULL").select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_hashes(t).tobytes())

    # Only texts that may have a label are hashed.  Most get it where they are; the hashes of few are shuffled to look it up.
    rows = []
    for label in (0, 1):
        sure, unsure = told_apart(texts, F.col("doc_id"), ids.select("key", F.coalesce(F.col("toxic") == label, F.lit(False)).alias("kept")))
        sure, unsure = (part.select("doc_id", "lang", F.lit(label).alias("toxic"), hashed("text").alias("words")) for part in (sure, unsure))
        rows += [sure, unsure.join(marked, ["doc_id", "toxic"], "left_semi").select(sure.columns)]
    different = functools.reduce(DataFrame.unionByName, rows).select("lang", "toxic", "words").distinct()
    return stored(different.withColumn("number", F.xxhash64("lang", "toxic", "words")), "labelled-texts")


def word_counts(texts: DataFrame, names: list[str]) -> DataFrame:
    """``word, n, toxic, lang_0, lang_1, ...``: in how many texts each word occurs, in all, toxic ones and each language."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            different = [np.unique(np.frombuffer(w, np.uint32)).astype(np.int64) for w in batch["words"]]
            kinds = np.repeat(batch["toxic"] * len(names) + batch["lang"].map(names.index), [len(d) for d in different])
            found, n = np.unique(np.concatenate(different) * 2 * len(names) + kinds.to_numpy(np.int64), return_counts=True)
            yield pd.DataFrame({"word": found // (2 * len(names)), "kind": found % (2 * len(names)), "n": n})

    of_language = [F.sum(F.when(F.col("kind") % len(names) == i, F.col("n")).otherwise(0)).alias(f"lang_{i}") for i in range(len(names))]
    toxic = F.sum(F.when(F.col("kind") >= len(names), F.col("n")).otherwise(0)).alias("toxic")
    parts = texts.select("lang", "toxic", "words").mapInPandas(counted, "word long, kind long, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), toxic, *of_language)


def train(docs: DataFrame, labels: DataFrame, part_texts: int = PART_TEXTS) -> ToxicityModel | None:
    """Learn from all texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks with 0 or 1.

    The network learns from four fifths of them, in parts of about ``part_texts``, and the
    thresholds come from the rest.  Only word counts, changes of the network and counts of its
    outputs reach the driver.  Without labelled texts there is no model.
    """
    texts = labelled_texts(docs, labels)
    kinds = texts.groupBy("lang", "toxic", (F.pmod("number", F.lit(5)) == 0).alias("apart")).agg(F.count("*").alias("n"), F.sum(F.length("words") / 4).alias("words")).collect()
    if not kinds:
        return None
    names = sorted({r.lang for r in kinds})
    split = sum(r.n for r in kinds) >= 5 and len({r.apart for r in kinds}) == 2
    learnt, apart = (texts.filter("pmod(number, 5) > 0"), texts.filter("pmod(number, 5) = 0")) if split else (texts, texts)
    kinds = [r for r in kinds if not (split and r.apart)]

    counts = stored(word_counts(learnt, names).filter(F.col("n") >= LEAST_TEXTS), "word-counts")
    shared = (different := counts.count()) > OWN_WORDS
    if shared:
        least = counts.approxQuantile("n", [1 - OWN_WORDS / different], 0.001)[0]
        word = F.when(F.col("n") > least, F.col("word")).otherwise(F.col("word") % SHARED)
        counts = counts.groupBy(word.alias("word")).agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
    found = counts.orderBy("word").toPandas()
    in_toxic = np.append(0, found["toxic"]) + 0.5
    in_clean = np.append(0, found["n"] - found["toxic"]) + 0.5
    of_kind = np.array([1 + sum(r.n for r in kinds if r.toxic == toxic) for toxic in (0, 1)])
    of_language = np.array([1 + sum(r.n for r in kinds if r.lang == name) for name in names])
    votes = np.log((np.vstack([np.zeros(len(names)), found.iloc[:, 3:].to_numpy(float)]) + 0.1) / of_language)
    votes -= votes.mean(axis=1, keepdims=True)
    votes[0] = 0
    votes = np.ascontiguousarray(votes)  # else every look-up of a text's words copies the whole table
    model = ToxicityModel(found["word"].to_numpy(np.uint32), None, votes[:0], np.zeros(len(names)), shared)

    parts = int(max(np.ceil(sum(r.n for r in kinds) / part_texts), np.ceil(sum(r.words for r in kinds) / PART_WORDS)))
    network = Network.of(_trained(learnt, model, untrained(np.log(in_toxic / of_kind[1]) - np.log(in_clean / of_kind[0])), parts))
    model = dataclasses.replace(model, network=network, languages=votes)
    return dataclasses.replace(model, thresholds=_thresholds(apart, model, names))


def _trained(texts: DataFrame, model: ToxicityModel, values: np.ndarray, parts: int) -> np.ndarray:
    """Train the network in ``parts`` at once, and go on from the mean of their changes."""
    state = np.hstack([values, np.full_like(values, 1e-4)])
    dealt = texts.select("toxic", "words", "number", F.pmod(F.xxhash64("number"), F.lit(parts)).alias("part"))
    for _ in range(ROUNDS):
        state = state + _mean_change(dealt, model, state)
    return state[:, :FILTERS]


def _mean_change(dealt: DataFrame, model: ToxicityModel, state: np.ndarray) -> np.ndarray:
    """What training on each ``part`` adds to values and squared gradients, on average over the parts that change a row."""
    columns = [f"_{i}" for i in range(2 * FILTERS)]

    def changes(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number")
        values, gradients = state[:, :FILTERS].copy(), state[:, FILTERS:].copy()
        fit(values, gradients, [(model.numbers(np.frombuffer(w, np.uint32)), y) for w, y in zip(part["words"], part["toxic"])])
        # Multiples of this step add up exactly, so the order of the parts doesn't matter.
        change = np.round((np.hstack([values, gradients]) - state) * _STEPS) / _STEPS
        rows = np.flatnonzero(change.any(axis=1))
        return pd.DataFrame(change[rows], columns=columns).assign(row=rows)

    changed = dealt.groupBy("part").applyInPandas(changes, ", ".join([f"{c} double" for c in columns] + ["row long"]))
    mean = changed.groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toPandas()
    change = np.zeros_like(state)
    change[mean["row"]] = mean[columns]
    return change


def _thresholds(texts: DataFrame, model: ToxicityModel, names: list[str]) -> np.ndarray:
    """Each language's best threshold on ``texts``; that of all together where a language has few of a kind."""

    @F.pandas_udf("double")
    def logit(words: pd.Series) -> pd.Series:
        return words.map(lambda w: model.measure(model.numbers(np.frombuffer(w, np.uint32)))[0]).astype("float64")

    found = texts.groupBy("lang", "toxic", F.round(logit("words"), 3).alias("logit")).count().toPandas()

    def best(of: pd.DataFrame) -> float:
        return best_threshold(*[of[c].to_numpy(float) for c in ("logit", "toxic", "count")])

    thresholds = np.full(len(names), best(found))
    for i, name in enumerate(names):
        own = found[found["lang"] == name]
        if min(own.loc[own["toxic"] == label, "count"].sum() for label in (0, 1)) >= 10:
            thresholds[i] = best(own)
    return thresholds


def toxicity(model: ToxicityModel | None, text: str = "text") -> Column:
    """The score of the whole text in column ``text``; 0 without a model."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.0 for t in texts], dtype="float64")

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` (1 from ``THRESHOLD`` on, else 0) for every row of ``docs``.

    The model learns from the labelled documents that aren't held out and sees only texts
    when it scores.  Null and empty texts get the score of a text without known words.  A
    null id counts as not held out and has no label.  The numbers of a very long text's words
    need about as much room as the text.
    """
    apart = F.coalesce(held_out(), F.lit(False))
    model = train(docs.filter(~apart), labels)
    rows = docs.select("doc_id", apart.alias("held_out"), toxicity(model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of ``folder``."""
    return score_documents(*[spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")])
