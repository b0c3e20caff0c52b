"""Held-out accuracy of the toxicity classifier on made-up texts, and its parts against plain loops."""

from __future__ import annotations

import random
import zlib

import numpy as np

from cohortkit.llm import toxicity

DOCS = "doc_id long, text string, lang string, source string, toxic string, score int"
#: Made-up words of two languages; the last five of each stand for insults.
WORDS = {lang: [f"{a}{b}{end}" for a in "bdfgk" for b in ("a", "o", "ui") for end in ends] for lang, ends in (("x", ("ral", "n")), ("y", ("schö", "st")))}


def _documents(n: int) -> tuple[list[tuple], list[tuple[int, int]]]:
    random.seed(6)
    docs, labels = [], []
    for i in range(n):
        lang, toxic = "xxxy"[i % 4], int(random.random() < 0.2)
        words = random.choices(WORDS[lang][:-5], k=random.randrange(5, 150))
        if toxic:
            words[random.randrange(len(words))] = random.choice(WORDS[lang][-5:]).upper()
        docs.append((i, " ".join(words) + ".", lang, "s", "clash", 1))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_texts_are_scored_right(spark):
    docs, labels = _documents(1600)
    odd = [(9001, None, None, None, None, None), (9002, "", "x", None, None, None), (9003, "?! 12", None, None, None, None), (None, "x", "x", None, None, None)]
    odd += [(9004, " ".join(WORDS["x"][:20] * 5000), "x", None, None, None), (9005, WORDS["x"][3] * 20_000 + " " + WORDS["x"][-1], "x", None, None, None)]
    rows = spark.createDataFrame(docs + odd + odd[:1], DOCS).repartition(4)
    marks = spark.createDataFrame([*labels, (9001, 1), (None, 1), (77_777, 1), (9002, None)], "doc_id long, toxic int")
    got = toxicity.score_documents(rows, marks).collect()
    assert len(got) == len(docs) + len(odd) + 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    found = {r.doc_id: r for r in got}
    apart = [i for i, _ in labels if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i in range(1600) if found[i].held_out} == set(apart)
    assert sum(found[i].predicted == dict(labels)[i] for i in apart) >= 0.98 * len(apart)
    assert [found[i].predicted for i in (9001, 9002, 9003, 9004, 9005)] == [0, 0, 0, 0, 1]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(_documents(5)[0], DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {(r.score, r.predicted) for r in toxicity.score_documents(docs, none).collect()} == {(0.0, 0)}
    assert toxicity.score_documents(docs.where("false"), none).collect() == []


def test_repeated_rows_count_once_in_the_sample(spark):
    seen = []
    rows, labels = _documents(40)
    for times in (1, 50):
        docs = spark.createDataFrame(rows + rows[:1] * times, DOCS)
        model = toxicity.train(docs, spark.createDataFrame(labels + labels[:1] * times, "doc_id long, toxic int"))
        seen.append((model.hashes.tolist(), model.languages.tolist(), [s.tolist() for s in model.shares], model.thresholds.tolist()))
    assert seen[0] == seen[1]


def test_every_labelled_text_is_learnt_from_in_parts_and_whole(spark):
    docs, labels = _documents(1200)
    # Toxic texts are all long, and their insult comes last.
    docs = [(i, " ".join(WORDS["x"][:10] * 500) + " " + text if toxic else text, *rest) for (i, text, *rest), (_, toxic) in zip(docs, labels)]
    model = toxicity.train(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"), part_texts=300)
    right = sum((model.score(d[1]) >= 0.3) == toxic for d, (_, toxic) in zip(docs, labels))
    assert right >= 0.98 * len(docs)


def test_labels_find_their_texts(spark):
    docs = spark.createDataFrame([(i, f"word{'abcdef'[i]}", "x", None, None, None) for i in range(6)] + [(None, "none", "x", None, None, None), (0, "again", None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (2, 1), (2, 1), (3, None), (4, 7), (None, 1), (99, 1)], "doc_id long, toxic int")
    texts = {toxicity.word_hashes(t).tobytes(): t for t in ("worda", "wordb", "wordc", "again")}
    got = sorted((texts[bytes(r.words)], r.lang, r.toxic) for r in toxicity.labelled_texts(docs, labels).collect())
    assert got == [("again", "", 1), ("worda", "x", 1), ("wordb", "x", 0), ("wordc", "x", 0), ("wordc", "x", 1)]


def test_looking_up_words_copies_no_whole_table(spark):
    docs, labels = _documents(40)
    model = toxicity.train(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(table.flags.c_contiguous for table in (model.languages, *model.shares))


def test_filters_are_pooled_over_every_place(monkeypatch):
    random_ = np.random.default_rng(0)
    ids = random_.integers(0, 9, 50)
    for width in toxicity.WIDTHS:
        shares = random_.normal(size=(width, 9, 4)).astype(np.float32)
        want = [sum(shares[k][ids[t + k]] for k in range(width) if t + k < len(ids)) for t in range(len(ids))]
        for size in (7, 1000):
            monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", size)
            assert np.allclose(toxicity.strongest(ids, shares), np.max(want, axis=0), atol=1e-5)


def test_words_are_hashed_alike_in_parts(monkeypatch):
    text = "Ab cde, fgh 12 été" * 30 + "z" * 50
    whole = toxicity.word_hashes(text)
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 5)
    assert (toxicity.word_hashes(text) == whole).all() and len(whole) == 3 * 30 + 1


def test_the_threshold_lies_between_the_classes():
    logits, labels = np.array([3.0, 2.0, -1.0, 2.5, -4.0]), np.array([1, 1, 0, 1, 0])
    assert toxicity.best_threshold(logits, labels, np.ones(5)) == 0.5
