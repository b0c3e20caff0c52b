from __future__ import annotations

import numpy as np
import pytest

from cohortkit.llm import language_id
from cohortkit.llm.language_id import identify_languages, keep_identified
from tests.llm.helpers import documents, words


def made_up(spark):
    """Two made-up languages that use different letters, and odd rows."""
    rows = [(i, " ".join(words(i, 30 + i % 50)), "aa") for i in range(150)]
    rows += [(1000 + i, " ".join(words(i, 40)).translate(str.maketrans("abdeg", "xzqwy")), "zz") for i in range(150)]
    rows += [(5000, None, "aa"), (5001, "", "aa"), (5002, "12 !? 34 ½²①Ⅷ", "zz"), (None, rows[0][1], None), (3, rows[3][1], "aa")]
    return documents(spark, [(*r, "mine") for r in rows], "doc_id long, text string, lang string, score string")


def test_held_out_texts_are_told_apart(spark):
    docs = made_up(spark)
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = identify_languages(docs).collect()
    assert len(found) == docs.count()
    apart = [r for r in found if r.held_out and r.doc_id < 5000]
    assert len(apart) > 40 and all(r.lang_pred == truth[r.doc_id] for r in apart)
    assert {(r.lang_pred, r.score) for r in found if (r.doc_id or 0) >= 5000} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in found)


def test_unidentified_texts_go_and_columns_stay(spark):
    docs = made_up(spark)
    left = keep_identified(docs)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 3


def test_copies_of_a_text_are_learnt_from_once(spark, monkeypatch):
    fit, sizes = language_id.fit, []
    monkeypatch.setattr(language_id, "fit", lambda examples, classes: sizes.append(len(examples)) or fit(examples, classes))
    rows = [(i, "one text for all", "aa") for i in range(200)] + [(1000 + i, " ".join(words(i, 9)), "zz") for i in range(3)]
    language_id.train(documents(spark, rows))
    assert sizes == [4]


def test_a_text_sends_its_most_frequent_ngrams():
    counts = np.array([0, 5, 1, 0, 7, 1, 2])
    assert language_id.frequent_buckets(counts, 4).tolist() == [1, 2, 4, 6]
    assert language_id.frequent_buckets(counts, 9).tolist() == [1, 2, 4, 5, 6]


def test_without_labels_nothing_is_known(spark):
    assert identify_languages(documents(spark, [(1, "some text")])).first().lang_pred == "und"
    assert identify_languages(documents(spark, [])).collect() == []


def test_accuracy_on_the_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    apart = identify_languages(docs).filter("held_out").collect()
    assert sum(r.lang_pred == truth[r.doc_id] for r in apart) / len(apart) == pytest.approx(1, abs=0.02)
