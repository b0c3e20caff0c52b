"""Exact and near copies, and connected components."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
import xxhash
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.llm import exact_dedup, simhash_dedup, work_tables
from cohortkit.llm.components import component_roots
from tests.helpers import normalized
from tests.llm.helpers import documents, words

TEXTS = [(1, "Same text É"), (2, "same TEXT É"), (3, "same text é"), (4, None), (5, ""), (6, "x"), (6, "x"), (6, "other"), (None, "x")]


def test_exact_copies_by_hand(spark):
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_copies(documents(spark, TEXTS).repartition(5)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    row = got[1, digest("same text É")]
    assert (row.keep_id, row.group_size, row.kept) == (2, 2, False)
    assert got[3, digest("same text é")].group_size == 1
    assert (got[4, digest("")].keep_id, got[5, digest("")].kept) == (5, True)
    assert (got[None, digest("x")].keep_id, got[None, digest("x")].group_size) == (6, 3)
    kept = exact_dedup.exact_copies(documents(spark, TEXTS)).filter("kept")
    assert sorted((r.doc_id, r.text_sha256) for r in kept.collect()) == sorted(
        [(2, digest("same text É")), (3, digest("same text é")), (5, digest("")), (6, digest("x")), (6, digest("other"))]
    )


def test_dropping_exact_copies_keeps_columns_and_one_of_each(spark):
    rows = [(i, t, "en", "mine") for i, t in TEXTS]
    docs = documents(spark, rows, "doc_id long, text string, lang string, digest string")
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.digest) for r in left.collect()) == [
        (2, "same TEXT É", "mine"), (3, "same text é", "mine"), (5, "", "mine"), (6, "other", "mine"), (6, "x", "mine")
    ]


@pytest.mark.parametrize("slots", [1, 256, work_tables.SLOTS])
def test_exact_copies_go_however_many_texts_share_a_slot(spark, monkeypatch, slots):
    monkeypatch.setattr(work_tables, "SLOTS", slots)
    rows = [(i, f"Text {i % 150}") for i in range(400)] + [(399, "text 99"), (None, "text 5"), (None, "alone"), (None, "alone")]
    left = exact_dedup.drop_exact_copies(documents(spark, rows)).collect()
    stay = {}
    for i, text in rows:
        stay[text.lower()] = max(stay.get(text.lower(), -1), -1 if i is None else i)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text.lower()) for r in left) == sorted((i, t) for t, i in stay.items())


def test_many_runs_merge_in_rounds(spark):
    docs = documents(spark, [(i, f"text {i % 7}") for i in range(400)]).repartition(40)
    found = exact_dedup.exact_copies(docs).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(399, 58), *[(i, 57) for i in range(393, 399)]}
    assert sum(r.kept for r in found) == 7
    assert all(r.keep_id % 7 == r.doc_id % 7 and r.keep_id >= 393 for r in found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exact_copies_equal_their_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert normalized(exact_dedup.document_copies(spark, folder).collect()) == normalized(want)


def slow_fingerprint(text):
    """Bit by bit, as the definition says."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    split = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not split:
        return 0
    shingles = [" ".join(split[i : i + 3]) for i in range(max(1, len(split) - 2))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


@given(st.text(alphabet="aBÉ  \n\t", max_size=40))
def test_fingerprint_follows_its_definition(text):
    assert simhash_dedup.fingerprint(text) == slow_fingerprint(text)


def pairs_by_force(prints):
    return {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


@pytest.mark.parametrize("crowded", [2000, 3])
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.integers(0, 2**64 - 1), flips=st.lists(st.sets(st.integers(0, 63), max_size=4), min_size=1, max_size=40))
def test_close_pairs_equal_brute_force(spark, crowded, base, flips):
    prints = set()
    for bits in flips:
        value = base
        for b in bits:
            value ^= 1 << b
        prints.add(value - (1 << 64) if value >> 63 else value)
    got = simhash_dedup.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), crowded).collect()
    assert len(got) == len(set(got))
    assert {(r.a, r.b) for r in got} == pairs_by_force(prints)


def test_the_index_of_fingerprints_is_never_broadcast(spark, capsys):
    simhash_dedup.close_pairs(spark.range(1000).selectExpr("xxhash64(id) AS print")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_group_and_one_stays(spark):
    base = words(3, 400)
    near = base[:200] + ["changed"] + base[201:]
    texts = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (4, " ".join(words(8, 400))), (11, None), (10, " \n"), (10, " \n")]
    docs = documents(spark, [(*t, "en", "mine") for t in texts], "doc_id long, text string, lang string, print string")
    found = {r.doc_id: r for r in simhash_dedup.near_copies(docs).collect()}
    apart = (int(found[3].fingerprint, 16) ^ int(found[5].fingerprint, 16)).bit_count()
    assert found[9].component_id == found[5].component_id == (3 if apart <= 3 else 5)
    assert found[11].component_id == found[10].component_id == 10 and found[11].fingerprint == "0" * 16
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in found.values()}
    assert simhash_dedup.near_copies(docs.limit(0)).collect() == []


def test_near_copies_go_by_row_and_not_by_id(spark):
    copied, others = " ".join(words(3, 400)), [" ".join(words(n, 400)) for n in (21, 22, 23)]
    # Rows without an id, and an id that two texts share.
    rows = [(1, copied), (None, copied.upper()), (None, others[0]), (7, copied), (7, others[1]), (None, others[2]), (None, others[2])]
    left = simhash_dedup.drop_near_copies(documents(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, copied), (None, others[0]), (7, others[1]), (None, others[2])}
    assert len(left) == 4


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=30))
def test_components_equal_union_find(spark, links):
    links = [*links, *[(i, i + 1) for i in range(100, 115)]]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert sorted((r.node, r.root) for r in got) == sorted((x, find(x)) for x in linked)
