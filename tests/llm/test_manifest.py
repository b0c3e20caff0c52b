"""Proofs compared with a tree built one digest after another."""

from __future__ import annotations

import hashlib
import random

from cohortkit.llm.manifest import audited

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, place int"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for each leaf the siblings before and after its node at each level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in digests]
    at = list(range(len(digests)))
    while len(digests) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            paths[leaf].append(("".join(digests[run:i]), "".join(digests[i + 1 : run + 16])))
        digests = [_h(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
        at = [i // 16 for i in at]
    return digests[0], paths


def _leaf(row: tuple, text: str | None) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def _expected(rows: list[tuple]) -> list[tuple]:
    by_source: dict[str | None, list[tuple]] = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4])))
        trees[s] = _tree([_leaf(r, r[4]) for r in by_source[s]])
    root, upper = _tree([trees[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        for row, below in zip(by_source[s], trees[s][1]):
            folded = _leaf(row, row[5])
            for before, after in below + above:
                folded = _h(before, folded, after)
            proof = _h(*[part for pair in below + above for part in pair])
            out.append((row[0], _leaf(row, row[4]), trees[s][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_proofs_fold_to_the_root_unless_the_text_was_altered(spark):
    random.seed(4)
    # One source holds most documents, 18 hold one each, and one has 17.
    rows = [(random.randrange(10**6), "big", "en", i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}", "x", i) for i in range(600)]
    rows += [(i, f"é{i}", None, None, "t", "t", None, None) for i in range(18)]
    rows += [(-i, "z", "de", 1, "", "" if i else None, None, None) for i in range(17)]
    rows += [(None, None, None, None, None, None, None, None), (None, "big", None, 5, "a", "a", None, None)]
    rows += [(7, "big", "en", 1, "same", "same", None, None)] * 20 + [(7, "", "en", 1, "x" * 100_000, "x" * 100_000, None, None)]
    got = audited(spark.createDataFrame(rows, DOCS).repartition(5), "received")
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_a_lone_document_is_the_root_and_no_document_has_none(spark):
    rows = [(1, "a", "en", 1, "t", "t", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    assert [tuple(r) for r in audited(df).collect()] == _expected(rows)
    assert audited(df.where("false")).collect() == []
