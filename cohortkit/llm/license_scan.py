"""Licence notices and licence texts in documents, found by canonical digests.

A text is put into a canonical form: copyright statements and list marks go, letter case,
punctuation and white space don't matter, and equivalent spellings become one.  The digest
of the whole form is then joined with those of known licence texts.  A document is looked
up wherever lines in a row have the first word and the length of a known text, so it
doesn't matter how a text is wrapped or what stands above and below it.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.work_tables import stored

#: SPDX identifiers and the names that notices give these licences.
NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "a Creative Commons CC0 1.0 Universal License"),
    ("GPL-2.0-only", "the GNU General Public License, version 2"),
    ("GPL-3.0-only", "the GNU General Public License, version 3"),
    ("GPL-3.0-only", "the GNU General Public License v3.0"),
    ("ISC", "the ISC License"),
    ("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
]
#: The parts of Creative Commons licences, and the versions with what follows their number.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: How notices begin, and how those of projects go on.
BEGINNINGS = [
    "Licensed under",
    "Released under",
    *[f"This {what} is {verb} under" for what in ("work", "project", "software") for verb in ("licensed", "released")],
]
ENDINGS = ["", " - see the LICENSE file for details"]
#: What stands at the head of source files.
FILE_HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    *[
        (
            f"{name}-{version}-or-later",
            f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
            f"as published by the Free Software Foundation; either version {number} of the License, or (at your option) any later version.",
        )
        for name, kind, version, number in [
            ("GPL", "General", "2.0", "2"),
            ("GPL", "General", "3.0", "3"),
            ("LGPL", "Lesser General", "2.1", "2.1"),
            ("LGPL", "Lesser General", "3.0", "3"),
        ]
        for what in ("program", "library")
    ],
]


def notices() -> list[tuple[str, str]]:
    """SPDX identifiers and the notices by which texts declare these licences."""
    names = list(NAMES)
    for part, name in COMMONS.items():
        for version, kind in COMMONS_VERSIONS.items():
            id_ = f"CC-{part}-{version}"
            names += [(id_, f"CC {part} {version}"), (id_, f"a Creative Commons {name} {version} {kind} License")]
    return [(id_, f"{b} {name}{e}") for b in BEGINNINGS for id_, name in names for e in ENDINGS] + FILE_HEADERS


#: Words that licence texts spell in several ways, and the one form that stands for them.
SPELLINGS = {
    "&": "and",
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "sharealike": "share alike",
    "owner": "holder",
    "ver": "version",
    "v": "version",
}

#: Up to so many known digests go to every task; more are joined by a shuffle.
BROADCAST_DIGESTS = 200_000
_CACHED_WORDS = 1_000_000
_TOKEN = re.compile(r"[^\W_]+|&")
#: A copyright statement wherever it stands, and one that counts only at the start of a paragraph.
_COPYRIGHT = re.compile(r"\W*(?:copyright\W*(?:\(c\)|©|\d{4}|\bby\b)|\(c\)\W*(?:copyright|\d{4})|©)")
_FIRST_COPYRIGHT = re.compile(r"\W*(?:copyright\b(?![\"'”])|all rights reserved\W*$)")
_SIGN = re.compile(r"\W*\(c\)")
#: Where a notice can begin after a copyright statement on the same line.
_AFTER_STATEMENT = re.compile(r"[^\w\s]\s+")
#: Numbers and letters of list items, which follow a sentence or clause ("version 3." is none, nor is "(c)").
_LIST_MARK = re.compile(r"(\A[\s*#/]*|[.:;][\s*#/]*\s)(?!\(c\))\(?(?:\d{1,2}|[a-z])[.)](?=\s)")
#: The BSD licences name whoever holds the rights.
_ENDORSER = re.compile(r"(neither\s+the\s+name)s?\s+of\s.{1,200}?\s(nor\s)", re.S)


class _Words(dict):
    """Canonical spellings of lower-cased words."""

    def __missing__(self, word: str) -> str:
        numbered = re.fullmatch(r"v(?:er|ersion)?(\d+)", word)
        self[word] = spelling = f"version {numbered[1]}" if numbered else SPELLINGS.get(word, word)
        return spelling


_words = _Words()


def _canonical(text: str) -> str:
    return " ".join(map(_words.__getitem__, _TOKEN.findall(text)))


def canonical_lines(text: str) -> tuple[list[str], list[tuple[int, str]]]:
    """The canonical form of each line of a text, and what may be a notice after a copyright statement.

    Forms are empty for copyright statements and lines without words.  The second list has
    the index of a statement's line and the form of each rest of that line.
    """
    if len(_words) > _CACHED_WORDS:
        _words.clear()
    text = text.lower().replace("and/or", "and")
    text = _LIST_MARK.sub(r"\1", text)
    if "neither" in text:
        text = _ENDORSER.sub(lambda m: f"{m[1]} {m[2]}" + "\n" * m[0][: -len(m[2])].count("\n"), text)
    forms, rests, first = [], [], True
    listed = "(b)" in text  # then "(c)" is the next item
    for i, line in enumerate(text.split("\n")):
        if _COPYRIGHT.match(line) or (first and (_FIRST_COPYRIGHT.match(line) or (not listed and _SIGN.match(line)))):
            forms.append("")
            rests += [(i, form) for m in _AFTER_STATEMENT.finditer(line) if (form := _canonical(line[m.end() :]))]
        else:
            forms.append(_canonical(line))
            first = not forms[-1]
    return forms, rests


def _whole(text: str) -> str:
    return " ".join(filter(None, canonical_lines(text)[0]))


def _count(form: str) -> int:
    return form.count(" ") + 1 if form else 0


def passages(text: str, lengths: Mapping[str, Iterable[int]]) -> Iterator[tuple[int, str]]:
    """Runs of lines that begin with a word of ``lengths`` and have one of its numbers of words.

    Yields the first line's number, or 0 for a text of several lines as a whole, and the form.
    """
    forms, rests = canonical_lines(text)
    ends, before, total = {}, [], 0
    for i, form in enumerate(forms):
        before.append(total)
        if form:
            total += _count(form)
            ends[total] = i
    starts = [(i, form, before[i]) for i, form in enumerate(forms) if form]
    # After a statement, the rest of its line comes in addition to the lines below.
    starts += [(i, form, before[i] - _count(form)) for i, form in rests]
    for i, form, start in starts:
        for length in lengths.get(form.partition(" ")[0], ()):
            if length == _count(form):
                yield i + 1, form
                last = i
            elif length > _count(form) and start + length in ends:
                last = ends[start + length]
            else:
                continue
            whole = start == 0 and start + length == total and len(forms) > 1
            if whole or last > i:
                yield 0 if whole else i + 1, " ".join(filter(None, [form, *forms[i + 1 : last + 1]]))


def _digest(form: str) -> bytes:
    return hashlib.sha256(form.encode("utf-8", "surrogatepass")).digest()


def _known_digests(licenses: DataFrame) -> DataFrame:
    """``license_id, digest, word, length``: each known text's digest, first word and number of words."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [_whole(text.as_py() or "") for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array(map(_digest, forms), pa.binary()),
                pa.array([form.partition(" ")[0] for form in forms], pa.string()),
                pa.array(map(_count, forms), pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["license_id", "digest", "word", "length"])

    id_type = licenses.schema["license_id"].dataType.simpleString()
    schema = f"license_id {id_type}, digest binary, word string, length int"
    return licenses.select("license_id", "text").mapInArrow(digest, schema).filter("length > 0").distinct()


def _digests(docs: DataFrame, lengths: Mapping[str, Iterable[int]]) -> DataFrame:
    """``doc_id, line, digest`` of the passages that may be a known text."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines, digests = [], [], []
            for row, text in enumerate(batch.column(1)):
                for line, form in passages(text.as_py() or "", lengths):
                    ids.append(row)
                    lines.append(line)
                    digests.append(_digest(form))
            columns = [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(lines, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "digest"])

    key_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {key_type}, line int, digest binary")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in notices and licence texts as a table ``license_id, text``."""
    files = resources.files("cohortkit.llm").joinpath("license_texts").iterdir()
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    return spark.createDataFrame(notices() + sorted(texts), "license_id string, text string")


def licensed_texts(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Where documents state a known licence.

    One row per find: ``doc_id``, ``line`` (where it begins, counted from 1, or 0 when a
    document of several lines is the licence as a whole) and ``license_id``.  A text known under several
    licences gives a row for each.  Null and empty texts match nothing; repeated rows are
    found each on their own.
    """
    known = stored(_known_digests(licenses), "licenses")
    lengths = defaultdict(list)
    for row in known.select("word", "length").distinct().toLocalIterator():
        lengths[row.word].append(row.length)
    known = known.select("license_id", "digest")
    if known.count() <= BROADCAST_DIGESTS:
        known = F.broadcast(known)
    return _digests(docs, dict(lengths)).join(known, "digest").select("doc_id", "line", "license_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence notices in all documents of ``folder``."""
    return licensed_texts(spark.read.parquet(f"{folder}/documents.parquet"), known_licenses(spark))
