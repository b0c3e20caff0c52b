from __future__ import annotations

import textwrap

from cohortkit.llm.license_scan import known_licenses, licensed_texts
from tests.llm.helpers import documents


def found(spark, texts, licenses=None):
    docs = documents(spark, [(*t, "en", "mine") for t in texts], "doc_id long, text string, lang string, digest string")
    return sorted(tuple(r) for r in licensed_texts(docs, licenses or known_licenses(spark)).collect())


def test_notices_match_whatever_their_spelling(spark):
    texts = [
        (1, "Some prose.\nLicensed under the Apache Licence, v2.0\nMore."),
        (2, "RELEASED under the  MIT-License!"),
        (3, "It says: Released under the MIT License."),
        (4, "Released under\nthe MIT License."),
        (5, None),
        (6, ""),
        (2, "RELEASED under the  MIT-License!"),
    ]
    assert found(spark, texts) == [(1, 2, "Apache-2.0"), (2, 1, "MIT"), (2, 1, "MIT"), (4, 0, "MIT")]
    assert found(spark, []) == []


def test_copyright_lines_do_not_count(spark):
    # A made-up licence of two paragraphs.
    licenses = documents(spark, [("Own-1", "Copyright 1999 Ann\n\nUse it & share it.\nNo warranty.")], "license_id string, text string")
    texts = [(1, "(c) 2020 Bob\nUse it and share it.\n\nNo warranty."), (2, "Use it and share it."), (3, "Copyright 2020 Bob")]
    assert found(spark, texts, licenses) == [(1, 0, "Own-1")]


def test_full_texts_are_found_however_they_are_wrapped(spark):
    full = {r.license_id: r.text for r in known_licenses(spark).collect() if len(r.text) > 500}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"} <= set(full)
    texts, want = [], []
    for i, (name, text) in enumerate(sorted(full.items())):
        wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), 50) for p in text.split("\n\n"))
        # Made-up holders of the rights.
        wrapped = wrapped.replace("the copyright holder nor", "Example Works, Inc. nor").replace("name of the copyright\nholder nor", "name of Example\nWorks nor")
        texts += [(3 * i, text), (3 * i + 1, f"Copyright (c) 2020 Ann\nAll rights reserved.\n\n{wrapped}"), (3 * i + 2, f"Some prose.\n\n{wrapped}\n\nMore prose.")]
        want += [(3 * i, 0, name), (3 * i + 1, 0, name), (3 * i + 2, 3, name)]
    assert found(spark, texts) == want


def test_notices_over_several_lines_and_after_a_copyright_statement(spark):
    texts = [
        (1, "Some prose.\n\nThis work is licensed under the\nApache License,\nVersion 2.0.\n\nMore."),
        (2, "Copyright 2020 X. Released under the MIT License."),
        (3, "Prose.\n(c) 2020 J. Doe, licensed under the\nMIT License.\nMore."),
        (4, "Copyright 2020 X. Not released under the MIT License."),
    ]
    assert found(spark, texts) == [(1, 3, "Apache-2.0"), (2, 1, "MIT"), (3, 2, "MIT")]


def test_file_headers_and_notices_of_projects(spark):
    apache = """#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
"""
    free = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
"""
    texts = [
        (1, apache),
        (2, free),
        (3, "This project is licensed under the MIT License."),
        (4, "# Tool\n\nThis project is licensed under the MIT License - see the LICENSE file for details."),
        (5, "Prose.\nThis work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.\nMore."),
        (6, "Licensed under CC BY-SA 3.0"),
    ]
    assert found(spark, texts) == [
        (1, 2, "Apache-2.0"), (2, 2, "GPL-3.0-or-later"), (3, 1, "MIT"), (4, 3, "MIT"), (5, 2, "CC-BY-SA-3.0"), (6, 1, "CC-BY-SA-3.0")
    ]
