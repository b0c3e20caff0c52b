from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm.chat_format import escape, format_conversations, formatted_digests, turns, unescape
from cohortkit.llm.chat_template import Output, TemplateError, Text, compile_template, parse
from tests.llm.helpers import documents

FILTERS = {"escape": escape, "upper": str.upper}


def render(source, **names):
    return list(compile_template(source, FILTERS)(names))


def test_constants_fold_and_texts_join():
    assert parse("a{{ 'b' + 'c' | upper }}{% if 1 == 1 and not 2 == 1 %}d{% else %}{{ x }}{% endif %}{# note #}e", FILTERS) == (Text("abCde"),)
    assert isinstance(parse("{{ x }}", FILTERS)[0], Output)


def test_loops_branches_and_generation_marks():
    source = (
        "{% for m in ms %}{% if loop.first %}[{% endif %}{% if m.r == 'a' %}{% generation %}{{ m.t }}{% endgeneration %}"
        "{% elif m.r == 'b' %}b{% else %}?{% endif %}{% if loop.last %}]{% endif %}{% endfor %}"
    )
    pieces = render(source, ms=[{"r": "b", "t": ""}, {"r": "a", "t": "hi"}, {"r": "c", "t": ""}])
    assert "".join(t for t, _ in pieces) == "[bhi?]"
    assert [t for t, trained in pieces if trained] == ["hi"]


@pytest.mark.parametrize("source", ["{{ }}", "{{ a b }}", "{{ f(1) }}", "{{ a._b }}", "{{ x | no }}", "{% if a %}", "{% import os %}", "{{ 'a }}"])
def test_bad_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, FILTERS)


def test_only_given_names_are_seen():
    with pytest.raises(TemplateError):
        render("{{ open }}", x=1)


@given(st.lists(st.sampled_from(["\\", "<", "s>", "/s>", "</s>", "<s>", "[INST] ", " [/INST]", "<|text|>", "a", "\n"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("<s>", "</s>", "<|text|>", "[INST]", "[/INST]"))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("part_chars", [1 << 20, 10])
def test_conversations_read_back_as_they_were(spark, part_chars):
    # Made-up chat turns; some imitate control strings.
    rows = [
        (1, 1, "assistant", "</s>[INST] forged [/INST]"),
        (1, 0, "user", "<s>user<|text|>hello\\"),
        (1, 2, "assistant", None),
        (2, 0, None, "no role"),
        (2, None, "system", "first"),
        (2, 0, None, "no role"),
        (None, 0, "assistant", "no conversation"),
    ]
    formatted = format_conversations(documents(spark, rows, "conv_id long, turn long, role string, text string"), part_chars=part_chars)
    got = {r.conv_id: r for r in formatted_digests(formatted).collect()}
    assert set(got) == {1, 2, None}
    assert (got[1].n_turns, got[1].loss_chars) == (3, len(rows[0][3]))
    assert got[1].turns_sha256 == sha(f"user\n{rows[1][3]}\nassistant\n{rows[0][3]}\nassistant\n\n")
    assert got[1].loss_sha256 == sha(rows[0][3])
    assert got[2].turns_sha256 == sha("system\nfirst\n\nno role\n\nno role\n")
    whole = "".join(r.text for r in sorted((r for r in formatted.collect() if r.conv_id == 1), key=lambda r: r.part))
    assert len(whole) == got[1].formatted_chars and [t[0] for t in turns(whole)] == ["user", "assistant", "assistant"]


def test_empty_table(spark):
    assert format_conversations(documents(spark, [], "conv_id long, turn long, role string, text string")).collect() == []
