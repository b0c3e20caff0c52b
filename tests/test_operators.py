"""Operators and column functions on small built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import (
    in_date_range,
    optional_field,
    parse_plain_decimal,
    split_on_spaces,
    square,
    text_length,
    to_epoch_millis,
    within_lookback,
)
from cohortkit.operators import (
    LengthMismatch,
    RepeatedOrder,
    approx_distinct_by,
    band_points,
    below_limits,
    collect_by,
    conform,
    count_by,
    fill_population,
    flatten_rows,
    latest_by,
    mean_by,
    row_count,
    rule_counts,
    sum_by,
    total,
    union_all,
    zip_by_position,
)
from cohortkit.plans.cohorts import frequent_keys, typed_registry
from cohortkit.plans.encounters import even_squares, stay_summary
from cohortkit.plans.posts import keyword_lines, text_stats, vocabulary, word_counts

UTC = dt.timezone.utc


def _ms(*args) -> int:
    return to_epoch_millis(dt.datetime(*args, tzinfo=UTC))


def test_lookback_is_exactly_730_days_inclusive_with_no_upper_bound(spark):
    rows = [
        ("drop", _ms(1999, 1, 1, 23, 59, 59, 999000)),
        ("keep-edge", _ms(1999, 1, 2)),
        ("keep", _ms(2001, 6, 1)),
        ("keep-future", _ms(2030, 1, 1)),
        ("null", None),
    ]
    df = spark.createDataFrame(rows, "tag string, t bigint")
    got = {r.tag for r in df.where(within_lookback("t", "2001-01-01T00:00:00Z", 730)).collect()}
    assert got == {"keep-edge", "keep", "keep-future"}


def test_lookback_cutoff_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(_ms(2012, 7, 1),), (_ms(2012, 7, 1) - 1,)], "t bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.where(within_lookback("t", "2014-07-01T00:00:00Z")).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_range_is_half_open_and_optional(spark):
    df = spark.createDataFrame(
        [(_ms(2012, 12, 31, 23, 59, 59),), (_ms(2013, 1, 1),), (_ms(2014, 1, 1),), (None,)], "t bigint"
    )
    assert df.where(in_date_range("t", "2013-01-01", "2014-01-01")).count() == 1
    assert df.where(in_date_range("t", start="2013-01-01")).count() == 2
    assert df.where(in_date_range("t")).count() == 4


def test_frequent_keys_count_repeats_and_group_nulls(spark):
    t = _ms(2014, 1, 1)
    rows = [("a", t), ("a", t), ("b", t), ("b", _ms(2000, 1, 1)), (None, t), (None, t), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "patient_id string, encounter_start_date bigint")
    got = {r.patient_id for r in frequent_keys(df, as_of="2014-07-01T00:00:00Z").collect()}
    assert got == {"a", None}


def test_typed_registry_keeps_the_instant(spark):
    df = spark.createDataFrame(
        [(1, "a", 0), (2, "b", None), (3, "c", 1400000000000)], "registry_id bigint, patient_id string, encounter_start_date bigint"
    )
    got = {r.registry_id: r.encounter_start for r in typed_registry(df).collect()}
    assert got[1].replace(tzinfo=None) == dt.datetime(1970, 1, 1)
    assert got[2] is None
    assert got[3].replace(tzinfo=None) == dt.datetime(2014, 5, 13, 16, 53, 20)


def test_latest_by_key_picks_greatest_time_then_smallest_tiebreak(spark):
    day = lambda n: dt.datetime(2014, 3, n)
    rows = [
        ("p1", "HGB", day(9), 41, 13.5),
        ("p1", "HGB", day(2), 77, 9.0),
        ("p1", "K", day(5), 12, 4.1),
        ("p2", "HGB", None, 3, 8.0),
        ("p2", "HGB", day(1), 90, None),
        # Two results of one instant: the smaller tiebreak counts.
        ("p3", "NA", day(7), 8, 139.0),
        ("p3", "NA", day(7), 6, 128.0),
        ("p4", "NA", None, 1, 150.0),
    ]
    df = spark.createDataFrame(rows, "patient string, test string, ts timestamp, id bigint, value double")
    got = {(r.patient, r.test): (r.id, r.value) for r in latest_by(df, ["patient", "test"], "ts", "id", ["value"]).collect()}
    assert got == {("p1", "HGB"): (41, 13.5), ("p1", "K"): (12, 4.1), ("p2", "HGB"): (90, None), ("p3", "NA"): (6, 128.0)}


def test_latest_by_key_handles_negative_tiebreaks(spark):
    rows = [("k", dt.datetime(2000, 1, 1), -5, 1.0), ("k", dt.datetime(2000, 1, 1), 3, 2.0),
            ("j", dt.datetime(2000, 1, 2), -(2**63), 3.0), ("j", dt.datetime(2000, 1, 1), 2**63 - 1, 4.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id bigint, v double")
    got = {r.k: r.v for r in latest_by(df, ["k"], "ts", "id", ["v"]).collect()}
    assert got == {"k": 1.0, "j": 3.0}


SPLITS = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
]


def test_split_follows_the_jvm_rules(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLITS)], "i int, line string")
    got = {r.i: r.w for r in df.select("i", split_on_spaces("line").alias("w")).collect()}
    assert [got[i] for i in range(len(SPLITS))] == [w for _, w in SPLITS]


def test_text_length_counts_utf16_units(spark):
    df = spark.createDataFrame([("a😀",), ("",), ("\t \r",), ("𝔸𝔹",), ("é",), (None,)], "line string")
    assert [r.n for r in df.select(text_length("line").alias("n")).collect()] == [3, 0, 3, 4, 1, None]


def test_word_counts_vocabulary_and_keyword_lines(spark):
    lines = spark.createDataFrame(
        [("chain rule",), ("ruler unchained",), ("Chain rule",), ("chain",), ("chain rule chain rule",), ("",), ("  ",)],
        "line string",
    )
    assert keyword_lines(lines).collect()[0]["n"] == 3
    counts = {r.word: r.n for r in word_counts(lines).collect()}
    assert counts == {"chain": 4, "rule": 4, "ruler": 1, "unchained": 1, "Chain": 1, "": 1}
    assert vocabulary(lines).collect()[0]["n"] == len(counts)
    stats = text_stats(lines, word_counts(lines)).collect()[0]
    assert (stats.keyword_lines, stats.distinct_words, stats.total_length) == (3, 6, 10 + 15 + 10 + 5 + 21 + 0 + 2)


def test_text_stats_of_no_lines(spark):
    lines = spark.createDataFrame([], "line string")
    stats = text_stats(lines, word_counts(lines)).collect()[0]
    assert (stats.keyword_lines, stats.distinct_words, stats.total_length) == (0, 0, 0)


def test_square_is_64_bit_and_totals_start_at_zero(spark):
    df = spark.createDataFrame([(46341,), (-1,), (None,)], "n int")
    assert [r.s for r in df.select(square("n").alias("s")).collect()] == [2147488281, 1, None]
    empty = spark.createDataFrame([], "n int")
    assert total(empty, "n").collect()[0]["total"] == 0
    assert row_count(empty).collect()[0]["n"] == 0
    big = spark.createDataFrame([(2**31 - 1,), (2**31 - 1,)], "n int")
    assert total(big, "n").collect()[0]["total"] == 2 * (2**31 - 1)


def test_even_squares_leave_out_odd_and_unknown_stays(spark):
    df = spark.createDataFrame([(1, 0), (2, 7), (3, 12), (4, -6), (5, None)], "encounter_id long, length_of_stay int")
    assert sorted(r.square for r in even_squares(df).collect()) == [0, 36, 144]


def test_flatten_rows(spark):
    df = spark.createDataFrame([(1, [9]), (2, []), (3, None), (4, [8, 8, 0])], "id int, xs array<int>")
    assert sorted(r.x for r in flatten_rows(df, "xs", "x").collect()) == [0, 8, 8, 9]


def test_mean_sum_count_by_key(spark):
    df = spark.createDataFrame([("ward", 7), ("ward", 4), ("icu", 30), ("day", None), (None, 2)], "key string, value int")
    assert {r.key: r.mean for r in mean_by(df, ["key"], "value").collect()} == {"ward": 5.5, "icu": 30.0, "day": None, None: 2.0}
    assert {r.key: r.total for r in sum_by(df, ["key"], "value").collect()} == {"ward": 11, "icu": 30, "day": None, None: 2}
    assert {r.key: r.n for r in count_by(df, ["key"]).collect()} == {"ward": 2, "icu": 1, "day": 1, None: 1}


def test_zip_pairs_rows_by_rank_not_by_value(spark):
    left = spark.createDataFrame([(30, "third"), (-4, "first"), (7, "second")], "i long, place string")
    right = spark.createDataFrame([(2, "b"), (1, "a"), (900, "c")], "j long, letter string")
    pairs = zip_by_position(left, right, "i", "j")
    assert sorted((r.pos, r.place, r.letter) for r in pairs.collect()) == [(0, "first", "a"), (1, "second", "b"), (2, "third", "c")]


def test_zip_by_a_repeated_order_value_fails(spark):
    left = spark.createDataFrame([(1, 1), (1, 2)], "i long, a int")
    with pytest.raises(RepeatedOrder):
        zip_by_position(left, left.withColumnsRenamed({"i": "j", "a": "b"}), "i", "j")


def test_zip_of_unequal_lengths_fails(spark):
    left = spark.createDataFrame([(i, i) for i in range(3)], "i long, a int")
    right = spark.createDataFrame([(i, i) for i in range(2)], "j long, b int")
    with pytest.raises(LengthMismatch):
        zip_by_position(left, right, "i", "j")


def test_collect_keeps_repeats_sorts_by_code_point_and_skips_nulls(spark):
    rows = [("a", "Urgent"), ("a", ""), ("a", " Elective"), ("a", "Urgent"), ("a", None), ("a", "elective"),
            ("b", None), (None, "X")]
    df = spark.createDataFrame(rows, "k string, t string")
    got = {r.k: r.t for r in collect_by(df, ["k"], "t").collect()}
    assert got == {"a": ["", " Elective", "Urgent", "Urgent", "elective"], "b": [], None: ["X"]}


def test_stay_summary(spark):
    rows = [("a", 1, "Urgent"), ("a", 2, "Urgent"), ("a", None, "Elective"), ("a", -1, None), ("b", None, None)]
    df = spark.createDataFrame(rows, "patient_id string, length_of_stay int, admission_type string")
    got = {r.patient_id: (r.mean_stay, r.admission_types) for r in stay_summary(df).collect()}
    assert got == {"a": (2 / 3, ["Elective", "Urgent", "Urgent"]), "b": (None, [])}


def test_optional_field_falls_back(spark):
    schema = T.StructType(
        [
            T.StructField("person", T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])),
            T.StructField("x", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame([(("  Ann ", 3), 0.0), (None, None), ((None, 1), 1.0)], schema)
    got = df.select(
        optional_field("person", "name", "UNKNOWN").alias("n"), optional_field("x", default=-1.0).alias("x")
    ).collect()
    assert [(r.n, r.x) for r in got] == [("  Ann ", 0.0), ("UNKNOWN", -1.0), ("UNKNOWN", 1.0)]


def test_plain_decimal_parsing(spark):
    # Made-up raw lab values of the kinds a lab interface sends.
    cases = [("6.0", 6.0), (" 12.5 ", 12.5), ("-1", -1.0), ("1e2", 100.0), ("+.5", 0.5), ("", None), ("  ", None),
             ("N/A", None), ("pending", None), ("<0.5", None), (">200", None), ("1,2", None), ("12.0 g/dL", None),
             ("NaN", None), ("6.0\n", None), ("6.0\r", None), ("Infinity", None), ("1e", None), (None, None)]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", parse_plain_decimal("s").alias("v")).collect()}
    assert [got[i] for i in range(len(cases))] == [v for _, v in cases]


def test_limits_bands_fill_union_and_rule_counts(spark):
    results = spark.createDataFrame(
        [("a", "HGB", 11.9), ("a", "HGB", 12.0), ("b", "NA", -1.0), ("b", "Na", 1.0), ("c", None, 1.0), ("c", "HGB", None)],
        "patient_id string, test_name string, test_value double",
    )
    assert below_limits(results).count() == 2
    enc = spark.createDataFrame([("a",)] * 5 + [("b",)] * 6 + [(None,)], "patient_id string")
    assert {r.patient_id: r.points for r in band_points(enc, "patient_id").collect()} == {"a": 2, "b": 5, None: 2}
    points = spark.createDataFrame([("a", 1), ("a", 1), ("x", 1), (None, 1)], "patient_id string, points int")
    pop = spark.createDataFrame([("a",), ("z",), ("z",)], "patient_id string")
    assert {r.patient_id: r.points for r in fill_population(points, pop, "patient_id").collect()} == {
        "a": 2, "z": 0, "x": 1, None: 1
    }
    assert union_all(enc, enc).count() == 24
    counts = {r.rule: r.n for r in rule_counts(results, {"low": F.col("test_value") < 12, "hgb": F.col("test_name") == "HGB"}).collect()}
    assert counts == {"low": 4, "hgb": 3}


def test_conform_picks_orders_and_types(spark):
    # Made up for this test: a value that is a number, and one that is a remark.
    raw = spark.createDataFrame(
        [("GLU", "q-17", "98.5", "1400000000000"), ("GLU", "q 18", "haemolysed", "1400000000001")],
        "test_name string, patient_id string, raw_value string, ts_ms string",
    )
    schema = T.StructType(
        [
            T.StructField("patient_id", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("raw_value", T.DoubleType()),
        ]
    )
    got = conform(raw, schema, try_casts=True).collect()
    assert [tuple(r) for r in got] == [("q-17", 1400000000000, 98.5), ("q 18", 1400000000001, None)]
    with pytest.raises(Exception):
        conform(raw, schema).collect()
    with pytest.raises(ValueError):
        conform(raw.drop("ts_ms"), schema)


def test_distinct_estimates_count_empty_strings(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "word string")
    assert approx_distinct_by(df, [], "word").first()["estimate"] == pytest.approx(3, abs=0.01)
    with pytest.raises(ValueError):
        approx_distinct_by(df, [], "word", rsd=0.0001)
