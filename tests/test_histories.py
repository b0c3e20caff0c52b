"""Episodes, score histories, unlisted ids, posts and readmissions by facility."""

from __future__ import annotations

import datetime as dt
import html

import pytest

from cohortkit.plans import histories, identities, post_table, readmissions
from tests.helpers import assert_same_rows

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2014, 1, 1)
ENCOUNTERS = "encounter_id long, patient_id string, admit_ts timestamp, discharge_ts timestamp, facility string"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (readmissions.readmission_rate_by_facility, readmissions.READMISSION_BY_FACILITY_SQL),
        (histories.care_episodes_run, histories.CARE_EPISODES_SQL),
        (histories.score_history, histories.SCORE_HISTORY_SQL),
        (identities.unlisted_id_match_run, identities.UNLISTED_ID_MATCH_SQL),
    ],
    ids=["facility", "episodes", "history", "unlisted"],
)
def test_queries_equal_their_sql(spark, data_dir, tables, query, sql):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(query(spark, folder), folder, sql)


def test_a_transfer_continues_an_episode_and_is_no_new_one(spark):
    rows = [
        (1, "a", T0, T0 + 10 * DAY, "north"),
        (2, "a", T0 + DAY, T0 + 2 * DAY, "south"),  # inside the first stay
        (3, "a", T0 + 11 * DAY, T0 + 12 * DAY, "south"),  # exactly 24 hours after the latest discharge
        (4, "a", T0 + 14 * DAY, T0 + 14 * DAY, None),
        (4, "a", T0 + 14 * DAY, T0 + 14 * DAY, None),
        (5, "b", T0, None, "north"),
        (6, None, T0, T0, "north"),
    ]
    got = histories.care_episodes(spark.createDataFrame(rows, ENCOUNTERS)).collect()
    assert sorted((r.patient_id, r.episode_start, r.episode_end, r.stays, r.facilities) for r in got) == [
        ("a", T0, T0 + 12 * DAY, 3, 2),
        ("a", T0 + 14 * DAY, T0 + 14 * DAY, 1, 0),
    ]


def test_readmission_counts_for_the_facility_of_the_first_stay(spark):
    rows = [(1, "a", T0, T0 + DAY, "north"), (2, "a", T0 + 31 * DAY, None, "south"), (3, "b", T0, T0, "south")]
    got = readmissions.readmission_by_facility(spark.createDataFrame(rows, ENCOUNTERS)).collect()
    assert sorted(map(tuple, got)) == [("north", 1, 1, 1.0), ("south", 1, 0, 0.0)]


def test_score_history_takes_the_last_row_of_a_run(spark):
    old = spark.createDataFrame([(1, "a", 3, T0), (2, "a", 4, T0), (3, "a", 5, T0 + DAY)], "entry_id long, patient_id string, score int, run_ts timestamp")
    new = spark.createDataFrame([("a", 6, T0 + DAY), ("b", 1, T0)], "patient_id string, score int, scored_at timestamp")
    got = sorted(map(tuple, histories.published_scores(old, new).collect()), key=str)
    assert got == sorted([("a", T0, 4, None), ("a", T0 + DAY, 6, 4), ("b", T0, 1, None)], key=str)


def test_unlisted_ids_match_by_bare_form(spark):
    ids = spark.createDataFrame([("1-2",), ("1-2",), ("12",), ("3 4",), (" -",), ("9",), (None,)], "patient_id string")
    listed = spark.createDataFrame([("12",), ("12",), ("34",), ("3-4",), ("-",)], "patient_id string")
    got = {r[0]: tuple(r)[1:] for r in identities.match_unlisted(ids, listed).collect()}
    assert got == {"1-2": (2, 1, "12"), "3 4": (1, 2, None), " -": (1, 0, None), "9": (1, 0, None)}


def test_posts_are_read_from_their_lines(spark):
    # Made-up lines in the form of a posts dump.
    lines = [
        ' <row Id="7" PostTypeId="1" CreationDate="2013-02-03T04:05:06.789" Score="-2" Body="&lt;p&gt;a &amp;lt; &#38;amp; &#x1F600; &nope; x&#10;" />\r',
        '<row Score="5" Id="7" Body="old &quot;Id=&quot;" />',
        '<row Body="x Id=" Score="two" Id="8" CreationDate="2013-02-03T04:05:06Z" />',
        '<row Id="x1" Body="no id" />',
        "<posts>",
    ]
    rows = [(i if i != 1 else -1, line) for i, line in enumerate(lines)]
    posts = post_table.read_posts(spark.createDataFrame(rows, "line_id long, line string"))
    got = {r.post_id: tuple(r)[1:] for r in post_table.latest_posts(posts).collect()}
    assert got == {
        7: (1, dt.datetime(2013, 2, 3, 4, 5, 6, 789000), -2, "<p>a &lt; &amp; 😀 &nope; x\n"),
        8: (None, dt.datetime(2013, 2, 3, 4, 5, 6), None, "x Id="),
    }
    assert posts.where("post_id IS NULL").count() == 1


def test_bodies_of_the_dump_decode_as_the_standard_library_does(spark, data_dir):
    posts = post_table.posts_load_run(spark, f"{data_dir}/sf0.001")
    lines = [r.line for r in spark.read.parquet(f"{data_dir}/sf0.001/post_lines.parquet").select("line").collect()]
    bodies = {html.unescape(line.split('Body="', 1)[1].split('"', 1)[0]) for line in lines if 'Body="' in line}
    got = [r.body for r in posts.collect()]
    assert got and set(got) <= bodies
