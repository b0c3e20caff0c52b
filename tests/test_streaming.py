"""Streaming jobs over files arriving in two waves, with a restart in between.

After both waves the kept table must equal the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame

from cohortkit import schemas
from cohortkit.plans.cohorts import frequent_keys, latest_results
from cohortkit.plans.labfeed import collapse_resends, lab_results_table, typed_feed
from cohortkit.plans.posts import word_counts
from cohortkit.plans.readmissions import returning_patients
from cohortkit.plans.scoring import score_patients
from cohortkit.streaming import jobs as J

T0 = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
NAIVE_T0 = T0.replace(tzinfo=None)  # as collected in a UTC session


def _rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def _two_waves(spark, scratch, name, schema, waves, build, table, finish=None):
    """Write each wave as new files, run the stream until idle, stop, restart."""
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}/wave-{i}")
        stream = J.file_stream(spark, f"{scratch}/in/{name}/wave-*", schema, max_files_per_trigger=1)
        query = J.run_into(build(stream), table, f"{scratch}/checkpoint", finish=finish)
        query.awaitTermination()
        assert query.exception() is None
    return table.read()


def test_word_counts_survive_a_restart(spark, scratch):
    waves = [[(1, "f", "a b"), (2, "f", "a  b"), (3, "f", "")], [(4, "f", "a b"), (5, "f", " "), (6, "f", "b c ")]]
    table = J.word_count_table(spark, f"{scratch}/table")
    got = _two_waves(spark, scratch, "lines", schemas.POST_LINES, waves, J.word_counts_stream, table)
    everything = spark.createDataFrame(waves[0] + waves[1], schemas.POST_LINES)
    assert _rows(got) == _rows(word_counts(everything))
    assert dict(_rows(got))["a"] == 3


def _result(rid, pid, test, value, hours, loaded_days=0):
    ts = None if hours is None else T0 + dt.timedelta(hours=hours)
    return (rid, pid, test, value, "u", ts, None, T0 + dt.timedelta(days=loaded_days))


def test_late_results_replace_only_when_newer(spark, scratch):
    waves = [
        [_result(1, "p", "HGB", 11.0, 5), _result(2, "p", "NA", 140.0, 5), _result(3, None, "HGB", 1.0, 1)],
        [
            _result(4, "p", "HGB", 13.0, 1, 100),  # late and older: ignored
            _result(5, "p", "NA", 130.0, 9, 100),  # late and newer: replaces
            _result(0, "p", "HGB", 10.0, 5, 100),  # same time, smaller id: wins the tie
            _result(6, "q", "K", 4.0, None, 100),  # no time: no row
        ],
    ]
    table = J.latest_results_table(spark, f"{scratch}/table")
    got = _two_waves(spark, scratch, "results", schemas.PAT_RESULTS, waves, J.latest_results_stream, table)
    everything = spark.createDataFrame(waves[0] + waves[1], schemas.PAT_RESULTS)
    assert _rows(got) == _rows(latest_results(everything).select(*got.columns))
    assert {(r.patient_id, r.test_name): r.test_value for r in got.collect()} == {
        ("p", "HGB"): 10.0, ("p", "NA"): 130.0, (None, "HGB"): 1.0
    }


def test_encounter_arriving_later_moves_a_patient_to_the_next_band(spark, scratch):
    patients = [[("a", None, T0, "EMR_A"), ("b", None, T0, "EMR_A")], [("a", None, T0, "EMR_A")]]
    results = [[_result(1, "a", "HGB", 11.0, 1)], [_result(2, "x", "NA", 100.0, 1), _result(3, None, "NA", 1.0, 1)]]
    def enc(i, pid, stay, kind):
        return (i, pid, stay, kind, T0, None, "F1", None)

    encounters = [[enc(i, "a", 1, "Elective") for i in range(5)], [enc(9, "a", 7, "Urgent"), enc(10, None, None, None)]]
    table = J.scores_table(spark, f"{scratch}/table")
    for i in range(2):
        for name, schema, waves in (
            ("patient", schemas.PATIENT, patients),
            ("results", schemas.PAT_RESULTS, results),
            ("encounters", schemas.PAT_ENCOUNTERS, encounters),
        ):
            spark.createDataFrame(waves[i], schema).write.parquet(f"{scratch}/in/{name}/wave-{i}")
        streams = [
            J.file_stream(spark, f"{scratch}/in/{name}/wave-*", schema, 1)
            for name, schema in (
                ("patient", schemas.PATIENT),
                ("results", schemas.PAT_RESULTS),
                ("encounters", schemas.PAT_ENCOUNTERS),
            )
        ]
        query = J.run_into(J.scores_stream(*streams), table, f"{scratch}/checkpoint")
        query.awaitTermination()
        if i == 0:
            assert dict(_rows(table.read()))["a"] == 1 + 2  # one abnormal result, five encounters
    got = dict(_rows(table.read()))
    batch = score_patients(
        spark.createDataFrame(patients[0] + patients[1], schemas.PATIENT),
        spark.createDataFrame(results[0] + results[1], schemas.PAT_RESULTS),
        spark.createDataFrame(encounters[0] + encounters[1], schemas.PAT_ENCOUNTERS),
    )
    assert got == dict(_rows(batch))
    assert got["a"] == 1 + 2 + 1 + 5 and got["b"] == 0 and got["x"] == 1 and got[None] == 3


def test_resent_feed_messages_collapse(spark, scratch):
    def msg(fid, value, minutes):
        return (fid, "p", "HGB", 1384239600000, value, T0 + dt.timedelta(minutes=minutes), "s")

    waves = [[msg(1, "6.0", 0), msg(2, "N/A", 0), msg(1, "6.0", 0)], [msg(1, "6.0", 90), msg(3, " 1e2 ", 5), msg(2, "N/A", 1)]]
    table = lab_results_table(spark, f"{scratch}/table")
    got = _two_waves(spark, scratch, "feed", schemas.LAB_FEED, waves, typed_feed, table, collapse_resends)
    everything = spark.createDataFrame(waves[0] + waves[1], schemas.LAB_FEED)
    assert _rows(got) == _rows(collapse_resends(typed_feed(everything)).select(*got.columns))
    assert {r.feed_id: (r.test_value, r.received_at) for r in got.collect()} == {
        1: (6.0, NAIVE_T0), 2: (None, NAIVE_T0), 3: (100.0, NAIVE_T0 + dt.timedelta(minutes=5))
    }


def test_a_late_stay_replaces_the_alert_of_a_returning_patient(spark, scratch):
    day = dt.timedelta(days=1)

    def stay(id_, patient, admitted, days):
        left = None if days is None else T0 + (admitted + days) * day
        return {"encounter_id": id_, "patient_id": patient, "admit_ts": T0 + admitted * day, "discharge_ts": left, "facility": "f"}

    waves = [
        [stay(1, "a", 0, 2), stay(3, "a", 32, None), stay(4, "b", 0, 1), stay(5, "b", 32, 1), stay(6, None, 2, 1), stay(7, None, 4, 1)],
        # Two late stays of the first patient end at one instant, and one row is repeated.
        [stay(9, "a", 10, 10), stay(8, "a", 19, 1), stay(3, "a", 32, None), stay(10, "b", 33, 0)],
    ]
    table = J.alerts_table(spark, f"{scratch}/table")
    columns = schemas.PAT_ENCOUNTERS.fieldNames()
    waves = [[tuple(row.get(c) for c in columns) for row in wave] for wave in waves]
    args = (schemas.PAT_ENCOUNTERS, waves, J.alert_buckets_stream, table, returning_patients)
    got = {r.encounter_id: (r.previous_encounter_id, (r.previous_discharge_ts - NAIVE_T0).days) for r in _two_waves(spark, scratch, "stays", *args).collect()}
    # Stay 5 begins 31 days after stay 4 ended, and stay 10 at the instant at which stay 5 ends.
    assert got == {3: (8, 20), 8: (1, 2), 9: (1, 2)}


def test_frequent_patients_stream(spark, scratch):
    def ms(*a):
        return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def row(i, pid, start):
        return (i, pid, start, "visit", T0)

    waves = [[row(1, "a", ms(2013, 1, 1)), row(2, "b", ms(2010, 1, 1)), row(3, None, ms(2014, 1, 1))],
             [row(4, "a", ms(2030, 1, 1)), row(5, "b", ms(2013, 1, 1)), row(6, None, ms(2014, 2, 1)), row(7, "c", None)]]
    table = J.lookback_counts_table(spark, f"{scratch}/table")
    counts = _two_waves(
        spark, scratch, "registry", schemas.ENCOUNTER_REGISTRY, waves,
        lambda s: J.lookback_counts_stream(s, "2014-07-01T00:00:00Z"), table,
    )
    got = {r.patient_id for r in J.frequent_from_counts(counts).collect()}
    everything = spark.createDataFrame(waves[0] + waves[1], schemas.ENCOUNTER_REGISTRY)
    assert got == {r.patient_id for r in frequent_keys(everything, as_of="2014-07-01T00:00:00Z").collect()}
    assert got == {"a", None}


def test_the_newest_batch_of_a_key_counts_and_a_replay_changes_nothing(spark, scratch):
    table = J.word_count_table(spark, f"{scratch}/table")
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("b", 5), ("c", 1)]]
    for i, rows in enumerate([*batches, batches[1]]):
        table.write_batch(spark.createDataFrame(rows, J.WORD_COUNTS), [0, 1, 2, 1][i])
    assert _rows(table.read()) == [("a", 2), ("b", 5), ("c", 1)]
    # What a running write leaves until it commits is not read.
    os.makedirs(f"{scratch}/table/batch=3/_temporary/0")
    assert _rows(table.read()) == [("a", 2), ("b", 5), ("c", 1)]


def test_empty_changelog_reads_as_an_empty_table(spark, scratch):
    table = J.scores_table(spark, f"{scratch}/nothing")
    assert table.read().count() == 0 and table.read().columns == ["patient_id", "score"]
