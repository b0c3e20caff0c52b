"""Readmitted stays against a brute-force check of every pair of encounters."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from cohortkit.plans.readmissions import readmitted_stays

SCHEMA = "encounter_id long, patient_id string, admit_ts timestamp, discharge_ts timestamp"
BASE = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
# Offsets in hours; 720 hours is exactly 30 days.
HOURS = st.one_of(st.none(), st.sampled_from([-1, 0, 1, 24, 700, 719, 720, 721, 1440, 1441, 2200]))


def brute_force(rows):
    out = {}
    for eid, pid, admit, discharge in rows:
        if pid is None or admit is None or discharge is None or admit > discharge:
            continue
        out[eid] = any(
            p == pid and a is not None and discharge < a <= discharge + dt.timedelta(days=30)
            for _, p, a, _ in rows
        )
    return out


def at(h):
    return None if h is None else BASE + dt.timedelta(hours=h)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@example(
    [
        (1, "a", 0, 0),
        (2, "a", 720, 721),  # admitted exactly 30 days after stay 1
        (2, "a", 720, 721),  # a repeated row of stay 2
        (3, "a", 1441, 1441),  # 30 days and 20 hours after stay 2
        (4, "b", 24, 0),  # discharged before admitted: not an index stay
        (5, "b", 1, 1),
        (6, None, 2, 2),
        (7, "b", None, 3),
    ]
)
@given(
    st.lists(
        st.tuples(st.integers(min_value=1, max_value=12), st.sampled_from(["a", "b", " a", None]), HOURS, HOURS),
        max_size=25,
    )
)
def test_readmitted_matches_every_pair(spark, rows):
    # Rows with one encounter id are equal, as in the encounter table.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    table = [(eid, pid, at(a), at(d)) for eid, pid, a, d in (first[r[0]] for r in rows)]
    df = spark.createDataFrame(table, SCHEMA)
    got = {r.encounter_id: r.readmitted for r in readmitted_stays(df).collect()}
    assert got == brute_force(table)
