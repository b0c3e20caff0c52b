"""Readmission risk scoring: the scorecard, the score, and the reports built on it.

A patient's score adds up points from three tables:

* each lab result strictly below its test's limit (hemoglobin ``HGB`` < 12,
  sodium ``NA`` < 135) gives 1 point;
* each encounter with a stay of at least 5 days gives 2 points, and each
  encounter whose admission type is present and not exactly ``Elective`` gives 1;
* the number of encounters gives band points once: 1 to 5 encounters give 2,
  6 or more give 5.

Every id in the patient list is scored (0 when nothing applies), and so is every
id that earns points elsewhere, listed or not (an "orphan").  Matching is exact,
case and white space included; a null operand earns nothing, while its row still
counts toward the band.  Rows with a null id form one group of their own.

The plan reads each table once, projects every row to a few small counters,
concatenates the three projections and aggregates them in one shuffle keyed by
patient id.  The aggregation is partial before the shuffle, so a patient holding
a large share of the rows sends one row per task, not its raw rows.  Listing in
the patient table is one more counter, so orphans are found without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import limits_predicate
from cohortkit.operators.aggregates import DEFAULT_BANDS, Band, band_column, band_points, rule_counts
from cohortkit.operators.filters import DEFAULT_LIMITS, assign_points, long_stay, non_elective
from cohortkit.operators.reshape import copies_per_match, fill_population, union_all
from cohortkit.sources.tables import TableStore
from cohortkit.sources.versioned import VersionedTable

KEY = "patient_id"
HIGH_RISK_ABOVE = 13


@dataclass(frozen=True)
class Rule:
    """A per-row rule: rows where ``predicate()`` holds are counted under ``name``
    and earn ``points`` each.  A null predicate counts as false."""

    name: str
    predicate: Callable[[], Column]
    points: int


def _abnormal() -> Column:
    return limits_predicate("test_name", "test_value", DEFAULT_LIMITS)


@dataclass(frozen=True)
class Scorecard:
    """The scoring rules as data: rules on results, rules on encounters, count bands."""

    result_rules: tuple[Rule, ...] = (Rule("abnormal_results", _abnormal, 1),)
    encounter_rules: tuple[Rule, ...] = (
        Rule("long_stays", lambda: long_stay("length_of_stay"), 2),
        Rule("non_elective", lambda: non_elective("admission_type"), 1),
    )
    bands: tuple[Band, ...] = field(default=DEFAULT_BANDS)
    count_name: str = "encounters"

    @property
    def counters(self) -> list[str]:
        return [r.name for r in self.result_rules] + [r.name for r in self.encounter_rules] + [self.count_name]

    def result_columns(self) -> list[str]:
        return ["test_name", "test_value"]

    def encounter_columns(self) -> list[str]:
        return ["length_of_stay", "admission_type"]


DEFAULT_SCORECARD = Scorecard()

_LISTED = "_listed"


def _flag(pred: Column) -> Column:
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _any(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a | b, [r.predicate() for r in rules])


def score_components(
    patients: DataFrame,
    results: DataFrame,
    encounters: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
    key: str = KEY,
    patient_attrs: Sequence[str] = (),
) -> DataFrame:
    """Per scored id: one count per rule, the encounter count, band points, score.

    Output columns: ``key``, one ``bigint`` per rule of ``card`` (in order), the
    encounter count, ``band_points`` and ``score``, plus ``listed_rows`` (how many
    rows of ``patients`` hold the id; 0 for an orphan).  Results are filtered to
    rule matches before the shuffle, so normal results never leave their scan
    task and an orphan with only normal results gets no row.

    ``patient_attrs`` names columns of ``patients`` carried to each id (their
    greatest value over the id's rows; null for an orphan) through the same
    aggregate, so attributes need no join either.
    """
    counters = card.counters
    attr_types = {c: patients.schema[c].dataType for c in patient_attrs}

    def branch(df: DataFrame, values: dict[str, Column], listed: int) -> DataFrame:
        cols = [values.get(n, F.lit(0).cast("long")).alias(n) for n in counters]
        attrs = [
            (F.col(c) if listed else F.lit(None).cast(t)).alias(c) for c, t in attr_types.items()
        ]
        return df.select(F.col(key), *cols, F.lit(listed).cast("long").alias(_LISTED), *attrs)

    listed = branch(patients, {}, 1)
    scored_results = branch(
        results.where(_any(card.result_rules)),
        {r.name: _flag(r.predicate()) for r in card.result_rules},
        0,
    )
    enc_values = {r.name: _flag(r.predicate()) for r in card.encounter_rules}
    enc_values[card.count_name] = F.lit(1).cast("long")
    scored_encounters = branch(encounters, enc_values, 0)

    totals = union_all(listed, scored_results, scored_encounters).groupBy(key).agg(
        *[F.sum(n).alias(n) for n in counters],
        F.sum(_LISTED).alias(_LISTED),
        *[F.max(c).alias(c) for c in attr_types],
    )
    band = F.coalesce(band_column(card.count_name, card.bands), F.lit(0).cast("long"))
    rule_points = [F.col(r.name) * F.lit(r.points) for r in (*card.result_rules, *card.encounter_rules)]
    score = reduce(lambda a, b: a + b, rule_points, band)
    return totals.select(
        key,
        *counters,
        band.alias("band_points"),
        score.cast("long").alias("score"),
        F.col(_LISTED).alias("listed_rows"),
        *attr_types,
    )


def score_patients(
    patients: DataFrame,
    results: DataFrame,
    encounters: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
    key: str = KEY,
) -> DataFrame:
    """``(key, score)`` for every scored id: the readmission risk score."""
    return score_components(patients, results, encounters, card, key).select(key, "score")


def stratify(scores: DataFrame, score: str = "score") -> DataFrame:
    """Number of scored ids per exact score; scores nobody has get no row."""
    return scores.groupBy(F.col(score).cast("long").alias("score")).agg(F.count(F.lit(1)).alias("n_patients"))


def count_high_risk(scores: DataFrame, above: int = HIGH_RISK_ABOVE, score: str = "score") -> DataFrame:
    """One row ``n``: scored ids with a score strictly above ``above`` (0 if none)."""
    return scores.agg(F.count_if(F.col(score) > F.lit(above)).alias("n"))


def population_metrics_of(patients: DataFrame, scores: DataFrame, above: int = HIGH_RISK_ABOVE) -> DataFrame:
    """Two rows (metric, value): ``TOTAL_PATIENTS`` and ``READMISSION_RISK_GT_<above>``.

    The total counts rows of the patient list, repeats included; the second
    counts scored ids, orphans included.  Both are global aggregates concatenated,
    so no row is joined to another.
    """
    total = patients.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("TOTAL_PATIENTS").alias("metric"), "value"
    )
    high = count_high_risk(scores, above).select(
        F.lit(f"READMISSION_RISK_GT_{above}").alias("metric"), F.col("n").alias("value")
    )
    return total.unionByName(high)


def metrics_from_components(components: DataFrame, above: int = HIGH_RISK_ABOVE) -> DataFrame:
    """The two population metrics from ``score_components`` alone.

    The components already count each id's rows in the patient list, so the
    total is their sum and no second scan of the list is needed: one global
    aggregate over the per-id rows, unpivoted into two named rows.
    """
    high = f"READMISSION_RISK_GT_{above}"
    both = components.agg(
        F.coalesce(F.sum("listed_rows"), F.lit(0).cast("long")).alias("TOTAL_PATIENTS"),
        F.count_if(F.col("score") > F.lit(above)).alias(high),
    )
    return both.unpivot([], ["TOTAL_PATIENTS", high], "metric", "value")


def risk_by_group(components: DataFrame, group: str, above: int = HIGH_RISK_ABOVE) -> DataFrame:
    """Per value of ``group``: scored ids, their mean score and how many score above ``above``."""
    return components.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") > F.lit(above)).alias("high_risk"),
    )


def orphan_scores(components: DataFrame, key: str = KEY) -> DataFrame:
    """Scored ids that are not in the patient list (null id excluded), with scores."""
    return components.where(F.col(key).isNotNull() & (F.col("listed_rows") == 0)).select(key, "score")


def score_changes(fresh: DataFrame, published: DataFrame, key: str = KEY) -> DataFrame:
    """Fresh scores against published ones: ``new``, ``changed`` or ``same`` per fresh id.

    Both sides hold one row per id, so the left join is one-to-one; it is a
    shuffle join on the id, and Spark's adaptive execution turns it into a
    broadcast only when the published side turns out small at run time.
    """
    f = fresh.where(F.col(key).isNotNull()).select(key, F.col("score").cast("long").alias("new_score"))
    p = published.select(key, F.col("score").cast("long").alias("old_score"))
    joined = f.join(p, key, "left")
    status = (
        F.when(F.col("old_score").isNull(), F.lit("new"))
        .when(F.col("old_score") != F.col("new_score"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(key, "old_score", "new_score", status.alias("status"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables.  Each reads only the columns it needs.


def scoring_inputs(spark: SparkSession, root: str, card: Scorecard = DEFAULT_SCORECARD):
    store = TableStore(spark, root)
    return (
        store.read("patient", [KEY]),
        store.read("pat_results", [KEY, *card.result_columns()]),
        store.read("pat_encounters", [KEY, *card.encounter_columns()]),
    )


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """The readmission risk score of every scored patient id."""
    return score_patients(*scoring_inputs(spark, root))


def risk_score_components(spark: SparkSession, root: str) -> DataFrame:
    """Each scored id with the count behind every term, its band points and score."""
    return score_components(*scoring_inputs(spark, root)).drop("listed_rows")


def risk_stratification(spark: SparkSession, root: str) -> DataFrame:
    """Number of scored ids per exact score."""
    return stratify(readmission_risk(spark, root))


def high_risk_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of scored ids with a score above 13."""
    return count_high_risk(readmission_risk(spark, root))


def population_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total listed patients and scored ids above 13, from one scoring aggregate."""
    return metrics_from_components(score_components(*scoring_inputs(spark, root)))


def orphan_scored_patients(spark: SparkSession, root: str) -> DataFrame:
    """Scored ids missing from the patient list, as a data-quality report."""
    return orphan_scores(score_components(*scoring_inputs(spark, root)))


def risk_by_source_system(spark: SparkSession, root: str) -> DataFrame:
    """Scored ids, mean score and high-risk count per source system of the patient list.

    Orphans and the null-id row have no source system and form the null group.
    """
    store = TableStore(spark, root)
    patients = store.read("patient", [KEY, "source_system"])
    _, results, encounters = scoring_inputs(spark, root)
    components = score_components(patients, results, encounters, patient_attrs=["source_system"])
    return risk_by_group(components, "source_system")


def score_change_report(spark: SparkSession, root: str, target: VersionedTable | None = None) -> DataFrame:
    """Fresh scores compared with the newest version of ``target``, or with the folder's score table."""
    published = target.read() if target else TableStore(spark, root).read("pat_readmission_risk")
    published = published.select(KEY, "score")
    return score_changes(readmission_risk(spark, root), published)


def threshold_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lab results strictly below their test's limit (HGB < 12, NA < 135)."""
    return TableStore(spark, root).read("pat_results").where(_abnormal())


def abnormal_result_points(spark: SparkSession, root: str) -> DataFrame:
    """One ``(patient_id, 1)`` row per abnormal lab result."""
    results = TableStore(spark, root).read("pat_results", [KEY, "test_name", "test_value"])
    return assign_points(results, KEY, 1, where=_abnormal())


def assign_long_stay_points(spark: SparkSession, root: str) -> DataFrame:
    """One ``(patient_id, 2)`` row per encounter of at least 5 days."""
    encounters = TableStore(spark, root).read("pat_encounters", [KEY, "length_of_stay"])
    return assign_points(encounters, KEY, 2, where=long_stay("length_of_stay"))


def population_fill(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal-result points per id, 0 for listed ids without any."""
    store = TableStore(spark, root)
    return fill_population(abnormal_result_points(spark, root), store.read("patient", [KEY]), KEY)


def count_band_points(spark: SparkSession, root: str) -> DataFrame:
    """Band points per id from its number of encounters."""
    return band_points(TableStore(spark, root).read("pat_encounters", [KEY]), KEY)


def long_stay_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters of at least 5 days, unchanged."""
    return TableStore(spark, root).read("pat_encounters").where(long_stay("length_of_stay"))


def non_elective_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters whose admission type is present and not exactly ``Elective``."""
    return TableStore(spark, root).read("pat_encounters").where(non_elective("admission_type"))


def long_stay_and_non_elective(spark: SparkSession, root: str) -> DataFrame:
    """Long-stay encounters and non-elective ones, duplicates kept.

    Both inputs filter the same table, so their union is one scan that emits
    each row once per rule it meets.
    """
    encounters = TableStore(spark, root).read("pat_encounters")
    return copies_per_match(encounters, [long_stay("length_of_stay"), non_elective("admission_type")])


def encounter_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(rule, n)`` for the two encounter rules, both counted in one scan."""
    encounters = TableStore(spark, root).read("pat_encounters", ["length_of_stay", "admission_type"])
    return rule_counts(
        encounters,
        {"long_stay": long_stay("length_of_stay"), "non_elective": non_elective("admission_type")},
    )


# ---------------------------------------------------------------------------
# Result SQL (DuckDB) over views named after the tables.  It states the score
# as separate aggregates joined to the set of all ids, independent of the
# single-shuffle plan above.

SCORE_TERMS_SQL = """
WITH ab AS (
  SELECT patient_id, COUNT(*) AS abnormal_results FROM pat_results
  WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)
  GROUP BY patient_id
), enc AS (
  SELECT patient_id,
         COUNT(*) AS encounters,
         COUNT(*) FILTER (WHERE length_of_stay >= 5) AS long_stays,
         COUNT(*) FILTER (WHERE admission_type <> 'Elective') AS non_elective
  FROM pat_encounters GROUP BY patient_id
), ids AS (
  SELECT patient_id FROM patient UNION SELECT patient_id FROM ab UNION SELECT patient_id FROM enc
), terms AS (
  SELECT ids.patient_id,
         CAST(COALESCE(ab.abnormal_results, 0) AS BIGINT) AS abnormal_results,
         CAST(COALESCE(enc.long_stays, 0) AS BIGINT) AS long_stays,
         CAST(COALESCE(enc.non_elective, 0) AS BIGINT) AS non_elective,
         CAST(COALESCE(enc.encounters, 0) AS BIGINT) AS encounters,
         CAST(CASE WHEN enc.encounters > 5 THEN 5 WHEN enc.encounters >= 1 THEN 2 ELSE 0 END AS BIGINT)
           AS band_points
  FROM ids
  LEFT JOIN ab ON ids.patient_id IS NOT DISTINCT FROM ab.patient_id
  LEFT JOIN enc ON ids.patient_id IS NOT DISTINCT FROM enc.patient_id
), scored AS (
  SELECT *, abnormal_results + 2 * long_stays + non_elective + band_points AS score FROM terms
)
"""

READMISSION_RISK_SQL = SCORE_TERMS_SQL + "SELECT patient_id, score FROM scored"

RISK_SCORE_COMPONENTS_SQL = (
    SCORE_TERMS_SQL
    + "SELECT patient_id, abnormal_results, long_stays, non_elective, encounters, band_points, score FROM scored"
)

RISK_STRATIFICATION_SQL = (
    SCORE_TERMS_SQL + "SELECT score, COUNT(*)::BIGINT AS n_patients FROM scored GROUP BY score"
)

HIGH_RISK_COUNT_SQL = SCORE_TERMS_SQL + "SELECT COUNT(*) FILTER (WHERE score > 13)::BIGINT AS n FROM scored"

POPULATION_METRICS_SQL = (
    SCORE_TERMS_SQL
    + """SELECT 'TOTAL_PATIENTS' AS metric, (SELECT COUNT(*) FROM patient)::BIGINT AS value
UNION ALL
SELECT 'READMISSION_RISK_GT_13', (SELECT COUNT(*) FROM scored WHERE score > 13)::BIGINT"""
)

ORPHAN_SCORED_PATIENTS_SQL = (
    SCORE_TERMS_SQL
    + """SELECT patient_id, score FROM scored
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient)"""
)

SCORE_CHANGE_REPORT_SQL = (
    SCORE_TERMS_SQL
    + """SELECT s.patient_id, p.score::BIGINT AS old_score, s.score AS new_score,
       CASE WHEN p.score IS NULL THEN 'new' WHEN p.score <> s.score THEN 'changed' ELSE 'same' END AS status
FROM scored s LEFT JOIN pat_readmission_risk p ON s.patient_id = p.patient_id
WHERE s.patient_id IS NOT NULL"""
)

RISK_BY_SOURCE_SYSTEM_SQL = (
    SCORE_TERMS_SQL
    + """SELECT p.source_system, COUNT(*)::BIGINT AS n_patients, AVG(s.score)::DOUBLE AS mean_score,
       COUNT(*) FILTER (WHERE s.score > 13)::BIGINT AS high_risk
FROM scored s
LEFT JOIN (SELECT patient_id, MAX(source_system) AS source_system FROM patient GROUP BY patient_id) p
  ON s.patient_id = p.patient_id
GROUP BY p.source_system"""
)

THRESHOLD_FILTER_SQL = """
SELECT * FROM pat_results
WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)
"""

ABNORMAL_RESULT_POINTS_SQL = """
SELECT patient_id, 1::INTEGER AS points FROM pat_results
WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)
"""

ASSIGN_POINTS_SQL = "SELECT patient_id, 2::INTEGER AS points FROM pat_encounters WHERE length_of_stay >= 5"

POPULATION_FILL_SQL = """
WITH ab AS (
  SELECT patient_id, COUNT(*) AS points FROM pat_results
  WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)
  GROUP BY patient_id
), ids AS (SELECT patient_id FROM patient UNION SELECT patient_id FROM ab)
SELECT ids.patient_id, COALESCE(ab.points, 0)::BIGINT AS points
FROM ids LEFT JOIN ab ON ids.patient_id IS NOT DISTINCT FROM ab.patient_id
"""

COUNT_BAND_POINTS_SQL = """
SELECT patient_id, (CASE WHEN COUNT(*) > 5 THEN 5 ELSE 2 END)::BIGINT AS points
FROM pat_encounters GROUP BY patient_id
"""

LONG_STAY_ENCOUNTERS_SQL = "SELECT * FROM pat_encounters WHERE length_of_stay >= 5"

NON_ELECTIVE_ENCOUNTERS_SQL = "SELECT * FROM pat_encounters WHERE admission_type <> 'Elective'"

UNION_ALL_SQL = LONG_STAY_ENCOUNTERS_SQL + " UNION ALL " + NON_ELECTIVE_ENCOUNTERS_SQL

ENCOUNTER_RULE_COUNTS_SQL = """
SELECT 'long_stay' AS rule, COUNT(*) FILTER (WHERE length_of_stay >= 5)::BIGINT AS n FROM pat_encounters
UNION ALL
SELECT 'non_elective', COUNT(*) FILTER (WHERE admission_type <> 'Elective')::BIGINT FROM pat_encounters
"""
