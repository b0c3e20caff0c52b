"""Patient ids that miss the patient list only by the way they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.reshape import union_all
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore
from cohortkit.sources.versioned import VersionedTable

KEY = "patient_id"
TABLES_WITH_IDS = ("pat_results", "pat_encounters", "encounter_registry", "lab_feed")


def bare_id(patient_id: Column) -> Column:
    """An id without spaces, tabs and hyphens."""
    return F.translate(patient_id, " \t-", "")


def match_unlisted(ids: DataFrame, patients: DataFrame) -> DataFrame:
    """The listed patients behind ids that are not in the patient list as written.

    One row per unlisted non-null id of ``ids``: ``patient_id``, ``n_rows``,
    ``n_candidates`` (listed ids with the same bare form) and ``listed_id``, the candidate
    if there is exactly one.  An id with an empty bare form has none.
    """
    listed = patients.select(KEY).distinct()
    found = ids.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    candidates = (
        listed.groupBy(bare_id(F.col(KEY)).alias("_bare"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(KEY).alias("_listed"))
        .where("_bare != ''")
    )
    return (
        found.join(listed, KEY, "left_anti")
        .withColumn("_bare", bare_id(F.col(KEY)))
        .join(candidates, "_bare", "left")
        .select(
            KEY, "n_rows", F.coalesce("_n", F.lit(0)).alias("n_candidates"), F.when(F.col("_n") == 1, F.col("_listed")).alias("listed_id")
        )
    )


def unlisted_id_match_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match the unlisted ids of a folder of tables.

    Writes three tables under ``out``: all ``matches`` (returned), the ``lookup`` from found to
    listed id, and ``review`` with the ids that several patients might have.
    """
    store = TableStore(spark, root)
    ids = union_all(*[store.read(t, [KEY]) for t in TABLES_WITH_IDS])
    out = out or work_path(spark, "unlisted_ids")
    matches = VersionedTable(spark, f"{out}/matches")
    matches.publish(match_unlisted(ids, store.read("patient", [KEY])))
    found = matches.read()
    VersionedTable(spark, f"{out}/lookup").publish(found.where("n_candidates = 1").select(KEY, "listed_id"))
    VersionedTable(spark, f"{out}/review").publish(found.where("n_candidates > 1"))
    return found


def people(ids: DataFrame, partners: DataFrame) -> DataFrame:
    """``id, name, age, gender`` of every listed id of two hospitals, for comparison.

    Names and genders are in lower case, names without spaces at the ends and with single
    spaces inside.  An id in both lists counts with its row in ``ids`` (column ``patient_id``);
    ``partners`` has ``partner_id``.  Ids that lack one of the three are left out.
    """
    own = ids.select(F.col(KEY).alias("id"), "demographics")
    other = partners.select(F.col("partner_id").alias("id"), "demographics").join(own.select("id"), "id", "left_anti")
    name = F.trim(F.regexp_replace(F.lower("demographics.name"), " +", " "))
    return (
        own.unionByName(other)
        .select("id", name.alias("name"), F.col("demographics.age").alias("age"), F.lower("demographics.gender").alias("gender"))
        .where("id IS NOT NULL AND name != '' AND age IS NOT NULL AND gender IS NOT NULL")
        .distinct()
    )


def similar_people(listed: DataFrame) -> DataFrame:
    """Pairs of ids with equal age and gender whose names differ by one character at most.

    Two names that differ by one character become equal when it is deleted from them, so each
    different name is indexed by itself and by all its forms with one character less.  Names
    that share a form are compared; ids are paired only once their names are known to match.
    Output: ``id_a, id_b`` (the smaller first), ``name_difference`` (0 or 1).
    """
    who = ["name", "age", "gender"]
    cut = "transform(sequence(1, char_length(name)), i -> concat(left(name, i - 1), substring(name, i + 1)))"
    forms = listed.select(*who).distinct().withColumn("form", F.explode(F.expr(f"array_distinct(array_append({cut}, name))")))
    left = forms.withColumnRenamed("name", "name_a")
    right = forms.withColumnRenamed("name", "name_b")
    near = (
        left.join(right, ["age", "gender", "form"])
        .where("name_a < name_b AND levenshtein(name_a, name_b, 1) = 1")
        .select("name_a", "name_b", "age", "gender")
        .distinct()
    )
    first = listed.select(F.col("id").alias("a"), F.col("name").alias("name_a"), "age", "gender")
    second = listed.select(F.col("id").alias("b"), F.col("name").alias("name_b"), "age", "gender")
    differing = near.join(first, ["name_a", "age", "gender"]).join(second, ["name_b", "age", "gender"]).where("a != b")
    equal = listed.select(F.col("id").alias("a"), *who).join(listed.select(F.col("id").alias("b"), *who), who).where("a < b")
    return union_all(
        *[
            pairs.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), F.lit(difference).alias("name_difference"))
            for pairs, difference in ((equal, 0), (differing, 1))
        ]
    )


def likely_same_patients(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids in two hospitals' patient lists that are probably one person, for staff to check."""
    store = TableStore(spark, root)
    return similar_people(people(store.read("patient"), store.read("partner_patient")))


LIKELY_SAME_PATIENTS_SQL = """
WITH listed AS (
  SELECT patient_id AS id, demographics AS d FROM patient
  UNION SELECT partner_id, demographics FROM partner_patient WHERE partner_id NOT IN (SELECT patient_id FROM patient)
), p AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(d.name), ' +', ' ', 'g'), ' ') AS name, d.age AS age, lower(d.gender) AS gender FROM listed
)
SELECT a.id AS id_a, b.id AS id_b, (a.name <> b.name)::INT AS name_difference
FROM p a JOIN p b ON a.age = b.age AND a.gender = b.gender AND a.id < b.id
WHERE a.name <> '' AND b.name <> '' AND (a.name = b.name OR (abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1))
"""


UNLISTED_ID_MATCH_SQL = """
WITH ids AS (
  SELECT patient_id FROM pat_results UNION ALL SELECT patient_id FROM pat_encounters
  UNION ALL SELECT patient_id FROM encounter_registry UNION ALL SELECT patient_id FROM lab_feed
), found AS (
  SELECT patient_id, count(*) AS n, replace(replace(replace(patient_id, ' ', ''), chr(9), ''), '-', '') AS bare
  FROM ids WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient) GROUP BY patient_id
), listed AS (
  SELECT DISTINCT patient_id, replace(replace(replace(patient_id, ' ', ''), chr(9), ''), '-', '') AS bare FROM patient
)
SELECT f.patient_id, any_value(f.n)::BIGINT AS n_rows, count(l.patient_id)::BIGINT AS n_candidates,
       CASE WHEN count(l.patient_id) = 1 THEN min(l.patient_id) END AS listed_id
FROM found f LEFT JOIN listed l ON l.bare = f.bare AND f.bare <> '' GROUP BY f.patient_id
"""
