"""cohortkit: readmission risk scoring and cohort analysis as Spark DataFrame jobs.

Subpackages:

* ``functions``: column expressions (limits, lookbacks, UTF-16 length, splitting).
* ``operators``: DataFrame-to-DataFrame filters, aggregates and reshaping.
* ``sources``: declared-schema table reads, versioned keyed tables, text files.
* ``plans``: the scoring, cohort, encounter, text and lab-feed jobs and the jobs
  that publish their results.
* ``streaming``: the same jobs over streaming inputs, kept in keyed tables.
"""
