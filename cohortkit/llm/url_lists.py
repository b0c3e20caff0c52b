"""URL filtering against dated lists, each capture judged by the list of its day.

A list changes over time.  Its dated entries become validity intervals, and an as-of
join finds the entries that were in force when a page was fetched.  Intervals are cut at
30-day periods, so the join has equal keys (pattern and period) and compares a capture
only with entries of its own period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 30
LIST_COLUMNS = ("blocked", "pattern", "list_name", "listed_at")


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of ``url`` in lower case, and its path, whose case counts; scheme, user, port and query are left out."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    authority = F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|:\d*$", "")
    return F.lower(F.regexp_replace(authority, r"\.$", "")), F.regexp_replace(bare, "^[^/]*", "")


def url_patterns(url: Column) -> Column:
    """Patterns that cover ``url``: its host, every parent domain, and host plus leading path segments."""
    host, path = _host_and_path(url)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    paths = F.when(
        F.size(steps) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/"))
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, paths))


def listed_pattern(pattern: Column) -> Column:
    """A list's pattern as ``url_patterns`` writes it.

    Lists also write a domain as ``*.x.com`` or ``.x.com``, and end a path with a slash.
    """
    host, path = _host_and_path(pattern)
    return F.concat(F.regexp_replace(host, r"^(\*?\.)+", ""), F.regexp_replace(F.regexp_replace(path, "/+", "/"), "/$", ""))


def validity(entries: DataFrame) -> DataFrame:
    """When each pattern was on a list: ``list_name, pattern, listed_at, until``.

    ``entries`` has ``list_name, pattern, listed_at, action``, where the action ``add`` puts a
    pattern on the list and ``remove`` takes it off.  At one instant a removal counts last.
    ``until`` is exclusive, and null while the entry is in force.
    """
    changes = (
        entries.select("list_name", listed_pattern(F.col("pattern")).alias("pattern"), "listed_at", "action")
        .filter("pattern IS NOT NULL AND listed_at IS NOT NULL AND action IN ('add', 'remove')")
        .groupBy("list_name", "pattern", "listed_at")
        .agg(F.max("action").alias("action"))
    )
    following = F.expr("lead(listed_at) OVER (PARTITION BY list_name, pattern ORDER BY listed_at)")
    return changes.withColumn("until", following).filter("action = 'add'").drop("action")


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (86400 * PERIOD_DAYS))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) plus what the lists said at the time.

    ``blocked`` tells whether any list had an entry in force for the URL; ``pattern``,
    ``list_name`` and ``listed_at`` name the most specific one (ties: the first by name).
    A null URL or fetch time is never blocked.  Repeated captures give a row each, and
    columns named like the result's are replaced.
    """
    captures = captures.drop(*LIST_COLUMNS)
    asked = captures.select("url", "fetched_at").filter("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    last = asked.select(F.max("fetched_at").alias("last"))
    spans = (
        validity(entries)
        .join(last, F.col("listed_at") <= F.col("last"))
        .withColumn("period", F.explode(F.sequence(_period(F.col("listed_at")), _period(F.least("until", "last")))))
    )
    keys = asked.withColumn("period", _period(F.col("fetched_at"))).withColumn("pattern", F.explode(url_patterns(F.col("url"))))
    in_force = (F.col("fetched_at") >= F.col("listed_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (
        keys.join(spans, ["pattern", "period"])
        .filter(in_force)
        .groupBy("url", "fetched_at")
        .agg(F.min(F.struct((-F.length("pattern")).alias("rank"), "pattern", "list_name", "listed_at")).alias("entry"))
    )
    # Packed, so that no other column of the captures can clash.
    rows = captures.select(F.struct("*").alias("capture"), "url", "fetched_at")
    return rows.join(found, ["url", "fetched_at"], "left").select(
        "capture.*", F.col("entry").isNotNull().alias("blocked"), "entry.pattern", "entry.list_name", "entry.listed_at"
    )
