"""Publishing data releases: write, check, then switch to the new tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import releases
from tidemark.operators.clean import OBSERVATION_KEY
from tidemark.operators.common import keep_greatest
from tidemark.plans.sql import RELEASE_CTES
from tidemark.session import apply_runtime_conf, shared_dir
from tidemark.sources.tables import read_table
from tidemark.sources.versions import VersionedTables

OBSERVATIONS, QUARANTINE, RELEASES = "observations", "quarantine", "releases"
REPORT = (
    "released_at timestamp, lines bigint, rejected_lines bigint, published boolean, "
    "new_keys bigint, revised_keys bigint, unchanged_keys bigint, stored_keys bigint"
)


def publish(tables: VersionedTables, lines: DataFrame) -> DataFrame:
    """Publish every release in ``lines`` that ``tables`` do not have yet; returns the report of all releases.

    ``lines`` holds raw observation lines with ``released_at`` and a unique ``line_id``; lines
    with one ``released_at`` are a release.  Releases count as handled one after the other,
    oldest first, but are merged in one pass.  Lines that can't be used and releases that fail
    their check go to the table ``quarantine``.  It, ``observations`` and ``releases`` (the
    report) switch to their new content in one step, so a stop leaves them as they were.

    If a release turns up that is older than one already handled, or one has got other lines
    since, the tables are built anew from all ``lines``.
    """
    spark = tables.spark
    report = tables.read(RELEASES, spark.createDataFrame([], REPORT).schema)
    checks = releases.check_releases(lines).checkpoint(eager=True)
    todo = checks.join(report.select("released_at", "lines"), ["released_at", "lines"], "left_anti")
    first, last = todo.agg(F.min("released_at")).first()[0], report.agg(F.max("released_at")).first()[0]
    if first is None:
        return report
    anew = last is not None and first <= last
    if anew:
        report, todo = report.limit(0), checks
    waiting = lines.join(todo.select("released_at"), "released_at", "left_semi")

    versions = releases.published_versions(waiting, todo).checkpoint(eager=True)
    stored = None if anew else tables.read(OBSERVATIONS)
    stored = versions.limit(0) if stored is None else stored
    latest = ["released_at", "line_id", "value", "footnote_codes"]
    merge = lambda before: keep_greatest(before.unionByName(versions), OBSERVATION_KEY, latest).select(*releases.PUBLISHED_COLUMNS)
    observations = tables.revise(OBSERVATIONS, versions, ["series_id"], merge, anew)

    counts = todo.join(releases.count_changes(stored, versions), "released_at", "left").fillna(0, ["new_keys", "revised_keys", "unchanged_keys"])
    so_far = Window.orderBy("released_at")  # one row per release
    counts = counts.withColumn("stored_keys", F.sum("new_keys").over(so_far) + F.lit(stored.count()))
    new_report = counts.select(*[F.col(name).alias(name) for name in report.columns])
    tables.commit(**{
        OBSERVATIONS: observations.stored,
        QUARANTINE: tables.append(QUARANTINE, releases.quarantined_lines(waiting, todo), anew),
        RELEASES: tables.append(RELEASES, new_report, anew),
    })
    return tables.read(RELEASES)


def publish_releases(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the releases in ``source_dir`` that ``store_root`` does not have yet, and report on all.

    Without ``store_root`` all of them go to new tables in the shared folder.
    """
    apply_runtime_conf(spark)
    root = store_root or f"{shared_dir(spark)}/releases-{uuid.uuid4().hex}"
    return publish(VersionedTables(spark, root), read_table(spark, source_dir, "pr_data_releases"))


#: Reference SQL (DuckDB) for the report of a first run over all releases.
PUBLISH_RELEASES = f"""WITH {RELEASE_CTES},
checked AS (
  SELECT released_at, count(*) AS lines, count(*) FILTER (NOT usable) AS rejected_lines,
         bool_or(usable) AND NOT bool_or(usable AND year NOT BETWEEN 1900 AND 2100) AS published
  FROM release_lines GROUP BY released_at
),
versions AS (
  SELECT series_id, year, period, released_at, last(value ORDER BY line_id) AS value
  FROM release_lines JOIN checked USING (released_at) WHERE usable AND published GROUP BY ALL
),
compared AS (
  SELECT *, lag(value) OVER (PARTITION BY series_id, year, period ORDER BY released_at) AS before FROM versions
)
SELECT released_at, any_value(lines) AS lines, any_value(rejected_lines) AS rejected_lines, any_value(published) AS published,
       count(*) FILTER (value IS NOT NULL AND before IS NULL) AS new_keys, count(*) FILTER (before <> value) AS revised_keys,
       count(*) FILTER (before = value) AS unchanged_keys, CAST(sum(new_keys) OVER (ORDER BY released_at) AS BIGINT) AS stored_keys
FROM checked LEFT JOIN compared USING (released_at) GROUP BY released_at"""
