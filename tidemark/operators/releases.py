"""Data releases: what may be published, what it changes, and how values moved since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import QUARTERLY, parse_int, pct_change, period_type, quarter_of
from tidemark.operators.anomaly import EVENT_SEVERITIES, score_values
from tidemark.operators.clean import OBSERVATION_KEY, readable_observations, reject_reason


def revision_history(releases: DataFrame) -> DataFrame:
    """One row per (series_id, year, period): its first and last published value and the
    number of revisions between them.

    ``releases`` holds raw observation lines with ``released_at`` and a unique ``line_id``,
    which order a key's lines.  A line revises the one before if their values differ.  Lines
    that miss a required field are ignored.  A key is in few releases, as each repeats recent
    periods only, so the window over its lines stays short; the aggregate reuses its shuffle.
    """
    in_order = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at", "line_id")
    lines = readable_observations(releases, "released_at", "line_id")
    compared = lines.withColumns({
        "revised": (F.col("value") != F.lag("value").over(in_order)).cast("long"),
        "same_release": (F.col("released_at") == F.lag("released_at").over(in_order)).cast("long"),
    })
    line = F.struct("released_at", "line_id", "value")
    history = compared.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.coalesce(F.sum("same_release"), F.lit(0))).alias("releases"),
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.coalesce(F.sum("revised"), F.lit(0)).alias("revisions"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    first, last = F.col("first.value"), F.col("last.value")
    return history.select(
        *OBSERVATION_KEY,
        "lines",
        "releases",
        F.col("first.released_at").alias("first_released_at"),
        F.col("last.released_at").alias("last_released_at"),
        first.alias("first_value"),
        last.alias("last_value"),
        "revisions",
        "min_value",
        "max_value",
        (last - first).alias("total_change"),
        pct_change(last, first).alias("total_change_pct"),
    )


#: Years that a published observation may have.
FIRST_YEAR, LAST_YEAR = 1900, 2100
HELD_RELEASE = "HELD_RELEASE"
PUBLISHED_COLUMNS = [*OBSERVATION_KEY, "value", "footnote_codes", "released_at", "line_id"]


def check_releases(lines: DataFrame) -> DataFrame:
    """Per released_at: its lines, those rejected for a missing field, and whether it may be published.

    A release is held back as a whole if no usable line remains, or if a usable line's year is
    implausible, as the rest of such a file can't be trusted either.
    """
    usable = reject_reason().isNull()
    year = parse_int("year")
    checked = lines.select("released_at", usable.alias("usable"), (usable & ~year.between(FIRST_YEAR, LAST_YEAR)).alias("implausible"))
    return checked.groupBy("released_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("usable")).alias("rejected_lines"),
        (F.bool_or("usable") & ~F.bool_or("implausible")).alias("published"),
    )


def quarantined_lines(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Raw lines that are not published, unchanged, with the reason."""
    held = checks.where("NOT published").select("released_at", F.lit(HELD_RELEASE).alias("held"))
    flagged = lines.withColumn("reason", reject_reason()).join(held, "released_at", "left")
    return flagged.withColumn("reason", F.coalesce("reason", "held")).where("reason IS NOT NULL").drop("held")


def published_versions(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per key and published release: its usable line with the greatest line_id."""
    published = readable_observations(lines, "released_at", "line_id").join(checks.where("published").select("released_at"), "released_at", "left_semi")
    last = F.max(F.struct("line_id", "value", "footnote_codes")).alias("last")
    return published.groupBy(*OBSERVATION_KEY, "released_at").agg(last).select(*OBSERVATION_KEY, "last.value", "last.footnote_codes", "released_at", "last.line_id")


def count_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Per release, how many of its keys are new, revised or unchanged against the release before it.

    ``stored`` holds the rows published earlier.  A key's versions are few, as a release repeats
    recent periods only.
    """
    in_order = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    kept = stored.join(versions.select(*OBSERVATION_KEY).distinct(), OBSERVATION_KEY, "left_semi")
    rows = versions.select(*PUBLISHED_COLUMNS, F.lit(True).alias("new")).unionByName(kept.select(*PUBLISHED_COLUMNS, F.lit(False).alias("new")))
    compared = rows.withColumn("before", F.lag("value").over(in_order)).where("new")
    return compared.groupBy("released_at").agg(
        F.count_if(F.col("before").isNull()).alias("new_keys"),
        F.count_if(F.col("before") != F.col("value")).alias("revised_keys"),
        F.count_if(F.col("before") == F.col("value")).alias("unchanged_keys"),
    )


#: Quarters before one that its score looks at.
LOOKBACK = 12
CONFIRMED, WITHDRAWN, EMERGED = "CONFIRMED", "WITHDRAWN", "EMERGED"


def live_anomaly_review(releases: DataFrame) -> DataFrame:
    """Quarters flagged as anomalous when first released or today, with both scores.

    A quarter's first score sees its series as it was then: only quarters released by that
    time, each with the value of its last line so far.  As a score looks at ``LOOKBACK`` earlier
    quarters, each quarter and those before it are laid out as a short series of their own,
    and all short series are scored in one pass together with today's whole ones.  A series'
    quarters and their versions, bounded by the calendar, meet in one row; repeated lines are
    reduced before.
    """
    lines = readable_observations(releases, "released_at", "line_id").where(period_type("period") == QUARTERLY)
    versions = lines.groupBy(*OBSERVATION_KEY, "released_at").agg(F.max_by("value", "line_id").alias("value"))
    version = F.struct("released_at", "value")
    quarters = versions.groupBy(*OBSERVATION_KEY).agg(F.min("released_at").alias("first"), F.array_sort(F.collect_list(version)).alias("versions"))

    place = (F.col("year").cast("long") * 4 + quarter_of("period", F.lit(QUARTERLY))).alias("place")
    latest_first = F.sort_array(F.collect_list(F.struct(place, "year", "period", "first", "versions")), asc=False)
    series = quarters.groupBy("series_id").agg(latest_first.alias("quarters"))

    def value_at(quarter: Column, time: Column) -> Column:
        return F.element_at(F.filter(quarter["versions"], lambda v: v["released_at"] <= time), -1)["value"]

    def as_first_seen(quarter: Column) -> Column:
        """The quarter and those before it, as they were at its first release."""
        known = F.filter("quarters", lambda other: (other["place"] <= quarter["place"]) & (other["first"] <= quarter["first"]))
        return F.transform(
            F.slice(known, 1, LOOKBACK + 1),
            lambda other: F.struct(
                quarter["year"].alias("of_year"), quarter["period"].alias("of_period"), quarter["first"].alias("first"),
                other["year"].alias("year"), other["period"].alias("period"), value_at(other, quarter["first"]).alias("value"),
            ),
        )

    then = series.select("series_id", F.explode(F.flatten(F.transform("quarters", as_first_seen))).alias("row")).select("series_id", "row.*")
    now = quarters.select("series_id", *[F.lit(None).alias(c) for c in ("of_year", "of_period", "first")], "year", "period", F.element_at("versions", -1)["value"].alias("value"))
    part = F.struct("series_id", "of_year", "of_period", "first").alias("series_id")
    scored = score_values(then.unionByName(now).select(part, "year", "period", "value")).select("series_id.*", "year", "period", "value", "anomaly_score", "severity")

    is_now = F.col("of_year").isNull()
    scored = scored.where(is_now | ((F.col("of_year") == F.col("year")) & (F.col("of_period") == F.col("period"))))
    result = F.struct("value", "anomaly_score", "severity", F.col("severity").isin(*EVENT_SEVERITIES).alias("flagged"))
    both = scored.groupBy(*OBSERVATION_KEY).agg(F.max("first").alias("first_released_at"), F.max(F.when(~is_now, result)).alias("then"), F.max(F.when(is_now, result)).alias("now"))
    outcome = F.when(F.col("then.flagged") & F.col("now.flagged"), CONFIRMED).when(F.col("then.flagged"), WITHDRAWN).otherwise(EMERGED)
    pairs = [F.col(f"{time}.{field}").alias(f"{name}_{time}") for field, name in [("value", "value"), ("anomaly_score", "score"), ("severity", "severity")] for time in ("then", "now")]
    return both.where("then.flagged OR now.flagged").select(*OBSERVATION_KEY, "first_released_at", *pairs, outcome.alias("outcome"))
