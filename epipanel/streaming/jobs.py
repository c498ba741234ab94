"""Streaming jobs: typed ingest and aggregates kept current as reports arrive.

Each job has three parts: ``start_*`` starts the query over a drop folder with
a given output and checkpoint folder (reuse both to restart after a stop);
``read_*`` returns the current result from the output; and the job
``name(spark, tables_dir)`` runs one deployment over everything delivered so far
(``availableNow``) and returns the final result.

No aggregate has a watermark: a late row may arrive any time and must update
its own key, so state is kept per key. The keys are days (bounded by the
calendar), locations, or location-days for the dose totals, where the state
holds four counters per key instead of the joined rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.measures import contains_world, is_aggregate, pct
from epipanel.operators.quality import count_rejects
from epipanel.plans.death_trends import DEATH_TRENDS
from epipanel.plans.sql import PANEL_SQL, TYPED_DEATHS_SQL, TYPED_VACCINATIONS_SQL
from epipanel.sources.storage import new_run_dir
from epipanel.sources.tables import (
    DEATH_COUNT_COLUMNS,
    DEATH_REPORTS,
    VACCINATION_COUNT_COLUMNS,
    VACCINATION_REPORTS,
    typed_death_reports,
    typed_vaccination_reports,
)
from epipanel.streaming.sinks import KeyedLog
from epipanel.streaming.sources import report_stream


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _trigger(writer, available_now: bool, processing_time: str | None):
    """Run everything delivered so far and stop, or poll every ``processing_time``."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


# ------------------------------------------------------------- typed ingest

_TYPERS = {
    DEATH_REPORTS: (typed_death_reports, DEATH_COUNT_COLUMNS),
    VACCINATION_REPORTS: (typed_vaccination_reports, VACCINATION_COUNT_COLUMNS),
}


def start_typed_ingest(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append typed rows to ``output_dir/typed`` and rejects to ``output_dir/rejects``.

    Both are Parquet file sinks: each commits a batch's files in its own log
    together with the source offsets in its checkpoint, so every row is written
    exactly once across stops and restarts.
    """
    typer, columns = _TYPERS[table]
    rows = report_stream(spark, tables_dir, table, max_files_per_trigger)
    parts = {"typed": typer(rows), "rejects": count_rejects(rows, table, columns)}
    started = []
    for part, df in parts.items():
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{output_dir}/{part}")
            .option("checkpointLocation", f"{checkpoint_dir}/{part}")
            .outputMode("append")
        )
        started.append(_trigger(writer, available_now, processing_time).start())
    return started


def read_typed(spark: SparkSession, output_dir: str, part: str = "typed") -> DataFrame:
    """Committed rows of a typed-ingest output (``typed`` or ``rejects``)."""
    return spark.read.parquet(f"{output_dir}/{part}")


def _ingest_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    run = new_run_dir(spark, f"{table}_stream")
    _run(start_typed_ingest(spark, tables_dir, table, f"{run}/output", f"{run}/checkpoint"))
    return read_typed(spark, f"{run}/output")


def death_reports_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type death reports as they arrive; returns the typed rows written."""
    return _ingest_job(spark, tables_dir, DEATH_REPORTS)


def vaccination_reports_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type vaccination reports as they arrive; returns the typed rows written."""
    return _ingest_job(spark, tables_dir, VACCINATION_REPORTS)


# ------------------------------------------------------ daily death totals


def daily_totals_updates(deaths: DataFrame) -> DataFrame:
    """Per exact date over aggregate rows with deaths: summed cases and deaths."""
    rows = typed_death_reports(deaths).where(is_aggregate() & (F.col("new_deaths") != 0))
    return rows.groupBy("date").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))


def start_global_daily_totals(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    max_files = options.pop("max_files_per_trigger", None)
    updates = daily_totals_updates(report_stream(spark, tables_dir, DEATH_REPORTS, max_files))
    return KeyedLog(output_dir, ["date"]).start(spark, updates, checkpoint_dir, **options)


def read_global_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    current = KeyedLog(output_dir, ["date"]).current(spark)
    return current.select("date", "cases", "deaths", pct("deaths", "cases").alias("death_pct")).orderBy("date")


def global_daily_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums over aggregate rows with deaths, kept current as rows arrive."""
    run = new_run_dir(spark, "global_daily_totals_stream")
    _run([start_global_daily_totals(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")])
    return read_global_daily_totals(spark, f"{run}/output")


# ------------------------------------------------- stringency counts per day


def stringency_counts_updates(vaccinations: DataFrame) -> DataFrame:
    s = F.col("stringency_index")
    return vaccinations.groupBy(F.col("date").cast("date").alias("day")).agg(
        F.count(F.when(s <= 50, 1)).alias("n_low"),
        F.count(F.when(s > 50, 1)).alias("n_high"),
        F.count(F.when(s.isNull(), 1)).alias("n_missing"),
    )


def start_stringency_day_counts(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    max_files = options.pop("max_files_per_trigger", None)
    updates = stringency_counts_updates(report_stream(spark, tables_dir, VACCINATION_REPORTS, max_files))
    return KeyedLog(output_dir, ["day"]).start(spark, updates, checkpoint_dir, **options)


def read_stringency_day_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedLog(output_dir, ["day"]).current(spark).orderBy("day")


def stringency_day_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows at low, high and missing stringency, kept current."""
    run = new_run_dir(spark, "stringency_day_counts_stream")
    _run([start_stringency_day_counts(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")])
    return read_stringency_day_counts(spark, f"{run}/output")


# --------------------------------------------------------- milestone dates


def milestone_updates(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per region, the earliest case, death and dose dates seen so far.

    Both streams are cut to the rows that can be a milestone and projected to
    one shape, then unioned into a single aggregation keyed by location.
    """
    d = typed_death_reports(deaths)
    region = is_aggregate() & ~contains_world()
    case = F.when(F.col("new_cases") >= 1, F.col("date"))
    death = F.when(F.col("new_deaths") >= 1, F.col("date"))
    from_deaths = d.where(region & (case.isNotNull() | death.isNotNull())).select(
        "location",
        case.alias("case_date"),
        death.alias("death_date"),
        F.lit(None).cast("timestamp_ntz").alias("dose_date"),
    )
    v = typed_vaccination_reports(vaccinations)
    from_doses = v.where(region & (F.col("new_vaccinations") >= 1)).select(
        "location",
        F.lit(None).cast("timestamp_ntz").alias("case_date"),
        F.lit(None).cast("timestamp_ntz").alias("death_date"),
        F.col("date").alias("dose_date"),
    )
    return from_deaths.unionByName(from_doses).groupBy("location").agg(
        F.min("case_date").alias("first_case_date"),
        F.min("death_date").alias("first_death_date"),
        F.min("dose_date").alias("first_dose_date"),
    )


def start_milestone_dates(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    max_files = options.pop("max_files_per_trigger", None)
    updates = milestone_updates(
        report_stream(spark, tables_dir, DEATH_REPORTS, max_files),
        report_stream(spark, tables_dir, VACCINATION_REPORTS, max_files),
    )
    return KeyedLog(output_dir, ["location"]).start(spark, updates, checkpoint_dir, **options)


def read_milestone_dates(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedLog(output_dir, ["location"]).current(spark)


def milestone_dates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's first case, death and dose days, kept current."""
    run = new_run_dir(spark, "milestone_dates_stream")
    _run([start_milestone_dates(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")])
    return read_milestone_dates(spark, f"{run}/output")


# ------------------------------------------------------------ running doses


def dose_pair_updates(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location-day: counters from which the panel's dose sums follow.

    The panel pairs every aggregate death row with every vaccination row of the
    same location-day, so over its pairs the doses sum to
    ``n_death_rows * dose_sum``. Keeping these four counters per key gives the
    exact pair sums without holding either side's rows in state.
    """
    from_deaths = deaths.where(is_aggregate()).select(
        "location",
        "date",
        F.lit(1).cast("bigint").alias("d"),
        F.lit(0).cast("bigint").alias("v"),
        F.lit(None).cast("bigint").alias("doses"),
    )
    from_doses = typed_vaccination_reports(vaccinations).select(
        "location",
        "date",
        F.lit(0).cast("bigint").alias("d"),
        F.lit(1).cast("bigint").alias("v"),
        F.col("new_vaccinations").alias("doses"),
    )
    return from_deaths.unionByName(from_doses).groupBy("location", "date").agg(
        F.sum("d").alias("n_death_rows"),
        F.sum("v").alias("n_dose_rows"),
        F.sum("doses").alias("dose_sum"),
    )


def start_running_doses(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    max_files = options.pop("max_files_per_trigger", None)
    updates = dose_pair_updates(
        report_stream(spark, tables_dir, DEATH_REPORTS, max_files),
        report_stream(spark, tables_dir, VACCINATION_REPORTS, max_files),
    )
    return KeyedLog(output_dir, ["location", "date"]).start(spark, updates, checkpoint_dir, **options)


def read_running_doses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per location with panel pairs: latest day and total doses over its pairs."""
    keys = KeyedLog(output_dir, ["location", "date"]).current(spark)
    paired = keys.where((F.col("n_death_rows") > 0) & (F.col("n_dose_rows") > 0))
    return paired.groupBy("location").agg(
        F.max(F.col("date").cast("date")).alias("last_date"),
        F.sum(F.col("n_death_rows") * F.col("dose_sum")).alias("total_doses"),
    )


def running_doses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aggregate location's dose total and latest day, kept current."""
    run = new_run_dir(spark, "running_doses_stream")
    _run([start_running_doses(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")])
    return read_running_doses(spark, f"{run}/output")


# ------------------------------------------------- latest version of death trends

TREND_KEYS = ["location", "date"]


def trend_version_updates(versions: DataFrame) -> DataFrame:
    """Per location and calendar day, the latest delivered value and the delivery times seen.

    The greatest (delivery time, value) pair counts, so rows may arrive in any
    order and repeats change nothing. State holds that pair and the few distinct
    delivery times of each day.
    """
    latest = F.max(F.struct("delivered_at", "new_deaths_smoothed"))
    return versions.groupBy("location", F.col("date").cast("date").alias("date")).agg(
        latest["new_deaths_smoothed"].alias("new_deaths_smoothed"),
        latest["delivered_at"].alias("delivered_at"),
        F.size(F.collect_set("delivered_at")).cast("bigint").alias("n_versions"),
    )


def start_death_trends(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    max_files = options.pop("max_files_per_trigger", None)
    updates = trend_version_updates(report_stream(spark, tables_dir, DEATH_TRENDS, max_files))
    return KeyedLog(output_dir, TREND_KEYS).start(spark, updates, checkpoint_dir, **options)


def read_death_trends(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedLog(output_dir, TREND_KEYS).current(spark)


def death_trends_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every location-day's smoothed deaths, kept current."""
    run = new_run_dir(spark, "death_trends_stream")
    _run([start_death_trends(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")])
    return read_death_trends(spark, f"{run}/output")


# Reference SQL for the final results, which equal batch queries over all rows.
STRINGENCY_DAY_COUNTS_STREAM_SQL = """
SELECT CAST(date AS DATE) AS day,
       count(*) FILTER (WHERE stringency_index <= 50) AS n_low,
       count(*) FILTER (WHERE stringency_index > 50) AS n_high,
       count(*) FILTER (WHERE stringency_index IS NULL) AS n_missing
FROM vaccination_reports GROUP BY 1 ORDER BY 1"""

MILESTONE_DATES_STREAM_SQL = f"""
WITH d AS ({TYPED_DEATHS_SQL}), v AS ({TYPED_VACCINATIONS_SQL}),
e AS (
  SELECT location, CASE WHEN new_cases >= 1 THEN date END AS c,
         CASE WHEN new_deaths >= 1 THEN date END AS x, NULL::TIMESTAMP AS s
  FROM d WHERE continent IS NULL AND lower(location) NOT LIKE '%world%'
  UNION ALL
  SELECT location, NULL, NULL, CASE WHEN new_vaccinations >= 1 THEN date END
  FROM v WHERE continent IS NULL AND lower(location) NOT LIKE '%world%')
SELECT location, min(c) AS first_case_date, min(x) AS first_death_date, min(s) AS first_dose_date
FROM e GROUP BY location
HAVING min(c) IS NOT NULL OR min(x) IS NOT NULL OR min(s) IS NOT NULL"""

RUNNING_DOSES_STREAM_SQL = f"""
SELECT location, max(CAST(date AS DATE)) AS last_date,
       CAST(sum(new_vaccinations) AS BIGINT) AS total_doses
FROM ({PANEL_SQL}) p WHERE continent IS NULL GROUP BY location"""

DEATH_TRENDS_STREAM_SQL = """
WITH n AS (
  SELECT location, CAST(date AS DATE) AS date, count(DISTINCT delivered_at) AS n_versions
  FROM death_trends GROUP BY ALL),
l AS (
  SELECT location, CAST(date AS DATE) AS date, new_deaths_smoothed, delivered_at FROM death_trends
  QUALIFY row_number() OVER (PARTITION BY location, CAST(date AS DATE)
                             ORDER BY delivered_at DESC, new_deaths_smoothed DESC NULLS LAST) = 1)
SELECT l.location, l.date, new_deaths_smoothed, delivered_at, n_versions
FROM l JOIN n ON l.location = n.location AND l.date = n.date"""
