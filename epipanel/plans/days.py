"""Analyses over days: one value per location and calendar day, then a look along each series.

Repeated and revised rows collapse with partial aggregation before the shuffle,
so what follows works on rows whose number per location is bounded by the
calendar, whatever the delivery repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.measures import is_country, pct
from epipanel.plans.sql import TYPED_DEATHS_SQL
from epipanel.plans.stringency import BAND_LIMIT
from epipanel.sources.tables import (
    DEATH_REPORTS,
    check_columns,
    read_death_reports,
    read_vaccination_reports,
    typed_deaths,
)

RATE_COLUMNS = {"reproduction_rate": T.DoubleType()}
#: Calendar days before and after a tightening over which rates are averaged.
RATE_DAYS = 14


def calendar_day() -> Column:
    return F.col("date").cast("date")


def falls_below_peak(deaths: DataFrame) -> DataFrame:
    """Days whose cumulative cases or deaths lie below an earlier day's.

    One pass over each location's days keeps the running peak of both measures;
    days without a value neither count nor break the series.
    """
    days = deaths.groupBy("location", calendar_day().alias("date")).agg(
        F.max("total_cases").alias("total_cases"), F.max("total_deaths").cast("double").alias("total_deaths")
    )
    earlier = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.max(m).over(earlier).alias("earlier_peak"))
        for m in ("total_cases", "total_deaths")
    ]
    return days.select("location", "date", F.array(*measures).alias("m")).select("location", "date", F.inline("m")).where(
        "value < earlier_peak"
    )


def falling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which taking the highest total so far overstates cases or deaths."""
    return falls_below_peak(typed_deaths(spark, tables_dir))


def reaction_times(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country with a case: first case day, first strict day, days between, share infected.

    Each table is reduced to one row per location by a single aggregation, and
    the two meet in one join. Measures that came first give negative days.
    """
    day = calendar_day()
    cases = (
        deaths.where(is_country())
        .groupBy("location")
        .agg(
            F.min(F.when(F.col("new_cases") >= 1, day)).alias("first_case_date"),
            pct(F.max("total_cases"), F.max("population")).alias("infection_pct"),
        )
        .where("first_case_date is not null")
    )
    strict = vaccinations.where(F.col("stringency_index") > BAND_LIMIT).groupBy("location").agg(F.min(day).alias("first_strict_date"))
    return cases.join(strict, "location", "left").select(
        "location",
        "first_case_date",
        "first_strict_date",
        F.datediff("first_strict_date", "first_case_date").alias("reaction_days"),
        "infection_pct",
    )


def lockdown_reaction_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly each country shut down after its first case."""
    return reaction_times(read_death_reports(spark, tables_dir), read_vaccination_reports(spark, tables_dir))


def tightenings(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Days on which a country's stringency rose above 50, with the mean reproduction
    rate over the 14 calendar days before and after.

    Both tables are brought to one shape and reduced together, so there is one
    shuffle by location-day and one by location.
    """
    day = calendar_day().alias("date")
    rates = deaths.where(is_country()).select(
        "location", day, F.col("reproduction_rate").alias("rate"), F.lit(None).cast("double").alias("stringency"), F.lit(1).alias("country")
    )
    measures = vaccinations.where("stringency_index is not null").select(
        "location", day, F.lit(None).cast("double").alias("rate"), F.col("stringency_index").alias("stringency"), F.lit(0).alias("country")
    )
    days = rates.union(measures).groupBy("location", "date").agg(
        *[F.max(c).alias(c) for c in ("rate", "stringency", "country")]
    )
    location = Window.partitionBy("location")
    by_day = location.orderBy(F.unix_date("date"))
    before = F.last("stringency", ignorenulls=True).over(location.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    looked_at = days.select(
        "location",
        "date",
        before.alias("stringency_before"),
        F.col("stringency").alias("stringency_after"),
        F.avg("rate").over(by_day.rangeBetween(-RATE_DAYS, -1)).alias("rate_before"),
        F.avg("rate").over(by_day.rangeBetween(1, RATE_DAYS)).alias("rate_after"),
        F.max("country").over(location).alias("country"),
    )
    rose = (F.col("stringency_after") > BAND_LIMIT) & (F.col("stringency_before") <= BAND_LIMIT)
    return looked_at.where(rose & (F.col("country") == 1)).drop("country")


def tightening_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the spread slows once a country tightens its measures."""
    deaths = check_columns(read_death_reports(spark, tables_dir), RATE_COLUMNS, DEATH_REPORTS)
    return tightenings(deaths, read_vaccination_reports(spark, tables_dir))


FALLING_TOTALS_SQL = f"""
WITH days AS (
  SELECT location, CAST(date AS DATE) AS date, 'total_cases' AS measure, max(total_cases) AS value
  FROM death_reports GROUP BY ALL HAVING max(total_cases) IS NOT NULL
  UNION ALL
  SELECT location, CAST(date AS DATE), 'total_deaths', CAST(max(total_deaths) AS DOUBLE)
  FROM ({TYPED_DEATHS_SQL}) GROUP BY ALL HAVING max(total_deaths) IS NOT NULL)
SELECT a.location, a.date, a.measure, a.value, max(b.value) AS earlier_peak
FROM days a JOIN days b ON a.location = b.location AND a.measure = b.measure AND b.date < a.date
GROUP BY ALL HAVING a.value < max(b.value)"""

LOCKDOWN_REACTION_TIME_SQL = """
WITH c AS (
  SELECT location, min(CAST(date AS DATE)) FILTER (WHERE new_cases >= 1) AS first_case_date,
         max(total_cases) / NULLIF(max(population), 0) * 100 AS infection_pct
  FROM death_reports WHERE continent IS NOT NULL GROUP BY location),
s AS (
  SELECT location, min(CAST(date AS DATE)) AS first_strict_date
  FROM vaccination_reports WHERE stringency_index > 50 GROUP BY location)
SELECT c.location, first_case_date, first_strict_date,
       CAST(date_diff('day', first_case_date, first_strict_date) AS INTEGER) AS reaction_days, infection_pct
FROM c LEFT JOIN s ON c.location = s.location WHERE first_case_date IS NOT NULL"""

TIGHTENING_EFFECT_SQL = """
WITH s AS (
  SELECT location, CAST(date AS DATE) AS date, max(stringency_index) AS v
  FROM vaccination_reports WHERE stringency_index IS NOT NULL GROUP BY ALL),
r AS (
  SELECT location, CAST(date AS DATE) AS date, max(reproduction_rate) AS v
  FROM death_reports WHERE continent IS NOT NULL GROUP BY ALL),
t AS (SELECT location, date, lag(v) OVER (PARTITION BY location ORDER BY date) AS b, v AS a FROM s)
SELECT location, date, b AS stringency_before, a AS stringency_after,
       (SELECT avg(v) FROM r WHERE r.location = t.location AND r.date BETWEEN t.date - 14 AND t.date - 1) AS rate_before,
       (SELECT avg(v) FROM r WHERE r.location = t.location AND r.date BETWEEN t.date + 1 AND t.date + 14) AS rate_after
FROM t WHERE a > 50 AND b <= 50 AND location IN (SELECT location FROM r)"""
