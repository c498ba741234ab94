"""Lockdown stringency: strictest and most lenient countries, day counts per
band, cohorts of days above and at most 50, and their comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.measures import is_country, pct, ratio
from epipanel.operators.fitting import least_squares_one, pearson
from epipanel.operators.panel import location_day_panel
from epipanel.plans.sql import PANEL_SQL
from epipanel.sources.tables import read_vaccination_reports, typed_deaths, typed_vaccinations

# The band boundary: stringency above 50 is high, at most 50 is low.
BAND_LIMIT = 50.0
TOP_K = 10
# Labels as published: the low-band means carry 'Over 50' and the high-band
# means 'Under 50'. ``correct_labels=True`` labels each by its own band.
OVER_LABEL, UNDER_LABEL = "Over 50", "Under 50"


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_day_panel(typed_deaths(spark, tables_dir), typed_vaccinations(spark, tables_dir))


def complete_country_days() -> Column:
    """Country panel rows with stringency, death total and population all present."""
    return (
        is_country()
        & F.col("stringency_index").isNotNull()
        & F.col("total_deaths").isNotNull()
        & F.col("population").isNotNull()
    )


def _death_ratio() -> Column:
    """Largest death total over largest population, a fraction."""
    return ratio(F.max("total_deaths"), F.max("population"))


def stringency_ranking(panel_rows: DataFrame) -> DataFrame:
    """Per country over complete days with new cases: peak stringency, first
    such day, and deaths per head rounded to 7 places."""
    return (
        panel_rows.where(complete_country_days() & (F.col("new_cases") >= 1))
        .groupBy("location")
        .agg(
            F.max("stringency_index").alias("peak_stringency"),
            F.min("date").alias("first_qualifying_date"),
            F.round(_death_ratio(), 7).alias("death_ratio"),
        )
    )


def top_stringency(panel_rows: DataFrame, highest: bool = True, k: int = TOP_K) -> DataFrame:
    """The k countries with the highest (or lowest) peak stringency, ties by
    location. The limit directly follows the sort, so Spark keeps only k rows
    per task (TakeOrderedAndProject) instead of sorting everything."""
    peak = F.desc("peak_stringency") if highest else F.asc("peak_stringency")
    return stringency_ranking(panel_rows).orderBy(peak, F.asc("location")).limit(k)


def most_stringent(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k countries with the highest peak stringency (ties by location)."""
    return top_stringency(_panel(spark, tables_dir), highest=True, k=k)


def least_stringent(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k countries whose peak stringency is lowest (ties by location)."""
    return top_stringency(_panel(spark, tables_dir), highest=False, k=k)


def stringency_day_count(vaccinations: DataFrame, high: bool) -> DataFrame:
    """One row: report rows, all scopes, above 50 (high) or at most 50."""
    s = F.col("stringency_index")
    band = s > BAND_LIMIT if high else s <= BAND_LIMIT
    return vaccinations.where(band).agg(F.count(F.lit(1)).alias("n_rows"))


def low_stringency_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringency_day_count(read_vaccination_reports(spark, tables_dir), high=False)


def high_stringency_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringency_day_count(read_vaccination_reports(spark, tables_dir), high=True)


def band_summary(panel_rows: DataFrame) -> DataFrame:
    """Per country and band: peak stringency and deaths per head over that
    band's complete days. Both cohorts come from this one aggregation."""
    band = F.when(F.col("stringency_index") > BAND_LIMIT, "over_50").otherwise("at_most_50")
    return (
        panel_rows.where(complete_country_days())
        .withColumn("band", band)
        .groupBy("location", "band")
        .agg(F.max("stringency_index").alias("peak_stringency"), _death_ratio().alias("death_ratio"))
    )


def stringency_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_summary(_panel(spark, tables_dir))


def cohort(panel_rows: DataFrame, high: bool) -> DataFrame:
    """Countries over their days above 50 (high) or at most 50."""
    s = F.col("stringency_index")
    band = s > BAND_LIMIT if high else s <= BAND_LIMIT
    return (
        panel_rows.where(complete_country_days() & band)
        .groupBy("location")
        .agg(F.max("stringency_index").alias("peak_stringency"), _death_ratio().alias("death_ratio"))
    )


def high_stringency_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort(_panel(spark, tables_dir), high=True)


def low_stringency_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort(_panel(spark, tables_dir), high=False)


def compare_cohorts(panel_rows: DataFrame, correct_labels: bool = False) -> DataFrame:
    """Two rows: mean peak stringency and mean deaths per head of each cohort.

    One global aggregate over the band summary holds the means of both bands, so
    the panel is read once, and an empty cohort still yields a row of NULLs.
    """
    over, under = F.col("band") == "over_50", F.col("band") == "at_most_50"
    order = [(over, OVER_LABEL), (under, UNDER_LABEL)] if correct_labels else [(under, OVER_LABEL), (over, UNDER_LABEL)]
    means = [
        F.struct(
            F.lit(label).alias("cohort"),
            F.avg(F.when(band, F.col("peak_stringency"))).alias("mean_stringency"),
            F.avg(F.when(band, F.col("death_ratio"))).alias("mean_death_ratio"),
        )
        for band, label in order
    ]
    return band_summary(panel_rows).agg(F.array(*means).alias("rows")).select(F.inline("rows"))


def stringency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort means with the labels as published (swapped)."""
    return compare_cohorts(_panel(spark, tables_dir))


def stringency_comparison_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort means, each labelled by its own band."""
    return compare_cohorts(_panel(spark, tables_dir), correct_labels=True)


def stringency_infection_r(panel_rows: DataFrame) -> DataFrame:
    """Pearson correlation of peak stringency and infected share across countries."""
    per_location = (
        panel_rows.where(is_country())
        .groupBy("location")
        .agg(
            F.max("stringency_index").alias("s"),
            pct(F.max("total_cases"), F.max("population")).alias("p"),
        )
    )
    return pearson(per_location, "s", "p", "n_locations", "pearson_r")


def stringency_infection_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringency_infection_r(_panel(spark, tables_dir))


def stringency_death_fit(panel_rows: DataFrame) -> DataFrame:
    """Straight-line fit of deaths per head on peak stringency, all countries."""
    # The fit uses the unrounded ratio, not the one rounded for the top-k lists.
    per_location = (
        panel_rows.where(complete_country_days() & (F.col("new_cases") >= 1))
        .groupBy("location")
        .agg(F.max("stringency_index").alias("x"), _death_ratio().alias("y"))
    )
    return least_squares_one(per_location, "x", "y")


def stringency_death_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringency_death_fit(_panel(spark, tables_dir))


_COMPLETE_SQL = """continent IS NOT NULL AND stringency_index IS NOT NULL
  AND total_deaths IS NOT NULL AND population IS NOT NULL"""

_RANKING_SQL = f"""
SELECT location, max(stringency_index) AS peak_stringency, min(date) AS first_qualifying_date,
       CAST(round(CAST(max(total_deaths) / NULLIF(max(population), 0) AS DECIMAL(38, 18)), 7)
            AS DOUBLE) AS death_ratio
FROM ({PANEL_SQL}) p WHERE {_COMPLETE_SQL} AND new_cases >= 1 GROUP BY location"""

MOST_STRINGENT_SQL = _RANKING_SQL + "\nORDER BY peak_stringency DESC, location LIMIT 10"
LEAST_STRINGENT_SQL = _RANKING_SQL + "\nORDER BY peak_stringency, location LIMIT 10"

LOW_STRINGENCY_DAYS_SQL = """
SELECT count(*) AS n_rows FROM vaccination_reports WHERE stringency_index <= 50"""
HIGH_STRINGENCY_DAYS_SQL = """
SELECT count(*) AS n_rows FROM vaccination_reports WHERE stringency_index > 50"""


def _cohort_sql(band: str) -> str:
    return f"""
SELECT location, max(stringency_index) AS peak_stringency,
       max(total_deaths) / NULLIF(max(population), 0) AS death_ratio
FROM ({PANEL_SQL}) p WHERE {_COMPLETE_SQL} AND {band} GROUP BY location"""


HIGH_STRINGENCY_COHORT_SQL = _cohort_sql("stringency_index > 50")
LOW_STRINGENCY_COHORT_SQL = _cohort_sql("stringency_index <= 50")

STRINGENCY_BAND_SUMMARY_SQL = f"""
SELECT location, CASE WHEN stringency_index > 50 THEN 'over_50' ELSE 'at_most_50' END AS band,
       max(stringency_index) AS peak_stringency,
       max(total_deaths) / NULLIF(max(population), 0) AS death_ratio
FROM ({PANEL_SQL}) p WHERE {_COMPLETE_SQL} GROUP BY 1, 2"""


def _comparison_sql(over_cohort: str, under_cohort: str) -> str:
    return f"""
SELECT 'Over 50' AS cohort, avg(peak_stringency) AS mean_stringency,
       avg(death_ratio) AS mean_death_ratio FROM ({over_cohort})
UNION ALL
SELECT 'Under 50', avg(peak_stringency), avg(death_ratio) FROM ({under_cohort})"""


STRINGENCY_COMPARISON_SQL = _comparison_sql(LOW_STRINGENCY_COHORT_SQL, HIGH_STRINGENCY_COHORT_SQL)
STRINGENCY_COMPARISON_CORRECTED_SQL = _comparison_sql(
    HIGH_STRINGENCY_COHORT_SQL, LOW_STRINGENCY_COHORT_SQL
)

STRINGENCY_INFECTION_CORRELATION_SQL = f"""
WITH g AS (
  SELECT location, max(stringency_index) AS s,
         max(total_cases) / NULLIF(max(population), 0) * 100 AS p
  FROM ({PANEL_SQL}) q WHERE continent IS NOT NULL GROUP BY location)
SELECT count(*) AS n_locations,
       CASE WHEN count(*) >= 2 AND var_pop(s) > 0 AND var_pop(p) > 0 THEN corr(s, p) END
         AS pearson_r
FROM g WHERE s IS NOT NULL AND p IS NOT NULL"""

STRINGENCY_DEATH_REGRESSION_SQL = f"""
WITH g AS (
  SELECT location, max(stringency_index) AS x,
         max(total_deaths) / NULLIF(max(population), 0) AS y
  FROM ({PANEL_SQL}) q WHERE {_COMPLETE_SQL} AND new_cases >= 1 GROUP BY location),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
             covar_pop(x, y) AS cxy FROM g WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n AS n_locations,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r_squared
FROM s"""
