"""The location-day panel: death reports paired with vaccination reports.

Each death report row pairs with every vaccination report row of exactly equal
``location`` (case, accents and blanks matter) and ``date`` timestamp; rows
without a partner drop out, and repeated rows multiply. ``continent`` and
``population`` come from the death reports.

The pairing is an inner equi-join of two fact tables, so Spark hash-partitions
both sides on (location, date) and sort-merge joins them; neither side is ever
broadcast, since both grow with the data. Analyses select only the columns they
need and Catalyst prunes the rest out of both scans; filters on either side's
columns are pushed below the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEATH_SIDE = (
    "location",
    "date",
    "continent",
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
)
VACCINATION_SIDE = (
    "new_vaccinations",
    "stringency_index",
    "population_density",
    "cardiovasc_death_rate",
)
KEY = ["location", "date"]


def location_day_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Typed deaths joined to typed vaccinations on exact (location, date)."""
    d = deaths.select(*DEATH_SIDE)
    v = vaccinations.select(*KEY, *VACCINATION_SIDE)
    return d.join(v, KEY, "inner")


def panel_with_running_doses(
    deaths: DataFrame, vaccinations: DataFrame, where: Column | None = None
) -> DataFrame:
    """Panel rows (optionally only those whose death-report side meets ``where``)
    plus ``running_doses``: the sum of new_vaccinations over the kept panel rows
    of the same location dated no later. Equal dates share one total; NULLs are
    skipped, so the total is NULL until the first dose.

    The window never runs over the joined rows. Over the panel's pairs, one
    location-day's doses sum to (death rows that day) x (dose sum that day), so
    both tables are first reduced to one row per location-day, in one shape and
    with partial aggregation before the shuffle, and the running sum is a window
    over those per-day rows. A window partition is therefore bounded by the
    calendar however many rows one location holds, and only narrow per-day rows
    move. The totals join back to the pairs on (location, date), an equi-join
    whose hot keys adaptive execution can split. ``where`` may only use
    death-report columns; doses of locations without a kept row are left out
    before anything is shuffled.
    """
    if where is None:
        d, v = deaths, vaccinations
    else:
        d = deaths.where(where)
        v = doses_of_locations(vaccinations, d)
    return location_day_panel(d, v).join(running_dose_totals(d, v), KEY, "inner")


def doses_of_locations(vaccinations: DataFrame, deaths: DataFrame) -> DataFrame:
    """The vaccination rows of locations that ``deaths`` names.

    Only the distinct names are broadcast, not report rows. Worth it where
    ``deaths`` keeps few locations, such as the aggregates.
    """
    return vaccinations.join(F.broadcast(deaths.select("location").distinct()), "location", "left_semi")


def running_dose_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per panel location-day with the running dose total of
    ``panel_with_running_doses``: (location, date, running_doses)."""
    no_doses = F.lit(None).cast(vaccinations.schema["new_vaccinations"].dataType)
    reports = deaths.select(*KEY, F.lit(1).alias("_death"), F.lit(0).alias("_dose"), no_doses.alias("_doses")).union(
        vaccinations.select(*KEY, F.lit(0), F.lit(1), "new_vaccinations")
    )
    per_day = (
        reports.where("location is not null and date is not null")
        .groupBy(*KEY)
        .agg(F.sum("_death").alias("_death_rows"), F.max("_dose").alias("_dose"), F.sum("_doses").alias("_dose_sum"))
        .where("_death_rows > 0 and _dose > 0")
    )
    w = (
        Window.partitionBy("location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select(*KEY, F.sum(F.col("_death_rows") * F.col("_dose_sum")).over(w).alias("running_doses"))


def running_doses_by_population(deaths: DataFrame, vaccinations: DataFrame, *day_values: Column) -> DataFrame:
    """One row per panel location-day and distinct population, with ``running_doses``.

    Each table is read once and there is one join: death rows are counted per
    location, day and population, and doses are summed per day (beside
    ``day_values``, further aggregates of the vaccination rows). Populations of
    one day are peers in the running sum, so they share one total.
    """
    death_days = deaths.groupBy(*KEY, "population").agg(F.count(F.lit(1)).alias("_death_rows"))
    dose_days = vaccinations.groupBy(*KEY).agg(F.sum("new_vaccinations").alias("_dose_sum"), *day_values)
    w = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col("_death_rows") * F.col("_dose_sum")).over(w)
    return death_days.join(dose_days, KEY, "inner").withColumn("running_doses", total).drop("_death_rows", "_dose_sum")
