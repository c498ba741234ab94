"""Alerts raised while smoothed deaths stream in: deaths that double, and locations that fall silent.

Each location's state holds the latest delivered version of its days, which the
calendar bounds. A batch recomputes the alerts of the locations it touches and
passes on what changed, so late and revised rows add alerts and withdraw them,
and the order of arrival doesn't matter.

Whether a location is silent also depends on how far the others have got. Its
alert is therefore prepared as soon as its last row arrives, and shows once any
location reports for the alert's day or a later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epipanel.plans.days import calendar_day
from epipanel.plans.death_trends import DEATH_TRENDS
from epipanel.sources.storage import new_run_dir
from epipanel.streaming.sinks import KeyedLog
from epipanel.streaming.sources import report_stream

#: Days over which deaths have to double, and the least value that can.
DOUBLING_DAYS, LEAST_DEATHS = 7, 1
#: Days in a row without any row that make a location silent.
SILENT_DAYS = 14

ALERT_KEYS = ("location", "date", "kind")
_ALERTS = "location string, day int, kind string, new_deaths_smoothed double, raised boolean"
_STATE = "days array<int>, delivered array<bigint>, deaths array<double>"
#: Stands for a withdrawn value: a value of the same delivery time overrules it.
_WITHDRAWN = float("-inf")

Versions = dict[int, tuple[int, float]]


def location_alerts(deaths: dict[int, float]) -> dict[tuple[int, str], float | None]:
    """The alerts of one location by day and kind, from its value on each day that has a row."""

    def doubled(day: int) -> bool:
        before = deaths.get(day - DOUBLING_DAYS, _WITHDRAWN)
        return before >= LEAST_DEATHS and deaths.get(day, _WITHDRAWN) >= 2 * before

    alerts = {(day, "doubled"): value for day, value in deaths.items() if doubled(day) and not doubled(day - 1)}
    for day in deaths:
        if not any(day + i in deaths for i in range(1, SILENT_DAYS + 1)):
            alerts[day + SILENT_DAYS, "silent"] = None
    return alerts


def add_versions(known: Versions, rows: pd.DataFrame) -> Versions:
    """``known`` with every day of ``rows`` at its latest delivery, the largest value among equals."""
    rows = rows.assign(delivered_at=rows["delivered_at"].astype("datetime64[us]").astype("int64"))
    rows = rows.fillna({"new_deaths_smoothed": _WITHDRAWN}).sort_values(["delivered_at", "new_deaths_smoothed"])
    latest = rows.drop_duplicates("day", keep="last")
    merged = dict(known)
    for day, *version in zip(latest["day"].tolist(), latest["delivered_at"].tolist(), latest["new_deaths_smoothed"].tolist(), strict=True):
        merged[day] = max(merged.get(day, tuple(version)), tuple(version))
    return merged


def _changed_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one location that this batch raises, changes or withdraws."""
    known: Versions = {}
    if state.exists:
        days, delivered, deaths = state.get
        known = dict(zip(days, zip(delivered, deaths, strict=True), strict=True))
    versions = known
    for rows in batches:
        versions = add_versions(versions, rows)
    state.update((list(versions), [at for at, _ in versions.values()], [value for _, value in versions.values()]))

    before, now = (location_alerts({day: value for day, (_, value) in v.items()}) for v in (known, versions))
    changes = [(key[0], *alert, value, True) for alert, value in now.items() if alert not in before or before[alert] != value]
    changes += [(key[0], *alert, None, False) for alert in before.keys() - now.keys()]
    if changes:
        found = pd.DataFrame(changes, columns=["location", "day", "kind", "new_deaths_smoothed", "raised"])
        yield found.astype({"new_deaths_smoothed": "float64"})


def alert_changes(versions: DataFrame) -> DataFrame:
    """The stream of alerts raised (``raised``) and withdrawn (not ``raised``) for a stream of deliveries."""
    rows = versions.select("location", F.unix_date(calendar_day()).alias("day"), "delivered_at", "new_deaths_smoothed")
    changes = rows.groupBy("location").applyInPandasWithState(
        _changed_alerts, _ALERTS, _STATE, "update", GroupStateTimeout.NoTimeout
    )
    return changes.select("location", F.date_from_unix_date("day").alias("date"), "kind", "new_deaths_smoothed", "raised")


def start_surge_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    """Raise alerts into ``output_dir``; start again with both folders to go on after a stop."""
    max_files = options.pop("max_files_per_trigger", None)
    changes = alert_changes(report_stream(spark, tables_dir, DEATH_TRENDS, max_files))
    return KeyedLog(output_dir, ALERT_KEYS).start(spark, changes, checkpoint_dir, **options)


def read_surge_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alerts that stand now."""
    alerts = KeyedLog(output_dir, ALERT_KEYS).current(spark).where("raised").drop("raised")
    # The location with the latest row of all has the latest silence prepared.
    last_silence = alerts.where("kind = 'silent'").agg(F.max("date")).first()[0]
    return alerts.where(F.date_add("date", SILENT_DAYS) <= F.lit(last_silence).cast("date"))


def surge_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for deaths that doubled within a week and for locations silent for 14 days."""
    run = new_run_dir(spark, "surge_alerts_stream")
    query = start_surge_alerts(spark, tables_dir, f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return read_surge_alerts(spark, f"{run}/output")


SURGE_ALERTS_STREAM_SQL = f"""
WITH v AS (
  SELECT location, CAST(date AS DATE) AS date, new_deaths_smoothed AS deaths FROM death_trends
  QUALIFY row_number() OVER (PARTITION BY location, CAST(date AS DATE)
                             ORDER BY delivered_at DESC, new_deaths_smoothed DESC NULLS LAST) = 1),
doubled AS (
  SELECT n.location, n.date, n.deaths
  FROM v n JOIN v b ON b.location = n.location AND b.date = n.date - {DOUBLING_DAYS}
  WHERE b.deaths >= {LEAST_DEATHS} AND n.deaths >= 2 * b.deaths),
gaps AS (
  SELECT location, date, lead(date) OVER (PARTITION BY location ORDER BY date) AS following FROM v)
SELECT location, date, 'doubled' AS kind, deaths AS new_deaths_smoothed FROM doubled d
WHERE NOT EXISTS (FROM doubled y WHERE y.location = d.location AND y.date = d.date - 1)
UNION ALL
SELECT location, date + {SILENT_DAYS}, 'silent', NULL FROM gaps
WHERE coalesce(following > date + {SILENT_DAYS}, true) AND date + {SILENT_DAYS} <= (SELECT max(date) FROM v)"""
