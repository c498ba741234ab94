"""Hand-checked results where location-days repeat and are revised.

The rows are made up for the test. On 2 March, Alder has two death rows with
different populations and three vaccination rows, two of them equal.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import days
from tests.golden import DEATHS_SCHEMA, REGISTER_SCHEMA, VACC_SCHEMA


@pytest.fixture(scope="module")
def repeated(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("repeated"))

    def deaths(place, continent, day, population, total_cases, new_cases, new_deaths):
        date = dt.datetime(2021, 3, day)
        return (place, continent, place, date, population, total_cases, new_cases, new_deaths, new_deaths, None, None)

    def doses(place, continent, day, new, stringency, people=None):
        return (place, continent, place, dt.datetime(2021, 3, day), None, people, new, stringency, 10.0, None, None)

    d = [
        deaths("Alder", "North", 1, 100.0, 10.0, 10.0, "1"),
        deaths("Alder", "North", 2, 100.0, 20.0, 10.0, "n/a"),
        deaths("Alder", "North", 2, 200.0, 18.0, 10.0, "2"),
        deaths("Alder", "North", 3, 200.0, 15.0, 0.0, "12\n"),
        deaths("North", None, 1, 1000.0, 0.0, 0.0, None),
        deaths("North", None, 2, 1000.0, 5.0, 5.0, "0"),
        deaths("North", None, 3, 1000.0, 6.0, 1.0, "1"),
    ]
    v = [
        doses("Alder", "North", 1, "1", 40.0, 1.0),
        doses("Alder", "North", 2, "5", 60.0, 4.0),
        doses("Alder", "North", 2, "5", 60.0, 4.0),
        doses("Alder", "North", 2, "7", 60.0, 6.0),
        doses("Alder", "North", 3, None, 30.0),
        doses("North", None, 3, " 4 ", None),
    ]
    spark.createDataFrame(d, DEATHS_SCHEMA).write.parquet(f"{folder}/death_reports.parquet")
    spark.createDataFrame(v, VACC_SCHEMA).write.parquet(f"{folder}/vaccination_reports.parquet")
    spark.createDataFrame([(1, "Alder", "Alder", "North", "country")], REGISTER_SCHEMA).write.parquet(f"{folder}/location_register.parquet")
    return folder


def test_day_analyses(spark, repeated):
    falls = [tuple(r) for r in days.falling_totals(spark, repeated).collect()]
    assert falls == [("Alder", dt.date(2021, 3, 3), "total_cases", 15.0, 20.0)]
    reaction = days.lockdown_reaction_time(spark, repeated).first()
    assert (reaction.location, reaction.reaction_days, reaction.infection_pct) == ("Alder", 1, pytest.approx(10.0))
    rise = days.tightening_effect(spark, repeated).first()
    assert (rise.date.day, rise.stringency_before, rise.stringency_after, rise.rate_before) == (2, 40.0, 60.0, None)
