"""Corrected daily counts and surge alerts on series written by hand."""

from __future__ import annotations

import datetime as dt
from epipanel.streaming.alerts import location_alerts

DEATHS = "location string, date timestamp_ntz, total_cases double, total_deaths bigint"


def test_alerts_of_one_location():
    withdrawn = float("-inf")
    assert location_alerts({0: 1.0, 1: 1.0, 7: 2.0, 8: 2.0}) == {(7, "doubled"): 2.0, (22, "silent"): None}
    assert location_alerts({0: 0.9, 7: 5.0}) == {(21, "silent"): None}
    assert location_alerts({0: 1.0, 7: withdrawn, 21: 1.0}) == {(35, "silent"): None}
    assert location_alerts({0: 1.0, 15: 1.0}) == {(14, "silent"): None, (29, "silent"): None}
