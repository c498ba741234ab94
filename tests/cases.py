"""Every job with a reference SQL statement, for the comparison tests."""

from epipanel.plans import (
    days,
    stringency,
)
from epipanel.plans.sql import TYPED_DEATHS_SQL, TYPED_VACCINATIONS_SQL
from epipanel.streaming import alerts
from epipanel.streaming import jobs as streams

WITH_SQL = {
    "most_stringent": (stringency.most_stringent, stringency.MOST_STRINGENT_SQL),
    "least_stringent": (stringency.least_stringent, stringency.LEAST_STRINGENT_SQL),
    "low_stringency_days": (stringency.low_stringency_days, stringency.LOW_STRINGENCY_DAYS_SQL),
    "high_stringency_days": (stringency.high_stringency_days, stringency.HIGH_STRINGENCY_DAYS_SQL),
    "high_stringency_cohort": (stringency.high_stringency_cohort, stringency.HIGH_STRINGENCY_COHORT_SQL),
    "low_stringency_cohort": (stringency.low_stringency_cohort, stringency.LOW_STRINGENCY_COHORT_SQL),
    "stringency_comparison": (stringency.stringency_comparison, stringency.STRINGENCY_COMPARISON_SQL),
    "stringency_comparison_corrected": (
        stringency.stringency_comparison_corrected,
        stringency.STRINGENCY_COMPARISON_CORRECTED_SQL,
    ),
    "stringency_band_summary": (stringency.stringency_band_summary, stringency.STRINGENCY_BAND_SUMMARY_SQL),
    "stringency_infection_correlation": (
        stringency.stringency_infection_correlation,
        stringency.STRINGENCY_INFECTION_CORRELATION_SQL,
    ),
    "stringency_death_regression": (
        stringency.stringency_death_regression,
        stringency.STRINGENCY_DEATH_REGRESSION_SQL,
    ),
    "falling_totals": (days.falling_totals, days.FALLING_TOTALS_SQL),
    "lockdown_reaction_time": (days.lockdown_reaction_time, days.LOCKDOWN_REACTION_TIME_SQL),
    "tightening_effect": (days.tightening_effect, days.TIGHTENING_EFFECT_SQL),
    "death_reports_stream_ingest": (streams.death_reports_stream_ingest, TYPED_DEATHS_SQL),
    "vaccination_reports_stream_ingest": (streams.vaccination_reports_stream_ingest, TYPED_VACCINATIONS_SQL),
    "running_doses_stream": (streams.running_doses_stream, streams.RUNNING_DOSES_STREAM_SQL),
    "milestone_dates_stream": (streams.milestone_dates_stream, streams.MILESTONE_DATES_STREAM_SQL),
    "surge_alerts_stream": (alerts.surge_alerts_stream, alerts.SURGE_ALERTS_STREAM_SQL),
    "death_trends_stream": (streams.death_trends_stream, streams.DEATH_TRENDS_STREAM_SQL),
    "stringency_day_counts_stream": (
        streams.stringency_day_counts_stream,
        streams.STRINGENCY_DAY_COUNTS_STREAM_SQL,
    ),
}
