"""Reusable table operations built from Spark's relational operators."""
from epipanel.operators.panel import location_day_panel, panel_with_running_doses

__all__ = [
    "panel_with_running_doses",
]
