"""Reading, typing, storing and publishing the report tables."""

from epipanel.sources.tables import (
    DEATH_COUNT_COLUMNS,
    DEATH_REPORTS,
    LOCATION_REGISTER,
    VACCINATION_COUNT_COLUMNS,
    VACCINATION_REPORTS,
    read_death_reports,
    read_location_register,
    read_table,
    read_vaccination_reports,
    table_path,
    typed_death_reports,
    typed_vaccination_reports,
    typed_deaths,
    typed_vaccinations,
)

__all__ = [
    "DEATH_COUNT_COLUMNS",
    "DEATH_REPORTS",
    "LOCATION_REGISTER",
    "VACCINATION_COUNT_COLUMNS",
    "VACCINATION_REPORTS",
    "read_death_reports",
    "read_location_register",
    "read_table",
    "read_vaccination_reports",
    "table_path",
    "typed_death_reports",
    "typed_deaths",
    "typed_vaccination_reports",
    "typed_vaccinations",
]
