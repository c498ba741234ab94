"""SQL building blocks for the DuckDB reference queries kept beside each analysis.

The reference queries restate each analysis in plain SQL over the raw tables,
registered under their names (death_reports, vaccination_reports,
location_register). The tests run them in DuckDB and compare with Spark.
"""

from epipanel.functions.counts import count_sql

# Typed death reports, text counts parsed.
TYPED_DEATHS_SQL = f"""
SELECT * REPLACE ({count_sql('total_deaths')} AS total_deaths,
                  {count_sql('new_deaths')} AS new_deaths)
FROM death_reports"""

# Typed vaccination reports.
TYPED_VACCINATIONS_SQL = f"""
SELECT * REPLACE ({count_sql('new_vaccinations')} AS new_vaccinations)
FROM vaccination_reports"""

# The location-day panel: exact (location, date) pairs, continent and
# population from the death reports.
PANEL_SQL = f"""
SELECT d.location, d.date, d.continent, d.population, d.total_cases, d.new_cases,
       d.total_deaths, d.new_deaths, v.new_vaccinations, v.stringency_index,
       v.population_density, v.cardiovasc_death_rate
FROM ({TYPED_DEATHS_SQL}) d
JOIN ({TYPED_VACCINATIONS_SQL}) v
  ON d.location = v.location AND d.date = v.date"""
