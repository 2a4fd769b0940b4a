"""SQL models over the combined panel, run for one year at a time.

A model is a SQL statement that reads the view ``combined`` (the indicator
rows joined to the emission panel) and takes the year as the named
parameter ``:year``. Its result is published as that year's partition of the
model's output, so rerunning a year replaces only that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import output_root
from ghgpanel.plans.panels import emission_panel, indicator_rows
from ghgpanel.plans.publish import combined_panel
from ghgpanel.sinks.files import publish_years
from ghgpanel.sources.tables import read_table

# Default model: per country, emissions intensity for the year. Indicator
# files of one year can land in several batches, so indicator values are
# averaged over the rows of a key; the emission totals repeat on those rows
# and are taken once.
EMISSION_INTENSITY_SQL = """
SELECT country,
       year,
       avg(sp_pop_totl) AS population,
       avg(ny_gdp_pcap_cd) AS gdp_per_person,
       max(total) AS total_emissions,
       try_divide(max(total), avg(sp_pop_totl)) AS emissions_per_person,
       try_divide(max(total), avg(sp_pop_totl) * avg(ny_gdp_pcap_cd)) AS emissions_per_gdp_dollar,
       max(energy_percent) AS energy_percent
FROM combined
WHERE year = :year AND country IS NOT NULL
GROUP BY country, year
"""

MODEL_COLUMNS = (
    "country", "year", "population", "gdp_per_person", "total_emissions",
    "emissions_per_person", "emissions_per_gdp_dollar", "energy_percent",
)


def run_year_model(spark: SparkSession, combined: DataFrame, sql: str, year: int, path: str, view: str = "combined") -> DataFrame:
    """Run ``sql`` (reading view ``view``, parameter ``:year``) and replace
    the ``year`` partition of the output at ``path`` with its rows."""
    combined.createOrReplaceTempView(view)
    result = spark.sql(sql, args={"year": int(year)})
    if "year" not in result.columns:
        raise ValueError("a year model must return a year column")
    return publish_years(result.filter(F.col("year") == int(year)), path)


def year_model(spark: SparkSession, source_dir: str, year: int = 2019, sql: str = EMISSION_INTENSITY_SQL) -> DataFrame:
    """Emissions intensity per country for one year (by default), computed
    with SQL over the combined panel and published as that year's
    partition."""
    raw = read_table(spark, source_dir, "raw_lines")
    combined = combined_panel(indicator_rows(raw), emission_panel(raw))
    path = f"{output_root(spark, source_dir)}/year_model"
    return run_year_model(spark, combined, sql, year, path)
