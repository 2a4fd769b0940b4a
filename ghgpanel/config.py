"""Names and constants shared by the jobs, and where jobs keep their outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# The eight core indicator codes of the indicator feed, in catalogue order:
# population, GDP per head, poverty gap, life expectancy, secondary enrolment,
# Gini index, unemployment rate and CO2 tonnes per person.
CORE_INDICATORS = (
    "SP.POP.TOTL",
    "NY.GDP.PCAP.CD",
    "SI.POV.GAPS",
    "SP.DYN.LE00.IN",
    "SE.SEC.ENRR",
    "SI.POV.GINI",
    "SL.UEM.TOTL.ZS",
    "EN.ATM.CO2E.PC",
)


def column_name(code: str) -> str:
    """Column name a header or indicator code becomes: trimmed, lower-cased,
    each space or dot turned into an underscore."""
    return code.strip().lower().replace(" ", "_").replace(".", "_")


CORE_COLUMNS = tuple(column_name(c) for c in CORE_INDICATORS)

# Indicator-file measures: the core columns plus the occasional extra metric.
INDICATOR_MEASURES = CORE_COLUMNS + ("extra_metric",)

# Emission measures summed into the panel (tonnes; energy is the energy-use
# part of total).
EMISSION_MEASURES = ("co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr", "total", "energy")

# Every measure an emission file may carry.
RAW_EMISSION_MEASURES = EMISSION_MEASURES + ("pm25",)

# Descriptive (non-measure) columns of an emission file.
EMISSION_ATTRIBUTES = ("country", "year", "sector", "source_id", "source_name")

# Gases the emissions feed reports per country.
FEED_GASES = ("co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr")

# Path markers of the two raw feeds and of their yearly files.
INDICATOR_DIR = "/world_bank/"
EMISSION_DIR = "/climate_trace/"
INDICATOR_FILE_PREFIX = "/world_bank/world_bank_indicators_"
EMISSION_FILE_PREFIX = "/climate_trace/global_emissions_"

# Feed labels used in reports.
INDICATORS_FEED = "indicators"
EMISSIONS_FEED = "emissions"

# Column order of the published panels.
INDICATOR_PANEL_COLUMNS = ("country", "year") + INDICATOR_MEASURES + ("total_emissions",)
EMISSION_PANEL_COLUMNS = ("country", "year") + EMISSION_MEASURES + ("energy_percent",)
COMBINED_COLUMNS = INDICATOR_PANEL_COLUMNS + EMISSION_PANEL_COLUMNS[2:]

KEY = ("country", "year")

# Session setting naming the root folder under which jobs keep their outputs;
# the SQL warehouse folder is used when it is not set.
OUTPUT_ROOT_CONF = "spark.ghgpanel.outputRoot"


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Shared folder for the outputs of jobs run over ``source_dir``.

    Outputs of different landing folders never mix: the folder name carries
    the landing folder's name and a digest of its full path.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    name = source_dir.rstrip("/").split("/")[-1] or "root"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/ghgpanel/{name}-{digest}"


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, ``fallback`` (a folder under the job's shared
    output root) becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
