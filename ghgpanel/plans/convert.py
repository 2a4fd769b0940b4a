"""Conversion of landed CSV files into columnar files.

Each feed and year gets a folder with only the columns that its files have, and
measures whose values are all whole numbers there are stored as integers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgpanel.config import EMISSION_FILE_PREFIX, EMISSIONS_FEED, INDICATOR_FILE_PREFIX, INDICATOR_MEASURES, INDICATORS_FEED, RAW_EMISSION_MEASURES
from ghgpanel.functions import file_year
from ghgpanel.llm.storage import new_folder
from ghgpanel.plans.panels import raw_emission_rows_of, raw_indicator_rows_of
from ghgpanel.sources.csv_files import raw_lines_from_files, read_folders
from ghgpanel.sources.raw_files import header_lines, restrict_to

ATTRIBUTES = {"year_cell": "int", "sector": "string", "source_id": "bigint", "source_name": "string"}
MEASURES = tuple(dict.fromkeys(RAW_EMISSION_MEASURES + INDICATOR_MEASURES))
# Whole numbers up to here are exact as doubles.
EXACT = 1 << 53
# Years written at a time.
WRITERS = 8


def convert_csv_files(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Type the landed CSV files under ``landing``, each by its own header, store
    them as Parquet under ``out`` and return what was stored as one table: a row
    for each data line, a column that a file lacks NULL. Years that are stored
    already are replaced, others are left alone and not returned."""
    lines = raw_lines_from_files(spark, landing)
    folders = []
    for feed, marker, typed, measures in (
        (EMISSIONS_FEED, EMISSION_FILE_PREFIX, raw_emission_rows_of, RAW_EMISSION_MEASURES),
        (INDICATORS_FEED, INDICATOR_FILE_PREFIX, raw_indicator_rows_of, INDICATOR_MEASURES),
    ):
        folders += _store_years(typed(lines), restrict_to(lines, marker), measures, f"{out}/feed={feed}")
    columns = {"feed": "string", "path": "string", "line_no": "int", "file_year": "int", "country": "string", **ATTRIBUTES, **dict.fromkeys(MEASURES, "double")}
    if not folders:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in columns.items()))
    stored = read_folders(spark, out, folders)
    return stored.select(*((F.col(c) if c in stored.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()))


def _store_years(rows: DataFrame, lines: DataFrame, measures: tuple[str, ...], out: str) -> list[str]:
    """Write each file year to its folder, several at a time. Returns the folders.

    The rows are first stored by year, so that each year reads only its own."""
    columns, by_year = rows.columns, new_folder(rows.sparkSession, "typed_rows")
    rows.hint("rebalance", "file_year").write.partitionBy("file_year").parquet(by_year)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(by_year).select(columns)
    whole = (F.coalesce(F.bool_and((F.col(m) == F.floor(m)) & (F.abs(m) <= EXACT)), F.lit(False)).alias(m) for m in measures)
    # One row for each year.
    years = rows.groupBy("file_year").agg(*whole).collect()
    headers = header_lines(lines).select(file_year(F.col("path")).alias("file_year"), F.explode("names").alias("name"))
    names = {r["file_year"]: {"year_cell" if n == "year" else n for n in r["names"]} for r in headers.groupBy("file_year").agg(F.collect_set("name").alias("names")).collect()}

    def write(year) -> str:
        has = names[year["file_year"]]
        kept = [c for c in rows.columns if c in ("path", "line_no", "country") or (c in has and c != "file_year")]
        kinds = (F.col(c).cast("bigint").alias(c) if c in measures and year[c] else F.col(c) for c in kept)
        name = "__HIVE_DEFAULT_PARTITION__" if year["file_year"] is None else year["file_year"]
        folder = f"{out}/file_year={name}"
        # The hint sizes files by their data, however many tasks read the lines.
        rows.where(F.col("file_year").eqNullSafe(F.lit(year["file_year"]))).select(*kinds).hint("rebalance").write.mode("overwrite").parquet(folder)
        return folder

    with ThreadPoolExecutor(WRITERS) as pool:
        return list(pool.map(write, years))
