"""Reading folders of files, converting CSV files, and fetching every page. File
contents and API answers are made up for these tests."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ghgpanel.plans.convert import convert_csv_files
from ghgpanel.sinks.files import write_csv_partitions
from ghgpanel.sources.csv_files import raw_lines_from_files, read_folders, read_processed
from ghgpanel.sources.fetch import fetch_all_pages, fetch_responses
from ghgpanel.sources.raw_files import cells


def test_lines_of_large_files_are_numbered_over_several_tasks(spark, tmp_path):
    texts = {f"f_{i}.csv": [f"{i},{n}" * (n % 9) for n in range(size)] for i, size in enumerate((2000, 1, 700, 0))}
    folder = tmp_path / "raw" / "deep"
    folder.mkdir(parents=True)
    for i, (name, lines) in enumerate(texts.items()):
        data = "".join(line + ("\r\n" if i == 2 else "\n") for line in lines).encode()
        (folder / name).write_bytes(data)
        (folder / f"z{name}.gz").write_bytes(gzip.compress(data))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = raw_lines_from_files(spark, str(tmp_path / "raw"))
        assert found.where("path = 'raw/deep/f_0.csv'").select(F.spark_partition_id()).distinct().count() > 2
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == sorted((f"raw/deep/{z}{name}", n, line) for z in ("", "z") for name, lines in texts.items() for n, line in enumerate(lines, 1))


def test_folders_with_differing_columns_and_types(spark, scratch):
    tables = {"year=2019": ("a long, b string, d int", (1, "x", 2)), "year=2020": ("a double, c boolean, d long", (0.5, True, 1 << 40)), "year=2021": ("b int, a long", (7, None))}
    for folder, (schema, row) in tables.items():
        spark.createDataFrame([row], schema).write.parquet(f"{scratch}/t/{folder}")
    found = read_folders(spark, f"{scratch}/t", [f"{scratch}/t/{f}" for f in tables])
    assert dict(found.dtypes) == {"a": "double", "b": "string", "c": "boolean", "d": "bigint", "year": "int"}
    rows = {tuple(r) for r in found.select("year", "a", "b", "c", "d").collect()}
    assert rows == {(2019, 1.0, "x", None, 2), (2020, 0.5, None, True, 1 << 40), (2021, None, "7", None, None)}
    assert read_processed(spark, f"{scratch}/t", "*.parquet").exceptAll(found).isEmpty()
    with pytest.raises(ValueError, match="no file named"):
        read_processed(spark, f"{scratch}/t", "other.parquet")


def test_csv_files_are_stored_with_their_own_columns(spark, tmp_path):
    emissions = tmp_path / "raw" / "b" / "climate_trace"
    emissions.mkdir(parents=True)
    (emissions / "global_emissions_2020.csv").write_text('country,co2,Source Name\nAAA,1.5,"x, y"\n\nBBB,n/a,\n')
    (emissions / "global_emissions_2021.csv.gz").write_bytes(gzip.compress(b"CH4,country,year\n3,AAA,2020\n4,BBB,x\n"))
    (emissions / "global_emissions_2022.csv").write_text("")
    out = str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the years
        found = convert_csv_files(spark, str(tmp_path / "raw"), out)
        rows = {tuple(r) for r in found.select("file_year", "line_no", "country", "year_cell", "source_name", "co2", "ch4").collect()}
        assert rows == {(2020, 2, "AAA", None, "x, y", 1.5, None), (2020, 4, "BBB", None, None, None, None), (2021, 2, "AAA", 2020, None, None, 3.0), (2021, 3, "BBB", None, None, None, 4.0)}
        assert found.count() == 4
    stored = spark.read.parquet(f"{out}/feed=emissions/file_year=2021")
    assert dict(stored.dtypes) == {"path": "string", "line_no": "int", "country": "string", "year_cell": "int", "ch4": "bigint"}


def test_own_raw_csv_files_are_read_with_their_year(spark, scratch):
    panel = spark.createDataFrame([("AAA", 2019, 1.0), ("BBB", 2020, 2.0)], "country string, year int, v double")
    write_csv_partitions(panel, f"{scratch}/raw", ["year"], {"v": "A.V"})
    found = cells(raw_lines_from_files(spark, f"{scratch}/raw"), ["country", "a_v"])
    assert {tuple(r) for r in found.select("country", "file_year", "a_v").collect()} == {("AAA", 2019, "1.0"), ("BBB", 2020, "2.0")}


def test_each_run_and_year_is_one_file_without_a_checksum_file(spark, scratch):
    panel = spark.range(40).selectExpr("id % 4 AS run_id", "int(2000 + id % 8) AS year", "string(id) AS country").repartition(5)
    for _ in range(2):  # a second run replaces the files
        write_csv_partitions(panel, f"{scratch}/raw", ["run_id", "year"])
        folders = sorted(Path(scratch, "raw").glob("run_id=*/year=*"))
        assert len(folders) == 8
        for folder in folders:
            (file,) = folder.iterdir()
            assert file.suffix == ".csv" and len(file.read_text().splitlines()) == 6


def test_every_page_is_fetched(spark, scratch):
    log = Path(scratch) / "log"
    log.mkdir()

    def feed(path: str, query: str) -> tuple[int, str]:
        """Three pages of series A, the second after two errors; B never answers;
        C is gone."""
        name, page = path, int(query)
        sent = len(list(log.glob(f"{name}-{page}-*")))
        (log / f"{name}-{page}-{sent}").touch()
        if name == "B":
            raise TimeoutError("made up")
        if name == "C":
            return 404, "<html>"
        return (503, "busy") if page == 2 and sent < 2 else (200, json.dumps([{"page": page, "pages": 3}, [page] * page]))

    series = spark.createDataFrame([("A", 2020, 50), ("A", 2020, 50), ("B", None, 50), ("C", 2021, None)], "indicator string, year int, per_page int")
    done = fetch_all_pages(series, lambda r: fetch_responses(r.withColumns({"path": F.col("indicator"), "query": F.col("page").cast("string")}), feed), f"{scratch}/out")
    rows = sorted(tuple(r) for r in done.select("indicator", "page", "attempts", "status", "good").collect())
    assert rows == [("A", 1, 1, 200, True), ("A", 2, 3, 200, True), ("A", 3, 1, 200, True), ("B", 1, 4, None, False), ("C", 1, 1, 404, False)]
    assert len(list(log.iterdir())) == 1 + 3 + 1 + 4 + 1
    assert spark.read.parquet(f"{scratch}/out/landed").count() == 3 and spark.read.parquet(f"{scratch}/out/failed").count() == 2
    assert fetch_all_pages(series.limit(0), lambda r: fetch_responses(r.withColumns({"path": F.lit(""), "query": F.lit("")}), feed), f"{scratch}/none").count() == 0
