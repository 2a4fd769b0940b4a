"""Removal of lines that stand earlier in the corpus.

Every run of neighbouring lines, and every line that is long enough not to
repeat by chance, is hashed with its place. Places after the first one of their
hash are joined to maximal runs and deleted. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgpanel.llm.storage import stored

RUN_LINES = 2
# UTF-8 bytes without outer spaces from which a line counts by itself. Shorter
# ones, such as "Yes." or a closing bracket, also repeat in unrelated texts.
LONE_BYTES = 16


def remove_line_runs(docs: DataFrame, run: int = RUN_LINES, lone: int = LONE_BYTES) -> DataFrame:
    """Delete each line that stands earlier, in a document of smaller ``doc_id``
    or earlier in the same: by itself if it has ``lone`` bytes or more, else
    only in a run of ``run`` lines that repeats. A text of one line also goes,
    however short, if an earlier text is the same line.

    Returns all columns of ``docs`` with the other lines as ``text``, and adds
    ``n_lines`` and ``n_removed``. An empty text is one empty line; a null text
    stays null and has none. Rows without ``doc_id`` stay whole and are not
    compared. Ids should be unique: where rows share one, what is repeated in
    one of them goes from the same place in all.
    """
    spans = _spans(docs.where("doc_id is not null").select("doc_id", "text"), run, lone)
    # Stored, so that a frequent line's rows can be split over several tasks in
    # the join.
    first = stored(spans.groupBy("hash").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"), "first_lines")
    later = spans.join(first, "hash").where(_place() > F.col("first")).select("doc_id", "start", "end")

    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("group", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("doc_id", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_runs"))

    lines = F.split("text", "\n")
    # What is kept lies between one run's end and the next one's start.
    starts = F.concat(F.col("_runs.start"), F.array(F.size("_lines")))
    ends = F.concat(F.array(F.lit(0)), F.col("_runs.end"))
    kept = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice("_lines", end + 1, start - end)))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    rows = docs.drop("n_lines", "n_removed", "_runs", "_lines").join(runs, "doc_id", "left").withColumn("_lines", F.when(F.col("_runs").isNotNull(), lines))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long")
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed", "_runs", "_lines")]
    return rows.select(*columns, n_lines.alias("n_lines"), F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))


def _spans(texts: DataFrame, run: int, lone: int) -> DataFrame:
    """What is compared: a hash of each run of ``run`` lines and of each line
    that counts by itself, with its first line and the line behind it."""
    lined = texts.select("doc_id", F.split("text", "\n").alias("lines"))
    lined = lined.select("doc_id", "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
    size = F.size("hashes")

    def span(start: Column, lines: int, value: Column) -> Column:
        return F.struct(value.alias("hash"), start.alias("start"), (start + lines).alias("end"))

    least = F.when(size == 1, 1).otherwise(lone)
    single = F.transform("lines", lambda line, i: F.when(F.octet_length(F.trim(line)) >= least, span(i, 1, F.element_at("hashes", i + 1))))
    several = F.transform(F.sequence(F.lit(0), size - run), lambda i: span(i, run, F.xxhash64(F.slice("hashes", i + 1, F.lit(run)))))
    spans = F.concat(F.array_compact(single), F.when(size >= run, several).otherwise(F.array()))
    return lined.select("doc_id", F.inline(spans))


def _place() -> Column:
    """A span's order in the corpus as one number."""
    return F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("start").cast("decimal(10,0)")
