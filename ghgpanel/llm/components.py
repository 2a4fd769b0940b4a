"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgpanel.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every id of ``links`` (columns ``a, b``):
    the least id reachable from it.

    Each round points every component at its least neighbour, follows the
    pointers to their ends and keeps the links that still join two components.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = stored(links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id")), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointers = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")), "pointers")
        while True:
            ends = pointers.select(F.col("id").alias("to"), F.col("to").alias("further"))
            followed = stored(pointers.join(ends, "to").select("id", F.col("further").alias("to"), (F.col("further") < F.col("to")).alias("moved")), "pointers")
            pointers = followed.select("id", "to")
            if followed.where("moved").isEmpty():
                break
        labels = stored(_follow(labels, pointers, "component"), "components")
        links = stored(_follow(_follow(links, pointers, "a"), pointers, "b").where("a <> b").distinct(), "links")
    return labels


def _follow(rows: DataFrame, pointers: DataFrame, column: str) -> DataFrame:
    to = pointers.select(F.col("id").alias(column), F.col("to").alias("_to"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).select(rows.columns)
