"""Where the operators keep intermediate and output tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ghgpanel.config import OUTPUT_ROOT_CONF, checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the shared checkpoint
    folder, so that every executor can read what the others wrote."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{checkpoint_root(spark, f'{root}/checkpoints').rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it as read back,
    which ends its lineage and gives the optimizer its true size."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
