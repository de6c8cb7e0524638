"""Written intermediate tables: a lineage cut that survives lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import checkpoint_base


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, so a run never touches another run's files."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back."""
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
