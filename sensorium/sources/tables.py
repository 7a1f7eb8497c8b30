"""Loading the named tables of a table folder and choosing output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators.materialize import ensure_checkpoint_dir


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "readings")


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for a job's written tables, inside the shared ``spark.checkpoint.dir``."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/sensorium-output/{job}-{uuid.uuid4().hex}"
