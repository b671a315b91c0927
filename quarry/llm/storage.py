"""Corpus tables, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.sources.tables import table_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives later
    joins true table sizes to plan with.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, such as ``documents`` or ``labels``."""
    return spark.read.parquet(table_path(folder, name))
