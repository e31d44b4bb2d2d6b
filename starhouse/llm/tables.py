"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.session import fresh_folder
from starhouse.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, as scanned."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    This cuts the lineage, survives lost executors, and gives Spark the real size of the
    result, so that it broadcasts it in a later join only if it is small."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
