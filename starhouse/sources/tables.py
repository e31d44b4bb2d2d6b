"""Readers for the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG = "activity_log"
SONG_CATALOG = "song_catalog"
LOG_LINES = "log_lines"
SONG_DOCS = "song_docs"
LOG_JSONPATHS = "log_jsonpaths"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet input table, as scanned; filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events parsed from the app's JSON logs, one event per row."""
    return read_table(spark, data_dir, ACTIVITY_LOG)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song metadata records, one song with its artist's attributes per row."""
    return read_table(spark, data_dir, SONG_CATALOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw app-log lines: src_file, line_no, arrived, line."""
    return read_table(spark, data_dir, LOG_LINES)


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song-metadata documents: src_file, arrived, body."""
    return read_table(spark, data_dir, SONG_DOCS)


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered path list mapping log JSON to staging columns."""
    return read_table(spark, data_dir, LOG_JSONPATHS)


def label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of a music label's own catalog: record_id, label, title, duration."""
    return read_table(spark, data_dir, "label_catalog")
