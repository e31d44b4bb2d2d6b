"""Ingest jobs: raw app-log lines and song documents into staging.

* bulk loads that accept everything or nothing,
* validated loads that keep good lines / files and quarantine the rest with a reason,
* an incremental, restartable load of newly landed log files,
* arrival-delay and key-drift reports on the raw inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import STG_EVENTS, STG_SONGS, TableSpec
from starhouse.session import fresh_folder
from starhouse.sources import json_files as jf
from starhouse.sources import tables
from starhouse.sources.incremental import LogFileLoader

# Staging tables of the validated loads carry where each row came from.
STG_EVENTS_LINES = TableSpec(
    "stg_events",
    T.StructType([T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType())]
                 + STG_EVENTS.schema.fields))
STG_SONGS_FILES = TableSpec(
    "stg_songs", T.StructType([T.StructField("src_file", T.StringType())] + STG_SONGS.schema.fields))
LOG_QUARANTINE = TableSpec(
    "log_line_quarantine",
    T.StructType([T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType()),
                  T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())]),
    widths={"line": 1 << 30})
SONG_QUARANTINE = TableSpec(
    "song_doc_quarantine",
    T.StructType([T.StructField("src_file", T.StringType()), T.StructField("reason", T.StringType()),
                  T.StructField("body", T.StringType())]),
    widths={"body": 1 << 30})


log = logging.getLogger(__name__)


def accepted(load: Callable[[], None], what: str) -> bool:
    """Run a load.  If its input is refused, log why and return False; other failures go on."""
    try:
        load()
    except Exception as e:
        if not isinstance(e, jf.LoadRejected) and "USER_RAISED_EXCEPTION" not in str(e):
            raise
        log.warning("%s rejected, tables unchanged: %s", what, str(e).splitlines()[0])
        return False
    return True


def _load_all_or_nothing(wh: Warehouse, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Append ``rows`` in one job and return the table as it then stands; a rejected load leaves it unchanged."""
    wh.create(spec)
    accepted(lambda: wh.append(rows, spec), f"load into {spec.name}")
    return wh.read(spec)


def _paths(spark: SparkSession, data_dir: str) -> list[str]:
    return jf.path_list(None, tables.log_jsonpaths(spark, data_dir))


def log_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load raw log lines into stg_events through the path list, all or nothing."""
    wh = Warehouse.open(spark)
    try:
        paths = _paths(spark, data_dir)
    except jf.LoadRejected as e:
        log.warning("load into %s rejected, table unchanged: %s", STG_EVENTS.name, e)
        wh.create(STG_EVENTS)
        return wh.read(STG_EVENTS)
    return _load_all_or_nothing(wh, jf.load_log_lines(tables.log_lines(spark, data_dir), paths), STG_EVENTS)


def song_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load raw song documents into stg_songs by key name, all or nothing."""
    return _load_all_or_nothing(Warehouse.open(spark), jf.load_song_docs(tables.song_docs(spark, data_dir)),
                                STG_SONGS)


def _assessed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jf.assess_log_lines(tables.log_lines(spark, data_dir), _paths(spark, data_dir))


def log_files_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines one by one: accepted lines to staging (with file and line number),
    the others to a quarantine table."""
    wh = Warehouse.open(spark)
    assessed = _assessed_lines(spark, data_dir).checkpoint(eager=True)
    wh.append(jf.accepted_lines(assessed), STG_EVENTS_LINES)
    wh.append(jf.rejected_lines(assessed), LOG_QUARANTINE)
    return wh.read(STG_EVENTS_LINES)


def song_files_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load song documents one by one: accepted to staging (with file), others aside."""
    wh = Warehouse.open(spark)
    assessed = jf.assess_song_docs(tables.song_docs(spark, data_dir)).checkpoint(eager=True)
    wh.append(jf.accepted_docs(assessed), STG_SONGS_FILES)
    wh.append(jf.rejected_docs(assessed), SONG_QUARANTINE)
    return wh.read(STG_SONGS_FILES)


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line that cannot be loaded, with the first rule it breaks."""
    return jf.rejected_lines(_assessed_lines(spark, data_dir))


def song_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw song document that cannot be loaded, with the first rule it breaks."""
    return jf.rejected_docs(jf.assess_song_docs(tables.song_docs(spark, data_dir)))


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files in arrival order over several runs, one of them stopped before
    its commit, then a complete run and a repeated run; returns the staged lines."""
    lines = tables.log_lines(spark, data_dir)
    loader = LogFileLoader(spark, fresh_folder(spark, "log_load"), _paths(spark, data_dir))
    n_files = lines.select("src_file").distinct().count()
    step = max(1, n_files // 3)
    loader.load_batch(lines, step)
    loader.load_batch(lines, step, commit=False)
    loader.run(lines)
    loader.run(lines)
    return loader.staged()


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, events landing over an hour late, and the worst delay."""
    d = jf.event_delays(tables.log_lines(spark, data_dir))
    return d.groupBy(F.to_date("t").alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay_seconds") > 3600, 1)).alias("late_events"),
        F.max("delay_seconds").alias("max_delay_seconds"))


def song_doc_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key seen in song documents, how often, and whether staging knows it."""
    keys = jf.top_level_keys(tables.song_docs(spark, data_dir))
    return keys.groupBy("key_name").agg(
        F.count_distinct("src_file").alias("docs"),
        F.count_distinct(F.when(F.col("is_null"), F.col("src_file"))).alias("null_docs"),
    ).withColumn("known", F.col("key_name").isin(*STG_SONGS.columns))
