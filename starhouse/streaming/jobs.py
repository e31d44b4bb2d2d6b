"""Streaming jobs: ingest, songplays, windowed counts, sessions and de-duplication.

Sources are folders into which Parquet files of app events (``activity_log`` layout)
or raw log lines (``log_lines`` layout) land; ``pattern`` selects the files.  Every
query keeps its progress in a checkpoint folder, so it can be stopped and restarted
at any time; stateful ones keep event-time state for eight days of lateness.  The
``run_*`` functions process everything available and stop (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import epoch, epoch_millis, is_play
from starhouse.operators.relational import dense_ids
from starhouse.operators.sequences import running_count, running_max_before, time_bucket
from starhouse.plans import star
from starhouse.plans.reports import gap_sessions
from starhouse.schemas import ACTIVITY_LOG, LOG_LINES, SONGPLAYS, STG_EVENTS
from starhouse.session import fresh_folder
from starhouse.sources import json_files as jf
from starhouse.sources import tables
from starhouse.sources.staging import stage_events
from starhouse.streaming.sinks import BatchSink

LATENESS = "8 days"
LATENESS_MS = 8 * 86_400_000


def event_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """App events landing in ``folder`` as a stream, with ``t`` (UTC wall clock)."""
    reader = spark.readStream.schema(ACTIVITY_LOG).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # ``et`` is the event time as an instant (watermarks and windows need one); ``t``
    # is the same moment as a zone-less UTC wall-clock value for outputs.
    return (reader.parquet(folder).withColumn("et", F.timestamp_millis(F.col("ts")))
                  .withColumn("t", epoch_millis(F.col("ts"))))


def wall_clock(instant: Column) -> Column:
    """An instant as a zone-less UTC wall-clock timestamp."""
    return epoch_millis(F.unix_millis(instant))


def line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_LINES).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) to stream an input table from: a table stored as one file is
    streamed from its folder with a name filter, a table stored as a folder of part
    files from that folder."""
    path = tables.table_path(data_dir, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isFile():
        return data_dir, f"{name}.parquet"
    return path, "*.parquet"


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ---- raw log lines -> staging and quarantine --------------------------------------

STAGED_LINES = ", ".join(["src_file string", "line_no bigint"] +
                         [f"{f.name} {f.dataType.simpleString()}" for f in STG_EVENTS.schema.fields])
QUARANTINE = "src_file string, line_no bigint, reason string, line string"


def run_log_ingest(lines: DataFrame, paths: list[str], root: str) -> BatchSink:
    """Assess streamed log lines; accepted ones go to ``staging``, others to ``quarantine``."""
    sink = BatchSink(f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        assessed = jf.assess_log_lines(batch, paths).checkpoint(eager=True)
        sink.write({"staging": jf.accepted_lines(assessed), "quarantine": jf.rejected_lines(assessed)}, batch_id)

    run_to_end(lines.writeStream.foreachBatch(each), f"{root}/checkpoint")
    return sink


def streaming_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a folder's log lines into staging and quarantine sinks; returns staging."""
    root = fresh_folder(spark, "log_ingest")
    paths = jf.path_list(None, tables.log_jsonpaths(spark, data_dir))
    sink = run_log_ingest(line_stream(spark, *table_source(spark, data_dir, tables.LOG_LINES)), paths, root)
    return sink.read(spark, "staging", STAGED_LINES).drop("batch_id")


# ---- songplays --------------------------------------------------------------------

SONGPLAYS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SONGPLAYS.schema.fields)


def run_songplays(events: DataFrame, songs: DataFrame, root: str) -> BatchSink:
    """Match streamed plays against a fixed catalog (staged) and append songplays,
    numbering each batch without gaps above the ids already committed (a high-water mark
    kept with each commit, so no batch rescans the sink)."""
    sink = BatchSink(f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.is_committed(spark, batch_id):
            return
        stored = sink.high_water(spark)
        start = 0 if stored is None else stored + 1
        plays = stage_events(batch.where(is_play(F.col("page"))).drop("t", "et"))
        fact = star.build_songplays(plays, songs).checkpoint(eager=True)
        sink.write({"songplays": dense_ids(fact, "songplay_id", start)}, batch_id, high=start + fact.count() - 1)

    run_to_end(events.writeStream.foreachBatch(each), f"{root}/checkpoint")
    return sink


def streaming_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays built from a folder's app events read as a stream."""
    root = fresh_folder(spark, "songplays_stream")
    sink = run_songplays(event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)),
                         star.staged_songs(spark, data_dir).checkpoint(eager=True), root)
    return sink.read(spark, "songplays", SONGPLAYS_DDL).drop("batch_id")


# ---- windowed counts --------------------------------------------------------------

WINDOW_COUNTS = "window_start timestamp_ntz, window_end timestamp_ntz, listener string, n bigint"
WINDOW_TOTALS = "window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, listeners bigint"


def run_window_counts(events: DataFrame, root: str, size: str) -> BatchSink:
    """Rows and listeners per event-time window, tolerating eight days of lateness.

    Each batch appends to ``totals`` the new total of every window it changed.  It works them
    out from ``counts``, the running count per window and listener, of which it reads only the
    windows from the earliest changed one on."""
    listener = F.when(F.col("userId") != "", F.col("userId"))
    counts = (events.withWatermark("et", LATENESS)
                    .groupBy(F.window("et", size).alias("w"), listener.alias("listener"))
                    .agg(F.count(F.lit(1)).alias("n")))
    sink = BatchSink(f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.is_committed(spark, batch_id):
            return
        changed = batch.select(wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"),
                               "listener", "n").checkpoint(eager=True)
        earliest = changed.agg(F.min("window_start").cast("string")).first()[0]  # as text, which no time zone shifts
        known = sink.read(spark, "counts", WINDOW_COUNTS).where(F.col("window_start") >= F.lit(earliest).cast("timestamp_ntz"))
        latest = (known.unionByName(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
                       .join(changed.select("window_start").distinct(), "window_start", "left_semi")
                       .groupBy("window_start", "window_end", "listener").agg(F.max(F.struct("batch_id", "n")).getField("n").alias("n")))
        totals = latest.groupBy("window_start", "window_end").agg(F.sum("n").alias("rows"), F.count("listener").alias("listeners"))
        sink.write({"counts": changed, "totals": totals}, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(each), f"{root}/checkpoint")
    return sink


def window_totals(sink: BatchSink, spark: SparkSession) -> DataFrame:
    """The newest total of each window."""
    return sink.read(spark, "totals", WINDOW_TOTALS).groupBy("window_start", "window_end").agg(
        F.max(F.struct("batch_id", "rows", "listeners")).alias("t")).select("window_start", "window_end", "t.rows", "t.listeners")


def streaming_plays_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per five-minute window of app events read as a stream."""
    root = fresh_folder(spark, "plays_per_window")
    events = event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)).where(is_play(F.col("page")))
    totals = window_totals(run_window_counts(events, root, "5 minutes"), spark)
    return totals.select("window_start", "window_end", F.col("rows").cast("bigint").alias("plays"), "listeners")


def streaming_active_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active listeners and their events per UTC hour, from a stream."""
    root = fresh_folder(spark, "active_hourly")
    events = event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)).where(F.col("userId") != "")
    totals = window_totals(run_window_counts(events, root, "1 hour"), spark)
    return totals.select(F.col("window_start").alias("hour_start"), F.col("listeners").alias("active"),
                         F.col("rows").cast("bigint").alias("events"))


# ---- sessions ---------------------------------------------------------------------

SESSION_ROWS = "user_id int, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, plays bigint"
GAP_MS = 30 * 60 * 1000


def run_sessions(events: DataFrame, root: str, gap_ms: int = GAP_MS) -> BatchSink:
    """Listener sessions from streamed events.

    Each batch joins its events to the sessions that the batch before left open.  A session is
    closed, and written to ``closed`` for good, once no event within the allowed lateness can
    reach it; the others go to ``open`` and on to the next batch."""
    sink = BatchSink(f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.is_committed(spark, batch_id):
            return
        listeners = (batch.withColumn("uid", F.nullif(F.col("userId"), F.lit("")).try_cast("int"))
                          .where(F.col("uid").isNotNull())
                          .select("uid", "ts", "t", F.coalesce(is_play(F.col("page")), F.lit(False)).alias("play")))
        fragments = gap_sessions(listeners, gap_ms).drop("session_number")
        held = sink.read(spark, "open", SESSION_ROWS).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        sessions = merge_fragments(held.unionByName(fragments), gap_ms).checkpoint(eager=True)
        end_ms = F.timestamp_diff("MILLISECOND", epoch(), F.col("session_end"))
        seen = [ms for ms in (sink.high_water(spark), sessions.agg(F.max(end_ms)).first()[0]) if ms is not None]
        newest = max(seen, default=None)
        closed = end_ms + gap_ms + LATENESS_MS <= F.lit(newest).cast("bigint")
        sink.write({"closed": sessions.where(closed), "open": sessions.where(~closed)}, batch_id, high=newest)

    run_to_end(events.writeStream.foreachBatch(each), f"{root}/checkpoint")
    return sink


def all_sessions(sink: BatchSink, spark: SparkSession) -> DataFrame:
    """Closed sessions, and those still open after the newest batch."""
    still_open = sink.read(spark, "open", SESSION_ROWS).where(F.col("batch_id") == F.lit(sink.last_batch(spark)).cast("bigint"))
    return sink.read(spark, "closed", SESSION_ROWS).unionByName(still_open).drop("batch_id")


def merge_fragments(rows: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions from fragments: a listener's fragments, in start order, belong to one
    session while each starts less than ``gap_ms`` after the latest end so far.  The
    running end and the session numbering are segmented scans over days, so a
    listener with very many fragments is never ordered in one task."""
    order = [F.col("session_start"), F.col("session_end")]
    b = rows.withColumn("_day", time_bucket(F.col("session_start"), 86_400))
    prior = running_max_before(b, ["user_id"], order, "session_end", "_day", "_prior_end")
    limit = F.timestamp_add("MILLISECOND", F.lit(gap_ms), F.col("_prior_end"))
    marked = prior.withColumn("_new", F.col("_prior_end").isNull() | (F.col("session_start") >= limit))
    islands = running_count(marked, ["user_id"], order + [F.col("_new").desc()], "_new", "_day", "_island")
    return islands.groupBy("user_id", "_island").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays")).drop("_island")


def streaming_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener sessions with a 30-minute idle gap from app events read as a stream."""
    root = fresh_folder(spark, "sessions_stream")
    sink = run_sessions(event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)), root)
    return all_sessions(sink, spark)


# ---- de-duplication ---------------------------------------------------------------

def run_dedup(events: DataFrame, root: str) -> str:
    """Pass each distinct event once.  A repeat is recognised while its first copy's
    event time is within the lateness allowance of the stream's progress; the file
    sink commits each batch exactly once.  Returns the output folder."""
    out = f"{root}/events"
    first = events.withWatermark("et", LATENESS).dropDuplicatesWithinWatermark(ACTIVITY_LOG.fieldNames())
    run_to_end(first.drop("t", "et").writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    return out


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct app event once, from a folder's events read as a stream."""
    root = fresh_folder(spark, "dedup_stream")
    out = run_dedup(event_stream(spark, *table_source(spark, data_dir, tables.ACTIVITY_LOG)), root)
    return spark.read.schema(ACTIVITY_LOG).parquet(out)
