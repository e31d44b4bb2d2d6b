"""The whole warehouse job from raw files, the reset that starts it, and reloads beside the tables in use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import is_play, too_wide
from starhouse.operators.reconcile import reconcile, star_checks
from starhouse.plans import star
from starhouse.plans.ingest import LOG_QUARANTINE, SONG_QUARANTINE, accepted
from starhouse.plans.warehouse import ID_MARKS, Warehouse
from starhouse.schemas import ALL_TABLES, ARTISTS, SONGPLAYS, SONGS, STG_EVENTS, STG_SONGS, TIME, USERS
from starhouse.sources import json_files as jf
from starhouse.sources import tables

#: Rows that staging would take, but that would make a star table fail.
UNFIT = "unfit_for_star"


def reset_tables(wh: Warehouse) -> DataFrame:
    """Drops and recreates the seven warehouse tables; other tables stay.  One row per table:
    its rows before and after, and its columns."""
    before = {t.name: wh.count(t) if wh.exists(t) else 0 for t in ALL_TABLES}
    wh.reset()
    rows = [(t.name, before[t.name], wh.count(t), wh.read(t).columns) for t in ALL_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, column_names array<string>")


def set_aside(assessed: DataFrame, unfit: Column) -> DataFrame:
    return assessed.withColumn("reason", F.coalesce("reason", F.when(unfit, F.lit(UNFIT))))


def with_raw_text(assessed: DataFrame, raw: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Rejected rows with their raw text, which assessing keeps only for rows it rejects itself."""
    found = raw.select(*keys, F.col(text).alias("_raw"))
    missing = assessed.where(F.col("reason") == UNFIT).drop(text).join(found, keys).withColumnRenamed("_raw", text)
    return assessed.where(F.col("reason") != UNFIT).unionByName(missing)


def assessed_events(lines: DataFrame, paths: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Log lines with their staging values; ``reason`` tells why a line is kept out of staging."""
    no_star = is_play(F.col("page")) & (F.col("userId").isNull() | F.col("level").isNull()
                                        | F.coalesce(too_wide(F.col("gender"), USERS.widths["gender"]), F.lit(False)))
    return set_aside(jf.assess_log_lines(lines, paths, keep), F.coalesce(no_star, F.lit(False)))


def assessed_songs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Song documents with their staging values and ``reason``."""
    return set_aside(jf.assess_song_docs(docs, keep), F.col("artist_id").isNull())


def load_raw(wh: Warehouse, lines: DataFrame, paths: list[str], docs: DataFrame) -> None:
    """Accepted log lines and song documents into staging, all others into quarantine with a reason."""
    events = assessed_events(lines, paths).checkpoint(eager=True)
    wh.append(jf.accepted_lines(events), STG_EVENTS)
    wh.overwrite(jf.rejected_lines(with_raw_text(events, lines, ["src_file", "line_no"], "line")), LOG_QUARANTINE)
    songs = assessed_songs(docs).checkpoint(eager=True)
    wh.append(jf.accepted_docs(songs), STG_SONGS)
    wh.overwrite(jf.rejected_docs(with_raw_text(songs, docs, ["src_file"], "body")), SONG_QUARANTINE)


def raw_files_etl_run(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Resets a database, loads raw logs and song documents, fills the star and reports five counts.

    Run again on the same database, it gives the same tables and report."""
    wh = Warehouse.open(spark, database)
    reset_tables(wh)
    paths = jf.path_list(None, tables.log_jsonpaths(spark, data_dir))
    load_raw(wh, tables.log_lines(spark, data_dir), paths, tables.song_docs(spark, data_dir))
    star.populate(wh, counts=False)
    report = reconcile(star_checks(*(wh.read(s) for s in (STG_EVENTS, STG_SONGS, USERS, ARTISTS, SONGS, TIME, SONGPLAYS))))
    return spark.createDataFrame(report.collect(), report.schema)


def reload_beside(wh: Warehouse, load: Callable[[Warehouse], None], quarantines: bool = False) -> bool:
    """Fill a new set of all seven tables with ``load``, and put it in the place of the old one if its input is accepted.

    The old tables stay readable and unchanged until then, and for good if the load fails."""
    specs = ALL_TABLES + (ID_MARKS,) + ((LOG_QUARANTINE, SONG_QUARANTINE) if quarantines else ())
    with wh.beside(specs) as new:
        new.reset()
        new.create(ID_MARKS)
        done = accepted(lambda: load(new), f"reload of {wh.database}")
        if done:
            wh.adopt(new, specs)
    return done


def reload_from_files(wh: Warehouse, lines: DataFrame, paths: DataFrame, docs: DataFrame) -> DataFrame:
    """Reload a database from raw files in two attempts: all or nothing, then with bad input set aside.

    One row per attempt and table: whether it was replaced, and its rows before and after."""

    def strict(new: Warehouse) -> None:
        new.append(jf.load_log_lines(lines, jf.path_list(None, paths)), STG_EVENTS)
        new.append(jf.load_song_docs(docs), STG_SONGS)
        star.populate(new, counts=False)

    def checked(new: Warehouse) -> None:
        load_raw(new, lines, jf.path_list(None, paths), docs)
        star.populate(new, counts=False)

    count = lambda: {t.name: wh.count(t) if wh.exists(t) else 0 for t in ALL_TABLES}
    report, before = [], count()
    for attempt, load in ((1, strict), (2, checked)):
        replaced = reload_beside(wh, load, quarantines=load is checked)
        after = count() if replaced else before
        report += [(attempt, name, replaced, before[name], after[name]) for name in before]
        before = after
    return wh.spark.createDataFrame(report, "attempt int, table_name string, replaced boolean, rows_before bigint, rows_after bigint")
