"""Stored tables are replaced only by complete ones."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from fixtures import events_df, songs_df
from starhouse.plans import raw_etl, star
from starhouse.plans.ingest import LOG_QUARANTINE
from starhouse.plans.maintenance import upsert_users
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import ALL_TABLES, SONGPLAYS, USERS
from starhouse.sources import tables


def rows(wh, spec):
    return sorted(map(repr, wh.read(spec).collect()))


@pytest.fixture
def filled(spark):
    wh = Warehouse.open(spark)
    wh.reset()
    star.load_staging(wh, events_df(spark), songs_df(spark))
    star.populate(wh, counts=False)
    return wh


def broken(df, column):
    """Fails on the last rows, when others are written already."""
    return df.withColumn(column, F.when(F.rand(1) >= 0, F.raise_error(F.lit("disk lost")).cast(df.schema[column].dataType)))


def test_failed_write_keeps_the_old_rows(filled, spark):
    before = {t: rows(filled, t) for t in ALL_TABLES}
    with pytest.raises(Exception, match="disk lost"):
        filled.replace({USERS: filled.read(USERS).limit(1), SONGPLAYS: broken(filled.read(SONGPLAYS), "level")})
    assert {t: rows(filled, t) for t in ALL_TABLES} == before
    assert len(spark.sql(f"SHOW TABLES IN {filled.database}").collect()) == len(ALL_TABLES) + 1  # no table is left over


def test_queries_that_began_before_read_the_old_rows(filled):
    old = rows(filled, USERS)
    with filled.beside((USERS,)) as new:
        new.append(filled.read(USERS).limit(1), USERS)
        reader = filled.read(USERS)
        filled.adopt(new, (USERS,))
        assert sorted(map(repr, reader.collect())) == old
    assert len(rows(filled, USERS)) == 1
    filled.overwrite(filled.read(USERS).withColumn("level", F.lit("x")), USERS)  # reads the table that it replaces
    assert [r.level for r in filled.read(USERS).collect()] == ["x"]


def test_reload_from_files(filled, spark, sf0001):
    before = {t.name: filled.count(t) for t in ALL_TABLES}
    raw = tables.log_lines(spark, sf0001), tables.log_jsonpaths(spark, sf0001), tables.song_docs(spark, sf0001)
    report = {(r.attempt, r.table_name): tuple(r)[2:] for r in raw_etl.reload_from_files(filled, *raw).collect()}
    assert len(report) == 14
    assert all(report[1, t] == (False, n, n) for t, n in before.items())  # the raw files hold bad values
    fresh = Warehouse.open(spark)
    raw_etl.raw_files_etl_run(spark, sf0001, fresh.database)
    assert all(report[2, t.name] == (True, before[t.name], fresh.count(t)) for t in ALL_TABLES)
    assert rows(filled, LOG_QUARANTINE) == rows(fresh, LOG_QUARANTINE)
    assert filled.next_id(SONGPLAYS, "songplay_id") == filled.count(SONGPLAYS)


def test_short_path_list_is_a_rejected_reload(filled, spark, sf0001):
    before = {t: rows(filled, t) for t in ALL_TABLES}
    paths = tables.log_jsonpaths(spark, sf0001).where("ordinal < 18")
    report = raw_etl.reload_from_files(filled, tables.log_lines(spark, sf0001), paths, tables.song_docs(spark, sf0001)).collect()
    assert not any(r.replaced for r in report) and {t: rows(filled, t) for t in ALL_TABLES} == before


def test_partitioned_tables_are_not_exchanged(spark):
    wh = Warehouse.open(spark)
    by_level = dataclasses.replace(USERS, partition_by=("level",))
    row = [(1, "Ann", "Lee", "F", "free")]
    wh.append(spark.createDataFrame(row, USERS.schema), by_level)
    with pytest.raises(ValueError, match="partitioned"):
        wh.overwrite(wh.read(USERS).where("user_id > 1"), USERS)
    assert [tuple(r) for r in wh.read(USERS).collect()] == row
