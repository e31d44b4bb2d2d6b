"""Erasure of cancelled listeners from stored tables, and star tables stored in key order."""
from starhouse.catalog import JOBS
from starhouse.plans import star
from starhouse.schemas import STG_EVENTS

T0 = 1767225600000


def test_files_of_star_tables_hold_ranges_that_do_not_overlap(spark, sf0001):
    files = JOBS["star_key_order_store"](spark, sf0001).collect()
    star_rows = {r.table_name: r.row_count for r in JOBS["star_load"](spark, sf0001).collect()}
    for table, total in star_rows.items():
        mine = sorted((r for r in files if r.table_name == table), key=lambda r: r.part)
        assert [r.part for r in mine] == list(range(1, len(mine) + 1))
        assert sum(r.row_count for r in mine) == total
        kind = int if table == "users" else str
        assert all(kind(a.last_key) <= kind(b.first_key) for a, b in zip(mine, mine[1:]))
    assert sum(r.table_name == "songplays" for r in files) > 1
