"""Warehouse storage: a catalog database holding the staging and star tables.

Tables are Parquet catalog tables created from their :class:`TableSpec`.  Appends are
positional ``insertInto`` writes with every column cast to its declared type, so a
job that fails while writing leaves the table as it was (Spark commits files only
when the whole job succeeds).  Tables with a bucketing key are stored bucketed and
sorted, so joins on that key need no shuffle.  Others are stored in the order of
``sort_by``, so range filters skip files and row groups.

Stored rows are never deleted before those that take their place are complete.  New rows are
written to tables beside the old ones (:meth:`Warehouse.beside`), which then exchange their
folders (:meth:`Warehouse.adopt`).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators.relational import dense_ids
from starhouse.schemas import ALL_TABLES, STAGING_TABLES, STAR_TABLES, SONGPLAYS, TableSpec
from starhouse.session import checkpoint_root, stored

# Id ranges handed out per table: the largest id reserved by each append.
ID_MARKS = TableSpec("_id_high_water", T.StructType([T.StructField("table_name", T.StringType()),
                                                     T.StructField("high", T.LongType())]))

#: Tasks that share the writing of one bucket.
BUCKET_SALTS = 4

# Drop order: staging, then the fact before the dimensions it refers to.
DROP_ORDER = STAGING_TABLES + (SONGPLAYS,) + tuple(t for t in STAR_TABLES if t is not SONGPLAYS)
# Create order: staging, dimensions, then the fact.
CREATE_ORDER = STAGING_TABLES + tuple(t for t in STAR_TABLES if t is not SONGPLAYS) + (SONGPLAYS,)


class Warehouse:
    """A database of warehouse tables at a fixed location.  ``suffix`` is added to the name of every table."""

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int | None = None, suffix: str = ""):
        self.spark = spark
        self.database = database
        self.location = location
        self.suffix = suffix
        self.buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    @classmethod
    def open(cls, spark: SparkSession, database: str | None = None, location: str | None = None,
             buckets: int | None = None) -> "Warehouse":
        """Open (creating if needed) a database.  Without a name, a fresh database is
        made under the shared work folder (``spark.checkpoint.dir``)."""
        if database is None:
            database = f"warehouse_{uuid.uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        if location is None:
            location = f"{checkpoint_root(spark)}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        return cls(spark, database, location, buckets)

    def name(self, spec: TableSpec | str) -> str:
        table = spec if isinstance(spec, str) else spec.name
        return f"`{self.database}`.`{table}{self.suffix}`"

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{spec.name}{self.suffix}")

    def create(self, spec: TableSpec) -> None:
        """Create an empty table unless it exists."""
        layout = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        if spec.bucket_by:
            sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
            layout += f" CLUSTERED BY ({', '.join(spec.bucket_by)}){sort} INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({spec.ddl_columns()}) USING parquet{layout}")

    def drop(self, spec: TableSpec) -> None:
        """Drop a table and its data if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec)}")

    def reset(self, specs: tuple[TableSpec, ...] = ALL_TABLES) -> None:
        """Leave every table of ``specs`` existing and empty."""
        for spec in DROP_ORDER:
            if spec in specs:
                self.drop(spec)
        if SONGPLAYS in specs:
            self.drop(ID_MARKS)
        for spec in CREATE_ORDER:
            if spec in specs:
                self.create(spec)

    def conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Columns of ``spec`` in table order, cast to their declared types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def laid_out(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows as they are to be stored: by bucket, or in the order of the sort key, so that
        each file holds a narrow range of it."""
        rows = self.conform(df, spec)
        if spec.bucket_by:
            # One task per bucket and salt, so that there are no more files than those, and
            # a bucket of a popular key is still written by several tasks.
            bucket = F.pmod(F.hash(*spec.bucket_by), F.lit(self.buckets))
            return rows.repartition(bucket, F.pmod(F.xxhash64(*spec.columns), F.lit(BUCKET_SALTS)))
        if spec.partition_by and spec.sort_by:
            # The partition narrows the range already, so each file is only sorted in itself.
            return rows.hint("rebalance").sortWithinPartitions(*spec.sort_by)
        return in_key_order(rows, spec.sort_by) if spec.sort_by else rows

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append rows (creating the table if needed).  All or nothing."""
        self.create(spec)
        self.laid_out(df, spec).write.insertInto(self.name(spec))

    def append_row(self, spec: TableSpec, **values) -> None:
        """Append one row of plain values, without the Python worker that a DataFrame from Python rows needs."""
        self.append(self.spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(c) for c, v in values.items()]), spec)

    def overwrite(self, df: DataFrame, spec: TableSpec) -> None:
        """Replace all rows of a table.  ``df`` may read the table itself; if it fails, the old rows stay."""
        self.replace({spec: df})

    def partitions(self, spec: TableSpec) -> set[str]:
        """Names of a table's partitions, such as ``day=2026-01-01``."""
        return {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name(spec)}").collect()}

    def place_part(self, spec: TableSpec, folder: str, exists: bool, **part) -> None:
        """Put the rows stored in ``folder`` in the place of those of one partition, given by name and value."""
        values = ", ".join(f"{name} = '{value}'" for name, value in part.items())
        self.spark.sql(f"ALTER TABLE {self.name(spec)} PARTITION ({values}) SET LOCATION '{folder}'" if exists
                       else f"ALTER TABLE {self.name(spec)} ADD PARTITION ({values}) LOCATION '{folder}'")

    def place(self, spec: TableSpec, folder: str) -> None:
        """Put the rows stored in ``folder`` in the place of all rows of a table without partitions."""
        self.spark.sql(f"ALTER TABLE {self.name(spec)} SET LOCATION '{folder}'")

    def replace(self, tables: dict[TableSpec, DataFrame]) -> None:
        """Replace all rows of several tables once the new rows of all of them are written."""
        with self.beside(tuple(tables)) as new:
            for spec, df in tables.items():
                new.append(df, spec)
            self.adopt(new, tuple(tables))

    @contextmanager
    def beside(self, specs: tuple[TableSpec, ...]) -> Iterator["Warehouse"]:
        """A warehouse in the same database whose tables have names of their own.  They are dropped
        at the end, with the old rows if they were adopted, else with whatever was written."""
        new = Warehouse(self.spark, self.database, self.location, self.buckets, f"{self.suffix}_new_{uuid.uuid4().hex[:12]}")
        try:
            yield new
        finally:
            for spec in (*specs, ID_MARKS):
                new.drop(spec)

    def folder(self, spec: TableSpec) -> str:
        """Where the rows of a table are stored."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec)}").collect()
        return next(row["data_type"] for row in described if row["col_name"] == "Location")

    def adopt(self, new: "Warehouse", specs: tuple[TableSpec, ...]) -> None:
        """Exchange the folders of tables with those of the same tables in ``new``, all of which must be complete.

        Each table changes over in one step of the catalog and is never missing.  Queries that have
        begun go on reading the old files until ``new`` drops them.  Partitioned tables are refused, because the
        catalog keeps a folder for each partition, which would not change over."""
        for spec in specs:
            self.create(spec)
            if any(c.isPartition for c in self.spark.catalog.listColumns(self.name(spec))):
                raise ValueError(f"{self.name(spec)} is partitioned: replace its partitions instead")
        for spec in specs:
            old, own = self.folder(spec), new.folder(spec)
            # At no time do both tables name the same folder, so that dropping one never takes rows of the other.
            for table, folder in ((new, f"{own}_given_up"), (self, own), (new, old)):
                self.spark.sql(f"ALTER TABLE {table.name(spec)} SET LOCATION '{folder}'")

    def read(self, spec: TableSpec | str) -> DataFrame:
        return self.spark.table(self.name(spec))

    def count(self, spec: TableSpec) -> int:
        return self.read(spec).count()

    def max_value(self, spec: TableSpec, column: str) -> int | None:
        """Largest stored value of a column (a one-row aggregate)."""
        return self.read(spec).agg(F.max(column)).first()[0]

    def next_id(self, spec: TableSpec, column: str) -> int:
        """First id not yet handed out for ``spec``: one above the largest reserved id,
        or above the largest stored one for a table loaded without reservations."""
        high = None
        if self.exists(ID_MARKS):
            high = self.read(ID_MARKS).where(F.col("table_name") == spec.name).agg(F.max("high")).first()[0]
        if high is None and self.exists(spec):
            high = self.max_value(spec, column)
        return 0 if high is None else high + 1

    def append_with_ids(self, build: Callable[[int], DataFrame], spec: TableSpec, column: str,
                        store: Callable[[DataFrame], None] | None = None) -> None:
        """Append rows (or hand them to ``store``) numbered from :meth:`next_id` without gaps.  The id range is reserved
        before the rows are committed, so a failure in between leaves a gap, never a reuse;
        later appends read only the small reservation table, not the stored ids."""
        start = self.next_id(spec, column)
        rows = stored(build(0), "numbered")
        added = rows.count()
        if not added:
            self.create(spec)
            return
        self.append_row(ID_MARKS, table_name=spec.name, high=start + added - 1)
        (store or (lambda numbered: self.append(numbered, spec)))(dense_ids(rows, column, start))


def in_key_order(df: DataFrame, key: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows dealt into ranges of ``key`` and sorted in each.  Rows with equal keys are told apart
    by a hash, so that a key with very many of them is spread over several ranges."""
    ranges = [*key, F.xxhash64(*df.columns)]
    part = df.repartitionByRange(partitions, *ranges) if partitions else df.repartitionByRange(*ranges)
    return part.sortWithinPartitions(*key)


def write_sorted(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Store rows in the order of ``key``, so that each file covers a narrow
    key range and a range filter on ``key`` skips files and row groups."""
    in_key_order(df, [key], partitions).write.mode("errorifexists").parquet(path)
