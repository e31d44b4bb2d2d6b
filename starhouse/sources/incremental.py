"""Incremental, restartable loading of app-log files into staging.

Files are loaded in batches, in order of arrival.  A batch first writes its accepted
and rejected lines to folders unique to that attempt, then commits by appending its
files to a ledger table.  Readers only see attempts named in the ledger, so a load
stopped at any point (mid-file included) leaves nothing visible, and the next run
simply loads the still-pending files again: no line is lost or doubled.  Nothing is
ever deleted; an abandoned attempt's folder is just never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.schemas import STG_EVENTS
from starhouse.sources.json_files import accepted_lines, assess_log_lines, rejected_lines

LEDGER_SCHEMA = "src_file string, arrived timestamp, batch_id bigint, attempt string"


class LogFileLoader:
    """Loads pending files of a log-lines table into staging under ``root``."""

    def __init__(self, spark: SparkSession, root: str, paths: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = paths

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as e:  # no commit yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def pending_files(self, lines: DataFrame) -> DataFrame:
        files = lines.select("src_file", "arrived").distinct()
        return files.join(self.ledger().select("src_file"), "src_file", "left_anti")

    def load_batch(self, lines: DataFrame, max_files: int | None = None, commit: bool = True) -> int:
        """Load the next batch of pending files (the oldest ``max_files``, or all).
        Returns the number of files committed; with ``commit=False`` the batch is
        written but not committed, as a load stopped before its commit would be."""
        batch = self.pending_files(lines).orderBy("arrived", "src_file")
        if max_files is not None:
            batch = batch.limit(max_files)
        last = self.ledger().agg(F.max("batch_id")).first()[0]
        batch_id, attempt = (last or 0) + 1, f"a{uuid.uuid4().hex}"
        folder = f"batch_id={batch_id}/attempt={attempt}"
        files_path = f"{self.root}/work/{folder}"
        batch.write.parquet(files_path)
        files = self.spark.read.parquet(files_path)
        if files.isEmpty():
            return 0
        assessed = assess_log_lines(lines.join(files.select("src_file"), "src_file", "left_semi"), self.paths)
        assessed = assessed.checkpoint(eager=True)
        accepted_lines(assessed).write.parquet(f"{self.root}/staging/{folder}")
        rejected_lines(assessed).write.parquet(f"{self.root}/quarantine/{folder}")
        if not commit:
            return 0
        files.select("src_file", "arrived", F.lit(batch_id).cast("bigint").alias("batch_id"),
                     F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.ledger_path)
        return files.count()

    def run(self, lines: DataFrame, max_files: int | None = None) -> None:
        """Load batches until no file is pending."""
        while self.load_batch(lines, max_files) > 0:
            pass

    def _committed(self, kind: str, schema: str) -> DataFrame:
        done = self.ledger().select("batch_id", "attempt").distinct()
        try:
            data = self.spark.read.parquet(f"{self.root}/{kind}")
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER" in str(e):
                return self.spark.createDataFrame([], schema)
            raise
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        return data.join(done, ["batch_id", "attempt"], "left_semi").select(*[c.split(" ")[0] for c in schema.split(", ")])

    def staged(self) -> DataFrame:
        """Accepted lines of committed batches: src_file, line_no and stg_events columns."""
        cols = ", ".join(["src_file string", "line_no bigint"] +
                         [f"{f.name} {f.dataType.simpleString()}" for f in STG_EVENTS.schema.fields])
        return self._committed("staging", cols)

    def quarantined(self) -> DataFrame:
        return self._committed("quarantine", "src_file string, line_no bigint, reason string, line string")
