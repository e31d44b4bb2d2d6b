"""An exactly-once sink for ``foreachBatch`` outputs.

Each micro-batch writes its outputs to folders unique to the attempt, then appends a
commit marker (batch id, attempt).  A batch replayed after a restart finds its marker
and writes nothing; a batch interrupted before its marker is simply written again
under a new attempt.  Readers see only committed attempts, one per batch, so every
row appears exactly once.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "batch_id bigint, attempt string, high bigint"


def _missing(e: Exception) -> bool:
    text = str(e)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class BatchSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/_commits")
        except Exception as e:
            if _missing(e):
                return spark.createDataFrame([], COMMITS_SCHEMA)
            raise

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Looks at the marker folder of this batch only."""
        try:
            return not spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/_commits/of={batch_id}").isEmpty()
        except Exception as e:
            if _missing(e):
                return False
            raise

    def write(self, outputs: dict[str, DataFrame], batch_id: int, high: int | None = None) -> None:
        """Write one micro-batch's outputs, once, and keep ``high`` with the commit as a high-water mark."""
        spark = next(iter(outputs.values())).sparkSession
        if self.is_committed(spark, batch_id):
            return
        attempt = f"a{uuid.uuid4().hex}"  # with a letter first, or a folder name may be read as a number
        folders = {}
        for name, df in outputs.items():
            folders[name] = f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"
            df.write.parquet(folders[name])
        spark.createDataFrame([(batch_id, attempt, high)], COMMITS_SCHEMA).coalesce(1) \
             .write.mode("append").parquet(f"{self.root}/_commits/of={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Committed rows of one output, with their ``batch_id``."""
        done = self._commits(spark).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        cols = spark.createDataFrame([], schema).columns
        try:
            data = spark.read.parquet(f"{self.root}/{name}")
        except Exception as e:
            if _missing(e):
                return spark.createDataFrame([], schema + ", batch_id bigint")
            raise
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        return data.join(done, ["batch_id", "attempt"], "left_semi").select(*cols, "batch_id")

    def high_water(self, spark: SparkSession) -> int | None:
        """The largest high-water mark of committed batches (reads only the commits)."""
        return self._commits(spark).agg(F.max("high")).first()[0]

    def last_batch(self, spark: SparkSession) -> int | None:
        """The newest committed batch."""
        return self._commits(spark).agg(F.max("batch_id")).first()[0]
