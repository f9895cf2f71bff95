"""Exactly-once batch output for ``foreachBatch`` sinks.

Spark re-runs a micro-batch after a failure with the same id and the same
rows. Each batch writes its tables into a fresh ``attempt`` folder and then
appends one commit record; a batch whose commit exists is skipped, and
readers only see committed attempts. Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        """Whether the batch has a commit record; looks only into the batch's own folder."""
        try:
            return not self.spark.read.parquet(f"{self.root}/commits/batch_id={batch_id}").isEmpty()
        except AnalysisException:
            return False

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write ``tables`` for ``batch_id`` once; returns False if it was already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/data/{name}/batch_id={batch_id}/attempt={attempt}")
        record = self.spark.createDataFrame([(attempt,)], "attempt string")
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits/batch_id={batch_id}")
        return True

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Committed rows of table ``name`` (the first committed attempt of each batch)."""
        commits = self._commits()
        try:
            data = self.spark.read.parquet(f"{self.root}/data/{name}") if commits is not None else None
        except AnalysisException:
            data = None
        if data is None:
            if schema is None:
                raise ValueError(f"nothing committed yet for {name}")
            return self.spark.createDataFrame([], schema)
        first = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        return data.join(first, ["batch_id", "attempt"], "left_semi")
