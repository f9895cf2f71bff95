"""Reading a table of a folder as a stream, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.sources.tables import table_path


# Files that one micro-batch takes. Each batch has a fixed cost, so their number follows the data, not the number of files.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<name>.parquet`` of ``tables_dir``, whether it is one file or a folder of files.

    Files are taken oldest first, about ``BATCH_BYTES`` per micro-batch, or ``max_files_per_trigger`` files.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(batch.schema).option(*limit)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
