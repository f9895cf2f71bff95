"""Tables that an operator writes between its steps and removes when later steps no longer read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.session import new_output_dir


class WorkFiles:
    """New folders under the session's work folder; only these can be removed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[str, str] = {}

    def folder(self, name: str) -> str:
        """A new folder, which ``remove`` knows by ``name``."""
        if name in self._folders:
            raise ValueError(f"{name} is already in use")
        self._folders[name] = new_output_dir(self._spark, name)
        return self._folders[name]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read again, so that later steps don't repeat the work behind it."""
        path = self.folder(name)
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete these folders. Whatever was computed from them must have been written before."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
