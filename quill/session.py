"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "quill", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session tuned for local runs.

    On a cluster the same settings apply, except that ``spark.sql.shuffle.partitions``
    should be sized to the data and ``spark.checkpoint.dir`` must name a shared folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for tables written by jobs.

    The folder is the session's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder; a cluster session must name it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="quill-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/quill/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    For a result that several later steps read: it is computed once, and a
    lost executor costs no recomputation.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ship_package_with_tasks() -> None:
    """Send this package's code with Python tasks instead of importing it on executors.

    Functions handed to ``mapInPandas`` are then pickled with their module
    code, so executors need no installed copy of the package.
    """
    from pyspark import cloudpickle

    import quill

    cloudpickle.register_pickle_by_value(quill)
