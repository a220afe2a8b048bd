"""Session helpers: a configured local session and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("gridrisk")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage in iterative jobs.

    On a cluster this must be the shared folder named by
    ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh private folder, so that tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridrisk-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """A new path under the checkpoint folder; what is written there goes when the application ends."""
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    fs, location = _file_system(spark, path)
    fs.mkdirs(location.getParent())
    fs.deleteOnExit(location)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan once.
    Used where results feed further self-joining steps (iterative graph
    rounds, ranks of ranks) whose plans would otherwise keep growing.  The
    table goes when the application ends, or earlier through ``discard``.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = (weakref.ref(table, lambda _, key=id(table): _written.pop(key, None)), path)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        ref, path = _written.pop(id(table), (None, None))
        if ref is not None and ref() is table:
            fs, location = _file_system(table.sparkSession, path)
            fs.delete(location, True)


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


_written: dict[int, tuple[weakref.ref, str]] = {}
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (Arrow kernels, UDFs).

    Equivalent to ``spark-submit --py-files gridrisk.zip``; done once per
    Spark context.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="gridrisk-pkg-"), "gridrisk.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for base, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _shipped.add(sc.applicationId)
