"""Parquet datasets, staged intermediates and CSV reports.

Jobs write their tables under a shared folder. The folder comes from the
session's ``spark.checkpoint.dir`` (the cluster's shared storage), so a lost
executor never takes a written stage with it and later stages read a short
lineage instead of recomputing the whole plan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMPLETE = "_COMPLETE"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A cluster session must name one. A local-mode session runs every task on
    this machine, so when it names none a fresh local folder is set as its
    checkpoint dir; on a cluster the job stops instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder all executors share")
        path = tempfile.mkdtemp(prefix="tickscope-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tickscope/{job}/{uuid.uuid4().hex}"


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for one micro-batch of the running stream, the same again when the batch is repeated.

    A new stream on the same table starts counting its batches anew, so the stream's own id is part of it.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id}"


def batch_dir(spark: SparkSession, path: str, batch_id: int) -> str:
    """The folder of one micro-batch under ``path``."""
    return f"{path}/{batch_name(spark, batch_id)}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``write_dataset`` once finished writing ``path``: its marker is the last file written.

    Spark's own marker will not do, because replacing single partitions leaves none.
    """
    return path_exists(spark, f"{path.rstrip('/')}/{COMPLETE}")


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    if_exists: str = "replace",
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet, compressed with zstd: fill logs take about a third less space than with snappy.

    ``if_exists``:
      * ``"replace"`` overwrites the whole dataset;
      * ``"partitions"`` replaces only the partitions present in ``df`` (dynamic overwrite);
      * ``"fail"`` raises when a committed dataset is already there. A folder left by a
        stopped run is rewritten partition by partition, so a rerun leaves
        every partition written exactly once.
    """
    spark = df.sparkSession
    if if_exists not in {"replace", "partitions", "fail"}:
        raise ValueError(f"if_exists must be replace, partitions or fail, not {if_exists!r}")
    if if_exists == "fail" and is_committed(spark, path):
        raise FileExistsError(f"dataset already exists: {path}")
    # Spark sorts by the partition columns before it writes; only a sort that begins with them is kept.
    out = df.sortWithinPartitions(*partition_by, *sort_within) if sort_within else df
    writer = out.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "static" if if_exists == "replace" else "dynamic")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    fs, marker = _fs_path(spark, f"{path.rstrip('/')}/{COMPLETE}")
    fs.create(marker, True).close()


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` at ``path`` and return a scan of it (cuts the lineage)."""
    write_dataset(df, path, partition_by)
    return read_as(df, path)


def read_as(df: DataFrame, path: str) -> DataFrame:
    """A scan of ``path`` with the columns and types of ``df``; types of partition columns are not guessed."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def matching(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``left`` whose ``keys`` are in ``right`` (``left_anti``: are not); a missing value equals a missing value."""
    there = right.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return left.join(there, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how)


def write_report(df: DataFrame, path: str) -> None:
    """Write a headed CSV report (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)
