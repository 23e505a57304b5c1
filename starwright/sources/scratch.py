"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import NoSharedFolder

PARQUET_OPTIONS = {"compression": "zstd"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, inside the folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave that unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise NoSharedFolder(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="starwright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/starwright/{prefix}-{uuid4().hex}"


class Scratch:
    """A scratch directory for one job's intermediate tables, deleted when a ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._location = new_scratch_path(spark, "scratch")

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet with the given write ``options`` and read them back.

        Besides truncating the lineage, this gives later steps column pruning and size statistics.
        """
        path = f"{self._location}/{uuid4().hex}"
        rows.write.options(**PARQUET_OPTIONS | options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._location)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint rows that a job's lazy result depends on. The files outlive the job."""
    return Scratch(rows.sparkSession).keep(rows)
