"""The shared folder a job writes its tables, exports and lineage cuts to.

On a cluster this must be storage every executor sees (HDFS, object store),
so it is taken from the session's ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if it is not yet in use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can read and write"
            )
        configured = tempfile.mkdtemp(prefix="listinglake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once as Parquet and read it back.

    Later steps read only the columns they need, which suits large tables with
    several readers.  Unlike a checkpoint it doesn't keep the rows' order.
    """
    folder = new_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/listinglake/{name}-{uuid.uuid4().hex[:12]}"
