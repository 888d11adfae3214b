"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job needs: UTC wall clock, and JSON objects whose
# repeated keys keep the last value, as Python's json module does.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# By default, Spark cuts a large scan or shuffle into about one task a core. One task more than there are cores then
# takes as long as all others, so work is cut finer: into so many tasks a core at least, if it is large enough.
TASKS_PER_CORE = 4
LEAST_TASKS_CONF = ("spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs need to ``spark`` and return it; a finer cut that is set already stays."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for key in LEAST_TASKS_CONF:
        if int(spark.conf.get(key, None) or 0) < tasks:
            spark.conf.set(key, tasks)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below it. It must be set by
    whoever starts the session; nothing here invents a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/weblens/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table below the shared checkpoint folder and read it back.

    Used where a plan reads the same intermediate result more than once
    (for instance sessionizing): it is computed once, each later step reads
    only the columns it needs, and a lost executor costs a re-read instead
    of a recomputation from raw lines. Without a configured checkpoint
    folder this is an error.
    """
    path = new_work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
