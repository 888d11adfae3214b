"""Day-partitioned Parquet tables: replace whole day partitions, stage and swap.

A day partition is replaced by writing the new rows with overwrite mode to
that partition's own folder, so an empty result still replaces old data and
other days are never touched. Upserts stage the merged day in a fresh
folder first, then copy it over the live partition, so a failure leaves
either the old or the new day, and a rerun finishes the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def day_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders below ``root`` that are dates, in order."""
    fs, p = _fs(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()]
    return sorted(n for n in names if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n))


def numbered_folders(spark: SparkSession, root: str, column: str, complete: bool = True) -> list[int]:
    """The numbers N of all folders ``column=N`` below ``root``, in order; ``complete`` leaves out those without Spark's marker."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(p)]
    numbers = [int(n.split("=")[1]) for n in names if re.fullmatch(rf"{column}=\d+", n)]
    return sorted(n for n in numbers if not complete or exists(spark, f"{root}/{column}={n}/_SUCCESS"))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def partition_path(root: str, column: str, value) -> str:
    return f"{root.rstrip('/')}/{column}={value}"


def replace_partition(df: DataFrame, root: str, column: str, value, partition_by=None,
                      fmt: str = "parquet") -> None:
    """Write ``df`` (without ``column``) as the whole ``column=value`` partition."""
    writer = df.drop(column).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(partition_path(root, column, value))


def write_text_files(files: DataFrame, folder: str, stage: str) -> None:
    """Write each row (name, text) as the single file ``folder/name``, by way of the new folder ``stage``.

    Spark writes all texts at once; the driver only renames the files.
    """
    spark = files.sparkSession
    files.repartition("name").write.partitionBy("name").text(stage)
    fs, staged = _fs(spark, stage)
    target_fs, target = _fs(spark, folder)
    target_fs.mkdirs(target)
    conf = spark._jsc.hadoopConfiguration()
    for named in fs.listStatus(staged):
        if named.isDirectory():
            part = next(f.getPath() for f in fs.listStatus(named.getPath()) if f.getPath().getName().startswith("part-"))
            name = named.getPath().getName().split("=", 1)[1]
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, part, target_fs, spark._jvm.org.apache.hadoop.fs.Path(target, name), True, True, conf)


def _files_in(spark: SparkSession, root: str, column: str, values: list[str]) -> dict[str, set[str]]:
    """The files in each partition folder of the given values, by folder; folders of further partition columns count apart."""
    found: dict[str, set[str]] = {}

    def look(path) -> None:
        for f in fs.listStatus(path):
            if f.isDirectory():
                look(f.getPath())
            elif f.getPath().getName().startswith("part-"):
                found.setdefault(path.toString(), set()).add(f.getPath().getName())

    for value in values:
        fs, path = _fs(spark, partition_path(root, column, value))
        if fs.exists(path):
            look(path)
    return found


def replace_days(df: DataFrame, root: str, columns: list[str], days: list[str]) -> None:
    """Make ``df`` all that the table at ``root`` holds of ``days``; the files of other days stay as they are.

    ``columns`` are the partition columns, the day first. One write serves
    all days. Only partitions that lose all their rows are emptied one by one.
    """
    spark = df.sparkSession
    before = _files_in(spark, root, columns[0], days)
    df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *columns).parquet(root)
    after = _files_in(spark, root, columns[0], days)
    empty = spark.createDataFrame([], df.drop(*columns).schema)
    stale = [folder for folder, names in before.items() if names & after.get(folder, set())]
    if not after and len(columns) == 1:
        stale = [partition_path(root, columns[0], days[0])]  # an empty table still tells its columns
    for folder in stale:
        empty.write.mode("overwrite").parquet(folder)


def read_days(spark: SparkSession, root: str, column: str, days: list[str], schema) -> DataFrame:
    """Rows of some days of a stored table with the given columns."""
    from pyspark.sql import functions as F

    return spark.read.schema(schema).parquet(root).where(F.col(column).isin([F.lit(d).cast("date") for d in days]))


def read_partition(spark: SparkSession, root: str, column: str, value, schema=None) -> DataFrame | None:
    """Rows of one partition with the partition column restored, or None if absent."""
    from pyspark.sql import functions as F

    path = partition_path(root, column, value)
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).withColumn(column, F.lit(str(value)).cast("date"))


def _staging_path(staging_root: str, column: str, value) -> str:
    return partition_path(staging_root, column, value)


def recover_partition(spark: SparkSession, root: str, column: str, value, staging_root: str) -> bool:
    """Finish a swap that an earlier run left half done.

    A complete staged copy (it has Spark's _SUCCESS marker) means the live
    partition may have been deleted before it was rewritten; the staged
    rows are the whole merged day, so they are copied back first.
    """
    stage = _staging_path(staging_root, column, value)
    if not exists(spark, f"{stage}/_SUCCESS"):
        return False
    spark.read.parquet(stage).write.mode("overwrite").parquet(partition_path(root, column, value))
    return True


def staged_replace(spark: SparkSession, df: DataFrame, root: str, column: str, value,
                   staging_root: str) -> None:
    """Replace a partition from a complete staged copy of ``df``.

    Needed when ``df`` reads the partition it replaces. The staged copy is
    written in full before the live partition is touched, and removed only
    after the live partition is rewritten; ``recover_partition`` completes
    an interrupted swap on the next run.
    """
    stage = _staging_path(staging_root, column, value)
    df.drop(column).write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(partition_path(root, column, value))
    remove_own(spark, stage)
