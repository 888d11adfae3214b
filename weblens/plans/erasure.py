"""Erase users from everything the daily job has stored, and keep them out of later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.operators.erasure import lines_naming
from weblens.plans import storage
from weblens.plans.daily_job import output_paths, reissue
from weblens.session import cut_lineage, prepare

# Stored tables with personal data: partition columns and, for rejected lines, the column with the line.
TABLES = {"bad_lines": (["day"], "line"), "quarantine": (["day", "_error"], "raw_line"),
          "silver": (["date"], None), "gold_events": (["date"], None)}


def erase_users(spark: SparkSession, out_root: str, users: DataFrame, config: PipelineConfig = PipelineConfig(),
                run_ts: float | None = None) -> DataFrame:
    """Delete all rows of ``users`` (normalized user_id) below ``out_root`` and issue the days that lost events anew.

    A rejected line also goes if it names a user anywhere. Only days with
    such rows are rewritten. The ids are kept in ``erased_users``, where later
    runs of the daily job look them up. Returns the rows before, deleted and
    after for every table and day; erasing the same users again deletes none.
    """
    prepare(spark)
    paths, users = output_paths(out_root), cut_lineage(users.select("user_id").distinct())
    users.write.mode("append").parquet(paths["erased_users"])
    counts, lost = None, []
    for name, (columns, line) in TABLES.items():
        rows = spark.read.parquet(paths[name])
        day = columns[0]
        if line:
            keys = ["file_path", "line_no"]
            gone = lines_naming(rows, keys, F.col(line), users)
            if "user_id" in rows.columns:
                gone = gone.unionByName(rows.join(users, "user_id", "left_semi").select(*keys)).distinct()
        else:
            keys, gone = ["user_id"], users
        marked = rows.join(gone.withColumn("_gone", F.lit(1)), keys, "left").select(*rows.columns, "_gone")
        table = cut_lineage(marked.groupBy(F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("rows_before"), F.count("_gone").alias("rows_deleted")))
        counts = table.withColumn("table_name", F.lit(name)) if counts is None else counts.unionByName(
            table.withColumn("table_name", F.lit(name)))
        # One value for each day that loses rows.
        days = sorted(str(r["day"]) for r in table.where("rows_deleted > 0").select("day").collect())
        if name == "gold_events":
            continue  # issued anew from silver
        if days:
            left = marked.where(F.col("_gone").isNull() & F.col(day).isin([F.lit(d).cast("date") for d in days])).drop("_gone")
            storage.replace_days(cut_lineage(left), paths[name], columns, days)
        if name == "silver":
            lost = days
    if lost:
        _lower_line_counts(spark, paths["line_counts"], counts, lost)
        reissue(spark, out_root, lost, config, run_ts)
    return counts.select("table_name", "day", "rows_before", "rows_deleted",
                         (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"))


def _lower_line_counts(spark: SparkSession, path: str, counts: DataFrame, days: list[str]) -> None:
    """Take the deleted rows off the stored line counts; lines that repeated a deleted event stay counted."""
    stored = spark.read.parquet(path)
    wide = counts.groupBy("day").pivot("table_name", ["bad_lines", "quarantine", "silver"]).agg(F.sum("rows_deleted")).na.fill(0)
    lower = stored.join(wide.withColumnRenamed("bad_lines", "_bad").withColumnRenamed("quarantine", "_rejected").withColumnRenamed(
        "silver", "_silver"), "day").select(
        "day", (F.col("bronze") - F.col("_rejected") - F.col("_silver")).alias("bronze"), (F.col("bad") - F.col("_bad")).alias("bad"),
        (F.col("quarantined") - F.col("_rejected")).alias("quarantined"), "duplicates")
    storage.replace_days(cut_lineage(lower.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))), path, ["day"], days)
