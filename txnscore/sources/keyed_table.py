"""Tables in files that are merged in place by key.

Rows are dealt into buckets by a hash of their key.  A merge writes new files
for the buckets that it touches, and then names them in ``<path>/commits`` with
one small file, which makes them current all at once.  A merge that fails
before that leaves the table as it was, and merging the same rows again gives
the same table.  One merge may run at a time; files that are no longer current
stay until the owner of the folder clears them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.session import materialize


def _current(spark: SparkSession, path: str) -> tuple[dict[int, str], int, int]:
    """The current files of each bucket, the last version and the number of buckets."""
    try:
        commits = spark.read.parquet(f"{path}/commits")
    except AnalysisException:
        return {}, 0, 0
    rows = commits.groupBy("bucket").agg(F.max_by("files", "version").alias("files"), F.max("version").alias("version"), F.max("buckets").alias("buckets"))
    found = rows.collect()
    return {r["bucket"]: r["files"] for r in found}, max(r["version"] for r in found), found[0]["buckets"]


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its last merge."""
    files = list(_current(spark, path)[0].values())
    return spark.read.parquet(f"{path}/rows").where(F.col("files").isin(files)).drop("files")


def merge_keyed(fresh: DataFrame, path: str, key: str, buckets: int = 64) -> None:
    """Put ``fresh`` rows, one per key, into the table in place of those with the same key.

    Creates the table if it is not there, with as many ``buckets``, which it
    keeps.  Rows without a key are left out.  Only buckets that hold a fresh
    key are read and written again.
    """
    spark = fresh.sparkSession
    current, version, known = _current(spark, path)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    fresh = materialize(fresh.where(F.col(key).isNotNull()))
    touched = [r["bucket"] for r in fresh.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    merged = fresh
    old = [current[b] for b in touched if b in current]
    if old:
        kept = spark.read.parquet(f"{path}/rows").where(F.col("files").isin(old)).drop("files")
        merged = kept.join(fresh.select(key), key, "left_anti").unionByName(fresh)
    run = uuid.uuid4().hex
    name = F.concat(F.lit(f"{run}-"), bucket)
    merged.withColumn("files", name).repartition("files").write.mode("append").partitionBy("files").parquet(f"{path}/rows")
    rows = [(b, f"{run}-{b}", version + 1, buckets) for b in touched]
    spark.createDataFrame(rows, "bucket int, files string, version bigint, buckets int").coalesce(1).write.mode("append").parquet(f"{path}/commits")
