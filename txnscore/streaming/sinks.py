"""Replay-safe micro-batch sinks.

``foreachBatch`` delivers a batch at least once: after a failure Spark runs
the same batch id again over the same offsets.  A table in files therefore
keeps each batch under ``writer=<name>/batch_id=<n>`` with dynamic partition
overwrite, so a replay replaces that batch's files instead of adding to them,
and several queries can share one table.  Keyed tables are read back as
"latest batch wins per key", or as the caller orders the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.sources.topic import Topic, publish, topic_records

WRITER = "stream"


@dataclass(frozen=True)
class TableSink:
    """A table by the format and options that Spark's writer takes.

    With a ``path`` option it is a table in files, which keeps batches apart.
    Without one, rows are appended, and a replayed batch sends its rows again:
    the table must replace rows by key, as Cassandra does.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def write_batch(df: DataFrame, to: str | TableSink, batch_id: int, partition_by: Sequence[str] = (), writer: str = WRITER) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch; a plain path means Parquet."""
    sink = TableSink(options={"path": to}) if isinstance(to, str) else to
    if "path" not in sink.options:
        df.write.format(sink.format).options(**sink.options).mode("append").save()
        return
    (
        df.withColumns({"writer": F.lit(writer), "batch_id": F.lit(int(batch_id))})
        .write.format(sink.format)
        .mode("overwrite")
        .options(**sink.options)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "writer", "batch_id")
        .save()
    )


def publish_batch(messages: DataFrame, topic: Topic, batch_id: int, writer: str = WRITER) -> None:
    """Publish one micro-batch's ``value`` column.

    A replayed batch replaces its messages in a recorded topic; Kafka gets them
    again, so consumers drop repeats by the key that the messages carry.
    """
    if topic.path is None:
        publish(messages, topic)
    else:
        write_batch(topic_records(messages, topic), topic.path, batch_id, writer=writer)


def read_table(spark: SparkSession, table: str | TableSink, schema: str | None = None) -> DataFrame:
    """All rows of all batches, with ``writer`` and ``batch_id``; ``schema`` lets an empty table be read."""
    sink = TableSink(options={"path": table}) if isinstance(table, str) else table
    reader = spark.read.format(sink.format).options(**sink.options)
    return (reader.schema(f"{schema}, writer string, batch_id bigint") if schema else reader).load()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row of the highest batch id (an upsert by key)."""
    return latest_rows(read_table(spark, path), keys, F.col("batch_id")).drop("writer", "batch_id")


def latest_rows(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the one that comes last in ``order``.

    A partial aggregate (``max_by``), so a key written by many batches
    collapses before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("r"))
    return latest.select(*keys, "r.*")


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row of every batch."""
    return read_table(spark, path, schema).drop("writer", "batch_id")
