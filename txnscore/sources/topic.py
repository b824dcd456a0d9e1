"""Message topics: publish rows as JSON messages and read topic records back.

A topic is either a Kafka topic (``kafka.bootstrap.servers`` plus a topic
name; needs the Spark Kafka connector on the class path) or a recorded topic:
a folder of Parquet files with the record columns ``topic, topic_partition,
topic_offset, publish_time, value`` (and optionally ``msg_id``), which is how
a connector or a topic dump lands messages on shared storage.  Both are
written from the executors, never through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.schema import TOPIC_RECORD_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where messages go and come from.

    ``path`` names a recorded-topic folder; otherwise ``servers`` and ``name``
    name a Kafka topic.  ``options`` are passed to the Kafka reader/writer.
    """

    name: str = "transactions"
    path: str | None = None
    servers: str | None = None
    options: dict = field(default_factory=dict)

    def kafka_options(self) -> dict:
        if not self.servers:
            raise ValueError("a Kafka topic needs bootstrap servers")
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def publish(messages: DataFrame, topic: Topic, extra: tuple[str, ...] = ()) -> None:
    """Write a ``value`` column (bytes) as unkeyed messages.

    For a recorded topic, ``extra`` columns are stored beside the value, the
    way record headers travel with a message.
    """
    if topic.path is None:
        (
            messages.select("value")
            .write.format("kafka")
            .options(**topic.kafka_options())
            .option("topic", topic.name)
            .save()
        )
        return
    topic_records(messages, topic, extra).write.mode("append").parquet(topic.path)


def topic_records(messages: DataFrame, topic: Topic, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages as a recorded topic stores them."""
    return messages.select(
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("publish_time"),
        "value",
        *extra,
    )


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of a topic as a batch, from the earliest offset."""
    if topic.path is not None:
        return spark.read.parquet(topic.path)
    raw = (
        spark.read.format("kafka")
        .options(**{"subscribe": topic.name, "startingOffsets": "earliest", **topic.kafka_options()})
        .load()
    )
    return _from_kafka(raw)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    max_per_trigger: int | None = None,
    start: str | dt.datetime = "earliest",
    until: dt.datetime | None = None,
) -> DataFrame:
    """The topic as a stream.

    ``max_per_trigger`` bounds a micro-batch: files per trigger for a recorded
    topic, offsets per trigger for Kafka.  ``start`` is ``"earliest"``,
    ``"latest"`` or a publish time; a ``startingOffsets`` among the topic's own
    options goes before it.  A Kafka query that resumes from its checkpoint
    ignores all of these; for a recorded topic, pass the time that
    :func:`latest_position` gave when the query first started.  Messages
    published at or after ``until`` are left out.
    """
    if topic.path is not None:
        if start == "latest":
            raise ValueError("a recorded topic needs the time that latest_position gives")
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        records = reader.parquet(topic.path)
        if start != "earliest":
            records = records.where(F.col("publish_time") >= F.lit(start))
    else:
        options = {"subscribe": topic.name}
        if isinstance(start, str):
            options["startingOffsets"] = start
        else:
            # Partitions without a later message start at their end.
            options |= {"startingTimestamp": str(int(start.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        if max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_per_trigger)
        records = _from_kafka(spark.readStream.format("kafka").options(**{**options, **topic.kafka_options()}).load())
        if not isinstance(start, str):
            records = records.where(F.col("publish_time") >= F.lit(start))
    return records if until is None else records.where(F.col("publish_time") < F.lit(until))


def latest_position(spark: SparkSession, topic: Topic, kept_in: str) -> dt.datetime:
    """The publish time just after the newest record of a recorded topic.

    It is written to the folder ``kept_in`` the first time and read from there
    later, so that a restarted query does not skip what arrived meanwhile.
    """
    try:
        return spark.read.parquet(kept_in).first()["start"]
    except AnalysisException:
        newest = F.max("publish_time") + F.expr("interval 1 microsecond")
        first = F.coalesce(newest, F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)))
        read_topic(spark, topic).agg(first.alias("start")).write.parquet(kept_in)
        return spark.read.parquet(kept_in).first()["start"]


def _from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka records in the record layout; the message id is derived from
    partition and offset, which identify a delivery uniquely."""
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("publish_time"),
        F.col("value"),
    )
