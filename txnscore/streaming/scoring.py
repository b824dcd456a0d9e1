"""The scoring stream: decode, screen, score and deliver every micro-batch.

One streaming query reads the topic and runs :func:`scoring_batch` per
micro-batch.  The batch is decoded and screened once, persisted, and written
to every sink from that one copy: the predictions table (upsert by
``txn_id``), the raw archive (partitioned by publish date), the quarantine
of rejected messages, a topic of fraud alerts, and the console.  All sinks share the
query's single checkpoint; a failing sink fails the query, and the restarted
query replays the batch, whose writes replace their earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.codec import decode_topic_records, encode_json_bytes
from txnscore.operators import features as feat
from txnscore.operators import messages as msg
from txnscore.operators import models
from txnscore.sources.topic import Topic
from txnscore.streaming.sinks import WRITER, TableSink, publish_batch, write_batch

RECORD_KEEP = ("msg_id", "topic_partition", "topic_offset", "publish_time", "value")
ALERT_COLUMNS = ["txn_id", "event_time", "step", "type", "amount", "nameOrig", "nameDest", "probability"]


@dataclass(frozen=True)
class ScoringSinks:
    """Where a batch goes: tables, and a topic for alerts; ``None`` leaves a sink out.

    Queries that share these sinks need different ``writer`` names.
    """

    predictions: str | TableSink
    archive: str | None = None
    quarantine: str | None = None
    alerts: Topic | None = None
    console: bool = True
    alert_threshold: float = 0.5
    writer: str = WRITER


def balance_scorer(model: models.LinearModel) -> Callable[[DataFrame], DataFrame]:
    """Score accepted messages with a balance-feature linear model."""

    def score(accepted: DataFrame) -> DataFrame:
        return models.score_rows(feat.balance_changes(accepted), model)

    return score


def decode_batch(records: DataFrame) -> DataFrame:
    """Decoded, screened rows of a batch of topic records (raw payload kept)."""
    decoded = decode_topic_records(records, RECORD_KEEP)
    return msg.screen(decoded).withColumn("payload", F.col("value").cast("string")).drop("value")


def deliver_scored(scored: DataFrame, sinks: ScoringSinks, batch_id: int) -> None:
    """Write scored transactions to the predictions table and the console, and publish alerts."""
    predictions = scored.select(
        "txn_id", "step", "amount", F.col("isFraud").alias("is_fraud"), "prediction", "event_time", "type", "probability",
        "publish_time", "msg_id",
    )
    write_batch(predictions, sinks.predictions, batch_id, writer=sinks.writer)
    if sinks.alerts:
        flagged = scored.where(F.col("probability") > sinks.alert_threshold)
        publish_batch(flagged.select(encode_json_bytes(flagged, ALERT_COLUMNS).alias("value")), sinks.alerts, batch_id, sinks.writer)
    if sinks.console:
        predictions.select("txn_id", "step", "amount", "is_fraud", "prediction").show(20, truncate=False)


def scoring_batch(score: Callable[[DataFrame], DataFrame], sinks: ScoringSinks) -> Callable[[DataFrame, int], None]:
    """The function ``foreachBatch`` runs for each micro-batch."""

    def run(records: DataFrame, batch_id: int) -> None:
        screened = decode_batch(records).persist()
        try:
            if sinks.archive:
                archive = screened.select(
                    "msg_id", "topic_partition", "topic_offset", "publish_time", "payload", "corrupt", "txn_id",
                    feat.utc_day("publish_time").alias("publish_date"),
                )
                write_batch(archive, sinks.archive, batch_id, ["publish_date"], sinks.writer)
            if sinks.quarantine:
                rejected = screened.where(~F.col("accepted")).select("msg_id", "txn_id", "publish_time", "reason", "payload")
                write_batch(rejected, sinks.quarantine, batch_id, writer=sinks.writer)
            accepted = screened.where(F.col("accepted")).drop("payload", "topic_partition", "topic_offset", "reason", "corrupt")
            # Every partition becomes a file in each sink, so there are no more than can be written at once.
            scored = score(msg.first_delivery_rows(accepted)).coalesce(records.sparkSession.sparkContext.defaultParallelism).persist()
            try:
                deliver_scored(scored, sinks, batch_id)
            finally:
                scored.unpersist()
        finally:
            screened.unpersist()

    return run


def start_scoring(
    records: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    sinks: ScoringSinks,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the scoring query over a stream of topic records.

    ``available_now`` processes what is there and stops (a scheduled job);
    otherwise the query runs continuously with the default trigger.
    """
    writer = records.writeStream.foreachBatch(scoring_batch(score, sinks)).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
