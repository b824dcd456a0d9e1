"""Streaming jobs over a message topic, each writing an upsert table.

Every job takes the topic, a folder for its output and checkpoint, and runs
one streaming query.  ``available_now=True`` processes the topic to its
current end and stops (a scheduled run); a later run resumes from the
checkpoint.  Readers return the table as it stands.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.codec import decode_topic_records
from txnscore.functions.scoring import all_finite
from txnscore.operators import features as feat
from txnscore.operators import messages as msg
from txnscore.operators import models
from txnscore.schema import ACCOUNT_NUMERIC_FEATURES, HISTORY_COLUMNS
from txnscore.session import materialize, settings
from txnscore.sources.topic import Topic, latest_position, read_topic, read_topic_stream
from txnscore.streaming import followers, spikes
from txnscore.streaming import windows as sw
from txnscore.streaming.scoring import ScoringSinks, balance_scorer, deliver_scored, start_scoring
from txnscore.streaming.sinks import WRITER, TableSink, latest_rows, read_all, read_latest, read_table, write_batch

RECOVERY = "recovery"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Each partition costs a task in every micro-batch, and with state also files and a commit.
STATE_PARTITIONS = 32
ONE_STATEFUL_STEP = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
    return query


def _partitions(spark: SparkSession) -> int:
    """``STATE_PARTITIONS``, or one per core if there are more, but never more than the session's shuffle partitions."""
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))


def _upsert_query(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, mode: str = "update",
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch, after ``change`` if given, which may read it more than once.

    The checkpoint keeps the number of partitions with which the query first started.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if change is None:
            write_batch(batch, path, batch_id)
            return
        batch = batch.persist()
        try:
            write_batch(change(batch), path, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings(df.sparkSession, {SHUFFLE_PARTITIONS: str(_partitions(df.sparkSession))}):
        return writer.start()


# Scoring and delivery ------------------------------------------------------

PREDICTIONS = (
    "txn_id bigint, step int, amount double, is_fraud int, prediction double, event_time timestamp, type string, "
    "probability double, publish_time timestamp, msg_id bigint"
)
QUARANTINE = "msg_id bigint, txn_id bigint, publish_time timestamp, reason string, payload string"
ALERT = "txn_id bigint, event_time timestamp, step int, type string, amount double, nameOrig string, nameDest string, probability double"


def scoring_sinks(out: str, console: bool = True, predictions: TableSink | None = None, writer: str = WRITER) -> ScoringSinks:
    return ScoringSinks(
        predictions=predictions or f"{out}/predictions",
        archive=f"{out}/archive",
        quarantine=f"{out}/quarantine",
        alerts=alert_topic(out),
        console=console,
        writer=writer,
    )


def alert_topic(out: str) -> Topic:
    return Topic(name="fraud-alerts", path=f"{out}/alerts")


def run_scoring(
    spark: SparkSession,
    topic: Topic,
    model: models.LinearModel | PipelineModel,
    out: str,
    available_now: bool = True,
    wait: bool = True,
    max_per_trigger: int | None = None,
    console: bool = True,
    predictions: TableSink | None = None,
    alerts: Topic | None = None,
    start: str | dt.datetime = "earliest",
    until: dt.datetime | None = None,
    writer: str = WRITER,
) -> StreamingQuery:
    """Score the topic into predictions, archive, quarantine and alerts.

    ``model`` is a balance model: known coefficients or a saved pipeline.
    ``predictions`` names another table for them by format and options, and
    ``alerts`` another topic.  ``start`` and ``until`` choose the messages (see
    :func:`read_topic_stream`).  To replace the model of a running stream, stop
    its query and start another with its own ``writer`` name from where the old
    one ends: both fill the same tables.
    """
    checkpoint = f"{out}/_checkpoint/{writer}"
    if start == "latest" and topic.path is not None:
        start = latest_position(spark, topic, f"{out}/_start/{writer}")
    records = read_topic_stream(spark, topic, max_per_trigger, start, until)
    scorer = model.transform if isinstance(model, PipelineModel) else balance_scorer(model)
    sinks = scoring_sinks(out, console, predictions, writer)
    sinks = replace(sinks, alerts=alerts) if alerts else sinks
    return _run(start_scoring(records, scorer, sinks, checkpoint, available_now), wait)


def first_scored(spark: SparkSession, table: str | TableSink) -> DataFrame:
    """One row per txn_id with its ``writer``: that of its earliest-published message (ties: the lower msg_id)."""
    earliest = F.struct(-F.unix_micros("publish_time"), -F.col("msg_id"))
    return latest_rows(read_table(spark, table, PREDICTIONS), ["txn_id"], earliest)


def stored_predictions(spark: SparkSession, out: str, predictions: TableSink | None = None) -> DataFrame:
    """The predictions table: one row per txn_id."""
    return first_scored(spark, predictions or f"{out}/predictions").select("txn_id", "step", "amount", "is_fraud", "prediction")


def archived_messages(spark: SparkSession, out: str) -> DataFrame:
    """The raw archive: one row per message."""
    return read_all(spark, f"{out}/archive").select(
        "msg_id", "topic_partition", "topic_offset", "publish_time", "payload", "corrupt", "txn_id"
    )


def extend_history(spark: SparkSession, out: str, path: str) -> None:
    """Add the archived transactions to the history table in the folder ``path``.

    Every accepted transaction is added once, from its first delivery, unless
    the history has its ``txn_id``; so a run that failed or is repeated adds
    only what is missing.  Rows that are there stay as they are.
    """
    records = archived_messages(spark, out).select("msg_id", "publish_time", F.col("payload").cast("binary").alias("value"))
    fresh = msg.history_rows(msg.first_delivery_rows(sw.accepted_messages(records)))
    known = spark.read.parquet(path).select("txn_id")
    fresh.join(known, "txn_id", "left_anti").select(HISTORY_COLUMNS).write.mode("append").parquet(path)


def emitted_alerts(spark: SparkSession, topic: Topic) -> DataFrame:
    """The alerts of a topic, one per txn_id (a replayed batch may have sent one again)."""
    alert = F.from_json(F.col("value").cast("string"), ALERT, {"allowNonNumericNumbers": "true"})
    return read_topic(spark, topic).select(alert.alias("a")).select("a.*").dropDuplicates(["txn_id"])


def rejected_messages(spark: SparkSession, out: str) -> DataFrame:
    """Every message that was ever rejected, with its reason and payload."""
    return read_all(spark, f"{out}/quarantine", QUARANTINE)


def quarantined_messages(spark: SparkSession, out: str) -> DataFrame:
    """Rejected messages that :func:`recover_quarantined` has not released."""
    rejected = rejected_messages(spark, out)
    try:
        released = read_all(spark, f"{out}/released", "msg_id bigint")
    except AnalysisException:
        return rejected
    return rejected.join(released, "msg_id", "left_anti")


def quarantine_report(spark: SparkSession, out: str) -> DataFrame:
    """Rejected messages per publish date (UTC) and reason."""
    dated = rejected_messages(spark, out).select(feat.utc_day("publish_time").alias("publish_date"), "reason")
    return dated.groupBy("publish_date", "reason").agg(F.count(F.lit(1)).alias("messages"))


def recover_quarantined(spark: SparkSession, out: str, model: models.LinearModel) -> DataFrame:
    """Score quarantined messages whose numbers were sent as text, and release them from quarantine.

    A repaired message is screened like any other; one that is still rejected
    stays.  Transactions that have a prediction keep it.  Predictions are
    written before messages are released, under the number of the run, so a run
    that fails half way is repeated as a whole, and a further run finds nothing.
    Returns the predictions added by all runs.
    """
    waiting = quarantined_messages(spark, out).select("msg_id", "publish_time", F.col("payload").cast("binary").alias("value"))
    decoded = decode_topic_records(waiting, text_numbers=True)
    recovered = materialize(msg.screen(decoded).where(F.col("accepted")).drop("accepted", "reason", "corrupt"))
    try:
        run = read_table(spark, f"{out}/released", "msg_id bigint").agg(F.max("batch_id")).first()[0] or 0
    except AnalysisException:
        run = 0
    others = first_scored(spark, f"{out}/predictions").where(F.col("writer") != RECOVERY)
    missing = msg.first_delivery_rows(recovered).join(others, "txn_id", "left_anti")
    sinks = scoring_sinks(out, console=False, writer=RECOVERY)
    deliver_scored(materialize(balance_scorer(model)(missing)), sinks, run + 1)
    write_batch(recovered.select("msg_id"), f"{out}/released", run + 1, writer=RECOVERY)
    added = first_scored(spark, f"{out}/predictions").where(F.col("writer") == RECOVERY)
    return added.select("txn_id", "step", "amount", "is_fraud", "prediction")


# Windowed and stateful features ------------------------------------------


def run_windowed_counts(
    spark: SparkSession, topic: Topic, out: str, delay: str = "4 days", available_now: bool = True, wait: bool = True,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per paying account and one-hour window: transactions and mean amount."""
    rows = sw.first_per_transaction(sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger)), delay)
    return _run(_upsert_query(sw.windowed_counts(rows), f"{out}/windows", f"{out}/_checkpoint", available_now), wait)


def windowed_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/windows", ["window_start", "nameOrig"])


def run_frequency_spikes(
    spark: SparkSession, topic: Topic, out: str, delay: str = "4 days", available_now: bool = True, wait: bool = True,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Days on which a quiet paying account turns busy, flagged while the stream runs (see :mod:`txnscore.streaming.spikes`)."""
    rows = sw.first_per_transaction(sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger)), delay)
    days = spikes.judged_days(rows)
    return _run(_upsert_query(days, f"{out}/days", f"{out}/_checkpoint", available_now, "append"), wait)


def flagged_spikes(spark: SparkSession, out: str) -> DataFrame:
    """The flagged account-days, each as last judged by the stream."""
    return read_latest(spark, f"{out}/days", ["nameOrig", "day"]).where("flagged").select("nameOrig", "day", "txn_count", "prior_mean")


def run_window_prediction_counts(
    spark: SparkSession, topic: Topic, model: models.LinearModel, out: str, delay: str = "4 days",
    available_now: bool = True, wait: bool = True, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Scored and flagged transactions per one-hour event-time window."""
    accepted = sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger))
    scored = models.score_rows(feat.balance_changes(accepted), model)
    rows = scored.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["txn_id"])
    return _run(_upsert_query(sw.window_prediction_counts(rows), f"{out}/windows", f"{out}/_checkpoint", available_now), wait)


def window_prediction_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/windows", ["window_start"])


def run_prediction_report(
    spark: SparkSession, topic: Topic, model: models.LinearModel, out: str, dedupe_delay: str = "1 day",
    available_now: bool = True, wait: bool = True, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-type report of the scored stream, one row per transaction."""
    accepted = sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger))
    scored = models.score_rows(feat.balance_changes(sw.first_per_transaction_by_publish(accepted, dedupe_delay)), model)
    report = models.prediction_report(scored, ["type"])
    return _run(_upsert_query(report, f"{out}/report", f"{out}/_checkpoint", available_now), wait)


def prediction_report_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/report", ["type"])


def run_alert_followers(
    spark: SparkSession, topic: Topic, model: models.LinearModel, out: str, threshold: float = 0.5, hours: int = 24,
    delay: str = "4 days", available_now: bool = True, wait: bool = True, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Payments that an account makes within ``hours`` of receiving money under a fraud alert.

    A pair is reported as soon as both messages are in, whichever came first.
    Messages are remembered until the watermark says that nothing can follow.
    """
    accepted = sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger))
    scored = models.score_rows(feat.balance_changes(accepted), model)
    pairs = followers.following_payments(scored.where(F.col("probability") > threshold), accepted, hours, delay)
    return _run(_upsert_query(pairs, f"{out}/followers", f"{out}/_checkpoint", available_now, "append"), wait)


def alert_followers(spark: SparkSession, out: str) -> DataFrame:
    """One row per alert and following payment, however often their messages were delivered."""
    return read_latest(spark, f"{out}/followers", ["alert_txn_id", "next_txn_id"])


def run_account_features(
    spark: SparkSession,
    topic: Topic,
    orig_stats: DataFrame,
    dest_stats: DataFrame,
    out: str,
    model: models.LinearModel | PipelineModel | None = None,
    available_now: bool = True,
    wait: bool = True,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Attach saved account statistics to each accepted message (and score it).

    A stream-static join per micro-batch: the statistics tables stay fixed
    while the stream runs.  They are dealt by account once and kept so, and a
    micro-batch shuffles only its own messages; a query that is not waited for
    keeps them until the session ends.  Rows are upserted by txn_id, so a redelivered
    transaction keeps one row.  ``model`` is an account model: known
    coefficients or a saved pipeline; rows that lack a finite feature are not
    scored.
    """
    accepted = sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger))
    partitions = _partitions(spark)
    orig_stats, dest_stats = (
        stats.repartition(partitions, key).sortWithinPartitions(key).persist()
        for stats, key in ((orig_stats, "nameOrig"), (dest_stats, "nameDest"))
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = feat.attach_account_features(df.dropDuplicates(["txn_id"]), orig_stats, dest_stats)
        if isinstance(model, PipelineModel):
            usable = rows.where(all_finite(ACCOUNT_NUMERIC_FEATURES))
            rows = model.transform(usable).select("txn_id", "step", "amount", F.col("isFraud").alias("is_fraud"), "score", "prediction")
        elif model is not None:
            categories = [f[len("type_"):] for f in model.features if f.startswith("type_")]
            rows = models.score_rows(rows.where(F.col("step").isNotNull()).withColumns(feat.type_indicators(categories)), model)
            rows = rows.select("txn_id", "step", "amount", F.col("isFraud").alias("is_fraud"), "score", "prediction")
        else:
            rows = rows.select("txn_id", "orig_freq", "mean_orig", "dest_freq", "mean_dest")
        write_batch(rows, f"{out}/features", batch_id)

    writer = accepted.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    try:
        # Messages are dealt like the statistics, which then stay where they are.
        with settings(spark, {SHUFFLE_PARTITIONS: str(partitions)}):
            query = writer.start()
        return _run(query, wait)
    finally:
        if wait:
            orig_stats.unpersist()
            dest_stats.unpersist()


def account_features_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/features", ["txn_id"])


def run_late_filter(
    spark: SparkSession, topic: Topic, out: str, delay: str = "1 hour", available_now: bool = True, wait: bool = True,
    max_per_trigger: int | None = None, moves_every: int | None = None,
) -> StreamingQuery:
    """Accepted messages that arrive within ``delay`` of the event-time watermark.

    The watermark advances between micro-batches.  With ``moves_every``, it
    also advances within them, after so many seconds of publish time; without,
    ``max_per_trigger`` must bound them for rows of one run to be late against
    each other.

    Rows older than the watermark are dropped by the stateful step; message
    ids are unique, so the deduplication itself removes nothing else.  It is
    the only stateful step, so rows are held against the newest watermark, not
    that of the batch before, and no empty batches are needed to catch up.
    """
    accepted = sw.accepted_messages(read_topic_stream(spark, topic, max_per_trigger))
    kept = (
        accepted.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .select("msg_id", "txn_id", "event_time", "publish_time")
    )
    within = (lambda batch: sw.on_time_within(batch, delay, moves_every)) if moves_every else None
    with settings(spark, ONE_STATEFUL_STEP):
        query = _upsert_query(kept, f"{out}/on_time", f"{out}/_checkpoint", available_now, "append", within)
    return _run(query, wait)


def on_time_messages(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, f"{out}/on_time")
