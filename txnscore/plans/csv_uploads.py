"""Named queries over uploaded CSV files (the ``csv_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.codec import encode_json_bytes
from txnscore.operators.models import LinearModel
from txnscore.schema import FIELD_NAMES, ID, TRANSACTION_FIELDS
from txnscore.session import materialize, run_folder
from txnscore.sources import csv_uploads as csv
from txnscore.sources.tables import CSV_LINES, read_table
from txnscore.sources.topic import Topic, publish, read_topic
from txnscore.streaming import jobs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES).select("file_name", "line_no", "line")


def parse_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient parse of every data line, bound by header name."""
    return csv.parse_lenient(_lines(spark, folder))


def validate_csv_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether strict typing passes, and the first bad line."""
    return csv.validation_report(_lines(spark, folder))


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every header column of every file."""
    return csv.infer_types(_lines(spark, folder))


def load_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of CSV files with differing headers as one table, its types inferred from all values."""
    return csv.typed_table(csv.read_csv_lines(spark, path))


def ingest_job(lines: DataFrame, topic: Topic, report_path: str, numbered: bool = False) -> DataFrame:
    """Validate files strictly, write the per-file report, publish accepted lines.

    Each data line of a file that passed becomes one unkeyed UTF-8 JSON
    message of the eleven fields, numbers unquoted.  With ``numbered``, the
    message also has a ``txn_id`` made of the file's place among the files of
    this load and the line's number, so equal lines stay separate transactions.
    Returns the report.
    """
    typed = materialize(csv.typed_lines(csv.bind_lines(lines)))
    csv.validation_report(lines, typed).write.mode("overwrite").parquet(report_path)
    report = lines.sparkSession.read.parquet(report_path)
    accepted, fields = csv.accepted_lines(lines, typed), FIELD_NAMES
    if numbered:
        # The window has one row per file.
        files = report.select("file_name", F.row_number().over(Window.orderBy("file_name")).cast("bigint").alias("file_no"))
        accepted = accepted.join(files, "file_name").withColumn(ID, F.col("file_no") * F.lit(1 << 32) + F.col("line_no"))
        fields = [ID, *FIELD_NAMES]
    publish(accepted.select(encode_json_bytes(accepted, fields).alias("value"), "file_name", "line_no"), topic, ("file_name", "line_no"))
    return report


def replay_files(spark: SparkSession, path: str, model: LinearModel, out: str, console: bool = True) -> DataFrame:
    """From a folder of CSV files to predictions: validate and publish them, then score the topic as a stream.

    Below ``out`` are the report on each file, the topic, the predictions, the
    quarantine and the topic of alerts.  Returns the predictions, one row per
    scored line.
    """
    topic = Topic(name="transactions", path=f"{out}/topic")
    ingest_job(csv.read_csv_lines(spark, path), topic, f"{out}/report", numbered=True)
    jobs.run_scoring(spark, topic, model, out, console=console)
    return jobs.stored_predictions(spark, out)


def decode_published(records: DataFrame) -> DataFrame:
    """Published upload messages decoded back into typed fields."""
    schema = T.StructType([T.StructField(n, t) for n, t in TRANSACTION_FIELDS])
    decoded = F.from_json(F.col("value").cast("string"), schema, {"allowNonNumericNumbers": "true"})
    return records.select("file_name", "line_no", *[decoded[n].alias(n) for n in FIELD_NAMES])


def ingest_csv_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted upload lines and return the decoded published messages."""
    run = run_folder(spark, "ingest_csv_to_topic")
    topic = Topic(name="transactions", path=f"{run}/topic")
    ingest_job(_lines(spark, folder), topic, f"{run}/report")
    return decode_published(read_topic(spark, topic))


def load_job(lines: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Write good lines to a history table and bad ones to a quarantine table.

    Both are overwritten, so running the load again replaces its output.
    Returns the history table as written.
    """
    good, bad = csv.split_good_bad(lines, materialize(csv.typed_lines(csv.bind_lines(lines))))
    good.write.mode("overwrite").parquet(history_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(history_path)


def load_csv_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Good upload lines as a typed history table (bad ones quarantined)."""
    run = run_folder(spark, "load_csv_to_history")
    return load_job(_lines(spark, folder), f"{run}/history", f"{run}/quarantine")
