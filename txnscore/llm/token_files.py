"""Token ids of a corpus as ORC files in document order.

Ids are stored as integer lists, which ORC run-length encodes.  Every stripe
carries row indexes and Bloom filters on ``doc_id``, so a reader can split a
file by stripes and skip those that cannot hold a wanted document.

Columns: ``doc_id``; ``part``, the rank of the file among all files;
``part_start``, the ids before the document in its file; ``n_tokens``; and
``ids``, which end with the end-of-document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.llm.encoding import Encoder, id_lists


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    path: str,
    end_id: int,
    stripe_bytes: int = 64 << 20,
    index_stride: int = 10_000,
    false_positives: float = 0.01,
) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order to a new folder.

    A null or empty text gives the end id alone; rows that repeat an id stand
    side by side in either order, and null ids come first.  Texts are range
    partitioned before they are encoded, so no task holds more than its own
    range, and each is encoded once.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("n_tokens", T.IntegerType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, part = Encoder.of(tokenizer), 0, TaskContext.get().partitionId()
        # Few texts at a time, so that a worker never holds the ids of a whole batch.
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows = encoder.encode(batch.column("text").to_pylist())
            starts = []
            for ids in rows:
                ids.append(end_id)
                starts.append(start)
                start += len(ids)
            columns = [
                batch.column("doc_id"),
                pa.array([part] * len(rows), pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array([len(ids) for ids in rows], pa.int32()),
                id_lists(rows),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, schema)
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", index_stride)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", false_positives)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    The files' totals are read from their narrow columns alone and summed over
    one row per file; so small a table goes to every executor, and ids are not
    shuffled.  Filters on ``doc_id`` reach the stripes' statistics and
    Bloom filters.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("bigint"), "ids"
    )
