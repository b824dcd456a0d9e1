"""Checksums of token id lists."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_ids_crc32(df: DataFrame, ids: str = "ids", into: str = "ids_crc32") -> DataFrame:
    """Replace the id list column by the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    names = [c for c in df.columns if c not in (ids, into)]
    schema = T.StructType([df.schema[c] for c in names] + [T.StructField(into, T.LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            starts = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
            columns = [batch.column(c) for c in names] + [pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, into])

    return df.select(*names, ids).mapInArrow(check, schema)
