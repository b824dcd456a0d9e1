"""Packing of token pieces into fixed-length sequences by minimum bin slack.

Each sequence is opened with the longest piece left and then filled by the
combination of available lengths that leaves the least slack, found by a
subset-sum search over a bitset of reachable totals.  Pieces of equal length
are interchangeable, so the search runs on the histogram of lengths (at most
one row per possible length), and a combination is repeated for as long as
the supply of its lengths lasts.  The number of searches is therefore bounded
by the capacity, not by the corpus.  Every piece then finds its place from
its rank among the pieces of its length, computed from per-partition counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.llm.encoding import Encoder, id_lists
from txnscore.llm.storage import saved


def fullest(supply: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, whose sum comes as close to ``room`` as the supply allows.

    Bit t of the set of reachable totals says whether some choice among the
    lengths looked at so far sums to t.  The search stops once ``room`` itself
    is reachable.
    """
    full, steps, reach = (1 << (room + 1)) - 1, [], 1
    for length in sorted((n for n in supply if supply[n] and n <= room), reverse=True):
        for _ in range(min(supply[length], room // length)):
            grown = (reach | reach << length) & full
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return sorted(chosen, reverse=True)


def patterns(supply: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences repeat each, using up the supply."""
    supply = {n: count for n, count in supply.items() if count}
    out = []
    while supply:
        longest = max(supply)
        supply[longest] -= 1
        chosen = [longest, *fullest(supply, capacity - longest)]
        supply[longest] += 1
        need = Counter(chosen)
        times = min(supply[n] // k for n, k in need.items())
        for n, k in need.items():
            supply[n] -= times * k
            if not supply[n]:
                del supply[n]
        out.append((chosen, times))
    return out


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, in sequences of at most ``capacity``.

    Sequence ids count from 0; offsets are gapless from 0.  Repeated rows are
    pieces of their own.  A piece without length (null, 0 or less) takes no
    room and gets nulls; one above the capacity is an error, since only the
    caller can know where to cut it.  Columns named like the new ones are
    replaced; all others stay, whatever they are called.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names, length = pieces.columns, f"c{pieces.columns.index(length)}"
    pieces = pieces.toDF(*[f"c{k}" for k in range(len(names))])

    def rank(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        Encoder.forget()
        seen = Counter()
        for lengths in batches:
            lengths = lengths.fillna(0)
            yield lengths.groupby(lengths).cumcount() + lengths.map(lambda n: seen[n])
            seen.update(lengths.value_counts().to_dict())

    # Only lengths go through Python here; the ids stay where they are.
    ranks = F.pandas_udf(rank, "bigint").asNondeterministic()(length)
    numbered = saved(pieces.withColumns({"pack_part": F.spark_partition_id(), "pack_rank": ranks}), "pack")
    counts = saved(numbered.groupBy("pack_part", length).agg(F.count(F.lit(1)).alias("pieces")), "pack-counts")
    supply = {row[0]: row[1] for row in counts.groupBy(length).agg(F.sum("pieces")).where(F.col(length) > 0).collect()}
    if supply and max(supply) > capacity:
        raise ValueError(f"a piece of {max(supply)} is longer than the capacity of {capacity}")

    # For every length, the ranks served by each place of each combination:
    # from rank `first` on, one piece per repetition, in sequences from `base` on.
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    served: Counter = Counter()
    base = 0
    for chosen, times in patterns(supply, capacity):
        offset = 0
        for n in chosen:
            slots[n].append((served[n], base, offset))
            served[n] += times
            offset += n
        base += times
    table = {n: tuple(np.array(column) for column in zip(*rows)) for n, rows in slots.items()}

    before = Window.partitionBy(length).orderBy("pack_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.where(F.col(length) > 0).select(
        "pack_part", length, F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("pack_before")
    )
    ranked = numbered.join(saved(starts, "pack-starts"), ["pack_part", length], "left")

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in batches:
            out = pd.DataFrame({"sequence_id": pd.array([pd.NA] * len(ranks), "Int64"), "offset": pd.array([pd.NA] * len(ranks), "Int64")})
            for n, rank in ranks.dropna().groupby(lengths):
                first, sequence, offset = table[int(n)]
                at = np.searchsorted(first, rank.to_numpy(), side="right") - 1
                out.loc[rank.index, "sequence_id"] = sequence[at] + rank.to_numpy().astype("int64") - first[at]
                out.loc[rank.index, "offset"] = offset[at]
            yield out

    spot = F.pandas_udf(place, "sequence_id bigint, offset bigint")(length, F.col("pack_before") + F.col("pack_rank"))
    placed = ranked.withColumn("pack_spot", spot)
    return placed.select(*[F.col(c).alias(name) for c, name in zip(pieces.columns, names)], "pack_spot.sequence_id", "pack_spot.offset")


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every whole text as pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids``.

    A text ends with ``end_id``, which is all that a null or empty one has.
    Only texts of more than ``capacity`` ids are cut; all pieces but the last
    are full.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        # Few texts at a time, so that a worker never holds the ids of a whole batch.
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows, parts, numbers, starts = [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids.append(end_id)
                for number, start in enumerate(range(0, len(ids), capacity)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    parts.append(ids[start : start + capacity])
            columns = [
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array([len(part) for part in parts], pa.int64()),
                id_lists(parts),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, one row per sequence: ``sequence_id, ids, pieces``.

    ``pieces`` lists the other columns of the pieces in the order of their
    ids.  Each group holds at most one sequence's worth of ids.
    """
    others = [c for c in packed.columns if c not in ("sequence_id", "offset", "ids")]
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids", *others)))
    joined = packed.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces.alias("pieces"))
    return joined.select(
        "sequence_id",
        F.flatten(F.col("pieces.ids")).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
