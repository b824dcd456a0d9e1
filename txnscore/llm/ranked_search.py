"""Ranked search of all documents for each of a set of query texts, by length of impact vectors.

A document's vector has the impact of every query term in it, and its score is
the product with the query's vector.  Documents are looked at in buckets, the
longest vectors first.  By the Cauchy-Schwarz inequality, no product in a bucket
exceeds the query's length times that of the bucket's longest vector, so a query
that has better documents already skips the bucket.  Inside a bucket, the
coordinates where the query is strongest are multiplied out and only the rest is
bounded by lengths.  What survives is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.storage import saved

# Every ASCII character but letters and digits separates terms.
_TERMS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256))
FOCUS = 6  # strongest coordinates of a query
VECTORS = "doc_id bigint, size bigint, terms array<int>, counts array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of other than ASCII characters, A-Z lower-cased."""
    return text.translate(_TERMS).split() if text else []


def _vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Number of terms and the counts of known ones, for every document with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                if found:
                    own = {known[term]: n for term, n in found.items() if term in known}
                    rows.append((doc_id, found.total(), list(own), list(own.values())))
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(count, VECTORS)


class Searcher:
    """The best documents of every query among the vectors it is given."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, documents: int, terms: int, top: int, cells: int) -> None:
        self.weights, self.documents, self.terms, self.top, self.cells = weights, documents, terms, top, cells
        # The root of a term's weight goes to either vector, so that both are short where terms are common.
        self.roots = np.sqrt(weights.astype(float))
        self.queries = []
        for query in queries:
            own = np.array(sorted(query, key=lambda t: -query[t] ** 2 * weights[t]), int)
            times = np.array([query[t] for t in own], np.int64)
            part = times * self.roots[own]
            self.queries.append((own, times * weights[own], part, math.sqrt(float((part[FOCUS:] ** 2).sum())), math.sqrt(float((part**2).sum()))))
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search the documents whose terms and counts lie between ``starts``."""
        held = np.diff(starts)
        spread = 75 + 25 * sizes * self.documents // self.terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(spread, held))
        row = np.repeat(np.arange(len(ids)), held)
        lengths = np.sqrt(np.bincount(row, (impacts * self.roots[terms]) ** 2, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        size = max(16, self.cells // max(1, len(self.weights)))
        for at in range(0, len(order), size):
            chosen = order[at : at + size]
            place = np.full(len(ids), -1)
            place[chosen] = np.arange(len(chosen))
            inside = place[row] >= 0
            bucket = np.zeros((len(self.weights), len(chosen)), np.int64)
            bucket[terms[inside], place[row[inside]]] = impacts[inside]
            self._search(ids[chosen], lengths[chosen], bucket)

    def _search(self, ids: np.ndarray, lengths: np.ndarray, bucket: np.ndarray) -> None:
        for k, (own, factors, part, rest, whole) in enumerate(self.queries):
            scores, found = self.best[k]
            least = float(scores[-1]) if len(scores) == self.top else 1.0
            # Bounds are floating-point numbers, so they get some room above.
            near = int(np.searchsorted(-lengths, -least / (whole * (1 + 1e-9)), side="right")) if whole else 0
            if not near:
                continue
            focus = bucket[own[:FOCUS], :near] * self.roots[own[:FOCUS], None]
            bound = part[:FOCUS] @ focus + rest * np.sqrt(np.maximum(0.0, lengths[:near] ** 2 - (focus**2).sum(axis=0)))
            left = np.flatnonzero(bound * (1 + 1e-6) + 1e-3 >= least)
            exact = factors @ bucket[np.ix_(own, left)]
            scores, found = np.concatenate([scores, exact[exact > 0]]), np.concatenate([found, ids[left][exact > 0]])
            first = np.lexsort((found, -scores))[: self.top]
            self.best[k] = scores[first], found[first]


def _blocks(items: DataFrame, most: int) -> Iterator[list[tuple[object, Counter]]]:
    """The queries and their terms, in blocks of at most ``most`` terms."""
    block, held = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        found = Counter(terms_of(bytes(text) if text is not None else None))
        if block and held + len(found) > most:
            yield block
            block, held = [], 0
        block.append((item_id, found))
        held += len(found)
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = 20, block_terms: int = 50_000, cells: int = 4_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` documents for each row of ``item_id, text``.

    Only scores above 0 count; equal scores go by ascending ``doc_id``.  Null
    texts have no terms.  Repeated items are one, repeated documents are ranked
    each, and documents without an id are counted but not returned.  The queries
    go to all tasks in blocks of at most ``block_terms`` terms (or one query), and
    the documents are read once per block.  ``cells`` bounds a bucket's matrix of
    impacts.
    """
    shape = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    out = docs.sparkSession.createDataFrame([], shape)
    for block in _blocks(items, block_terms):
        out = out.unionByName(_search_block(docs, block, top, cells, shape))
    return out


def _search_block(docs: DataFrame, block: list[tuple[object, Counter]], top: int, cells: int, shape: str) -> DataFrame:
    known = {term: k for k, term in enumerate(dict.fromkeys(term for _, found in block for term in found))}
    vectors = saved(_vectors(docs, known), "term-counts")
    documents, terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
    weights = np.zeros(len(known), np.int64)
    for row in holders:
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))
    queries = [{known[term]: n for term, n in found.items()} for _, found in block]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries, weights, documents, terms, top, cells)
        for batch in batches:
            lists = [batch.column(c).combine_chunks() if isinstance(batch.column(c), pa.ChunkedArray) else batch.column(c) for c in ("terms", "counts")]
            starts = lists[0].offsets.to_numpy()
            values = [np.asarray(part.flatten()) for part in lists]
            ids, sizes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "size"))
            searcher.add(ids.astype(np.int64), sizes, starts - starts[0], values[0], values[1].astype(np.int64))
        for k, (scores, found) in enumerate(searcher.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k), pa.int32()), pa.array(found), pa.array(scores)], names=["item", "doc_id", "score"])

    best = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).mapInArrow(rank, "item int, doc_id bigint, score bigint")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], f"item int, {shape.split(',')[0]}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
