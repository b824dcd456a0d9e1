"""Exact similarity join on word shingles by T-occurrence search.

Two texts are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  Links are sought in three steps:

1. Texts with equal sets form a class, and only classes are compared.
2. A set keeps its shingles with the smallest hashes, a fixed share of them.
   Linked sets have a known number of these in common, so a set of which too
   many occur in no other text can have no link.  Of the others, the rarest
   kept shingles that one of its partners must share decide which sets meet in
   a block.  Most texts of a corpus end here.
3. In each block, every set searches an inverted index for the sets that share
   at least T of its shingles (DivideSkip): the longest lists are set aside,
   the short ones are merged with a heap, and what occurs there often enough
   is looked up in the long ones by binary search.

Near copies do not search each other: by the triangle inequality, sets within
half the allowed distance of one leader are linked among themselves, so only
leaders enter the index, and their members are looked at only where a search
comes near a leader that is not linked yet.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.llm.storage import saved
from txnscore.llm.words import mix, window_hashes, word_hashes, words_of


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(words_of(text, lower=True))
    if 0 < len(hashes) < size:
        return mix(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, size))


def _least(count: int, percent: int) -> int:
    """The fewest common shingles that a set of ``count`` has with any partner."""
    return -(-count * percent // 100)


def _shared_least(count: int, percent: int) -> int:
    """How many kept shingles two sets of at least ``count`` have in common if they are linked."""
    return max(1, min(_least(count, percent), 2 * (count - _least(count, percent))))


def kept_shingles(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The shingles with the smallest hashes that the block search looks at.

    If two sets share T shingles, the first ``n - T + k`` of each have at least
    k in common.
    """
    count = len(hashes)
    return hashes[: count - _least(count, percent) + _shared_least(count, percent)]


SETS = "doc_id bigint, n_shingles bigint, first bigint, second bigint, kept array<bigint>, spare int"


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles``, two 64-bit digests of the set, its kept shingles and how many may be missing."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time, so that a worker never holds the shingles of a whole batch.
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows, all_kept = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                n = len(found)
                kept = kept_shingles(found, percent) if n else found
                # A partner of this set may be smaller, and then has fewer in common with it.
                spare = len(kept) - _shared_least(_least(n, percent), percent) + 1 if n else 0
                first, second = int(found.sum()), int(mix(found).sum()) if n else 0
                rows.append((n, first - (1 << 63), second - (1 << 63), spare))
                all_kept.append(kept.view("int64"))
            n, first, second, spare = zip(*rows)
            ends = np.cumsum([0, *map(len, all_kept)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(all_kept)))
            columns = [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (n, first, second)], lists, pa.array(spare, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "first", "second", "kept", "spare"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(build, SETS)


def _blocks(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``first, block`` of every class that may have a link.

    Kept shingles are shuffled once, as pairs of shingle and class.  A shingle
    has at most one of the hundreds of rows that a text sends, so even one that
    all texts have is a small part of them.
    """
    kept = sets.select("first", F.explode("kept").alias("shingle"))
    same = Window.partitionBy("shingle")
    # A shingle is shared if texts of different classes have it.
    low, high = F.min("first").over(same), F.max("first").over(same)
    counted = kept.select("first", "shingle", F.count(F.lit(1)).over(same).alias("texts"), (low != high).alias("shared"))
    found = counted.where("shared").groupBy("first").agg(F.array_sort(F.collect_set(F.struct("texts", "shingle"))).alias("shared"))
    found = saved(found, "shared-shingles").join(classes.select("first", "n_kept", "spare"), "first")
    # In order of frequency, one of the first `spare` kept shingles is common to both; the
    # shingles of one text alone come first in that order.
    deciding = F.col("spare") - (F.col("n_kept") - F.size("shared"))
    alive = found.where(deciding > 0).select("first", F.explode(F.slice("shared", F.lit(1), deciding)).alias("s"))
    alive = saved(alive.select("first", "s.shingle"), "deciding-shingles")
    heads = saved(alive.groupBy("shingle").agg(F.min("first").alias("head"), F.max("first").alias("last")), "heads")
    edges = alive.join(heads.where(F.col("head") != F.col("last")), "shingle")
    members = connected_components(edges.select(F.col("first").alias("a"), F.col("head").alias("b")))
    return members.withColumnsRenamed({"node": "first", "component": "block"})


def divide_skip(
    query: list[int],
    index: dict[int, list[int]],
    sets: list[np.ndarray],
    least: int,
    longest: int,
    skip: Callable[[int], bool] = lambda number: False,
) -> Iterator[tuple[int, int]]:
    """Numbers of the indexed sets that hold at least ``least`` items of the query, with how many.

    ``index`` lists, for an item, the numbers of the sets that hold it, and
    ``sets`` has the sorted items of each.  With ``longest``, the length of the
    longest list, the number of lists set aside balances merging against
    probing.  A number that ``skip`` accepts when its turn comes is left out
    unprobed.
    """
    found = sorted((item for item in query if item in index), key=lambda item: len(index[item]))
    if len(found) < least:
        return
    aside = min(least - 1, round(least / (0.01 * math.log2(longest + 1) + 1)))
    short, long = found[: len(found) - aside], np.array(found[len(found) - aside :], np.int64)
    for number, run in groupby(heapq.merge(*[index[item] for item in short])):
        count = len(list(run))
        if count < least - aside or skip(number):
            continue
        # A list has the number if its item is in the set, so one search probes all long lists.
        held = sets[number]
        count += int((held[np.minimum(np.searchsorted(held, long), len(held) - 1)] == long).sum())
        if count >= least:
            yield number, count


def link_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked sets, by position, that connect all linked sets of a block.

    Every pair returned is linked, and any two linked sets are connected
    through such pairs.
    """
    sizes = [len(s) for s in sets]
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    split = np.split(places, np.cumsum(sizes)[:-1])
    # Sets of common shingles come first: they are the likely centres of near copies.
    order = np.argsort([-counts[own].mean() for own in split], kind="stable").tolist()
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    index: dict[int, list[int]] = {}
    leaders: list[int] = []
    held: list[np.ndarray] = []  # the shingles of each leader
    members: list[list[int]] = []
    links, longest = [], 1

    def link(i: int, j: int) -> None:
        links.append((i, j))
        parent[root(i)] = root(j)

    far = 100 - percent  # the largest distance of linked sets, in percent; members lie within half of it
    for i in order:
        own = split[i][counts[split[i]] > 1].tolist()
        near = -(-sizes[i] * (200 - 3 * far) // 200)  # shared with any leader within 1.5 times the distance
        leader = None
        skip = lambda k: min(sizes[i], sizes[leaders[k]]) < near or root(i) == root(leaders[k])
        for k, common in divide_skip(own, index, held, near, longest, skip):
            j = leaders[k]
            union = sizes[i] + sizes[j] - common
            if 100 * common >= percent * union:
                link(i, j)
                if 200 * (union - common) <= far * union:
                    leader = k
            else:
                for m in members[k]:
                    both = len(np.intersect1d(split[i], split[m], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[m] - both):
                        link(i, m)
                        break
        if leader is not None:
            members[leader].append(i)
            continue
        for p in own:
            entry = index.setdefault(p, [])
            entry.append(len(leaders))
            longest = max(longest, len(entry))
        leaders.append(i)
        held.append(split[i])
        members.append([])
    return links


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int, block_shingles: int) -> DataFrame:
    """``a, b``: ids of linked texts that connect every component.

    A block of more than ``block_shingles`` shingles is dealt into chunks, and
    every pair of chunks is searched in a task of its own, so a task's memory
    does not depend on the size of a block.
    """
    sizes = members.groupBy("block").agg(F.sum("n_shingles").alias("total"))
    sizes = saved(sizes.select("block", F.ceil(F.col("total") / block_shingles).cast("int").alias("chunks")), "blocks")
    dealt = members.join(sizes, "block").withColumn("chunk", F.pmod(F.xxhash64("head"), F.col("chunks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk"))
    pairs = F.transform(others, lambda c: F.struct(F.least(c, "chunk").alias("low"), F.greatest(c, "chunk").alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    tasks = dealt.select("head", "block", F.explode(F.when(F.col("chunks") > 1, pairs).otherwise(alone)).alias("pair"))
    texts = docs.select(F.col("doc_id").alias("head"), F.col("text").cast("binary").alias("text"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = link_block([shingles(text, size) for text in group["text"]], percent)
        ids = group["head"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    joined = texts.join(saved(tasks, "block-members"), "head").where(F.col("text").isNotNull())
    return saved(joined.groupBy("block", "pair").applyInPandas(search, "a bigint, b bigint"), "links")


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Texts are linked when at least ``percent`` percent (50 to 100) of the
    distinct ``size``-word shingles of both are common to both.  A component
    holds all that links connect; its id is its smallest ``doc_id``.  Null and
    empty texts have no shingles and are linked with nothing.  Rows without an
    id have a null component unless their text has copies with one.  Different
    texts under one id count as one document.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = saved(_sets(docs, size, percent), "shingle-sets")
    filled = sets.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("first", "second", "n_shingles", F.size("kept").alias("n_kept"), "spare").agg(F.min("doc_id").alias("head"))
    classes = saved(classes, "classes")
    members = saved(classes.join(_blocks(filled, classes), "first").select("head", "n_shingles", "block"), "members")
    components = connected_components(_links(docs, members, size, percent, block_shingles))
    named = classes.join(components.withColumnRenamed("node", "head"), "head", "left")
    named = saved(named.select("first", "second", F.coalesce("component", "head").alias("component_id")), "named-classes")
    out = sets.select("doc_id", "n_shingles", "first", "second").join(named, ["first", "second"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents whose id is that of their component: one of every group of similar texts.

    All columns stay.  Rows that repeat a kept id are one document and all stay,
    as do rows without an id.
    """
    found = similar_components(docs, size, percent)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("similar_id")).distinct()
    extra = saved(extra, "similar-documents")
    return docs.join(extra, docs["doc_id"] == extra["similar_id"], "left_anti")
