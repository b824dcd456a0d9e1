"""The named corpus jobs on the smallest tables, against plain-Python answers."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from txnscore.llm import queries
from txnscore.llm.personal_spans import KINDS, certain_spans


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_personal_data(spark, folder, texts):
    out = queries.personal_data(spark, folder).collect()
    assert {r["doc_id"] for r in out} == set(texts) and len(out) == len(texts)
    for r in out:
        spans = certain_spans(texts[r["doc_id"]] or "")
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_contamination(spark, folder, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    table = pq.read_table(f"{folder}/benchmark.parquet").to_pydict()
    items = {}
    for item_id, text in zip(table["item_id"], table["text"]):
        own = words(text, pattern)
        items[item_id] = {tuple(own[i : i + 10]) for i in range(max(1, len(own) - 9))} if own else set()
    found = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder).collect()}
    for doc_id, text in texts.items():
        own, hit, held = words(text, pattern), set(), set()
        for item_id, windows in items.items():
            for n in {len(w) for w in windows}:
                for i in range(len(own) - n + 1):
                    if tuple(own[i : i + n]) in windows:
                        hit.update(range(i, i + n))
                        held.add(str(item_id))
        r = found[doc_id]
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(own), len(hit), len(held), digest, bool(hit))


def test_counts_and_places_of_tokens(spark, folder, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in queries.document_token_counts(spark, folder).collect():
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 4096)
    files = queries.token_file_index(spark, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in files] == sorted(texts)
    assert [r["start"] for r in files] == [sum(r["n_tokens"] for r in files[:k]) for k in range(len(files))]
    packed = queries.packed_documents(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ends = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_quality_of_unseen_documents(spark, folder):
    table = pq.read_table(f"{folder}/labels.parquet").to_pydict()
    label = dict(zip(table["doc_id"], table["quality"]))
    out = queries.quality_scores(spark, folder).collect()
    for r in out:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    unseen = [r["predicted"] == label[r["doc_id"]] for r in out if r["held_out"] and label.get(r["doc_id"]) is not None]
    assert sum(unseen) >= 0.7 * len(unseen)
    verdicts = queries.quality_rule_verdicts(spark, folder)
    assert not verdicts.where("base_failed and kept").count()


def test_archives_components_and_licences_cover_their_tables(spark, folder, texts):
    pages = pq.read_table(f"{folder}/pages.parquet", columns=["page_id"]).num_rows
    assert queries.archived_pages(spark, folder).select("page_id").distinct().count() == pages
    assert queries.document_licenses(spark, folder).select("doc_id").distinct().count() == len(texts)
    groups = {r["doc_id"]: r["component_id"] for r in queries.similar_documents(spark, folder).collect()}
    assert set(groups) == set(texts) and all(groups[c] == c <= d for d, c in groups.items())
    best = queries.ranked_documents(spark, folder).collect()
    assert max(r["rank"] for r in best) <= 20 and {r["doc_id"] for r in best} <= set(texts)


def test_filtering_stages_keep_columns_of_any_name(spark, folder):
    names = ["statistics", "base_failed", "failed_rule", "kept", "score", "document"]
    table = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat(doc_id, '{n}') as {n}" for n in names])
    for stage in (corpus_pipeline.classify_quality, corpus_pipeline.apply_quality_rules):
        out = stage(spark, table, folder)
        assert out.columns == table.columns and out.count()
        assert not out.where(" or ".join(f"{n} != concat(doc_id, '{n}')" for n in names)).count()


def test_pipeline_hands_documents_from_stage_to_stage(spark, folder, texts):
    sequences = corpus_pipeline.run(spark, folder).collect()
    kept = {piece["doc_id"] for r in sequences for piece in r["pieces"]}
    assert kept and kept < set(texts)
    assert all(len(r["ids"]) == sum(piece["length"] for piece in r["pieces"]) <= 4096 for r in sequences)
