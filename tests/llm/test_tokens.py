import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import ODD, docs, words
from txnscore.llm import packing
from txnscore.llm.checksums import with_ids_crc32
from txnscore.llm.token_counts import count_tokens
from txnscore.llm.token_files import read_tokens, write_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

TEXTS = [*ODD, words(900, 1), "don't stop  \n\n now ", " lead", "a \n b\t\tc", "é́ ÀÉ", "fin \n <|endoftext|>", "数 字 123 45", "one"]


def plain_ids(name, text):
    return Tokenizer.from_file(f"{FOLDER}/{name}").encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch):
    table = docs(spark, TEXTS, "ids part").orderBy("n_chars")
    write_tokens(table, f"{FOLDER}/byte_bpe_50k.json", f"{scratch}/tokens", end_id=0)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids"]) for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = plain_ids("byte_bpe_50k.json", text) + [0]
        assert got[i] == (start, len(ids), ids)
        start += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in with_ids_crc32(read_tokens(spark, f"{scratch}/tokens")).collect()}
    assert sums[8] == zlib.crc32(np.array(got[8][2], "<u4").tobytes())


def test_token_files_of_an_empty_table(spark, scratch):
    write_tokens(docs(spark, TEXTS).limit(0), f"{FOLDER}/byte_bpe_50k.json", f"{scratch}/none", end_id=0)
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    pieces = packing.tokenize(docs(spark, TEXTS), f"{FOLDER}/word_bpe_49k.json", end_id=1, capacity=256)
    packed = packing.pack(pieces, 256)
    rows = packed.collect()
    texts, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(texts[r["doc_id"]]) and r["length"] == len(r["ids"])
        texts[r["doc_id"]] += r["ids"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [texts[i] for i in range(len(TEXTS))] == [plain_ids("word_bpe_49k.json", t) + [1] for t in TEXTS]
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in rows)
    assert len(places) == -(-total // 256)
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == total


def test_pipeline_ends_with_the_ids_of_every_document(spark):
    texts = [*TEXTS, words(5000, 2)]
    found = defaultdict(dict)
    for r in corpus_pipeline.pack_sequences(spark, docs(spark, texts), "").collect():
        assert len(r["ids"]) == sum(p["length"] for p in r["pieces"]) <= 4096
        for p in r["pieces"]:
            found[p["doc_id"]][p["start"]] = r["ids"][p["offset"] : p["offset"] + p["length"]]
    joined = [[i for _, ids in sorted(found[doc].items()) for i in ids] for doc in range(len(texts))]
    assert joined == [plain_ids("word_bpe_49k.json", t) + [1] for t in texts]


def test_packing_odd_lengths(spark):
    table = spark.createDataFrame([(n,) for n in [None, 0, -1, 10, 10, 7, 3, 3, 4]], "length bigint")
    out = packing.pack(table.selectExpr("length", "'clash' as offset", "1 as pack_part", "2 as pack_before", "3 as pack_rank"), 10).collect()
    assert len({r["sequence_id"] for r in out} - {None}) == 4
    assert all((r["sequence_id"] is None) == (not r["length"] or r["length"] < 1) for r in out)
    assert {(r["pack_part"], r["pack_before"], r["pack_rank"]) for r in out} == {(1, 2, 3)}
    assert packing.pack(table.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(table, 9)


def test_fullest_combination():
    assert packing.fullest({7: 1, 5: 2, 4: 1}, 10) == [5, 5]
    assert packing.fullest({7: 1, 6: 1}, 12) == [7]
    assert packing.fullest({9: 1}, 8) == []
    assert packing.patterns({5: 1001}, 10) == [([5, 5], 500), ([5], 1)]


@pytest.mark.parametrize("shared", [200_000, 0])
def test_token_counts_equal_the_library(spark, shared):
    model = f"{FOLDER}/piece_bpe_32k.model"
    texts = [*TEXTS, "▁ ▁▁ a▁b ▁", "a  b   c    ", "one"]
    table = docs(spark, texts)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    out = count_tokens(table.union(table), model, broadcast_rows=shared).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted(tuple(r) for r in out) == sorted(expected * 2)
