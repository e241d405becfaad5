"""Encoding, packing and token files against the tokenizer itself."""

import heapq
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from postingflow.llm import packing, token_planes
from postingflow.llm.encoding import Encoder
from postingflow.llm.tables import fresh_path

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, text, end):
    ids = Tokenizer.from_file(path_of(name)).encode(text or "", add_special_tokens=False).ids
    return np.array(ids + [end], "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_encoding_by_word_equals_encoding_whole(name, odd_docs):
    tricky = ["a\t  b  c", "  x  \n\n y ", "it's. don't, 'tis!\n\nB \nC d.,! f.-, ..a", "½. b². x́. é,"]
    texts = tricky + ["a \n b", "c..d,\ne\x1ff", "1.\n2\u2003g", None] + [r.text for r in odd_docs.collect()]
    found = list(Encoder(path_of(name)).encode_all(texts))
    assert [ids + b"\1\0\0\0" for ids in found] == [encoded(name, text, 1) for text in texts]


def test_every_id_is_packed_once(odd_docs, no_docs):
    pieces = packing.pack(packing.cut_documents(odd_docs.dropDuplicates(["doc_id"]), path_of(FILES[0]), 2, 512, with_ids=True), 512).toPandas()
    for sequence, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 512
    assert pieces["sequence_id"].nunique() == pieces["sequence_id"].max() + 1
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc, rows in pieces.dropna(subset="doc_id").groupby("doc_id"):
        assert b"".join(map(bytes, rows.sort_values("start")["ids"])) == encoded(FILES[0], texts[int(doc)], 2)
    assert packing.pack(packing.cut_documents(no_docs, path_of(FILES[0]), 2)).count() == 0


def test_patterns_place_the_whole_histogram():
    histogram = {4096: 3, 3000: 10, 1096: 4, 700: 25, 10: 1000, 1: 5}
    placed = dict.fromkeys(histogram, 0)
    for pattern, packs in packing.packing_patterns(histogram):
        assert sum(length * n for length, n in pattern) <= 4096
        for length, n in pattern:
            placed[length] += n * packs
    assert placed == histogram


def test_patterns_fill_packs_like_placing_one_piece_at_a_time():
    pick = random.Random(9)
    for limit in (50, 4096):
        lengths = sorted((min(limit, int(pick.paretovariate(0.7) * 5)) for _ in range(3000)), reverse=True)
        packs: list[int] = []
        for length in lengths:
            if packs and packs[0] + length <= limit:
                heapq.heapreplace(packs, packs[0] + length)
            else:
                heapq.heappush(packs, length)
        patterns = packing.packing_patterns(dict(Counter(lengths)), limit)
        filled = [sum(length * n for length, n in pattern) for pattern, packs in patterns for _ in range(packs)]
        assert sorted(filled) == sorted(packs)


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_token_file_round_trip(unit, spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 1000)
    path = fresh_path(spark, "tokens")
    token_planes.write_token_file(odd_docs, path_of(FILES[1]), 0, path, unit)
    rows = sorted(token_planes.read_token_file(spark, path).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in odd_docs.collect()], key=lambda d: (d is not None, d))
    start = 0
    for row in rows:
        ids = encoded(FILES[1], texts[row.doc_id], 0)
        assert bytes(row.ids) == ids and (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    empty = fresh_path(spark, "tokens")
    token_planes.write_token_file(no_docs, path_of(FILES[1]), 0, empty)
    assert token_planes.read_token_file(spark, empty).count() == 0
