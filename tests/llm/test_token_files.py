"""Token files against the tokenizers library and plain arithmetic, on small rows made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import token_files
from roadlens.llm.bpe import vocabulary_file

SCHEMA = "doc_id long, text string, ids string, part string, number int"

# Made-up texts: copies, odd white space, combining marks, special strings, a very long word.
TEXTS = [
    None, "", " \t\n ", "The quick brown fox it's THE Fox", "the quick  brown fox\r\nit's the fox", "ΌΣΟΣ ΣΑΣ ς é é   　x y \x1f z",
    "<|endoftext|>a<|startoftext|> <|endoftext|>", "日本語 🙂 naïve 12345 67,89 !!! '''s 'll", "\x00 ́ ́a", "x" * 50_000, "lorem ipsum dolor " * 5_000,
]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_file(token_files.VOCABULARY)


@pytest.fixture(scope="module")
def encode(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary.decode())
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]


def test_files_hold_the_ids_of_the_library_in_document_order(spark, vocabulary, encode, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_TASK", 6 << 20)
    monkeypatch.setattr(token_files, "DOCUMENTS_AT_ONCE", 200)
    made = [(7 * i % 660, TEXTS[i % len(TEXTS)]) for i in range(660)] + [(3, "twice"), (3, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "clash", "clash", 1) for row in made], SCHEMA).repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, vocabulary, shard_ids=20_000)
    found = token_files.read_token_files(spark, path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((i, tuple(encode(t))) for i, t in made)
    shards = spark.read.parquet(path).select("part", "number").collect()
    assert len({r.part for r in shards}) > 1 and any(r.number for r in shards)
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at
        at += len(row.ids)
    in_order = [-1 if r.doc_id is None else r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert in_order == sorted(in_order)
    digests = Counter((r.doc_id, r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found)
    assert Counter(tuple(r) for r in token_files.token_file_digests(spark, path).collect()) == digests


def test_an_empty_table_gives_an_empty_file(spark, vocabulary, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, vocabulary)
    assert token_files.read_token_files(spark, path).isEmpty() and token_files.token_file_digests(spark, path).isEmpty()


@pytest.mark.parametrize("alphabet", [1, 3, 40])
def test_compressed_shards_give_any_stretch_of_ids_back(alphabet):
    draw = np.random.default_rng(alphabet)
    counts = draw.integers(1, 400, 60)
    ids = draw.integers(0, alphabet, int(counts.sum())).astype("<u4")
    row = token_files.shard_row(ids, counts)
    shard = token_files.Shard(row)
    assert np.array_equal(shard.ids(), ids) and (alphabet == 40 or len(row["symbols"]) < ids.nbytes / 2)
    ends = np.cumsum(counts)
    for place, end in enumerate(ends):
        assert np.array_equal(shard.document(place), ids[end - counts[place] : end])
    for start, size in draw.integers(0, len(ids), (50, 2)):
        assert np.array_equal(shard.ids(int(start), int(size)), ids[start : start + size])
