"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level BPE model. The file is
read on the Spark driver and broadcast (its size is that of the vocabulary, a few MB), so
executors need no access to it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.merges import Remembered, merge_symbols
from roadlens.llm.tables import map_batches, read_corpus

VOCABULARY = "byte_bpe_50k.json"

# Letters and numbers that Unicode gained after the version by which these vocabularies split words, where they count
# as neither: letters first, then numbers.
NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DF1"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
)


def split_pattern(letters: str = r"\p{L}", numbers: str = r"\p{N}", others: str = r"[^\p{White_Space}\p{L}\p{N}]") -> str:
    """The split pattern of byte-level BPE vocabularies, with the white space that Unicode defines."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?{others}+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
    )


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeCodec:
    """Encode texts to token ids and decode ids to texts with one vocabulary."""

    def __init__(self, vocabulary_json: bytes):
        import regex

        spec = json.loads(vocabulary_json)
        ids, bytes_of = spec["model"]["vocab"], byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.of_byte = [0] * 256
        for character, byte in bytes_of.items():
            self.of_byte[byte] = ids[character]
        self.bytes_of = {i: bytes(bytes_of[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.words = regex.compile(split_pattern())
        self.newer = regex.compile(f"[{NEWER_CHARACTERS}]")
        older = rf"(?:(?![{NEWER_CHARACTERS}])\p{{L}})", rf"(?:(?![{NEWER_CHARACTERS}])\p{{N}})", rf"(?:[^\p{{White_Space}}\p{{L}}\p{{N}}]|[{NEWER_CHARACTERS}])"
        self.older_words = regex.compile(split_pattern(*older))
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.of_word = Remembered(self._merged).__getitem__

    def _merged(self, word: str) -> tuple[int, ...]:
        return tuple(merge_symbols([self.of_byte[b] for b in word.encode()], self.pairs))

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; strings of special tokens become those tokens."""
        words = self.words if text.isascii() or not self.newer.search(text) else self.older_words
        if self.specials is None or not any(s in text for s in self.special):
            return list(chain.from_iterable(map(self.of_word, words.findall(text))))
        ids: list[int] = []
        for part in self.specials.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.of_word, words.findall(part))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """Concatenated vocabulary strings; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary_json: bytes) -> BpeCodec:
    """One codec per vocabulary and Python worker, so remembered words serve every batch."""
    return BpeCodec(vocabulary_json)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_json: bytes) -> DataFrame:
    """Per document: doc_id, token ids. A null or empty text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def decode_tokens(tokens: DataFrame, vocabulary_json: bytes) -> DataFrame:
    """Per row of (doc_id, ids): doc_id, text. Null ids give the empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = [decoder.decode(ids or ()) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string"
    return map_batches(tokens.select("doc_id", "ids"), decode, schema)


def round_trip_digests(docs: DataFrame, vocabulary_json: bytes) -> DataFrame:
    """Encode every whole text, decode it again, and return digests of both.

    Per document: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text). Both directions run in one pass, so ids never
    leave the task. Null texts count as empty; repeated rows are kept; other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec(shared.value)
        decimal = {i: str(i) for i in both.bytes_of}
        for batch in batches:
            for part in slices(batch):
                counts, of_ids, of_texts = [], [], []
                for text in part["text"].to_pylist():
                    ids = both.encode(text or "")
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    of_texts.append(hashlib.sha256(both.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return map_batches(docs.select("doc_id", "text"), digests, schema)


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Parts of an Arrow batch, so Python objects exist for a few rows at a time."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every text of ``documents``."""
    return round_trip_digests(read_corpus(spark, root, "documents"), vocabulary_file(VOCABULARY))
