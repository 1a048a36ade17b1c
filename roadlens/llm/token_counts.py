"""Token counts of whole texts for a sentencepiece BPE vocabulary.

The model replaces each space by U+2581 and puts one before the text. No piece holds that mark
after another character, so merges never cross into the next word and each word can be
counted on its own. Words that are known to encode as one token are counted by a set lookup;
only the others are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.bpe import slices, vocabulary_file
from roadlens.llm.merges import Remembered, merge_symbols
from roadlens.llm.tables import map_batches, read_corpus

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"


class TokenCounter:
    """Count the tokens of texts for one sentencepiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(vocabulary.get_piece_size())
            if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))
        ]
        pieces = {vocabulary.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece spans two words; this vocabulary can't be counted word by word")
        self.symbols = {piece: i for piece, i in pieces.items() if len(piece) == 1}
        for piece in pieces:
            for character in piece:
                self.symbols.setdefault(character, len(pieces) + 1_000_000 + len(self.symbols))
        parts = self.symbols | pieces
        self.pairs = {
            (parts[piece[:cut]], parts[piece[cut:]]): (round(-vocabulary.get_score(i)), i)
            for piece, i in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in parts and piece[cut:] in parts
        }
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        # The proof behind the shortcut: merge every vocabulary string once, keep those that end as one token.
        self.counts = Remembered(self._merged)
        self.counts.update((piece, 1) for piece in pieces if self._merged(piece) == 1)

    def _merged(self, word: str) -> int:
        """Tokens of a word after merging; a character outside the vocabulary costs its bytes."""
        total, run = 0, []
        for character in word:
            symbol = self.symbols.get(character)
            if symbol is None:
                total += self._tokens(run) + len(character.encode())
                run = []
            else:
                run.append(symbol)
        return total + self._tokens(run)

    def _tokens(self, run: list[int]) -> int:
        return len(merge_symbols(run, self.pairs)) if run else 0

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.counts.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Null and empty texts have no tokens. Repeated rows are kept; other columns are not read.
    The model file is broadcast; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part["text"].to_pylist()]
                counts = [tokens.count(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([len(text.encode()) for text in texts], pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([n > limit for n in counts], pa.bool_()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return map_batches(docs.select("doc_id", "text"), count, schema)


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every text of ``documents``."""
    return count_tokens(read_corpus(spark, root, "documents"), vocabulary_file(VOCABULARY))
