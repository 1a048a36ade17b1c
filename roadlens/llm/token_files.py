"""Token files: whole documents as token ids, compressed by a Re-Pair grammar per shard.

A token file is a Parquet table with one row per shard, a run of documents in ascending doc_id
order. Its columns:

* ``part``, ``number``: the order of the shards
* ``doc_ids``, ``doc_symbols``: the documents and how many grammar symbols each one has
* ``n_ids``: token ids that the shard expands to
* ``first_rule``: the lowest nonterminal; smaller symbols are token ids
* ``rules``: left and right symbol of each nonterminal in turn (32-bit little-endian)
* ``lengths``: token ids that each nonterminal expands to (32-bit little-endian)
* ``symbols``: the compressed shard (32-bit little-endian)

Frequent pairs of neighbours are replaced by nonterminals until that no longer pays. Pairs never
span two documents, so one document, or a few tokens from its middle, can be read by expanding
only the symbols that cover them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.bpe import slices, vocabulary_file
from roadlens.llm.merges import REMEMBERED_LENGTH
from roadlens.llm.tables import map_batches, read_corpus, text_or_empty
from roadlens.session import run_dir

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Token ids after which a shard is closed at the next end of a document.
SHARD_IDS = 1 << 20
TEXT_BYTES_PER_TASK = 64 << 20

# A pair becomes a rule if that many of its occurrences are replaced; a pass over the shard pays if it saves this share.
LEAST_USES = 8
LEAST_SAVING = 0.005
PAIR_TABLE_BITS = 16

SYMBOL = np.dtype("<u4")

# Documents whose distinct words are looked up together.
DOCUMENTS_AT_ONCE = 1024
# Words of letters alone are one unit to the tokenizer, whose last token ends in a mark. So many are encoded together.
PLAIN_WORD = "^[a-zÀ-ÖØ-öø-ÿ]+$"
WORD_END = "</w>"
WORDS_AT_ONCE = 200
# Words a Python worker remembers, at about 150 bytes each.
REMEMBERED_WORDS = 600_000
# A letter before punctuation always ends a token, so the two can be encoded apart.
LETTER_BEFORE_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"
# Combining characters (none below U+0300) and special tokens depend on the case of their letters.
CASE_MATTERS = "<\\||[^\\x{00}-\\x{2FF}]"


class WordEncoder:
    """Encode texts with the ``tokenizers`` library, each distinct word once.

    For vocabularies in lower case whose tokens never span white space, which is dropped, nor letters and punctuation.
    """

    def __init__(self, vocabulary_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary_json.decode())
        self.library.no_truncation()
        self.library.no_padding()
        strings = self.library.get_vocab()
        self.ends_word = np.zeros(max(strings.values()) + 1, bool)
        self.ends_word[[i for string, i in strings.items() if string.endswith(WORD_END)]] = True
        # Remembered words by their number, with the ids of all of them in a row.
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, SYMBOL), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(alike_words(texts))
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary
        number = np.fromiter(map(self.known.get, names.to_pylist(), repeat(-1)), np.int64, len(names))
        fresh = np.flatnonzero(number < 0)
        # Plain words come first, so that they can be encoded together.
        plain = pc.match_substring_regex(names.take(pa.array(fresh)), PLAIN_WORD).to_numpy(zero_copy_only=False)
        fresh = np.concatenate([fresh[plain], fresh[~plain]])
        ids, sizes = self._encode_words(names.take(pa.array(fresh)).to_pylist(), int(plain.sum()))
        number[fresh] = len(self.sizes) + np.arange(len(fresh))
        flat, all_sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self._remember(names, fresh, ids, sizes)
        of_word = number[distinct.indices.to_numpy()]
        found = gather(flat, np.cumsum(all_sizes) - all_sizes, all_sizes, of_word)
        ends = np.concatenate([[0], np.cumsum(all_sizes[of_word])])[np.cumsum(pc.list_value_length(words).to_numpy())]
        return found, np.diff(ends, prepend=0)

    def _encode_words(self, words: list[str], plain: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row and the number of ids of each; the first ``plain`` of them hold letters alone."""
        joined = [" ".join(words[i : min(i + WORDS_AT_ONCE, plain)]) for i in range(0, plain, WORDS_AT_ONCE)]
        found = [e.ids for e in self.library.encode_batch_fast(joined + words[plain:], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), SYMBOL, sum(map(len, found)))
        together = sum(map(len, found[: len(joined)]))
        # A plain word ends at the first id that ends a word.
        sizes = np.diff(np.flatnonzero(self.ends_word[ids[:together]]), prepend=-1)
        return ids, np.concatenate([sizes, np.fromiter(map(len, found[len(joined) :]), np.int64, len(words) - plain)])

    def _remember(self, names: pa.Array, fresh: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep new words while there is room, but no very long ones."""
        short = pc.less_equal(pc.binary_length(names), REMEMBERED_LENGTH).to_numpy(zero_copy_only=False)[fresh]
        chosen = np.flatnonzero(short)[: max(REMEMBERED_WORDS - len(self.sizes), 0)]
        if len(chosen):
            first = len(self.sizes)
            self.known.update(zip(names.take(pa.array(fresh[chosen])).to_pylist(), range(first, first + len(chosen))))
            self.ids = np.concatenate([self.ids, gather(ids, np.cumsum(sizes) - sizes, sizes, chosen)])
            self.sizes = np.concatenate([self.sizes, sizes[chosen]])


def alike_words(texts: pa.Array) -> pa.Array:
    """The texts with the same token ids and fewer distinct words: in lower case, words apart from what follows them."""
    lowered = pc.if_else(pc.match_substring_regex(texts, CASE_MATTERS), texts, pc.ascii_lower(texts))
    return pc.replace_substring_regex(lowered, LETTER_BEFORE_PUNCTUATION, "\\1 \\2")


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The stretches ``flat[starts[w]:starts[w] + sizes[w]]`` for each w of ``wanted``, joined."""
    counts = sizes[wanted]
    ends = np.cumsum(counts)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(starts[wanted] - (ends - counts), counts) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def word_encoder(vocabulary_json: bytes) -> WordEncoder:
    """One encoder per vocabulary and Python worker, so remembered words serve every batch."""
    return WordEncoder(vocabulary_json)


def slot(pairs: np.ndarray) -> np.ndarray:
    """Place of each pair in a table of ``2 ** PAIR_TABLE_BITS`` places."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_TABLE_BITS)


def frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """The distinct pairs that occur at least ``LEAST_USES`` times, most frequent first.

    Of pairs with the same place in the pair table only the most frequent is returned; the others
    have their turn in a later pass.
    """
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(starts, len(ordered)))
    often = counts >= LEAST_USES
    found = ordered[starts[often]][np.argsort(-counts[often], kind="stable")]
    return found[np.sort(np.unique(slot(found), return_index=True)[1])]


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Re-Pair: symbols, whether each one ends a document, the lowest nonterminal, and the rules.

    ``last`` marks the ids that end a document. Each pass replaces every frequent pair at once;
    where two of them overlap, the more frequent one goes first.
    """
    symbols, last = ids.astype(SYMBOL), last.copy()
    first_rule = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = [np.empty((0, 2), SYMBOL)]
    next_rule = first_rule
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        within = ~last[:-1]
        frequent = frequent_pairs(pairs[within])
        if not len(frequent):
            break
        none = len(frequent)
        table = np.full(1 << PAIR_TABLE_BITS, none, np.int32)
        table[slot(frequent)] = np.arange(none, dtype=np.int32)
        rank = table[slot(pairs)]
        rank[~within | (np.append(frequent, np.uint64(0))[rank] != pairs)] = none
        # A pair gives way to a more frequent one on either side and, in runs such as a a a, to the one before it.
        chosen = rank < none
        chosen[1:] &= rank[1:] < rank[:-1]
        chosen[:-1] &= rank[:-1] <= rank[1:]
        useful = np.bincount(rank[chosen], minlength=none + 1) >= LEAST_USES
        at = np.flatnonzero(chosen & useful[rank])
        if len(at) < LEAST_SAVING * len(symbols):
            break
        used = frequent[useful[:-1]]
        number = next_rule + np.cumsum(useful) - 1
        rules.append(np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], 1).astype(SYMBOL))
        next_rule += len(used)
        symbols[at] = number[rank[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
    return symbols, last, first_rule, np.concatenate(rules)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while True:
        ruled = symbols >= first_rule
        if not ruled.any():
            return symbols
        ends = np.cumsum(1 + ruled)
        children = rules[symbols[ruled] - first_rule]
        symbols = np.repeat(symbols, 1 + ruled)
        symbols[ends[ruled] - 2], symbols[ends[ruled] - 1] = children[:, 0], children[:, 1]


class Shard:
    """One row of a token file, decoded as far as asked."""

    def __init__(self, row: dict):
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], SYMBOL).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], SYMBOL)
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), np.frombuffer(row["lengths"], SYMBOL)])
        self.ends = np.cumsum(sizes[self.symbols])
        symbol_ends = np.cumsum(np.asarray(row["doc_symbols"], np.int64))
        # Token ids up to the end of each document.
        self.doc_ends = self.ends[symbol_ends - 1]

    def ids(self, start: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` token ids from ``start`` on, expanding only the symbols that cover them."""
        total = int(self.ends[-1])
        stop = total if count is None else min(start + count, total)
        if start >= stop:
            return self.symbols[:0]
        first, final = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        return expand(self.symbols[first : final + 1], self.first_rule, self.rules)[start - before : stop - before]

    def document(self, place: int) -> np.ndarray:
        """Token ids of the document at ``place`` in the shard."""
        start = int(self.doc_ends[place - 1]) if place else 0
        return self.ids(start, int(self.doc_ends[place]) - start)


def shard_row(ids: np.ndarray, counts: np.ndarray) -> dict:
    """The compressed columns of one shard."""
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    symbols, last, first_rule, rules = compress(ids, last)
    lengths = [1] * first_rule
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return {
        "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1).tolist(),
        "n_ids": len(ids),
        "first_rule": first_rule,
        "rules": rules.tobytes(),
        "lengths": np.array(lengths[first_rule:], SYMBOL).tobytes(),
        "symbols": symbols.tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, vocabulary_json: bytes, end_id: int = END_OF_DOCUMENT, shard_ids: int = SHARD_IDS) -> None:
    """Encode all ``docs`` (doc_id, text) and write them as a token file at ``path``.

    Documents are in ascending doc_id order, null ids first; rows with the same id are in the
    order of their texts. ``end_id`` follows the ids of each document, so a null or empty text has
    that one alone. An empty table gives a token file without shards. Other columns are not read.
    A task holds the texts of one Arrow batch and the ids of one shard.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary_json)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(1 + int(total // TEXT_BYTES_PER_TASK), "doc_id").sortWithinPartitions("doc_id", "text")
    of_doc = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part int, number int, doc_ids array<{of_doc}>, doc_symbols array<int>, n_ids long, first_rule int, "
        "rules binary, lengths binary, symbols binary"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, held = word_encoder(shared.value), TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([d for d, _, _ in held])
            row = shard_row(np.concatenate([i for _, i, _ in held]), np.concatenate([c for _, _, c in held]))
            columns = {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32())}
            columns["doc_ids"] = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
            columns["doc_symbols"] = pa.array([row["doc_symbols"]], pa.list_(pa.int32()))
            columns |= {name: pa.array([row[name]], kind) for name, kind in SHARD_TYPES.items()}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for piece in slices(batch, DOCUMENTS_AT_ONCE):
                ids, counts = encoder.encode(piece["text"])
                held.append((piece["doc_id"], np.insert(ids, np.cumsum(counts), end_id), counts + 1))
                if sum(len(i) for _, i, _ in held) >= shard_ids:
                    yield shard()
                    number, held = number + 1, []
        if held:
            yield shard()

    map_batches(ordered, write, schema).write.option("compression", "zstd").parquet(path)


SHARD_TYPES = {"n_ids": pa.int64(), "first_rule": pa.int32(), "rules": pa.binary(), "lengths": pa.binary(), "symbols": pa.binary()}


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all documents before it), ids."""
    return _documents(spark, path, "ids array<int>", lambda ids: ids.tolist())


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start, n_tokens, ids_crc32 (of its 32-bit little-endian ids)."""
    digests = _documents(spark, path, "digest struct<n_tokens: long, ids_crc32: long>", lambda ids: {"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())})
    return digests.select("doc_id", "start", "digest.n_tokens", "digest.ids_crc32")


def _documents(spark: SparkSession, path: str, column: str, of_ids) -> DataFrame:
    """Expand every shard; ``of_ids`` makes the value of ``column`` from a document's ids."""
    shards = spark.read.parquet(path)
    name = column.split()[0]
    of_doc = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.drop_columns(["doc_ids"]).to_pylist()[0]
                shard = Shard(row)
                ids, ends = shard.ids(), shard.doc_ends.tolist()
                starts = [0, *ends[:-1]]
                columns = {
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "number": pa.array([row["number"]] * len(ends), pa.int32()),
                    "doc_id": one["doc_ids"].flatten(),
                    "within": pa.array(starts, pa.int64()),
                    name: pa.array([of_ids(ids[a:b]) for a, b in zip(starts, ends)], VALUE_TYPES[name]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    found = map_batches(shards, read, f"part int, number int, doc_id {of_doc}, within long, {column}")
    # Sums over the shards of a part, then over the parts: a few numbers per written file.
    sizes = shards.groupBy("part", "number").agg(F.sum("n_ids").alias("n_ids"))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before_part = parts.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before_part"))
    before = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    offsets = sizes.select("part", "number", before.alias("before")).join(before_part, "part")
    offsets = offsets.select("part", "number", (F.col("before") + F.col("before_part")).alias("before"))
    return found.join(offsets, ["part", "number"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), name)


VALUE_TYPES = {"ids": pa.list_(pa.int32()), "digest": pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])}


def write_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``documents`` to a token file in a fresh shared folder and list what it holds."""
    path = run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, root, "documents"), path, vocabulary_file(VOCABULARY))
    return token_file_digests(spark, path)
