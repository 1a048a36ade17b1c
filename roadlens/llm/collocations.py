"""Frequent phrases of two to four words, scored by how tightly their words hold together.

Counting the text of every phrase would shuffle several times the corpus, since most phrases occur
once. So phrases are counted by Rabin-Karp fingerprint first: a prefix polynomial over the hashes of
a batch's words gives the fingerprint of any stretch of words by one subtraction. Different phrases
may share a fingerprint, which can only make a count too high. The text is then read again, and only
phrases whose fingerprint is frequent are lifted from where they occur and counted by their words,
which settles every collision.

Two facts keep the shuffles small: no phrase is more frequent than a part of it, so three and four
words are fingerprinted only where all their word pairs are frequent, and all counts are summed
within a batch before they leave it. Frequent fingerprints reach the tasks as a bit table of fixed
size. Should it fill up, more phrases are counted by their words, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import map_batches, read_corpus, stored

LEAST_COUNT = 30
MOST_WORDS = 4
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
# A phrase is dropped if a longer one holds this share of its occurrences, in percent.
ABSORBED_PERCENT = 80

PIECE_ENDS = "[.,;:!?\\x0A-\\x0D]"
WORD_GAPS = "[ \\t]+"

# Base of the polynomial, odd so that its powers can be undone modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 27


class Words:
    """The words of a batch in a row, with the piece and language of each and the prefix polynomial."""

    def __init__(self, batch: pa.RecordBatch):
        pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), PIECE_ENDS)
        split = pc.split_pattern_regex(pieces.flatten(), WORD_GAPS)
        words, piece = split.flatten(), pc.list_parent_indices(split).to_numpy()
        full = pc.not_equal(words, "")
        encoded = words.filter(full).dictionary_encode()
        self.names, self.ids = encoded.dictionary, encoded.indices.to_numpy()
        self.piece = piece[full.to_numpy(zero_copy_only=False)]
        languages = pc.fill_null(batch["lang"], UNKNOWN_LANGUAGE).dictionary_encode()
        self.language_names = languages.dictionary
        self.language = languages.indices.to_numpy()[pc.list_parent_indices(pieces).to_numpy()[self.piece]]
        powers = np.full(len(self.ids), BASE, np.uint64).cumprod(dtype=np.uint64)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes(self.names)[self.ids] * powers, dtype=np.uint64)])
        self.undo = np.full(len(self.ids), pow(BASE, -1, 1 << 64), np.uint64).cumprod(dtype=np.uint64)
        self.salt = hashes(self.language_names)

    def starts(self, size: int) -> np.ndarray:
        """Positions where ``size`` words in a row lie within one piece."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[: max(last, 0)] == self.piece[size - 1 :])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the phrases of ``size`` words at ``starts``, different in each language."""
        found = (self.prefix[starts + size] - self.prefix[starts]) * self.undo[starts] + self.salt[self.language[starts]]
        found ^= found >> np.uint64(32)
        found *= np.uint64(BASE)
        return found ^ found >> np.uint64(29)

    def phrases(self, starts: np.ndarray, size: int) -> pa.Array:
        """The phrases at ``starts``, words joined by one space."""
        return pc.binary_join_element_wise(*[self.names.take(pa.array(self.ids[starts + i])) for i in range(size)], " ")

    def counted(self, starts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First occurrence and number of each distinct phrase at ``starts``.

        Occurrences with equal fingerprints are compared word by word with the first of them; those
        that differ are grouped again.
        """
        marks = self.fingerprints(starts, size)
        while len(starts):
            _, first, group = np.unique(marks, return_index=True, return_inverse=True)
            pointed = starts[first][group]
            same = self.language[starts] == self.language[pointed]
            for i in range(size):
                same &= self.ids[starts + i] == self.ids[pointed + i]
            yield starts[first], np.bincount(group[same])
            starts, marks = starts[~same], marks[~same]


def hashes(names: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    return pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False) if len(names) else np.empty(0, np.uint64)


def marked(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set in ``table``."""
    bits = fingerprints >> np.uint64(64 - FILTER_BITS)
    return table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0


def bit_table(frequent: DataFrame) -> np.ndarray:
    """One bit for each range of fingerprints, set where ``frequent`` has one: 2 ** FILTER_BITS bits at any size of the corpus."""
    bit = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    words = frequent.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def candidate_starts(words: Words, size: int, pairs: np.ndarray) -> np.ndarray:
    """Starts of phrases of ``size`` words whose word pairs are all marked in the bit table ``pairs``."""
    at = words.starts(2)
    frequent = np.zeros(len(words.ids) + MOST_WORDS, bool)
    frequent[at[marked(pairs, words.fingerprints(at, 2))]] = True
    starts = words.starts(size)
    for i in range(size - 1):
        starts = starts[frequent[starts + i]]
    return starts


def frequent_fingerprints(docs: DataFrame, sizes: tuple[int, ...], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Fingerprints that phrases of these ``sizes`` have at least ``least`` times: fingerprint, n.

    With a bit table of frequent word ``pairs``, phrases that hold another pair are left out.
    """
    shared = pairs if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch)
            for size in sizes:
                starts = words.starts(size) if shared is None else candidate_starts(words, size, shared.value)
                found, n = np.unique(words.fingerprints(starts, size), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["fingerprint", "n"])

    counted = map_batches(docs.select("text", "lang"), count, "fingerprint long, n long")
    return counted.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Exact counts of all phrases of one to four words that occur at least ``least`` times.

    Returns lang, words, phrase, n. A row with words 0 holds the number of words of the language.
    """
    short = stored(frequent_fingerprints(docs, (1, 2), least), "phrase-pairs")
    pairs = bit_table(short)
    long = stored(frequent_fingerprints(docs, tuple(range(3, MOST_WORDS + 1)), least, pairs), "phrase-fingerprints")
    shared = docs.sparkSession.sparkContext.broadcast((pairs, bit_table(long)))

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, longer = shared.value
        for batch in batches:
            words = Words(batch)
            totals = np.bincount(words.language, minlength=len(words.language_names))
            yield rows(words.language_names, 0, pa.array([""] * len(totals)), totals)
            for size in range(1, MOST_WORDS + 1):
                starts = words.starts(size) if size < 3 else candidate_starts(words, size, pairs)
                starts = starts[marked(pairs if size < 3 else longer, words.fingerprints(starts, size))]
                for first, n in words.counted(starts, size):
                    yield rows(words.language_names.take(pa.array(words.language[first])), size, words.phrases(first, size), n)

    def rows(languages: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([languages, pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n.astype(np.int64))], ["lang", "words", "phrase", "n"])

    lifted = map_batches(docs.select("text", "lang"), lift, "lang string, words int, phrase string, n long")
    return lifted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _words(first: int | Column, count: Column | int) -> Column:
    return F.array_join(F.slice("parts", first, count), " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with their weakest cut: lang, words, phrase, a, l, r, score.

    A cut after k words compares the phrase with how often its two parts occur: twice a over l + r, in
    millionths. The lowest score counts, on ties the earliest cut. Products are exact decimals.
    """
    parts = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = parts.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "phrase", "a", "k", _words(1, F.col("k")).alias("first"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    known = counts.where("words > 0")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score")


def absorbed_phrases(counts: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases found mostly inside one longer phrase: lang, phrase."""
    longer = counts.where("words > 2").select("lang", "words", F.col("n").alias("f"), F.split("phrase", " ").alias("parts"))
    inner = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    most = inner.groupBy("lang", _words(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("f").alias("f"))
    held = F.expr(f"100 * cast(f as decimal(20, 0)) >= {percent} * cast(n as decimal(20, 0))")
    return counts.where("words > 1").join(most, ["lang", "phrase"]).where(held).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` tightest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` its parts at the weakest cut, ``n`` the words
    of the language. Texts are lower-cased (A-Z) and cut at punctuation and line ends. Null texts are
    empty, a null language is ``und``, repeated rows count as often as they occur and an empty table has
    no phrases. Ties go to the more frequent phrase, then to the first in byte order. Only text and lang
    are read.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    kept = scored_phrases(counts).join(absorbed_phrases(counts), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The tightest phrases of each language of ``documents``."""
    return collocations(read_corpus(spark, root, "documents"))
