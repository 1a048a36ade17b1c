"""Language identification with a recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import gru
from roadlens.llm.bpe import slices
from roadlens.llm.tables import map_batches, read_corpus

UNDETERMINED = "und"
# Bounds of the training sample: documents per language, and characters taken from each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 384
# One of four parts of the documents, by a checksum of their id, is never learned from.
FOLDS, HELD_OUT = 4, 2


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def training_sample(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> list:
    """About ``documents`` labelled excerpts per language, chosen by a hash of the id.

    Held-out documents and those without label, id or letters are not used.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out() & legible())
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    longest = F.greatest(F.length("text") - characters, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), longest + 1) + 1
    excerpt = F.substring("text", start.cast("int"), F.lit(characters))
    chosen = labelled.where(draw < share).select("lang", excerpt.alias("text")).limit(2 * documents * len(counts))
    return sorted((row.lang, row.text) for row in chosen.collect())


def train_on(sample: list) -> tuple[list[str], dict]:
    """Languages of the sample in order, and the network that tells them apart."""
    languages = sorted({lang for lang, _ in sample})
    if len(languages) < 2:
        return languages, gru.new_network(max(1, len(languages)))
    texts = [text.encode() for _, text in sample]
    ends = np.cumsum([len(text) for text in texts])
    starts = ends - [len(text) for text in texts]
    symbols = gru.windows(np.frombuffer(b"".join(texts), np.uint8), starts, ends)
    labels = np.repeat([languages.index(lang) for lang, _ in sample], gru.windows_per_text(starts, ends))
    return languages, gru.train(symbols, labels, len(languages))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score (mean probability of that language).

    The network learns from a bounded sample of the labelled rows of ``docs`` and then reads every
    byte of every text. Null texts, texts without a letter, and all texts when no row is labelled get
    ``und`` with score 0. Repeated rows are kept; lang is used for learning only.
    """
    predict = predictor(docs)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = [part["doc_id"], part["held_out"], *predict(part["text"], part["legible"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    return map_batches(docs.select("doc_id", "text", held_out().alias("held_out"), legible().alias("legible")), label, schema)


def legible():
    """Whether the text has a letter."""
    return F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))


def predictor(docs: DataFrame) -> Callable[[pa.Array, pa.Array], tuple[pa.Array, pa.Array]]:
    """Learn from ``docs``; the result maps texts, and whether each is legible, to languages and scores."""
    languages, net = train_on(training_sample(docs))

    def predict(texts: pa.Array, legible: pa.Array) -> tuple[pa.Array, pa.Array]:
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = np.flatnonzero(legible.to_numpy(zero_copy_only=False))
        if len(rows) and languages:
            data, starts, ends = text_bytes(texts)
            pooled = gru.pool_documents(net, data, starts[rows], ends[rows])
            scores[rows] = np.minimum(pooled.max(1), 1.0).round(6)
            for row, label in zip(rows, pooled.argmax(1)):
                found[row] = languages[label]
        return pa.array(found, pa.string()), pa.array(scores)

    return predict


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array, with start and end of each text."""
    joined = texts.cast(pa.large_string())
    _, offsets, data = joined.buffers()
    edges = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), edges[:-1], edges[1:]


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no language; a missing lang becomes the predicted one.

    Rows pass through the tasks that read them, so no text is shuffled.
    """
    predict = predictor(docs)

    def filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, _ = predict(part.column(own.index("text")), part.column(len(own)))
                columns = part.columns[: len(own)]
                columns[own.index("lang")] = pc.coalesce(columns[own.index("lang")], found)
                yield pa.RecordBatch.from_arrays(columns, own).filter(pc.not_equal(found, UNDETERMINED))

    own = docs.columns
    return map_batches(docs.select("*", legible()), filter_rows, docs.schema)


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of ``documents``."""
    return identify_languages(read_corpus(spark, root, "documents"))
