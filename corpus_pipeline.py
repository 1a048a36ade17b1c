"""From raw documents to training tokens: the stages of the corpus, each written before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.bpe import VOCABULARY, round_trip_digests, vocabulary_file
from roadlens.llm.exact_dedup import drop_copies
from roadlens.llm.language import keep_known_languages
from roadlens.llm.mixing import mix_documents
from roadlens.llm.simhash import keep_one_per_group
from roadlens.llm.tables import read_corpus, stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language and label those that lack one."""
    return keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of documents with equal text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of documents with near-equal SimHash fingerprints."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its share of the mix in entire documents, repeating or leaving out some."""
    return mix_documents(docs, entire=True)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the mixed documents and check the way back."""
    return round_trip_digests(docs, vocabulary_file(VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` of folder ``root``; each result is stored and read again."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
