"""Spelling variants: distinct words one edit apart, each pointed at its far more frequent form.

Words within one inserted, deleted or replaced character are found by asymmetric chunks. The shorter
word of a pair (either one, if equally long) gives its two halves. The other gives the stretches that
could be such a half, at the same place or one further on. One edit leaves one half as it is, so the
two meet in a join on it, and the edit distance is then checked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent as a word its form must be.
FORM_RATIO = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters with at least ``LEAST_LENGTH`` of them: doc_id, run (A-Z in lower case)."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}"), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    lowered = F.when(plain, F.lower("run")).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return runs.select("doc_id", lowered.alias("run"))


def frequent_words(words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Distinct words of enough characters and occurrences: word, n."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _chunk(length: Column | int, half: int, start: Column, size: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(half).alias("half"), F.substring("word", start + 1, size).alias("text"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, each pair once: word, n, other, other_n."""
    size = F.length("word")

    def stretches(length: Column, shift: int) -> list[Column]:
        """What the halves of a word of ``length`` letters look like in this word, ``shift`` letters longer."""
        half = F.floor(length / 2).cast("int")
        return [_chunk(length, 0, F.lit(0), half), _chunk(length, 1, half + shift, length - half)]

    halves = words.select("word", "n", F.explode(F.array(*stretches(size, 0))).alias("chunk"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(*stretches(size, 0), *stretches(size - 1, 1))).alias("chunk"))
    first = F.floor(F.length("word") / 2).cast("int")
    # A pair that shares both halves meets on the first one only.
    once = (F.col("chunk.half") == 0) | (F.substring("word", F.lit(1), first) != F.substring("other", F.lit(1), first))
    ordered = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    return halves.join(grams, "chunk").where(ordered & once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def chain_ends(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last one: word, root.

    Each pass doubles the steps taken. A form is several times as frequent as its word, so chains are short.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ends.toDF("root", "next")
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per word of ``words`` (distinct, with count n): word, form, root, n, n_near, form_n.

    The form is the most frequent word one edit away (ties: the first in code-point order) if it is at least
    ``ratio`` times as frequent, else null. The root is the last of a chain of forms, or the word itself.
    """
    pairs = near_words(words)
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")), F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = pairs.select(F.explode(both).alias("pair")).select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), best)
    far = -F.col("best.order") >= ratio * F.col("n")
    known = stored(
        words.join(near, "word", "left").select(
            "word", F.when(far, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, -F.col("best.order")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = chain_ends(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all ``docs`` (doc_id, text).

    Null and empty texts have no words. Repeated rows count as often as they occur, an empty table gives no words, and
    other columns are not read.
    """
    return variants_of_words(letter_runs(docs).select(F.col("run").alias("word")))


def variants_of_words(words: DataFrame) -> DataFrame:
    """Spelling variants among all occurrences of words (word)."""
    return spelling_forms(stored(frequent_words(words), "spelling-words"))
