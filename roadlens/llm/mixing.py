"""Mixing sources to target weights by cutting each source at an exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import NOT_WHITE_SPACE, WHITE_SPACE, read_corpus, stored, text_or_empty, word_count

WEIGHTS = (5.0, 2.0, 1.0)
VOLUME = 1.5
MOST_EPOCHS = 2
# Leading key bits that number the key ranges whose sums locate a source's cut.
RANGE_BITS = 12


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_EPOCHS) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What a full source cannot take is shared again among the others by weight, until none is
    above its limit.
    """
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        unit = total / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * unit > most * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        total -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def random_key() -> Column:
    """A number per document that looks random and is the same on every run."""
    return F.xxhash64("doc_id", F.lit("mix"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """Where to cut each source: source, source_size, target, passes, cut_key, cut_words, cut_size.

    ``sized`` has source, size and key per document. The mix takes every document ``passes``
    times, those with a key below ``cut_key`` once more, and ``cut_words`` of the ``cut_size``
    words at that key. Sums per key range locate the range that holds the cut; only its rows are
    put in order, so no task sees a whole source. The list of sources passes through the driver.
    """
    spark = sized.sparkSession
    key_range = F.shiftright("key", 64 - RANGE_BITS).alias("range")
    sums = stored(sized.groupBy("source", key_range).agg(F.sum("size").alias("words")), "mix-sums")
    sources = sums.groupBy("source").agg(F.sum("words").alias("words")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [row.words for row in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], volume * sum(sizes))
    budgets = []
    for row, target in zip(sources, targets):
        # Rounded first, so that the rest is always less than the source.
        passes, rest = divmod(round(target), row.words) if row.words else (0, 0)
        budgets.append((row.source, row.words, target, passes, rest))
    budget = stored(spark.createDataFrame(budgets, "source string, source_size long, target double, passes int, rest long"), "mix-budgets")

    ordered = Window.partitionBy("source").orderBy("range")
    in_range = (
        sums.withColumn("before", F.sum("words").over(ordered) - F.col("words"))
        .join(budget.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest and rest < before + words and rest > 0")
        .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("before")).alias("rest"))
    )
    by_key = Window.partitionBy("source").orderBy("key")
    cuts = (
        sized.join(stored(in_range, "mix-ranges"), F.col("source").eqNullSafe(F.col("of")) & (key_range == F.col("cut_range")))
        .groupBy("source", "key", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_key) - F.col("words"))
        .where("before <= rest and rest < before + words")
        .select(F.col("source").alias("of"), F.col("key").alias("cut_key"), (F.col("rest") - F.col("before")).alias("cut_words"), F.col("words").alias("cut_size"))
    )
    plan = budget.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    return stored(plan, "mix-plan")


def words_taken() -> tuple[Column, Column]:
    """Whole copies and words of a further, cut copy that the mix takes of a document."""
    whole = F.col("passes") + F.when(F.col("key") < F.col("cut_key"), 1).otherwise(0)
    at_cut = F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size"))
    return whole, F.when(F.col("key") == F.col("cut_key"), at_cut).otherwise(0)


def with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the one row per source that the plan has; as a written table its size is known to Spark."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's), taken (words, repeats counted).

    Size is the number of words, none for a null text. Sources in code-point order, null last,
    take the weights in turn. Documents are taken in the order of a hash of their id, so reruns
    agree. Rows with the same id share what falls to them at the cut in proportion to their size. An
    empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), random_key().alias("key")), "mix-sizes")
    whole, part = words_taken()
    return with_plan(sized, mixing_plan(sized, weights, volume)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * whole + part).alias("taken")
    )


def first_words(count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space included."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"(?:{WHITE_SPACE})?{NOT_WHITE_SPACE}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME, entire: bool = False) -> DataFrame:
    """``docs`` mixed to the target weights: each row as often as the mix takes it.

    The document at which a source's budget ends appears with the words that fit. n_chars, where
    there is such a column, then follows the cut text. With ``entire``, no text is cut: that document
    is taken if at least half of it fits, so a source ends at the document end nearest to its budget.
    """
    sized = stored(docs.select("source", word_count().alias("size"), random_key().alias("key")), "mix-sizes")
    plan = mixing_plan(sized, weights, volume)
    own = docs.columns
    whole, part = words_taken()
    if entire:
        fits = (F.col("key") == F.col("cut_key")) & (2 * F.col("cut_words") >= F.col("cut_size"))
        whole, part = whole + F.when(fits, 1).otherwise(0), F.lit(0)
    keyed = docs.select(F.struct(*own).alias("doc"), "source", "text", word_count().alias("size"), random_key().alias("key"))
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("whole")), F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")))
    taken = (
        with_plan(keyed, plan)
        .where("size > 0")
        .withColumns({"whole": whole.cast("int"), "part": part.cast("long")})
        .select("doc", "text", F.explode(copies).alias("words"))
        .select("doc", F.when(F.col("words") > 0, first_words(F.col("words"))).otherwise(F.col("text")).alias("text"))
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in own else None}
    return taken.select(*[(changed[c] if c in changed else F.col("doc")[c]).alias(c) for c in own])


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_counts(read_corpus(spark, root, "documents"))
