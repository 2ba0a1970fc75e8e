"""Mix sources to target weights with hash-based sampling, without sorting documents.

Every document gets a deterministic sampling hash, ``draw``. A source is repeated in full as often
as its target allows, plus once more for documents whose hash is below the source's threshold. A
larger budget only raises thresholds, so mixtures for different budgets are nested. Only built-in
Spark expressions are used; no Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.rows import with_row_index
from hearthline.llm.text import text_or_empty, word_count
from hearthline.operators.lookup import skew_safe_join

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 60
_BUCKET_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name; ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(*cycle: float) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, [F.asc_nulls_last("source")], "rank")
        weights = F.array(*[F.lit(float(weight)) for weight in cycle])
        return ranked.withColumn("weight", weights[F.col("rank") % len(cycle)]).drop(
            "rank"
        )

    return add_weights


def plan_mixtures(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count for each budget, a fraction of the total word count.

    A budget is split among sources by weight. Each is capped at ``max_passes`` times its word
    count, and the excess is redistributed. A source misses its target by at most half a document.

    Returns one row per input row and budget: ``doc_id``, ``source``, ``budget``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and the words ``taken``. Null is treated as a regular
    source, and sources with no weight or no words contribute nothing. Rows with the same id and
    text share a hash and are sampled as one document. The result is independent of partitioning.
    """
    doc_sizes = checkpoint_table(_get_document_sizes(docs, seed))
    quotas = _compute_quotas(doc_sizes, weighting, budgets, max_passes)
    plan = skew_safe_join(doc_sizes, quotas, "origin", "draw").withColumn(
        "copies", _repeat_count()
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "origin.source",
        "budget",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, as many times as :func:`plan_mixtures` specifies."""
    quotas = _compute_quotas(
        checkpoint_table(_get_document_sizes(docs, seed)),
        weighting,
        [budget],
        max_passes,
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_sampling_columns(seed))
    repeats = F.explode(F.array_repeat(F.lit(True), _repeat_count().cast("int")))
    return (
        skew_safe_join(keyed_docs, quotas, "origin", "draw")
        .select("doc", repeats)
        .select("doc.*")
    )


def _sampling_columns(seed: int) -> list[Column]:
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _DRAW_BITS
    )
    return [F.struct("source").alias("origin"), sample_hash.alias("draw")]


def _get_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id", word_count(text_or_empty()).alias("size"), *_sampling_columns(seed)
    )


def _repeat_count() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")


def _compute_quotas(
    doc_sizes: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float],
    max_passes: float,
) -> DataFrame:
    """Compute the ``target``, full ``passes`` and ``threshold`` for each source and budget."""
    if not budgets or min(budgets) < 0 or max_passes <= 0:
        raise ValueError(
            "A mix needs budgets that are not negative and a positive max_passes"
        )
    totals = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_table(weighting(totals))
    targets = reduce(
        DataFrame.union,
        [_allocate_budget(sources, budget, max_passes) for budget in set(budgets)],
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("passes", passes)
    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.select("origin", "budget", remainder.alias("wanted"))
    )
    return checkpoint_table(
        targets.join(thresholds, ["origin", "budget"], "left").fillna({"threshold": 0})
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing capped sources' excess."""
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level >= max_passes * size
        sums = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sums.first()
        )
        next_level = (
            (budget * total_size - max_passes * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return sources.select(
        F.struct("source").alias("origin"),
        F.lit(float(budget)).alias("budget"),
        size,
        F.least(weight * level, max_passes * size).cast("double").alias("target"),
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget that selects closest to ``wanted`` words.

    A histogram of the leading hash bits locates the bucket where the cumulative sum reaches the
    target. Only that bucket is refined using the next bits, until it contains a single hash value.
    """
    search_cols = ["origin", "budget", "wanted"]
    pending = targets.where(F.col("wanted") > 0).withColumn(
        "bucket", F.lit(0).cast("long")
    )
    thresholds = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        join_key = F.struct("origin", "bucket").alias("cell")
        bucketed = doc_sizes.withColumn(
            "bucket", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        candidates = skew_safe_join(
            bucketed.select(join_key, "draw", "size"),
            pending.select(join_key, *search_cols),
            "cell",
            "draw",
        )
        histogram = candidates.groupBy(
            *search_cols, F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        running_total = F.sum("words").over(
            Window.partitionBy("origin", "budget").orderBy("bucket")
        )
        residuals = histogram.withColumn(
            "wanted", F.col("wanted") - (running_total - F.col("words"))
        )
        boundary = checkpoint_table(
            residuals.where((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
        )
        has_single_hash = F.col("low") == F.col("high")
        threshold = F.col("low") + (2 * F.col("wanted") >= F.col("words")).cast("long")
        resolved = boundary.where(has_single_hash)
        pending = boundary.where(~has_single_hash)
        thresholds.append(
            resolved.select("origin", "budget", threshold.alias("threshold"))
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, thresholds)
