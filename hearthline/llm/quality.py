"""Document quality filters with adaptive thresholds per language and source.

Only built-in Spark expressions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm import quantile_sketch
from hearthline.llm.rows import filter_by_decisions
from hearthline.llm.text import (
    WORD_PATTERN,
    array_indices,
    row_key,
    text_or_empty,
    words,
)
from hearthline.operators.layout import repartition_small_input
from hearthline.operators.lookup import skew_safe_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """Per-group outlier check on a ratio of two counts, with an upper and optional lower bound.

    ``min_spread`` is a floor on the interquartile range for groups with little variance, such as
    those where almost no document contains a symbol.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)

    def is_broken(self, bounds: Column) -> Column:
        """Check whether the ratio falls outside this rule's entry in a group's ``bounds``."""
        return ~self.value.between(bounds[self.name]["low"], bounds[self.name]["high"])


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.7, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.17),
    QualityRule("repeated_words", "n_repeat_words", "n_words", min_spread=0.15),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the base check that every document must pass and for the adaptive bounds.

    Each bound is ``reach`` interquartile ranges beyond a quartile of the document's group. A group
    with fewer than ``min_group_docs`` documents falls back to the bounds of its parent group, found
    by dropping the last ``by`` column, and ultimately to the corpus-wide bounds.
    """

    by: Sequence[str] = ("lang", "source")
    rules: Sequence[QualityRule] = QUALITY_RULES
    reach: float = 3.0
    min_group_docs: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute each document's quality metrics and check them against its group's bounds.

    Returns one row per input row: ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules``,
    ``kept`` and ``row_key``. Bounds are inclusive and are computed from all documents that pass
    the base check. Null and empty texts fail the base check. A null language or source is treated
    as a regular group. Duplicate rows are each counted and get the same result.
    """
    metrics = checkpoint_table(measure(docs, policy))
    bounds = checkpoint_table(
        compute_group_bounds(build_rule_sketches(metrics, policy), policy)
    )
    violations = [
        F.when(rule.is_broken(F.col("limits")), rule.name) for rule in policy.rules
    ]
    evaluated = skew_safe_join(metrics, bounds, "group", "row_key", "left")
    evaluated = evaluated.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    )
    is_valid = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "broken_rules",
        is_valid.alias("kept"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, unchanged. Duplicates share one decision."""
    return filter_by_decisions(
        docs, row_key(docs, *policy.by), evaluate_quality(docs, policy)
    )


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Compute each document's ``COUNT_COLUMNS``, base check result and ``group``.

    The metrics need no shuffle. Only lines containing a word are counted. ``n_repeat_words`` is
    the number of words covered by any trigram that occurs more than once.
    """
    key_cols = [
        row_key(docs, *policy.by).alias("row_key"),
        F.struct(*policy.by).alias("group"),
    ]
    texts = repartition_small_input(
        docs.select("doc_id", *key_cols, text_or_empty().alias("text")), "row_key"
    )
    tokenized = texts.withColumns(
        {
            "words": words(F.col("text")),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    metrics = _with_repeated_ngram_starts(tokenized).select(
        "doc_id",
        "row_key",
        "group",
        *[n.cast("long").alias(name) for name, n in counts.items()],
    )
    too_short = F.col("n_words") < policy.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def build_rule_sketches(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per group and rule. Sketches of several corpora can be unioned."""
    values = {rule.name: rule.value for rule in policy.rules}
    return quantile_sketch.sketch(
        metrics.where(~F.col("base_failed")), ["group"], values
    )


def compute_group_bounds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``limits`` for each ``group``: the ``low`` and ``high`` bound of every rule."""
    scoped = checkpoint_table(sketches).withColumn(
        "scope", F.explode(_rollup_groups(policy.by))
    )
    merged = quantile_sketch.merge(scoped, ["scope"])
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope"], lower=0.25, upper=0.75
    )
    eligible = quartiles.where(
        (F.col("n") >= policy.min_group_docs) | (F.col("scope.depth") == 0)
    )
    bounds = F.struct(*[_rule_bounds(rule, policy.reach) for rule in policy.rules])
    scope_bounds = checkpoint_table(
        eligible.groupBy("scope").agg(bounds.alias("limits"))
    )
    candidates = skew_safe_join(
        scoped.select("group", "scope"), scope_bounds, "scope", "group"
    )
    return candidates.groupBy("group").agg(
        F.max_by("limits", "scope.depth").alias("limits")
    )


def _rollup_groups(group_cols: Sequence[str]) -> Column:
    """Return a row's group and all its parent groups, up to the whole corpus at depth 0."""
    labels = F.array(*[F.col("group")[name].cast("string") for name in group_cols])
    return F.array(
        *[
            F.struct(
                F.lit(depth).alias("depth"), F.slice(labels, 1, depth).alias("labels")
            )
            for depth in range(len(group_cols) + 1)
        ]
    )


def _rule_bounds(rule: QualityRule, iqr_multiplier: float) -> Column:
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), F.lit(rule.min_spread)
    )
    low = F.col("lower") - margin if rule.two_sided else F.lit(0.0)
    bounds = F.struct(low.alias("low"), (F.col("upper") + margin).alias("high"))
    return F.max(F.when(F.col("measure") == rule.name, bounds)).alias(rule.name)


def _with_repeated_ngram_starts(df: DataFrame) -> DataFrame:
    """Add the start indices of repeated n-grams in ``words``. Sorting keeps this O(n log n).

    Each trailing n-gram is padded with a different number of nulls, so it never matches another.
    """
    words_col = F.col("words")
    fields = [f"word_{i}" for i in range(_NGRAM_SIZE)]
    shifted = [F.slice(words_col, i + 1, F.size(words_col)) for i in range(_NGRAM_SIZE)]
    ngrams = F.arrays_zip(*fields, "start")
    df = df.withColumns(
        dict(zip(fields, shifted)) | {"start": array_indices(words_col)}
    )
    df = df.withColumn("windows", F.sort_array(ngrams))

    def get_matching_starts(ngram: Column, index: Column) -> Column:
        next_ngram = F.get("windows", index + 1)
        is_equal = F.lit(True)
        for field in reversed(fields):
            is_equal &= ngram[field] == next_ngram[field]
        return F.when(is_equal, F.array(ngram["start"], next_ngram["start"]))

    pairs = F.array_compact(F.transform("windows", get_matching_starts))
    return df.withColumn("repeat_starts", F.sort_array(F.flatten(pairs)))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at these sorted start indices, which may repeat."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(_NGRAM_SIZE)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
