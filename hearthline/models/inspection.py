"""Model inspection for a fitted forest: partial dependence and permutation importance."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.models.features import to_sql_double_array
from hearthline.models.forest import ForestModel
from hearthline.models.linear import PREDICTION_COLUMN
from hearthline.models.metrics import score
from hearthline.models.study import Study
from hearthline.operators.layout import task_count

_SHUFFLE_BLOCK_ROWS = 500
# Each row is scored dozens of times, so size tasks by row count rather than by bytes.
_TASK_ROWS = (500, 200_000)


def partial_dependence(
    forest: ForestModel, study: Study, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the ``mean_prediction`` over all test rows at each point of a feature grid.

    Each grid feature gets a one-based ``<feature>_step`` column and a column with its value.
    A row's variants are generated, scored and aggregated in one task, and never materialised.
    """
    num_partitions = task_count(study.rows.sparkSession, study.test_count, *_TASK_ROWS)
    df = study.test_rows.repartition(num_partitions, F.xxhash64(study.entity, "date"))
    scaler = forest.scaler
    names = study.space.names
    scaled_grid = []
    offsets = {}
    for name, values in grid.items():
        i, offsets[name] = names.index(name), len(names) + len(scaled_grid)
        scaled_grid += [(value - scaler.mean[i]) / scaler.scale[i] for value in values]
    points = [
        dict(zip(grid, steps))
        for steps in product(*map(range, map(len, grid.values())))
    ]
    variants = [
        [
            offsets[name] + point[name] if name in grid else i
            for i, name in enumerate(names)
        ]
        for point in points
    ]
    df = scaler.transform(df).selectExpr(
        f"concat(features, {to_sql_double_array(scaled_grid)}) AS `values`"
    )
    by_variant = forest.predict_variants(df, variants).groupBy("variant")
    by_variant = by_variant.agg(
        F.count("*").alias("test_rows"),
        F.avg(PREDICTION_COLUMN).alias("mean_prediction"),
    )
    steps = {
        name: F.get(F.lit([point[name] for point in points]), "variant")
        for name in grid
    }
    return by_variant.select(
        *[(step + 1).alias(f"{name}_step") for name, step in steps.items()],
        *[
            F.get(F.expr(to_sql_double_array(grid[name])), step).alias(name)
            for name, step in steps.items()
        ],
        "test_rows",
        "mean_prediction",
    )


def with_permuted_column(
    df: DataFrame, key_columns: Sequence[str], column: str, row_count: int, seed: int
) -> DataFrame:
    """Add a ``donor`` column containing a random permutation of ``column``.

    Rows are hashed into small buckets and ordered by hash. Each takes the value of the next row in
    its bucket, wrapping around at the end. This permutes the whole table without a global sort.
    """
    num_buckets = max(math.ceil(row_count / _SHUFFLE_BLOCK_ROWS), 1)
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), *key_columns))
    num_partitions = task_count(df.sparkSession, row_count, *_TASK_ROWS)
    hashed = hashed.withColumn(
        "_block", F.pmod("_lot", F.lit(num_buckets))
    ).repartition(num_partitions, "_block")
    window = Window.partitionBy("_block").orderBy("_lot", *key_columns)
    permuted_value = F.coalesce(
        F.lead(column).over(window), F.nth_value(column, 1).over(window)
    )
    return hashed.withColumn("donor", permuted_value).drop("_lot", "_block")


def permutation_scores(forest: ForestModel, study: Study, seed: int) -> DataFrame:
    """Compute holdout metrics with each ``feature`` permuted in turn; null marks the baseline."""
    names = study.space.names
    scaled = forest.scaler.transform(study.test_rows)
    permuted = with_permuted_column(
        scaled, [study.entity, "date"], "features", study.test_count, seed
    )
    indices = range(len(names))
    variants = [
        [i + len(indices) * (i == permuted_index) for i in indices]
        for permuted_index in (None, *indices)
    ]
    df = permuted.select(study.label, F.concat("features", "donor").alias("values"))
    scores = score(forest.predict_variants(df, variants), ["variant"], study.label)
    return scores.withColumn("feature", F.get(F.lit(names), F.col("variant") - 1)).drop(
        "variant"
    )
