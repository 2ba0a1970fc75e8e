"""Monthly panels of home value and its eight indicators, by local market or by division."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null, nan_to_null
from hearthline.io.csv_tables import read_csv
from hearthline.io.paths import require_committed, is_spark_output
from hearthline.io.tables import read_table, require_columns
from hearthline.operators.layout import (
    fits_default_partitions,
    repartition_by_keys,
    measure_key_skew,
)
from hearthline.operators.ranking import first_per_key
from hearthline.schema import ENRICHED_PANEL_SCHEMA, INDICATORS, LABEL, MEASURES

# Caps the number of duplicates per key that reach the task processing a skewed entity.
_DEDUP_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Panel:
    """Rows of (entity, division, date, measures) that may contain duplicate keys.

    ``order`` names the sort column for deduplication, which keeps the first row per key. It is
    ``None`` when the keys are known to be unique.
    """

    rows: DataFrame
    entity: str
    order: str | None

    @classmethod
    def of(cls, df: DataFrame, entity: str, order: str | None = None) -> "Panel":
        """Build a panel: validate required columns, convert NaN to null and drop extra columns."""
        keys = [
            name for name in dict.fromkeys((order, entity, "division", "date")) if name
        ]
        require_columns(df, [*keys, *MEASURES], "The panel")
        measures = [nan_to_null(name).alias(name) for name in MEASURES]
        return cls(df.select(*keys, *measures), entity, order)

    @cached_property
    def _load(self) -> tuple[int, int | None]:
        return measure_key_skew(self.rows, [self.entity])

    @cached_property
    def by_entity(self) -> DataFrame:
        """All rows with completeness flags, repartitioned by entity unless the key is skewed.

        Flags are computed before the shuffle, so jobs that only need them do not shuffle measures.
        """
        flags = {
            "complete": all_not_null(INDICATORS),
            "labelled": all_not_null([LABEL]),
        }
        df, (row_count, skew_threshold) = self.rows.withColumns(flags), self._load
        return (
            df if skew_threshold else repartition_by_keys(df, [self.entity], row_count)
        )

    def first_rows(self) -> DataFrame:
        """Return the first row per key, with ``complete`` (all indicators) and ``labelled`` flags.

        A large, skewed panel is first deduplicated within salt buckets. The remaining rows can then
        be repartitioned by entity, so rows per task stay bounded as the panel grows.
        """
        if self.order is None:
            return self.by_entity
        df, key, (row_count, skew_threshold) = (
            self.by_entity,
            [self.entity, "date"],
            self._load,
        )
        if skew_threshold and not fits_default_partitions(df.sparkSession, row_count):
            salted_key = [*key, "_heat"]
            salted = df.withColumn(
                "_heat", F.pmod(F.xxhash64(self.order), F.lit(_DEDUP_SALT_BUCKETS))
            )
            candidates = first_per_key(
                repartition_by_keys(salted, salted_key, row_count),
                salted_key,
                [self.order],
            )
            df = repartition_by_keys(candidates.drop("_heat"), [self.entity], row_count)
        return first_per_key(df, key, [self.order]).drop(self.order)

    def complete_rows(self) -> DataFrame:
        """Return the first row per key, dropping keys whose first row is missing an indicator."""
        return self.first_rows().where("complete").drop("complete")


def market_panel(df: DataFrame) -> Panel:
    """Build a panel from a batch or streaming market DataFrame."""
    return Panel.of(df.withColumnRenamed("obs_date", "date"), "market_id", "row_id")


def read_market_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Read the panel of local markets."""
    return market_panel(read_table(spark, data_dir, "market_panel"))


def read_division_panel(spark: SparkSession, path: str) -> Panel:
    """Read an enriched division panel from CSV. Deduplication keeps the first row in file order."""
    if is_spark_output(spark, path):
        require_committed(spark, path)
    df = read_csv(spark, path, ENRICHED_PANEL_SCHEMA, line_breaks=True)
    # Each file is read by a single task, so the monotonically increasing ID follows line order.
    position = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    valid_rows = df.withColumn("position", position).where(
        all_not_null(["division", "date"])
    )
    return Panel.of(valid_rows, "division", "position")
