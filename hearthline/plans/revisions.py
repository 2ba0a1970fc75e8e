"""Home value revision jobs: version history, revision statistics and incremental table updates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.numbers import growth
from hearthline.io.arrivals import IncrementalFileSource
from hearthline.io.partitioned import PartitionedTable
from hearthline.io.tables import cached, read_table, table_path, write_table
from hearthline.operators.versions import number_versions
from hearthline.session import resolve_output_dir
from hearthline.sources.feed import (
    VALUE_SCHEMA,
    VALUE_KEY,
    mark_unrevised,
    select_valid_updates,
    latest_values,
)
from hearthline.sources.home_values import (
    is_metro,
    read_metros,
    read_regions,
    read_series,
)

NUM_BATCHES = 3

_REGION_MONTH_SCHEMA = f"{VALUE_SCHEMA}, division string"
_DIVISION_MEAN_SCHEMA = (
    "division string, date date, reporting bigint, revised bigint, zhvi double"
)


def value_vintages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every published version of each monthly value with its validity period (SCD Type 2)."""
    updates = select_valid_updates(read_table(spark, data_dir, "value_updates"))
    updates = updates.withColumnRenamed("published_at", "valid_from")
    history = number_versions(
        updates, VALUE_KEY, "valid_from", "update_id", out_dir
    ).select(*VALUE_KEY, "version", "update_id", "zhvi", "valid_from", "valid_to")
    return write_table(history, f"{resolve_output_dir(spark, out_dir)}/value_vintages")


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the absolute relative change from first to latest published value, per region."""
    updates = select_valid_updates(
        read_table(spark, data_dir, "value_updates")
    ).distinct()
    version = F.struct("published_at", "update_id", "zhvi")
    monthly_stats = updates.groupBy(*VALUE_KEY).agg(
        F.count("*").alias("versions"),
        F.min(version)["zhvi"].alias("first"),
        F.max(version)["zhvi"].alias("last"),
    )
    is_comparable = F.expr("versions > 1 AND first > 0 AND last > 0")
    revision = F.when(is_comparable, F.abs(growth("last", "first")))
    return monthly_stats.groupBy("regionid").agg(
        F.sum("versions").alias("updates"),
        F.count("*").alias("months"),
        F.count(revision).alias("compared_months"),
        F.avg(revision).alias("mean_revision"),
        F.max(revision).alias("max_revision"),
    )


def value_updates_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the update feed into the long-format home value table, batched in arrival order.

    The first run initialises the table from the wide table. A later run with the same output
    directory completes any interrupted batch and then processes new files.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = PartitionedTable(spark, f"{out_dir}/revised_values", VALUE_SCHEMA, "date")
    source = _open_update_source(spark, data_dir, f"{out_dir}/progress/revised_values")

    def upsert_batch(batch: DataFrame, batch_id: str) -> None:
        updates = select_valid_updates(batch)
        table.merge(batch_id, updates, table.touched_by(updates), latest_values)

    if not source.started():
        table.replace_all(mark_unrevised(read_series(spark, data_dir).melt("zhvi")))
    source.for_each_batch(upsert_batch, batches)
    return table.read()


def incremental_division_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh the division means, overwriting only the affected month partitions.

    A month's metro values are copied from the wide table when that month is first revised, so
    unrevised months are never stored twice.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    values_table = PartitionedTable(
        spark, f"{out_dir}/metro_cells", _REGION_MONTH_SCHEMA, "date"
    )
    means_table = PartitionedTable(
        spark, f"{out_dir}/division_means", _DIVISION_MEAN_SCHEMA, "date", small=True
    )
    source = _open_update_source(spark, data_dir, f"{out_dir}/progress/division_means")
    metros = (
        read_regions(spark, data_dir).where(is_metro()).select("regionid", "division")
    )

    def read_unrevised_values(months: list[dt.date] | None = None) -> DataFrame:
        values = read_metros(spark, data_dir, months).melt("zhvi")
        return mark_unrevised(values).select(*values_table.columns)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(
            latest_values(select_valid_updates(batch)).join(metros, "regionid")
        ) as latest_updates:
            months = values_table.touched_by(latest_updates)
            changes = latest_updates.unionByName(
                read_unrevised_values(values_table.not_stored(months))
            )
            merged = values_table.merge(batch_id, changes, months, latest_values)
        means_table.replace_partitions(_aggregate_division_means(merged))

    if not source.started():
        means_table.replace_all(_aggregate_division_means(read_unrevised_values()))
    source.for_each_batch(process_batch, batches)
    return means_table.read()


def _open_update_source(
    spark: SparkSession, data_dir: str, progress_dir: str
) -> IncrementalFileSource:
    schema = read_table(spark, data_dir, "value_updates").schema
    return IncrementalFileSource(
        spark, table_path(data_dir, "value_updates"), schema, progress_dir
    )


def _aggregate_division_means(metro_values: DataFrame) -> DataFrame:
    return metro_values.groupBy("division", "date").agg(
        F.count("zhvi").alias("reporting"),
        F.count("update_id").alias("revised"),
        F.avg("zhvi").alias("zhvi"),
    )
