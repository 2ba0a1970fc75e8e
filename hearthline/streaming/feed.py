"""Streaming jobs over the feed of new and revised home values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.partitioned import PartitionedTable
from hearthline.io.tables import cached
from hearthline.operators.lookup import skew_safe_join
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources.feed import (
    VALUE_LOG_SCHEMA,
    select_valid_updates,
    latest_values,
    normalise_updates,
)
from hearthline.sources.home_values import is_metro, read_regions
from hearthline.streaming.runner import run_stream, stream_table
from hearthline.streaming.seen import SeenIdStore

LATE_AFTER_SECONDS = 24 * 60 * 60

_RELEASE = ("release_month", "release_day")
_LANDED = (
    "update_id bigint, status string, regionid bigint, date date, division string, zhvi double, "
    "published_at timestamp_ntz, received_at timestamp_ntz, release_month date, batch bigint"
)
_METRO_VALUES = f"{VALUE_LOG_SCHEMA}, division string"
_MEANS = "division string, date date, metros bigint, reporting bigint, zhvi double"
_LATENESS = (
    "release_day date, deliveries bigint, updates bigint, late_updates bigint, withdrawn bigint, "
    "max_delay_seconds double, release_month date"
)


def with_status(updates: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each update's ``division`` and ``status``, using a skew-safe join for the hot region key."""
    region_lookup = regions.selectExpr("regionid", "division", "true AS known")
    status = (
        F.when(F.isnull("regionid") | F.isnull("date"), "missing_key")
        .when(F.isnull("known"), "unknown_region")
        .otherwise("accepted")
    )
    return skew_safe_join(
        updates, region_lookup, "regionid", "update_id", "left"
    ).withColumn("status", status)


def stream_update_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Ingest each update once with its division; quarantine missing keys and unknown regions.

    A redelivered update has the same publication time as the original, so deduplication only
    needs to check the IDs ingested for the same publication dates.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    accepted_table = PartitionedTable(
        spark, f"{out_dir}/accepted_updates", _LANDED, "release_month"
    )
    quarantine_table = PartitionedTable(
        spark, f"{out_dir}/quarantined_updates", _LANDED, "release_month"
    )
    regions = read_regions(spark, data_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = _with_release_columns(batch)
        seen_ids = SeenIdStore(
            updates, batch_id, f"{out_dir}/landed_ids", "update_id", "release_day"
        )
        # Derive the date columns after deduplication to keep them out of its shuffle.
        new_updates = seen_ids.flagged(
            _with_release_columns(batch.dropDuplicates(["update_id"]))
        ).where("new")
        with cached(
            with_status(new_updates, regions).drop("period_end", "known")
        ) as enriched:
            # The count also materialises the cache, so the two writes do not both compute it.
            if undated_count := enriched.where("published_at IS NULL").count():
                raise ValueError(
                    f"Updates without published_at cannot be filed: {undated_count:,}"
                )
            run_concurrently(
                spark,
                lambda: accepted_table.append_batch(
                    batch_id, enriched.where("status = 'accepted'")
                ),
                lambda: quarantine_table.append_batch(
                    batch_id, enriched.where("status != 'accepted'")
                ),
            )
            seen_ids.remember(enriched)

    feed = stream_table(spark, data_dir, "value_updates", files_per_batch)
    run_stream(
        feed.writeStream.foreachBatch(process_batch),
        out_dir,
        "update_ingest",
        poll_every,
    )
    all_updates = accepted_table.read().unionByName(quarantine_table.read())
    return all_updates.select(
        "update_id", "status", "regionid", "date", "division", "zhvi"
    )


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Maintain the latest value per region and month, handling late and duplicate updates.

    Each batch appends only its latest record per key. Superseded versions remain until the month is
    compacted, so read the table through :func:`~hearthline.sources.feed.latest_values`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    values_table = PartitionedTable(
        spark, f"{out_dir}/latest_values", VALUE_LOG_SCHEMA, "date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = select_valid_updates(batch)
        values_table.compact(batch_id, values_table.touched_by(updates), latest_values)
        values_table.append_batch(batch_id, latest_values(updates))

    feed = stream_table(spark, data_dir, "value_updates", files_per_batch)
    run_stream(
        feed.writeStream.foreachBatch(process_batch),
        out_dir,
        "latest_values",
        poll_every,
    )
    values = latest_values(values_table.read())
    return values.select("regionid", "date", "update_id", "published_at", "zhvi")


def stream_division_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Maintain each division's mean metro value from the feed, with revisions replacing values."""
    out_dir = resolve_output_dir(spark, out_dir)
    values_table = PartitionedTable(
        spark, f"{out_dir}/latest_metro_values", _METRO_VALUES, "date"
    )
    means_table = PartitionedTable(
        spark, f"{out_dir}/feed_division_means", _MEANS, "date", small=True
    )
    metros = (
        read_regions(spark, data_dir).where(is_metro()).select("regionid", "division")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate before the join to limit skew: the hot region key has just one row per month.
        with cached(
            latest_values(select_valid_updates(batch)).join(metros, "regionid")
        ) as metro_updates:
            affected_months = values_table.touched_by(metro_updates)
            values_table.compact(batch_id, affected_months, latest_values)
            values_table.append_batch(batch_id, metro_updates)
        values = latest_values(values_table.read(affected_months))
        updated_means = values.groupBy("division", "date").agg(
            F.count("*").alias("metros"),
            F.count("zhvi").alias("reporting"),
            F.avg("zhvi").alias("zhvi"),
        )
        means_table.replace_partitions(updated_means)

    feed = stream_table(spark, data_dir, "value_updates", files_per_batch)
    run_stream(
        feed.writeStream.foreachBatch(process_batch),
        out_dir,
        "feed_division_means",
        poll_every,
    )
    return means_table.read()


def stream_release_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Count deliveries and distinct, late and withdrawn updates per publication date.

    Each batch increments the stored counts. Only previously unseen updates count as distinct.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lateness_table = PartitionedTable(
        spark, f"{out_dir}/lateness", _LATENESS, "release_month", small=True
    )
    measures = {
        "delay_seconds": F.expr(
            "double(CAST(received_at - published_at AS decimal(18, 6)))"
        ),
        "withdrawal": F.isnull("zhvi"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deliveries = _with_release_columns(batch).withColumns(measures)
        seen_ids = SeenIdStore(
            deliveries, batch_id, f"{out_dir}/counted_ids", "update_id", "release_day"
        )
        delivery_counts = deliveries.groupBy("update_id", *_RELEASE, *measures).count()
        with cached(seen_ids.flagged(delivery_counts)) as updates:
            lateness_table.merge(
                batch_id,
                _compute_count_increments(updates),
                seen_ids.months,
                _aggregate_daily_counts,
            )
            seen_ids.remember(updates)

    feed = stream_table(spark, data_dir, "value_updates", files_per_batch)
    run_stream(
        feed.writeStream.foreachBatch(process_batch), out_dir, "lateness", poll_every
    )
    return lateness_table.read().drop("release_month")


def _with_release_columns(feed: DataFrame) -> DataFrame:
    release_day = F.col("published_at").cast("date")
    release_columns = {
        "release_day": release_day,
        "release_month": F.trunc(release_day, "month"),
    }
    return normalise_updates(feed).withColumns(release_columns)


def _compute_count_increments(updates: DataFrame) -> DataFrame:
    """Compute the daily count increments for each distinct update in a batch."""
    return updates.selectExpr(
        *_RELEASE,
        "count AS deliveries",
        "bigint(new) AS updates",
        f"bigint(new AND delay_seconds > {LATE_AFTER_SECONDS}) AS late_updates",
        "bigint(new AND withdrawal) AS withdrawn",
        "delay_seconds AS max_delay_seconds",
    )


def _aggregate_daily_counts(tallies: DataFrame) -> DataFrame:
    count_columns = ("deliveries", "updates", "late_updates", "withdrawn")
    return tallies.groupBy(*_RELEASE).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
