"""The feed of new and revised monthly home values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null, nan_to_null
from hearthline.operators.ranking import first_per_key

VALUE_KEY = ("regionid", "date")
VALUE_SCHEMA = "regionid bigint, date date, zhvi double, update_id bigint, published_at timestamp_ntz"
VALUE_LOG_SCHEMA = f"{VALUE_SCHEMA}, batch bigint"


def normalise_updates(feed: DataFrame) -> DataFrame:
    """Set ``date`` to the month start of ``period_end`` and map NaN (a withdrawn value) to null."""
    return feed.withColumns(
        {"date": F.trunc("period_end", "month"), "zhvi": nan_to_null("zhvi")}
    )


def select_valid_updates(feed: DataFrame) -> DataFrame:
    """Return the updates with a non-null region and month, projected to ``VALUE_SCHEMA``."""
    updates = normalise_updates(feed.where(all_not_null(["regionid", "period_end"])))
    return updates.select(*VALUE_KEY, "zhvi", "update_id", "published_at")


def mark_unrevised(values: DataFrame) -> DataFrame:
    """Set ``update_id`` and ``published_at`` to null, so that any update supersedes the values."""
    return values.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "published_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def latest_values(versions: DataFrame) -> DataFrame:
    """Return the latest published version per region and month, breaking ties by highest update ID.

    The result is independent of batching, input order and duplicates.
    """
    return first_per_key(
        versions, VALUE_KEY, [F.desc("published_at"), F.desc("update_id")]
    )
