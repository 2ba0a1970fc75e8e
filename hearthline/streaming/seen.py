"""Deduplicate records across batches, with no limit on how late a duplicate can arrive."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.io.partitioned import PartitionedTable


class SeenIdStore:
    """Store of IDs seen in earlier batches. Duplicates of an ID must share the same ``day``.

    Lookups are pruned to the month partitions and days present in the current batch. The first
    batch has no history to look up, so it skips the scan that collects its days.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, path: str, id_column: str, day: str
    ):
        schema = f"{id_column} bigint, day date, batch bigint, month date"
        self._log = PartitionedTable(rows.sparkSession, path, schema, "month")
        self._rows = rows
        self._batch_id = batch_id
        self._id = id_column
        self._day = day
        self._searched_days = self._days if batch_id > 0 else []
        self._searched_months = self.months if batch_id > 0 else []
        self._log.compact(batch_id, self._searched_months, lambda ids: ids)

    @cached_property
    def _days(self) -> list[dt.date]:
        # Safe to collect to the driver: dates have low cardinality.
        return [row[0] for row in self._rows.select(self._day).distinct().collect()]

    @property
    def months(self) -> list[dt.date]:
        """The distinct months in the batch, in ascending order."""
        return sorted({day.replace(day=1) for day in self._days})

    def flagged(self, distinct_rows: DataFrame) -> DataFrame:
        """Add a ``new`` flag for IDs not seen in earlier batches. Replays produce the same flags."""
        date_literals = (
            ", ".join(f"DATE '{day}'" for day in self._searched_days) or "NULL"
        )
        history = self._log.read(self._searched_months).where(
            F.col("batch") < self._batch_id
        )
        seen_ids = history.where(f"day IN ({date_literals})").select(self._id)
        joined = distinct_rows.join(
            seen_ids.withColumn("new", F.lit(False)), self._id, "left"
        )
        return joined.fillna({"new": True})

    def remember(self, flagged_rows: DataFrame) -> None:
        """Append the new IDs. Call this last, since the write invalidates cached flagged rows."""
        date_columns = {"day": F.col(self._day), "month": F.trunc(self._day, "month")}
        self._log.append_batch(
            self._batch_id, flagged_rows.where("new").withColumns(date_columns)
        )
