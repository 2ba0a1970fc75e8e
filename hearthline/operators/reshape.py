"""Reshape tables from wide to long format."""

import datetime as dt
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.months import month_number_of, months_since, add_months
from hearthline.functions.text import quoted

# Matches date column names in release files (2024-01-31) and stored tables (m_2024_01_31).
_MONTH_COLUMN_PATTERN = re.compile(r"(?:m_)?([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})")


def find_month_columns(names: Iterable[str]) -> dict[dt.date, str]:
    """Return the date-named columns, keyed by the first day of their month."""
    month_cols = {}
    for name in names:
        if match := _MONTH_COLUMN_PATTERN.fullmatch(name):
            month = dt.date(*map(int, match.groups())).replace(day=1)
            if month in month_cols:
                raise ValueError(
                    f"Columns {month_cols[month]} and {name} stand for the same month"
                )
            month_cols[month] = name
    return month_cols


@dataclass(frozen=True)
class MonthlySeries:
    """A DataFrame with one full monthly series per row, in the array column ``series``.

    Index ``i`` holds the value ``i`` months after ``start``. This format takes eight bytes per
    month to filter, join or shuffle, and a lag is an array lookup instead of a window function.
    """

    rows: DataFrame
    start: dt.date
    slots: tuple[int, ...]

    @classmethod
    def from_wide(
        cls, df: DataFrame, months: Iterable[dt.date] | None = None
    ) -> "MonthlySeries":
        """Pack month columns into an array, with NaN as null. Read only ``months``, if given."""
        month_cols = find_month_columns(df.columns)
        if not month_cols:
            raise ValueError("The wide table has no month column, such as m_2024_01_31")
        selected = sorted(
            month_cols.keys() if months is None else month_cols.keys() & set(months)
        )
        start = min(selected or month_cols)
        slot_cols = {
            month_number_of(month) - month_number_of(start): quoted(month_cols[month])
            for month in selected
        }
        series = ", ".join(
            f"nanvl({slot_cols[slot]}, NULL)" if slot in slot_cols else "double(NULL)"
            for slot in range(max(slot_cols, default=0) + 1)
        )
        id_cols = [
            quoted(name) for name in df.columns if name not in month_cols.values()
        ]
        return cls(
            df.selectExpr(*id_cols, f"array({series}) AS series"),
            start,
            tuple(slot_cols),
        )

    @property
    def months(self) -> list[dt.date]:
        """The months read from the source columns."""
        return [add_months(self.start, slot) for slot in self.slots]

    def with_rows(self, df: DataFrame) -> "MonthlySeries":
        """Return a copy with the same calendar over a filtered or joined DataFrame."""
        return replace(self, rows=df)

    def melt(
        self,
        value_col: str,
        offsets: Mapping[str, int] | None = None,
        during: tuple[Column, Column] | None = None,
    ) -> DataFrame:
        """Unpivot to one row per input row and month, with ``date`` and a nullable ``value_col``.

        ``offsets`` adds lag or lead columns at the given calendar month offsets. ``during`` limits
        each row to a half-open date range [start, end); a null bound means unbounded.
        """
        calendar = (
            self._calendar() if during is None else self._calendar_during(*during)
        )
        exploded = self.rows.select("*", F.inline(calendar)).where("date IS NOT NULL")
        value_exprs = [
            f"get(series, slot + {offset}) AS {quoted(name)}"
            for name, offset in {value_col: 0, **(offsets or {})}.items()
        ]
        return exploded.selectExpr("* EXCEPT (series, slot)", *value_exprs)

    def values_during(self, since: Column, until: Column) -> Column:
        """Slice ``series`` to the date range [since, until), for use with :meth:`melt_part`."""
        return self._during(F.col("series"), since, until)

    def melt_part(
        self, slice_col: str, value_col: str, since: Column, until: Column
    ) -> DataFrame:
        """Unpivot like :meth:`melt`, for rows that hold only a :meth:`values_during` slice."""
        dates = self._calendar_during(since, until)["date"].alias("date")
        exploded = self.rows.select(
            "*", F.inline(F.arrays_zip(dates, F.col(slice_col).alias(value_col)))
        )
        return exploded.where("date IS NOT NULL").drop(slice_col)

    @property
    def _length(self) -> int:
        return max(self.slots, default=0) + 1

    def _calendar(self) -> Column:
        """Build a constant array of (slot, date), with a null date for months without a column."""
        dates = dict(zip(self.slots, self.months, strict=True))
        exprs = (
            f"DATE '{dates[i]}'" if i in dates else "date(NULL)"
            for i in range(self._length)
        )
        pairs = (
            f"arrays_zip(sequence(0, {self._length - 1}), array({', '.join(exprs)}))"
        )
        return F.expr(f"CAST({pairs} AS array<struct<slot: int, date: date>>)")

    def _calendar_during(self, since: Column, until: Column) -> Column:
        return self._during(self._calendar(), since, until)

    def _during(self, array_col: Column, since: Column, until: Column) -> Column:
        start_slot = F.greatest(months_since(self.start, since), F.lit(0))
        end_slot = F.least(months_since(self.start, until), F.lit(self._length))
        return F.slice(
            array_col, start_slot + 1, F.greatest(end_slot - start_slot, F.lit(0))
        )
