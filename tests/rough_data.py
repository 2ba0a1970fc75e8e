"""Build a dirty copy of a data directory. All data quality issues are synthetic.

The copy has nulls, duplicate rows, skewed keys that cover a third of a table, names that differ
only by case or contain quotes, and missing months. Rows are shuffled and each table is split
across several files.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthline.schema import MEASURES, TABLE_SCHEMAS
from tests.support import read_input

FILES_PER_TABLE = 3

_NULLABLE_COLUMNS = {
    "home_values": ("sizerank", "regionname", "regiontype", "statename"),
    "value_updates": ("regionid", "period_end", "zhvi"),
    "county_rows": (
        "geo_id",
        "geo_name",
        "population_text",
        "bachelors_text",
        "income_text",
    ),
    "region_annuals": ("regionid", "year_text", "value_text", "published_on"),
    "market_panel": MEASURES,
}
_MISSING_MONTH_COLUMNS = ["m_2012_05_31", "m_2016_12_31", "m_2024_02_29"]
_EDGE_CASE_DIVISIONS = [
    "pacific",
    "Pacific",
    " Pacific",
    'Île "du" Nord, `Est`.\nII',
    "",
]


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write a perturbed copy of each input table and return the output directory."""
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = read_input(source_dir, name)
        if name == "home_values":
            table = table.drop_columns(_MISSING_MONTH_COLUMNS)
        rows = table.to_pylist()
        for row in rows:
            row.update(
                {
                    column: None
                    for column in _NULLABLE_COLUMNS.get(name, ())
                    if rng.random() < 0.01
                }
            )
        rows = _PERTURBATIONS_BY_TABLE.get(name, lambda rows, dice: rows)(rows, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return str(target_dir)


def _perturb_home_values(rows: list[dict], dice: random.Random) -> list[dict]:
    national_name_overrides = {
        "regionname": "United States",
        "regiontype": "msa",
        "statename": "TX",
    }
    tied_metros = [row for row in rows if row["regiontype"] == "msa"][:2] * 6
    extra_rows = [rows[5] | national_name_overrides, *tied_metros]
    return rows + [row | {"regionid": 900_000 + n} for n, row in enumerate(extra_rows)]


def _perturb_sheet(rows: list[dict], dice: random.Random) -> list[dict]:
    rows = sorted(rows, key=lambda row: row["row_no"])
    extra_rows = rows[-9:-6] + [
        {"cells": ["2020-02-30", "1", "2"]},
        {"cells": [" 2020", "3"]},
    ]
    return [row | {"row_no": 10 * n + 5} for n, row in enumerate(rows + extra_rows)]


def _perturb_value_updates(rows: list[dict], dice: random.Random) -> list[dict]:
    rows = list({row["update_id"]: row for row in rows}.values())
    for n in range(len(rows) // 2):
        published_at = dt.datetime(2024, 7, 1) + dt.timedelta(
            microseconds=dice.randrange(900)
        )
        delay = dt.timedelta(days=1, microseconds=dice.randrange(-1, 2))
        hot_key_fields = {
            "regionid": 900_001,
            "period_end": dt.date(2024, 2, 29),
            "zhvi": float(n),
        }
        timestamps = {"published_at": published_at, "received_at": published_at + delay}
        rows.append({"update_id": 10**9 + n} | hot_key_fields | timestamps)
    return rows + dice.sample(rows, 200) + rows[:1] * 300


def _perturb_market_panel(rows: list[dict], dice: random.Random) -> list[dict]:
    market_ids = sorted({row["market_id"] for row in rows})
    division_by_market = dict(zip(market_ids, _EDGE_CASE_DIVISIONS))
    for row in rows:
        row["division"] = division_by_market.get(row["market_id"], row["division"])
        if row["market_id"] == market_ids[-1]:
            row["bachelors_pct"] = 0.1
            if row["obs_date"].year >= 2024:
                row["division"] = "Only In Test"
    rows = [row for row in rows if row["obs_date"] != dt.date(2017, 10, 1)]
    single_row_market = [rows[40] | {"market_id": 1}]
    duplicates = [rows[100]] * (len(rows) // 2) + dice.sample(rows, 60)
    conflicting_rows = [
        row | {"zhvi": dice.uniform(1e5, 3e5), "division": "Mountain"}
        for row in duplicates
    ]
    row_ids = dice.sample(
        [*range(-2000, 0), *range(10**6, 10**6 + 2000)], len(conflicting_rows) + 1
    )
    return rows + [
        row | {"row_id": row_id}
        for row, row_id in zip(conflicting_rows + single_row_market, row_ids)
    ]


def _perturb_region_annuals(rows: list[dict], dice: random.Random) -> list[dict]:
    def make_revision(row: dict) -> dict:
        published_on = dt.date(2008, 1, 1) + dt.timedelta(days=dice.randrange(7000))
        return row | {
            "value_text": str(dice.randrange(1000)),
            "published_on": published_on,
        }

    hot_region_id = sorted({row["regionid"] for row in rows} - {None})[1]
    hot_region_rows = [row for row in rows if row["regionid"] == hot_region_id]
    return rows + [
        make_revision(dice.choice(hot_region_rows)) | {"line_id": -n}
        for n in range(1, 1200)
    ]


def _add_duplicates(rows: list[dict], dice: random.Random) -> list[dict]:
    return rows + dice.sample(rows, len(rows) // 4) + rows[3:4] * (len(rows) // 2)


_PERTURBATIONS_BY_TABLE = {
    "home_values": _perturb_home_values,
    "price_index_sheet": _perturb_sheet,
    "jobless_sheet": _perturb_sheet,
    "value_updates": _perturb_value_updates,
    "market_panel": _perturb_market_panel,
    "region_annuals": _perturb_region_annuals,
    "survey_responses": _add_duplicates,
    "county_rows": _add_duplicates,
}
