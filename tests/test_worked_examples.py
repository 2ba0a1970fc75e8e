"""Test jobs on small synthetic inputs against hand-calculated expected values."""

import datetime as dt
import json

import pyarrow as pa
import pytest

from hearthline.plans import (
    annual,
    audits,
    divisions,
    exploration,
    ingest,
    markets,
    metros,
    revisions,
)
from hearthline.schema import MEASURES
from hearthline.streaming import feed
from tests.support import make_input_table, month, collect_sorted_rows, write_inputs

NAN = float("nan")
PACIFIC, SOUTH = "Pacific", "West South Central"
DEC = month(2019, 12)
JAN = month(2020, 1)
FEB = month(2020, 2)


def make_wide_values(
    regions: list[tuple], values_by_month: dict[dt.date, list]
) -> pa.Table:
    table = make_input_table("home_values", regions)
    for month_start, values in values_by_month.items():
        table = table.append_column(
            f"m_{month_start:%Y_%m}_28", pa.array(values, pa.float64())
        )
    return table


def sheet(banner_rows: int, *rows: list) -> list[tuple]:
    return list(enumerate([["banner"]] * banner_rows + list(rows)))


def county(
    year: int, name: str | None, *values: str | None, geo_id: str = "id"
) -> tuple:
    return (f"ACSSPP1Y{year}.S0201-Data.csv", geo_id, name, *values)


def march_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2020, 3, day, 12)


def update(
    update_id: int, region_id, period_end, zhvi, day: int, delay: float = 0.0
) -> tuple:
    return (
        update_id,
        region_id,
        period_end,
        zhvi,
        march_timestamp(day),
        march_timestamp(day) + dt.timedelta(seconds=delay),
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    regions = [
        (0, 0, "United States", "country", None),
        (1, 1, "Bay", "msa", "CA"),
        (2, 2, "Rose", "msa", "OR"),
        (3, 3, "Gulf", "msa", "TX"),
        (4, 4, "Lower", "msa", "tx"),
        (5, 5, "Shire", "county", "CA"),
    ]
    values = {DEC: [200, 300, 100, None, 9, 9], JAN: [0, 330, NAN, 50, 9, 9]}
    values[FEB] = [None, 360, 120, 60, 9, 9]
    permits = [
        *[("CA", "2019", "10"), ("CA", "2019", "10"), ("OR", " 2019.7", "1e1")],
        *[("CA", "2019", "5"), ("TX", "2010.0", "7"), ("TX", "2024.5", "1")],
        *[("TX", "2020", "1,234"), ("US", "2019", "99"), ("CA ", "2019", "99")],
    ]
    households = [
        ["NAME", "state", "DP02_0001E"],
        ["a", 6, "20"],
        ["a", 6, "40"],
        ["b", "41", "0"],
    ]
    vacancy = [["DP04_0001E", "DP04_0005E", "state", "NAME"], ["12d", "-6", "72"]]
    annual_rows = [
        (1, "total_households", "2018", "5", dt.date(2019, 6, 9)),
        (1, "total_households", "2019", "10", dt.date(2020, 1, 1)),
        (1, "total_households", "2019", "20", dt.date(2020, 1, 1)),
        (1, "total_households", "2018", "6", dt.date(2020, 1, 15)),
        (1, "construction_permits", "2019", "3", dt.date(2020, 1, 2)),
        (1, "rental_vacancy_rate", "2020", "4", None),
        (2, "rental_vacancy_rate", "FY2019", " 1,234 ", None),
        (2, "rental_vacancy_rate", "2019", " ", None),
    ]
    january = dt.date(2020, 1, 31)
    april = dt.date(2020, 4, 9)
    updates = [
        update(10, 1, january, 400.0, day=1, delay=86_400),
        *[update(11, 1, january, 999.0, day=2, delay=86_400.5)] * 2,
        update(12, 1, january, 300.0, day=2, delay=-5),
        update(13, 2, april, 80.0, day=1, delay=864_000),
        update(9, 2, april, NAN, day=2),
        update(14, 77, january, 5.0, day=1),
        update(15, None, january, None, day=1),
        update(16, 5, None, 6.0, day=1),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        home_values=make_wide_values(regions, values),
        price_index_sheet=sheet(
            3,
            ["Month", "Pacific\nraw", " Pacific\nadjusted"],
            *[
                ["2019-12-01", "1", "3"],
                ["2020-01-15", "4", None],
                ["2020-02-01", "5", "7"],
            ],
        ),
        jobless_sheet=sheet(
            11, ["Year", "Jan", "Dec"], ["2019", "9", "3.5"], ["2020", "4", "-"]
        ),
        permit_sheets=[
            (1, state, n, ["", year, "", units])
            for n, (state, year, units) in enumerate(permits)
        ],
        survey_responses=[(1, "households", 2019, json.dumps(households))] * 2
        + [(2, "vacancy", 2009, json.dumps(vacancy))],
        county_rows=[
            county(2019, "A, California", "100", "10", "50"),
            county(2019, "B,  California ", "300", "30", "(X)"),
            county(2019, "C, Oregon", "300", "20", "10"),
            county(2020, "C, Oregon", "300", "20", "0"),
            county(2020, "D, texas", "1", "1", "1"),
            county(2020, None, "1", "1", None),
            county(2020, "Area", "People", "Degrees", "Income", geo_id="Geography"),
        ],
        region_annuals=[(n, *row) for n, row in enumerate(annual_rows)],
        value_updates=updates,
    )


def panel(tmp_path, *rows: tuple) -> str:
    """Write a market panel from (market, division, date, measures); omitted measures are null."""
    panel_rows = [
        (n, *key, *map(measures.get, MEASURES))
        for n, (*key, measures) in enumerate(rows)
    ]
    return write_inputs(tmp_path, market_panel=panel_rows)


def test_permit_sheet_rows(spark, data):
    assert collect_sorted_rows(ingest.permit_sheet_rows(spark, data)) == [
        (1, "CA", 0, PACIFIC, 2019, 10),
        (1, "CA", 1, PACIFIC, 2019, 10),
        (1, "CA", 3, PACIFIC, 2019, 5),
        (1, "OR", 2, PACIFIC, 2019, 10),
        (1, "TX", 4, SOUTH, 2010, 7),
    ]


def test_permit_undercount_audit(spark, data):
    assert collect_sorted_rows(audits.permit_undercount_audit(spark, data)) == [
        (2010, SOUTH, 7, 7, 7, 0),
        (2019, PACIFIC, 35, 25, 15, 10),
    ]


def test_survey_response_rows(spark, data):
    assert collect_sorted_rows(ingest.survey_response_rows(spark, data)) == [
        (1, 1, "households", 2019, "a", "06", PACIFIC, 20, None, None),
        (1, 2, "households", 2019, "a", "06", PACIFIC, 40, None, None),
        (1, 3, "households", 2019, "b", "41", PACIFIC, 0, None, None),
        (2, 1, "vacancy", 2009, None, "72", None, None, -6, None),
    ]


def test_state_supply_ratio(spark, data):
    assert collect_sorted_rows(annual.state_supply_ratio(spark, data)) == [
        ("CA", 2019, PACIFIC, 15, 60, 0.25),
        ("OR", 2019, PACIFIC, 10, 0, None),
        ("TX", 2010, SOUTH, 7, None, None),
    ]


def test_division_vs_national(spark, data):
    assert collect_sorted_rows(divisions.division_vs_national(spark, data)) == [
        (PACIFIC, DEC, 2, 2, 200, 200, 1),
        (PACIFIC, JAN, 2, 1, 330, 0, None),
        (PACIFIC, FEB, 2, 2, 240, None, None),
        (SOUTH, DEC, 1, 0, None, 200, None),
        (SOUTH, JAN, 1, 1, 50, 0, None),
        (SOUTH, FEB, 1, 1, 60, None, None),
    ]


def test_division_affordability(spark, data):
    assert collect_sorted_rows(divisions.division_affordability(spark, data)) == [
        (PACIFIC, DEC, 200, (100 * 50 + 300 * 10) / 400, 10),
        (PACIFIC, JAN, 330, 0, None),
        (PACIFIC, FEB, 240, 0, None),
    ]


def test_metro_affordability(spark, data):
    assert collect_sorted_rows(metros.metro_affordability(spark, data)) == [
        (1, DEC, PACIFIC, 300, 2019, 50, 6),
        (1, JAN, PACIFIC, 330, 2019, 50, 6.6),
        (1, FEB, PACIFIC, 360, 2019, 50, 7.2),
        (2, DEC, PACIFIC, 100, 2019, 10, 10),
        (2, FEB, PACIFIC, 120, 2020, 0, None),
    ]


def test_metro_base_panel(spark, data):
    assert collect_sorted_rows(metros.metro_base_panel(spark, data)) == [
        (1, DEC, "CA", PACIFIC, 300, 2, 3.5),
        (1, JAN, "CA", PACIFIC, 330, 4, 4),
        (1, FEB, "CA", PACIFIC, 360, 6, None),
        (2, DEC, "OR", PACIFIC, 100, 2, 3.5),
        (2, JAN, "OR", PACIFIC, None, 4, 4),
        (2, FEB, "OR", PACIFIC, 120, 6, None),
    ]


def test_metro_enriched_panel(spark, data):
    # December is dropped (no vacancy rate yet), but its other values forward-fill into 2020.
    annual_values = (400, 50, 25, 15, 3, 4)
    assert collect_sorted_rows(metros.metro_enriched_panel(spark, data)) == [
        (1, JAN, PACIFIC, 330, 4, 4, *annual_values),
        (1, FEB, PACIFIC, 360, 6, None, *annual_values),
    ]


def test_point_in_time_features(spark, data):
    assert collect_sorted_rows(
        metros.point_in_time_features(spark, data).where("regionid != 3")
    ) == [
        (1, DEC, 300, 5, 2018, None, None, None, None),
        (1, JAN, 330, 20, 2019, None, None, None, None),
        (1, FEB, 360, 20, 2019, 3, 2019, None, None),
        *[
            (2, date, zhvi, *[None] * 6)
            for date, zhvi in ((DEC, 100), (JAN, None), (FEB, 120))
        ],
    ]


def test_unmapped_geography_report(spark, data):
    assert collect_sorted_rows(audits.unmapped_geography_report(spark, data)) == [
        ("county_rows", None, 1),
        ("county_rows", "texas", 1),
        ("home_values", "tx", 1),
        ("permit_sheets", "CA ", 1),
        ("permit_sheets", "US", 1),
        ("survey_responses", "72", 1),
    ]


def test_numeric_coercion_report(spark, data):
    assert collect_sorted_rows(audits.numeric_coercion_report(spark, data)) == [
        ("bachelors_text", "number", "", 6, 1),
        ("income_text", "missing", "", 1, 1 / 6),
        ("income_text", "number", "", 4, 4 / 6),
        ("income_text", "rejected", "(X)", 1, 1 / 6),
        ("population_text", "number", "", 6, 1),
        ("value_text", "missing", "", 1, 1 / 8),
        ("value_text", "number", "", 6, 6 / 8),
        ("value_text", "rejected", "9,9", 1, 1 / 8),
        ("year_text", "number", "", 7, 7 / 8),
        ("year_text", "rejected", "FY9", 1, 1 / 8),
    ]


def test_revision_summary(spark, data):
    assert collect_sorted_rows(revisions.revision_summary(spark, data)) == [
        (1, 3, 1, 1, 0.25, 0.25),
        (2, 2, 1, 0, None, None),
        (77, 1, 1, 0, None, None),
    ]


def test_value_updates_upsert(spark, data):
    upserted_df = revisions.value_updates_upsert(spark, data)
    assert upserted_df.count() == 6 * 3 + 2
    assert collect_sorted_rows(
        upserted_df.where("regionid = 1 OR update_id IS NOT NULL")
    ) == [
        (1, DEC, 300, None, None),
        (1, JAN, 300, 12, march_timestamp(2)),
        (1, FEB, 360, None, None),
        (2, month(2020, 4), None, 9, march_timestamp(2)),
        (77, JAN, 5, 14, march_timestamp(1)),
    ]


def test_incremental_division_refresh(spark, data):
    assert collect_sorted_rows(revisions.incremental_division_refresh(spark, data)) == [
        (PACIFIC, DEC, 2, 0, 200),
        (PACIFIC, JAN, 1, 1, 300),
        (PACIFIC, FEB, 2, 0, 240),
        (PACIFIC, month(2020, 4), 0, 1, None),
        (SOUTH, DEC, 0, 0, None),
        (SOUTH, JAN, 1, 0, 50),
        (SOUTH, FEB, 1, 0, 60),
    ]


def test_stream_update_ingest(spark, data):
    assert collect_sorted_rows(feed.stream_update_ingest(spark, data)) == [
        (9, "accepted", 2, month(2020, 4), PACIFIC, None),
        (10, "accepted", 1, JAN, PACIFIC, 400),
        (11, "accepted", 1, JAN, PACIFIC, 999),
        (12, "accepted", 1, JAN, PACIFIC, 300),
        (13, "accepted", 2, month(2020, 4), PACIFIC, 80),
        (14, "unknown_region", 77, JAN, None, 5),
        (15, "missing_key", None, JAN, None, None),
        (16, "missing_key", 5, None, PACIFIC, 6),
    ]


def test_stream_latest_values(spark, data):
    assert collect_sorted_rows(feed.stream_latest_values(spark, data)) == [
        (1, JAN, 12, march_timestamp(2), 300),
        (2, month(2020, 4), 9, march_timestamp(2), None),
        (77, JAN, 14, march_timestamp(1), 5),
    ]


def test_stream_division_means(spark, data):
    assert collect_sorted_rows(feed.stream_division_means(spark, data)) == [
        (PACIFIC, JAN, 1, 1, 300),
        (PACIFIC, month(2020, 4), 1, 0, None),
    ]


def test_stream_release_lateness(spark, data):
    # A delay of exactly 24 hours is on time; 24 hours plus half a second is late.
    assert collect_sorted_rows(feed.stream_release_lateness(spark, data)) == [
        (dt.date(2020, 3, 1), 5, 5, 1, 1, 864_000),
        (dt.date(2020, 3, 2), 4, 3, 1, 1, 86_400.5),
    ]


def test_seasonal_profile(spark, tmp_path):
    values = {month(2020, n): [12, 7, 5] for n in range(1, 14)}
    values |= {month(2020, 1): [36, 7, 0], month(2020, 7): [48, 7, 5]}
    regions = [(n, n, "name", "msa", "CA") for n in range(3)]
    data_dir = write_inputs(tmp_path, home_values=make_wide_values(regions, values))
    # The first region's trend is (18 + 10 * 12 + 48 + 6) / 12 = 16, so the ratios are 3 and 1.
    assert collect_sorted_rows(metros.seasonal_profile(spark, data_dir)) == [
        (PACIFIC, 7, 2, 2)
    ]


def test_panel_duplicate_collapse(spark, tmp_path):
    data_dir = panel(
        tmp_path,
        *[(1, "A", JAN, {"zhvi": value, "hpi": 2}) for value in (1, 1, 7)],
        *[(1, "a", JAN, {"zhvi": value}) for value in (4, NAN)],
    )
    assert collect_sorted_rows(markets.panel_duplicate_collapse(spark, data_dir)) == [
        (1, "A", JAN, 3, 2, None, 3, True),
        (1, "a", JAN, 4, None, None, 2, False),
    ]


def test_regional_price_gap(spark, tmp_path):
    data_dir = panel(
        tmp_path,
        (1, "b", JAN, {"zhvi": 8, "median_income": 2}),
        (1, "b", JAN, {"zhvi": 99, "median_income": 1}),
        (2, "Z", JAN, {"zhvi": 6, "median_income": 0}),
        (3, "Z", JAN, {"zhvi": 10}),
        (4, "c", JAN, {"zhvi": 0}),
        (4, "c", month(2025), {"zhvi": 1}),
    )
    assert collect_sorted_rows(exploration.regional_price_gap(spark, data_dir)) == [
        (JAN, "price_to_income", 1, "b", 4, "b", 4, 0, 1),
        (JAN, "zhvi", 3, "Z", 8, "c", 0, 8, None),
    ]


def test_unemployment_lag_correlations(spark, tmp_path):
    series = [(1, 5, 9), (2, 5, 8), (3, 2, 7), (5, 2, None)]
    rows = [
        (1, "A", month(2020, n), {"zhvi": y, "unemployment_rate": x})
        for n, y, x in series
    ]
    assert collect_sorted_rows(
        exploration.unemployment_lag_correlations(spark, panel(tmp_path, *rows))
    ) == [
        ("A", 0, 3, pytest.approx(3**0.5 / 2)),
        ("A", 1, 2, pytest.approx(1)),
        ("A", 2, 2, None),
        ("A", 3, 1, None),
        ("A", 4, 1, None),
    ]


def test_scatter_density_grid(spark, tmp_path):
    shared_measures = {
        "construction_permits": 1,
        "total_households": 0,
        "unemployment_rate": 3,
    }
    points = [(1, 0, 100), (2, 50, 101), (4, 100, 200)]
    rows = [
        (1, "A", month(2020, n), {"hpi": x, "zhvi": y} | shared_measures)
        for n, x, y in points
    ]
    assert collect_sorted_rows(
        exploration.scatter_density_grid(spark, panel(tmp_path, *rows))
    ) == [
        ("hpi", 0, 0, 1),
        ("hpi", 25, 0, 1),
        ("hpi", 49, 49, 1),
        ("unemp_lag1", 0, 0, 1),
        ("unemp_lag1", 0, 49, 1),
    ]
