"""Check that ingested downloads give the same results as the tables they were exported from."""

import csv
from pathlib import Path

import pytest

from hearthline.plans import annual, divisions, ingest, markets, metros, revisions
from hearthline.plans.intake import land_downloads
from hearthline.schema import TABLE_SCHEMAS
from tests.support import assert_same_rows, read_input, collect_sorted_rows


def save(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def save_csv(path: Path, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)


@pytest.fixture(scope="module")
def landed_dir(spark, small_dir, tmp_path_factory) -> str:
    def read_as_pandas(name: str):
        return read_input(small_dir, name).to_pandas(integer_object_nulls=True)

    raw_dir = tmp_path_factory.mktemp("my downloads")
    wide_pdf = read_as_pandas("home_values")
    wide_pdf.columns = [
        col[2:].replace("_", "-") if col[:2] == "m_" else f" {col.upper()}"
        for col in wide_pdf
    ]
    wide_pdf.to_csv(raw_dir / "home_values.csv", index=False)
    for name, file in (
        ("price_index_sheet", "price_index"),
        ("jobless_sheet", "unemployment"),
    ):
        save_csv(
            raw_dir / f"{file}.csv", read_as_pandas(name).sort_values("row_no")["cells"]
        )
    for (workbook, sheet), rows in read_as_pandas("permit_sheets").groupby(
        ["workbook_id", "sheet_name"]
    ):
        save_csv(
            raw_dir / f"permits/{workbook}/{sheet}.csv",
            rows.sort_values("row_no")["cells"],
        )
    for row in read_as_pandas("survey_responses").itertuples():
        name = f"{row.topic}/{row.survey_year}-{row.response_id}.json"
        save(raw_dir / "responses" / name, (row.body or "").encode())
    for row in read_as_pandas("county_archives").itertuples():
        save(raw_dir / "county_archives" / row.file_name, row.zip_bytes)
    for row in read_as_pandas("value_files").itertuples():
        save(raw_dir / f"releases/{row.file_id}.csv", row.csv_text.encode())
    for name, rows in read_as_pandas("county_rows").groupby("file_name"):
        header = ["S0201_214E", "S0201_0099E", "S0201_006E", "NAME", "GEO_ID"]
        save_csv(
            raw_dir / "county_profiles" / name,
            [header, *rows.iloc[:, :0:-1].to_numpy()],
        )
    for name in ("region_annuals", "value_updates", "market_panel"):
        read_as_pandas(name).to_csv(raw_dir / f"{name}.csv", index=False)

    output_dir = tmp_path_factory.mktemp("landed tables")
    row_counts = dict(collect_sorted_rows(land_downloads(spark, raw_dir, output_dir)))
    assert row_counts.keys() == TABLE_SCHEMAS.keys() and row_counts[
        "home_values"
    ] == len(wide_pdf)
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        divisions.enriched_panel,
        ingest.home_values_long,
        ingest.value_files_long,
        annual.demographics_by_state,
        metros.point_in_time_features,
        revisions.value_vintages,
        markets.panel_forward_fill,
    ],
)
def test_downloads_and_source_tables_give_same_results(
    spark, small_dir, landed_dir, job
):
    assert_same_rows(
        job(spark, landed_dir).drop("file_id"), job(spark, small_dir).drop("file_id")
    )


def test_empty_download_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="home_values.csv"):
        land_downloads(spark, tmp_path)
