"""Measure column names, study years and input table schemas."""

LABEL = "zhvi"
MONTHLY_INDICATORS = ("hpi", "unemployment_rate")
DEMOGRAPHIC_COLUMNS = ("total_population", "median_income", "bachelors_pct")
HOUSING_FEATURES = ("total_households", "construction_permits", "rental_vacancy_rate")

MONTHLY_MEASURES = (LABEL, *MONTHLY_INDICATORS)
ANNUAL_COLUMNS = (*DEMOGRAPHIC_COLUMNS, *HOUSING_FEATURES)
INDICATORS = (*MONTHLY_INDICATORS, *ANNUAL_COLUMNS)
MEASURES = (LABEL, *INDICATORS)

STUDY_YEARS = range(2010, 2025)

# The national region's name in the home value table, and its division label in the panels.
NATION_NAME = "United States"
NATION_CODE = "USA"

TABLE_SCHEMAS = {
    "state_divisions": {
        "state_abbr": "string",
        "state_fips": "string",
        "state_name": "string",
        "division": "string",
    },
    "price_index_sheet": {"row_no": "bigint", "cells": "array<string>"},
    "jobless_sheet": {"row_no": "bigint", "cells": "array<string>"},
    # These are followed by one column per month, detected by column name.
    "home_values": {
        "regionid": "bigint",
        "sizerank": "int",
        "regionname": "string",
        "regiontype": "string",
        "statename": "string",
    },
    "value_files": {"file_id": "bigint", "csv_text": "string"},
    "value_updates": {
        "update_id": "bigint",
        "regionid": "bigint",
        "period_end": "date",
        "zhvi": "double",
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "permit_sheets": {
        "workbook_id": "bigint",
        "sheet_name": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "survey_responses": {
        "response_id": "bigint",
        "topic": "string",
        "survey_year": "int",
        "body": "string",
    },
    "county_archives": {"archive_id": "bigint", "zip_bytes": "binary"},
    "county_rows": {
        "file_name": "string",
        "geo_id": "string",
        "geo_name": "string",
        "population_text": "string",
        "bachelors_text": "string",
        "income_text": "string",
    },
    "region_annuals": {
        "line_id": "bigint",
        "regionid": "bigint",
        "feature": "string",
        "year_text": "string",
        "value_text": "string",
        "published_on": "date",
    },
    "market_panel": {
        "row_id": "bigint",
        "market_id": "bigint",
        "division": "string",
        "obs_date": "date",
        **dict.fromkeys(MEASURES, "double"),
    },
}

BASE_PANEL_SCHEMA = {
    "division": "string",
    "date": "date",
    **dict.fromkeys(MONTHLY_MEASURES, "double"),
}
ENRICHED_PANEL_SCHEMA = {
    "division": "string",
    "date": "date",
    **dict.fromkeys(MEASURES, "double"),
}
