"""Annual tables of permits, households, vacancy and demographics by state and by division."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.csv_tables import write_csv
from hearthline.io.tables import cached, read_table, write_rejects, write_table
from hearthline.operators.rollup import Rollup, reject_grouping_keys
from hearthline.schema import DEMOGRAPHIC_COLUMNS, STUDY_YEARS
from hearthline.session import resolve_output_dir
from hearthline.sources import counties, surveys
from hearthline.sources.geography import read_states
from hearthline.sources.permits import read_permit_lines

DIVISION_YEAR_KEYS = ("year", "division")
SURVEY_ROLLUP = Rollup(
    ["total_households"], {"rental_vacancy_rate": "total_housing_units"}
)
COUNTY_ROLLUP = Rollup(
    ["counties", "total_population"],
    {"median_income": "total_population", "bachelors_pct": "total_population"},
)


def permits_by_division(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
    keep_states_apart: bool = False,
) -> DataFrame:
    """Write the permitted housing units per division and year.

    Workbooks contain duplicate rows, so counts are deduplicated within each division and year.
    This also merges states that report the same count, unless ``keep_states_apart`` is set.
    """
    measure = "construction_permits"
    dedup_keys = [
        *DIVISION_YEAR_KEYS,
        measure,
        *(["state_abbr"] if keep_states_apart else []),
    ]
    permits = read_permit_lines(spark, data_dir, years).select(*dedup_keys).distinct()
    totals = permits.groupBy(*DIVISION_YEAR_KEYS).agg(F.sum(measure).alias(measure))
    return write_csv(
        totals, f"{resolve_output_dir(spark, out_dir)}/{measure}", DIVISION_YEAR_KEYS
    )


def households_by_division(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write household counts per division and year, recording invalid responses as rejects."""
    return _write_survey_table(
        spark, data_dir, out_dir, years, "households", "total_households"
    )


def vacancy_by_division(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write the rental vacancy rate per division and year, weighted by the areas' housing units."""
    return _write_survey_table(
        spark, data_dir, out_dir, years, "vacancy", "rental_vacancy_rate"
    )


def demographics_by_division(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate zipped county profiles into population, income and education per division and year.

    Income and bachelor's degree share are population-weighted. Invalid files are listed as rejects.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    states = read_states(spark, data_dir)
    parsed = counties.parse_archives(read_table(spark, data_dir, "county_archives"))
    keys = ["year", "state_name", *reject_grouping_keys("archive_id", "member_name")]
    with cached(
        COUNTY_ROLLUP.partial(_prepare_county_rows(parsed), keys)
    ) as partial_sums:
        write_rejects(
            counties.filter_rejected_members(partial_sums), out_dir, "county_archives"
        )
        totals = COUNTY_ROLLUP.finish(
            partial_sums.join(states, "state_name"), DIVISION_YEAR_KEYS
        )
        result = totals.select("division", "year", *DEMOGRAPHIC_COLUMNS)
        return write_table(result, f"{out_dir}/demographics")


def demographics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unpacked county rows into population, income and education per state and year."""
    return aggregate_county_demographics(
        spark, data_dir, ["state_abbr", "year", "division"]
    )


def state_supply_ratio(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute permitted housing units per household for each state and year."""
    keys = ["state_abbr", "year", "division"]
    permits = read_permit_lines(spark, data_dir, years).select(
        *keys, "construction_permits"
    )
    responses = read_table(spark, data_dir, "survey_responses")
    deduplicated = surveys.deduplicate_responses(responses, "households", years=years)
    areas = surveys.parse_responses(deduplicated).join(
        read_states(spark, data_dir), "state_fips"
    )
    households = areas.select(*keys, "total_households")
    combined = permits.distinct().unionByName(households, allowMissingColumns=True)
    totals = Rollup(["construction_permits", "total_households"], {}).apply(
        combined, keys
    )
    ratio = F.try_divide("construction_permits", "total_households")
    return totals.withColumn("permits_per_household", ratio)


def aggregate_county_demographics(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate unpacked county rows by any combination of year and geography columns."""
    county_rows = _prepare_county_rows(counties.read_unpacked_counties(spark, data_dir))
    return COUNTY_ROLLUP.apply(
        county_rows.join(read_states(spark, data_dir), "state_name"), keys
    )


def _write_survey_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    years: range,
    topic: str,
    measure: str,
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir)
    states = read_states(spark, data_dir)
    responses = read_table(spark, data_dir, "survey_responses")
    parsed = surveys.parse_responses(
        surveys.deduplicate_responses(responses, topic, years=years)
    )
    keys = ["topic", "year", "state_fips", *reject_grouping_keys("response_id")]
    with cached(SURVEY_ROLLUP.partial(parsed, keys)) as partial_sums:
        write_rejects(
            surveys.filter_rejected_responses(partial_sums),
            out_dir,
            f"{topic}_responses",
        )
        totals = SURVEY_ROLLUP.finish(
            partial_sums.join(states, "state_fips"), DIVISION_YEAR_KEYS
        )
        result = totals.select(*DIVISION_YEAR_KEYS, measure)
        return write_csv(result, f"{out_dir}/{measure}", DIVISION_YEAR_KEYS)


def _prepare_county_rows(county_rows: DataFrame) -> DataFrame:
    """Add the rollup's input columns, counting only counties with a non-null population."""
    return counties.with_state_name(county_rows).withColumns(
        {
            "total_population": F.col("population"),
            "counties": F.when(F.isnotnull("population"), 1),
        }
    )
