"""Parse stored household survey API responses: JSON arrays of arrays with a leading header row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.numbers import parse_number
from hearthline.functions.text import missing_columns_reason, zero_pad
from hearthline.operators.layout import with_columns_evaluated_once
from hearthline.operators.lookup import broadcast_if_fits

# API column codes for each topic's measures.
TOPIC_CODES = {
    "households": {"total_households": "DP02_0001E"},
    "vacancy": {
        "rental_vacancy_rate": "DP04_0005E",
        "total_housing_units": "DP04_0001E",
    },
}
NAME_CODE = "NAME"
STATE_CODE = "state"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_responses(
    responses: DataFrame, *topics: str, years: range | None = None
) -> DataFrame:
    """Filter responses to the given topics and years."""
    filtered = responses.where(F.col("topic").isin(*topics))
    return (
        filtered.where(F.col("survey_year").between(years[0], years[-1]))
        if years
        else filtered
    )


def deduplicate_responses(
    responses: DataFrame, *topics: str, years: range | None = None
) -> DataFrame:
    """Return the stored responses for the given topics and years, deduplicated by ``response_id``.

    Duplicates are identified from IDs alone, so bodies are not shuffled if there are few duplicates.
    """
    location_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "place"
    )
    columns = ["response_id", "topic", "survey_year", "body"]
    filtered = filter_responses(responses, *topics, years=years).select(
        *columns, location_hash
    )
    id_counts = (
        filtered.groupBy("response_id")
        .agg(F.min("place"), F.count("*"))
        .toDF("id", "first", "n")
    )
    duplicate_ids = broadcast_if_fits(id_counts.where("n > 1").drop("n"))
    is_duplicate = F.expr("response_id = id AND place != first")
    return filtered.join(duplicate_ids, is_duplicate, "left_anti").select(*columns)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per area, resolving columns from each response's own header.

    An invalid response produces a single row with a ``reason`` and no area, so one pass serves
    both :func:`filter_valid_areas` and :func:`filter_rejected_responses`.
    """
    grids = _parse_json_grid(responses)
    header = F.get("grid", 0)

    def get_column_index(code: str) -> Column:
        return (F.array_position(header, code) - 1).cast("int")

    column_indexes = {
        "area_name": get_column_index(NAME_CODE),
        "state_fips": get_column_index(STATE_CODE),
    }
    measures = []
    for topic, codes in TOPIC_CODES.items():
        for measure, code in codes.items():
            column_indexes[measure] = F.when(
                F.col("topic") == topic, get_column_index(code)
            )
            measures.append(measure)

    validated = with_columns_evaluated_once(
        grids,
        reason=_rejection_reason(header),
        at=F.struct(*[column.alias(name) for name, column in column_indexes.items()]),
    )
    data_rows = F.when(F.col("reason").isNull(), F.slice("grid", 2, F.size("grid")))
    areas = validated.select("*", F.posexplode_outer(data_rows).alias("index", "cells"))

    def get_cell(name: str) -> Column:
        return F.get("cells", F.col(f"at.{name}"))

    return areas.select(
        "response_id",
        (F.col("index") + 1).alias("area_no"),
        "topic",
        F.col("survey_year").alias("year"),
        get_cell("area_name").alias("area_name"),
        zero_pad(get_cell("state_fips"), 2).alias("state_fips"),
        *[parse_number(get_cell(measure)).alias(measure) for measure in measures],
        "reason",
    )


def filter_valid_areas(parsed: DataFrame) -> DataFrame:
    """Return the valid area rows from the output of :func:`parse_responses`."""
    return parsed.where("area_no IS NOT NULL").drop("reason")


def filter_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reasons."""
    return parsed.where("reason IS NOT NULL").select(
        "response_id", "topic", "year", "reason"
    )


def _parse_json_grid(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a parsed ``grid``, null unless the entire body is one 2D JSON array.

    The JSON parser stops after the first value. To detect trailing content, the body is wrapped in
    an array ending in a sentinel. The sentinel is the body's hash, so the body cannot contain it.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.concat(F.lit("["), "body", F.lit(',[["'), sentinel, F.lit('"]]]'))
    parts = F.from_json(wrapped, "array<array<array<string>>>", _STRICT_JSON_OPTIONS)
    is_fully_parsed = F.expr("size(parts) = 2 AND get(parts, 1) = array(array(mark))")
    parsed = with_columns_evaluated_once(
        responses, parts=parts, mark=sentinel, blank=F.expr("nvl(body, '') = ''")
    )
    return parsed.withColumn("grid", F.when(is_fully_parsed, F.get("parts", 0))).drop(
        "body", "parts", "mark"
    )


def _rejection_reason(header: Column) -> Column:
    required_columns = F.coalesce(
        *[
            F.when(
                F.col("topic") == topic, F.lit([NAME_CODE, STATE_CODE, *codes.values()])
            )
            for topic, codes in TOPIC_CODES.items()
        ]
    )
    return (
        F.when(F.col("blank"), "empty_body")
        .when(F.col("grid").isNull(), "malformed_body")
        .when(header.isNull(), "no_header")
        .otherwise(missing_columns_reason(required_columns, header))
    )
