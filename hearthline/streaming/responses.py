"""Update the annual household and vacancy tables incrementally as survey responses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.partitioned import PartitionedTable
from hearthline.io.tables import cached
from hearthline.operators.rollup import reject_grouping_keys
from hearthline.plans.annual import DIVISION_YEAR_KEYS, SURVEY_ROLLUP
from hearthline.schema import STUDY_YEARS
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources import surveys
from hearthline.sources.geography import read_states
from hearthline.streaming.runner import run_stream, stream_table
from hearthline.streaming.seen import SeenIdStore

_PARTIAL_SUMS_SCHEMA = (
    "year int, division string, total_households double, "
    "rental_vacancy_rate_mass double, rental_vacancy_rate_weight double"
)
_ANNUAL_SCHEMA = (
    "year int, division string, total_households double, rental_vacancy_rate double"
)
_REJECTS_SCHEMA = (
    "response_id bigint, topic string, year int, reason string, batch bigint"
)


def stream_survey_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Aggregate households and vacancy per division and year, quarantining invalid responses.

    Only responses not seen in an earlier batch are parsed. Their partial sums are merged into the
    stored sums per division and year, so no response is double-counted.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sums_table = PartitionedTable(
        spark, f"{out_dir}/response_sums", _PARTIAL_SUMS_SCHEMA, "year", small=True
    )
    annual_table = PartitionedTable(
        spark, f"{out_dir}/survey_rollup", _ANNUAL_SCHEMA, "year", small=True
    )
    rejects_table = PartitionedTable(
        spark, f"{out_dir}/rejects/streamed_responses", _REJECTS_SCHEMA, "year"
    )
    states = read_states(spark, data_dir)
    combine_sums = partial(SURVEY_ROLLUP.combine, keys=DIVISION_YEAR_KEYS)

    def update_rollup(partial_sums: DataFrame, batch_id: int) -> None:
        with_division = partial_sums.join(states, "state_fips")
        merged = sums_table.merge(
            batch_id, with_division, sums_table.touched_by(with_division), combine_sums
        )
        annual_table.replace_partitions(
            SURVEY_ROLLUP.finish(merged, DIVISION_YEAR_KEYS)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        filtered = surveys.filter_responses(batch, *surveys.TOPIC_CODES, years=years)
        filtered = filtered.withColumn(
            "january", F.make_date("survey_year", F.lit(1), F.lit(1))
        )
        seen_ids = SeenIdStore(
            filtered, batch_id, f"{out_dir}/seen_responses", "response_id", "january"
        )
        grouping_keys = [
            "topic",
            "year",
            "state_fips",
            *reject_grouping_keys("response_id"),
        ]
        with cached(
            seen_ids.flagged(filtered.dropDuplicates(["response_id"]))
        ) as responses:
            parsed = surveys.parse_responses(responses.where("new"))
            with cached(SURVEY_ROLLUP.partial(parsed, grouping_keys)) as partial_sums:
                run_concurrently(
                    spark,
                    lambda: update_rollup(partial_sums, batch_id),
                    lambda: rejects_table.append_batch(
                        batch_id, surveys.filter_rejected_responses(partial_sums)
                    ),
                )
            seen_ids.remember(responses)

    responses = stream_table(spark, data_dir, "survey_responses", files_per_batch)
    run_stream(
        responses.writeStream.foreachBatch(process_batch),
        out_dir,
        "survey_rollup",
        poll_every,
    )
    return annual_table.read()
