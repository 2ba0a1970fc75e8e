"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Null text is treated as empty, extra
columns pass through unchanged regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.tables import write_table
from hearthline.llm import queries
from hearthline.llm.exact_dedup import drop_exact_duplicates
from hearthline.llm.mixing import mix_sources
from hearthline.llm.packing import pack_chunks
from hearthline.llm.quality import drop_low_quality
from hearthline.llm.simhash import drop_near_duplicates
from hearthline.session import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null languages and sources form their own groups. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id (nulls last)."""
    return drop_exact_duplicates(docs, queries.KEPT_COPY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. Upsampling produces duplicate rows."""
    return mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_PASSES
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token sequences. Return a row of ids per chunk."""
    return pack_chunks(queries.build_checksummed_chunks(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Results are written to ``<out_dir>/<stage name>``; ``out_dir`` defaults to the shared directory.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = queries.read_documents(spark, sf_dir, "lang", "source")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
