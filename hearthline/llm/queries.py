"""Queries that run each corpus operator with production settings on a table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.tables import read_table
from hearthline.llm.exact_dedup import find_copies
from hearthline.llm.html_text import extract_main_text
from hearthline.llm.licenses import distinct_labels, scan_licenses
from hearthline.llm.line_dedup import drop_common_lines
from hearthline.llm.mixing import cyclic_weights, plan_mixtures
from hearthline.llm.packing import pack_chunks
from hearthline.llm.quality import evaluate_quality
from hearthline.llm.sharding import assign_shards
from hearthline.llm.simhash import find_near_copies
from hearthline.llm.text import text_or_empty
from hearthline.llm.tokens import tokenize_and_chunk

KEPT_COPY = "largest"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = cyclic_weights(3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
BASE_NOTICES = ("mit license", "apache license", "general public license")
SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Read the ``documents`` table, requiring ``doc_id``, ``text`` and the columns in ``more``."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text", *more])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case, and the document to keep."""
    return find_copies(read_documents(spark, data_dir), KEPT_COPY).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a weighted mixture sized at 150% of the corpus."""
    docs = read_documents(spark, data_dir, "source")
    plan = plan_mixtures(docs, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_PASSES)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes for its language and source."""
    results = evaluate_quality(read_documents(spark, data_dir, "lang", "source"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_copies(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    columns = ["page_id", "url", "html"]
    texts = extract_main_text(
        read_table(spark, data_dir, "pages", columns).select(columns)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token training sequence."""
    chunks = build_checksummed_chunks(read_documents(spark, data_dir))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_LENGTH)


def build_checksummed_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks, each with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    chunks = tokenize_and_chunk(
        docs, os.path.join(folder, TOKENIZER_FILE), SEQUENCE_LENGTH, END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the positions of ``BASE_NOTICES`` matches."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["kind"] == "notice") & match["phrase"].isin(*BASE_NOTICES),
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    base_labels = distinct_labels(F.col("base"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        "score",
        "terms",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, colocating identical texts."""
    passthrough_cols = [
        "doc_id",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]
    return assign_shards(
        read_documents(spark, data_dir), SHARDS, carry=passthrough_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines shared by three or more documents."""
    return drop_common_lines(
        read_documents(spark, data_dir), min_chars=20, min_docs=3
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
