"""Test the text column expressions shared by all corpus operators."""

from pyspark.sql import functions as F

from hearthline.llm.text import ascii_lower
from tests.llm.corpora import documents, lower
from tests.support import collect_sorted_rows


def test_lowercases_only_ascii_letters_in_ascii_and_unicode_text(spark):
    ascii_chars = "".join(map(chr, range(128)))
    texts = [
        "",
        *[
            ascii_chars + suffix
            for suffix in ("", "\x80", "É", "İ", "\N{KELVIN SIGN}", "🙂")
        ],
    ]
    docs = documents(spark, enumerate([*texts, None]))
    lowercased_df = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    assert collect_sorted_rows(lowercased_df) == list(
        enumerate([*map(lower, texts), None])
    )
