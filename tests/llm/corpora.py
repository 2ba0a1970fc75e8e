"""Small synthetic corpora for corpus operator tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthline.io.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key kept size group words lines content hash key doc draw origin fingerprint shard slot "
    "target weight n_words item offset _salt _part"
).split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int = 120, letters: int = 5) -> str:
    """Generate random words of about `letters` characters each, twenty per line."""
    rng = random.Random(seed)
    lengths = (rng.randint(letters - 2, letters + 2) for _ in range(num_words))
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    return "\n".join(" ".join(words[i : i + 20]) for i in range(0, num_words, 20))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    return create_local_dataframe(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_edge_case_rows() -> list[tuple]:
    """Build document rows with unique IDs and edge-case text, language and source values."""
    shared_line = "This line stands in a great many documents."
    texts = [
        *[None, None, "", " ", "\n\n", "one", "One", "two words", "three small words"],
        *[
            "ÉCOLE İ ẞ K",
            "école i̇ ß k",
            "ÉCOLE İ ẞ k",
            "a\x0bb\x0cc\rd\te\xa0f\x85g\x1ch i",
        ],
        *[
            "\0 nul \0",
            "🙂" * 19 + "\n" + "🙂" * 20,
            "🙂" * 19,
            "🙂" * 20,
            "x\n" + "🙂" * 20,
        ],
        *[
            "spam " * 30_000,
            prose(0, 60_000),
            "y" * 300_000,
            "a b c d\n" * 40,
            "# $ % & | < > *",
        ],
        *[
            f"{prose(seed)}\n \t{shared_line}\r\n{shared_line.upper()}"
            for seed in range(1, 5)
        ],
        *[
            prose(9),
            prose(9).upper(),
            prose(9) + " ",
            prose(10, 600),
            prose(10, 600) + " more",
        ],
        *[
            "MIT\nLicense, mit-license; submit license",
            "the <|endoftext|> mark  <|endoftext|>",
        ],
    ]
    langs = ["en", None, "de"]
    sources = ["web", "", None, "Zine", "éclair", "🙂", "￮"]
    return [
        (7 * i - 50, text, langs[i % len(langs)], sources[i % len(sources)])
        for i, text in enumerate(texts)
    ]
