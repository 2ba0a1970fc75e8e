"""Detect licence notices and SPDX identifier tags in a single Aho-Corasick pass over each text."""

import re
import string
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hearthline.llm.license_terms import (
    LICENSE_FAMILIES,
    LicenseGrant,
    LicenseCategory,
    evaluate_spdx_expression,
)
from hearthline.llm.text import text_or_empty

# Licence names and standard notice phrases, mapped to their licence family.
LICENSE_NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
SPDX_TAG = "spdx license identifier"
# Confidence score for each match type.
CONFIDENCE = {"tag": 1.0, "notice": 0.8, "malformed_tag": 0.3}

_MATCHES_SCHEMA = (
    "array<struct<kind: string, phrase: string, word: long, labels: array<string>, "
    "terms: int, within_longer: boolean>>"
)
_ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or b in _ASCII_WORD_BYTES else ord(" ") for b in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:?([^\r\n]*)")


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES
) -> DataFrame:
    """Detect the licences declared in each document and determine the effective terms.

    A notice matches when its words appear consecutively, ignoring ASCII case and any
    non-alphanumeric ASCII characters between them. The rest of the line after an
    ``SPDX-License-Identifier`` tag is evaluated as an SPDX expression.

    Returns one row per input row: ``doc_id``, ``n_words``, all ``matches`` with their starting
    ``word`` index, the sorted ``labels``, the ``terms`` and a ``score``, the highest confidence of
    any match. All declarations apply together, so the strictest terms are used; notices nested in
    a longer one are ignored. Null text or text without matches has null terms and score 0.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, matches {_MATCHES_SCHEMA}"
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    scanned = texts.mapInArrow(
        partial(_scan_batches, dict(notices), matches_type), schema
    )
    effective_matches = F.filter("matches", lambda match: ~match["within_longer"])
    category_names = F.array(
        *[F.lit(category.name.lower()) for category in LicenseCategory]
    )
    confidences = [
        F.when(F.array_contains("matches.kind", k), c) for k, c in CONFIDENCE.items()
    ]
    return scanned.select(
        "*",
        distinct_labels(effective_matches).alias("labels"),
        F.get(category_names, F.array_min(effective_matches["terms"])).alias("terms"),
        F.greatest(F.lit(0.0), *confidences).alias("score"),
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(F.flatten(matches["labels"])))


def _scan_batches(
    notices: dict[str, str], kind: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for phrase, label in (notices | {SPDX_TAG: None}).items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_pad_words(words), (phrase, len(words), label))
    automaton.make_automaton()
    for batch in filter(len, batches):
        word_counts, matches = zip(
            *(_scan_text(automaton, text.as_py()) for text in batch["text"])
        )
        columns = [batch["doc_id"], pa.array(word_counts), pa.array(matches, kind)]
        yield pa.record_batch(columns, ["doc_id", "n_words", "matches"])


def _pad_words(words: list[bytes]) -> str:
    """Join words with a space on either side of each, so that only whole words can match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple]]:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded_text = _pad_words(words)
    hits = []
    word_offset = 0
    char_offset = 0
    for end, (phrase, n_words, label) in automaton.iter(padded_text):
        word_offset = word_offset + padded_text.count(" ", char_offset, end)
        char_offset = end
        hits.append((word_offset - n_words, word_offset, phrase, label))
    matches, max_stop = [], 0
    for start, stop, phrase, label in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if label is not None:
            terms = LICENSE_FAMILIES.get(label, LicenseCategory.UNKNOWN)
            matches.append(
                ("notice", phrase, start, [label], int(terms), stop <= max_stop)
            )
            max_stop = max(max_stop, stop)
    if tag_spans := [(start, stop) for start, stop, _, label in hits if label is None]:
        matches += _parse_spdx_tags(text, normalized, tag_spans)
    return len(words), sorted(matches, key=lambda match: match[2])


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_spans: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Evaluate the expression after each tag's word span, up to the next tag or end of line."""
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    word_starts, word_ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    limits = [word_starts[start] for start, _ in tag_spans[1:]] + [len(text)]
    for (start, stop), limit in zip(tag_spans, limits):
        expression = (
            _TAG_VALUE_PATTERN.match(text, word_ends[stop - 1], limit)[1]
            .decode(errors="replace")
            .strip()
        )
        try:
            kind, grant = "tag", evaluate_spdx_expression(expression)
        except ValueError:
            kind, grant = "malformed_tag", LicenseGrant(
                LicenseCategory.UNKNOWN, frozenset(["unknown"])
            )
        yield kind, expression, start, sorted(grant.families), int(grant.terms), False
