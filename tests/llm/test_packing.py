"""Test best fit against a linear scan, token IDs against the tokenizer, and end-to-end packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthline.io.tables import create_local_dataframe
from hearthline.llm import queries, tokens
from hearthline.llm.best_fit import best_fit_decreasing
from hearthline.llm.packing import assemble_sequences, pack_chunks
from hearthline.llm.tokens import ID_TYPE, Encoder, tokenize_and_chunk
from tests.llm.brute_force import pack_sequentially
from tests.llm.corpora import documents, read_table_rows
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\u3000'.1aZé🙂",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def validate_and_group_sequences(rows: list, capacity: int) -> list[list]:
    """Group chunks by sequence, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


@given(st.lists(st.integers(1, 120), max_size=150), st.none() | st.integers(1, 9))
def test_best_fit_runs_match_sequential_packing(sizes, max_bins):
    runs = best_fit_decreasing(Counter(sizes).items(), 100, max_bins)
    actual = [run.bin for run in runs for _ in range(run.count)]
    assert actual == pack_sequentially(sorted(sizes, reverse=True), 100, max_bins)


def test_tree_stays_balanced_when_bins_open_in_sorted_order():
    runs = best_fit_decreasing([(size, 1) for size in range(1, 20_000)], 20_000)
    assert max(run.bin for run in runs) + 1 == 10_000


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_DICTIONARY_TEXT_BYTES", 90)
    monkeypatch.setattr(tokens, "_SPLIT_TEXT_BYTES", 48)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode(pa.array(["cut off", *texts])[1:])
        actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_query_packs_each_token_once_with_near_optimal_sequence_count(
    spark, corpus_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for row in read_table_rows(corpus_dir):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = np.array(ids[max(end - 1024, 0) : end], "<u4")
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(chunk),
                )
            )
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    min_sequences = -(-sum(row.length for row in rows) // 1024)
    assert len(validate_and_group_sequences(rows, 1024)) <= 1.01 * min_sequences


def test_merges_underfilled_bins_across_batches(spark, as_if_large):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 40), "old") for n in range(600)]
    chunks_df = create_local_dataframe(
        spark, rows, "doc_id long, length long, offset string"
    )

    def pack_doc_ids(df, **options) -> list:
        sequences = validate_and_group_sequences(
            pack_chunks(df, 100, lot_size=12, **options).collect(), 100
        )
        return sorted([chunk.doc_id for chunk in sequence] for sequence in sequences)

    merged = pack_doc_ids(chunks_df)
    assert sorted(sum(merged, [])) == list(range(600))
    assert len(merged) < 0.92 * len(pack_doc_ids(chunks_df, nearly_full=0))
    assert pack_doc_ids(chunks_df.repartition(3)) == merged


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    chunks_df = spark.range(50).selectExpr("bigint(NULL) AS doc_id", "6 AS length")
    assert (
        len(
            validate_and_group_sequences(
                pack_chunks(chunks_df, 10, lot_size=5).collect(), 10
            )
        )
        == 50
    )
    with pytest.raises(Exception, match="length not in 1..5"):
        pack_chunks(chunks_df, 5)


def test_sequences_decode_to_original_texts(spark, tokenizer_file):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (None, "é🙂"),
        (2, None),
        (3, "a b c d e"),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file, max_length=6, end_id=2
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    actual = Counter()
    for _, ids, length, doc_ids, offsets in collect_sorted_rows(
        assemble_sequences(pack_chunks(chunks_df, 6))
    ):
        assert len(ids) == 4 * length
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(ids, ID_TYPE), offsets[1:])
        ):
            actual[doc_id, tokenizer.decode(chunk[:-1].tolist()), chunk[-1]] += 1
    assert actual == Counter((doc_id, text or "", 2) for doc_id, text in rows)
