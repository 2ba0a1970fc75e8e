"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthline.llm.text import text_or_empty
from hearthline.operators.layout import repartition_small_input

ID_TYPE = np.dtype("<u4")
_DOCS_AT_ONCE = 200
# Bytes of text that share one word dictionary, and bytes of text split into words per batch.
_DICTIONARY_TEXT_BYTES = 20 << 20
_SPLIT_TEXT_BYTES = 1 << 20
_WORDS_PER_ROW = 100
_ROWS_AT_ONCE = 200
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into chunks of at most ``max_length``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32). Only a document's first
    chunk can be short. A null or empty text yields just ``end_id``. Duplicate rows each produce
    their own chunks. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"])
            for start in range(0, len(batch), _DOCS_AT_ONCE):
                ids_with_eos = [
                    ids + eos_bytes for ids in islice(encoded, _DOCS_AT_ONCE)
                ]
                yield _split_into_chunks(
                    batch["doc_id"][start:], ids_with_eos, max_length
                )
            # Workers are reused across tasks and would retain the memory used for this batch's words.
            pa.default_memory_pool().release_unused()

    texts = repartition_small_input(
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text")),
        "doc_id",
    )
    id_type = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


class Encoder:
    """Produces a tokenizer's exact ids several times faster by encoding repeated words once.

    A byte-level BPE tokenizer never merges a word with the following space, so a text's ids are
    the concatenation of its words' ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, without adding special tokens."""
        for batch in _slice_by_bytes(texts, _DICTIONARY_TEXT_BYTES):
            supports_word_encoding = self._token_bytes is not None
            yield from (
                self._encode_by_words(batch)
                if supports_word_encoding
                else self._encode_whole(batch)
            )

    def _encode_by_words(self, texts: pa.Array) -> Iterator[bytes]:
        words, text_offsets_by_batch = zip(
            *map(_split_words, _slice_by_bytes(texts, _SPLIT_TEXT_BYTES))
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        distinct_words = _slice_by_bytes(
            dict_encoded.dictionary, _SPLIT_TEXT_BYTES // 4
        )
        ids_by_word = pa.chunked_array(
            map(self._encode_words, distinct_words), pa.binary()
        ).combine_chunks()
        word_indices = dict_encoded.indices
        for text_offsets in text_offsets_by_batch:
            ids, offsets = _unpack_binary_array(
                ids_by_word.take(word_indices[: text_offsets[-1]])
            )
            yield from _build_binary_array(ids, offsets[text_offsets]).to_pylist()
            word_indices = word_indices[text_offsets[-1] :]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then split the ids by word using token byte lengths."""
        data, offsets = _unpack_binary_array(words)
        is_row_boundary = ~_word_boundaries(data)[offsets]
        is_row_boundary[::_WORDS_PER_ROW] = True
        ids = b"".join(
            self._encode_whole(_build_binary_array(data, offsets[is_row_boundary]))
        )
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, ID_TYPE)])
        return _build_binary_array(
            ids, np.searchsorted(token_ends, offsets, "right") * ID_TYPE.itemsize
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            batch = texts.slice(start, _ROWS_AT_ONCE).cast(pa.string()).to_pylist()
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoded.ids, ID_TYPE).tobytes()


def _slice_by_bytes(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes each. Larger values are never split."""
    slice_ids = np.cumsum(pc.binary_length(values).to_numpy()) // size
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (values[start:end] for start, end in pairwise(boundaries))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' words (zero-copy, spaces included) and each text's offset into them."""
    data, text_offsets = _unpack_binary_array(texts)
    is_boundary = _word_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces directly after a word, with one entry per UTF-8 byte plus one for the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == ord(" ")) & (data[1:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 0x7F)) + 1
    trailing_bytes = (
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(trailing_bytes, _WIDE_SPACE_ENDS)]] = False
    return is_boundary


def _unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or ``None`` if words cannot be encoded separately."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    supports_word_encoding = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not supports_word_encoding:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_into_chunks(
    doc_ids: pa.Array, encoded: list[bytes], max_length: int
) -> pa.RecordBatch:
    bytes_per_id, chunks = ID_TYPE.itemsize, []
    for row, ids in enumerate(encoded):
        num_tokens = len(ids) // bytes_per_id
        boundaries = [
            0,
            *range((num_tokens - 1) % max_length + 1, num_tokens + 1, max_length),
        ]
        chunks += [
            (
                row,
                chunk_index,
                start,
                end - start,
                ids[start * bytes_per_id : end * bytes_per_id],
            )
            for chunk_index, (start, end) in enumerate(pairwise(boundaries))
        ]
    rows, chunk_indices, starts, lengths, token_ids = zip(*chunks)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(rows)),
            "piece": pa.array(chunk_indices, pa.int32()),
            "start": pa.array(starts),
            "length": pa.array(lengths),
            "ids": pa.array(token_ids),
        }
    )
