"""Byte-level BPE encoding and decoding with a tokenization automaton.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, which a trainer can memory-map.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from pennyloom.llm.arrays import to_binary_array, unpack_binary_array
from pennyloom.llm.pre_split import character_classes, word_bounds
from pennyloom.llm.tasks import (
    Columns,
    chunk_slices,
    select_id_and_text,
    map_texts,
    map_values,
    encode_utf8,
)
from pennyloom.llm.token_automaton import Merge, TokenAutomaton

TOKEN_ID = np.dtype("<u4")

# Each distinct word is encoded once per text chunk, so large chunks save work; the automaton is fastest on small ones.
_TEXT_CHUNK_BYTES = 8 << 20
_WORD_CHUNK_BYTES = 256 << 10

# Tokenizer files map printable bytes to the same code point, and all other bytes, in order, to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _validate_merge_order(labels: list[bytes], merges: list[Merge]) -> None:
    known_ids = {token_id for token_id, label in enumerate(labels) if len(label) == 1}
    if len(known_ids) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    for left, right, merged in merges:
        if left not in known_ids or right not in known_ids or merged in known_ids:
            raise ValueError(
                f"the merge for {labels[merged]!r} does not make a new token from earlier ones"
            )
        known_ids.add(merged)


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """A BPE vocabulary and merges, about the size of their file. Each worker compiles the automaton on first use."""

    labels: list[bytes]
    merges: list[Merge]
    added_tokens: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a Hugging Face tokenizers JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        labels_by_id = {
            token_id: token.translate(_REMAPPED_BYTES).encode("latin-1")
            for token, token_id in vocab.items()
        }
        labels_by_id |= {token_id: label for label, token_id in added_tokens.items()}
        labels = [
            labels_by_id.get(token_id, b"") for token_id in range(max(labels_by_id) + 1)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        _validate_merge_order(labels, merges)
        return cls(labels, merges, added_tokens, character_classes())

    @cached_property
    def automaton(self) -> TokenAutomaton:
        """The tokenization automaton compiled from the merges."""
        return TokenAutomaton(self.labels, self.merges)

    @cached_property
    def _arc_labels(self) -> pa.Array:
        return pa.array([*self.labels, b""], pa.large_binary())

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode valid UTF-8 texts as token ids."""
        data, offsets = unpack_binary_array(texts)
        bounds = word_bounds(data, offsets, self.classes, self.added_tokens)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = unpack_binary_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row by concatenating the bytes of its tokens."""
        data, offsets = unpack_binary_array(token_ids)
        labels, label_offsets = unpack_binary_array(
            self._arc_labels.take(np.minimum(data.view(TOKEN_ID), len(self.labels)))
        )
        return to_binary_array(labels, label_offsets[offsets // TOKEN_ID.itemsize])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = (
            self.automaton.encode(*unpack_binary_array(words[chunk]))
            for chunk in chunk_slices(words, _WORD_CHUNK_BYTES)
        )
        bpe_ids = pa.chunked_array(
            [
                to_binary_array(ids.astype(TOKEN_ID), offsets)
                for ids, offsets in encoded
            ],
            words.type,
        )
        added_ids = pa.array(
            [
                np.array(token_id, TOKEN_ID).tobytes()
                for token_id in self.added_tokens.values()
            ],
            words.type,
        )
        added_indices = pc.index_in(
            words, pa.array(list(self.added_tokens), words.type)
        )
        return pc.coalesce(added_ids.take(added_indices), bpe_ids.combine_chunks())


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode each full text as token ids, matching the tokenizers library with ``add_special_tokens=False``.

    Added tokens that appear in the text are encoded as their own ids. Null or empty text produces no ids, and invalid
    UTF-8 bytes are replaced with U+FFFD. Rows are processed independently, without a shuffle.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)
    valid_utf8 = encode_utf8(make_valid_utf8(text))
    return map_values(
        valid_utf8,
        lambda texts: tokenizer_bc.value.encode_batch(texts),
        "binary",
        _TEXT_CHUNK_BYTES,
    )


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and truncated characters are replaced with U+FFFD.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)
    decoded = map_values(
        coalesce(token_ids, lit(b"")),
        lambda ids: tokenizer_bc.value.decode_batch(ids),
        "binary",
    )
    return make_valid_utf8(decoded.cast("string"))


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, as produced by ``encode``, and the text ``decoded`` from them.

    One worker runs both steps chunk by chunk, using half the memory of chaining ``encode`` and ``decode``. Duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(chunk: pa.RecordBatch) -> Columns:
        token_ids = tokenizer_bc.value.encode_batch(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "token_ids": token_ids,
            "decoded": tokenizer_bc.value.decode_batch(token_ids),
        }

    texts = select_id_and_text(documents.withColumn("text", make_valid_utf8("text")))
    return map_texts(
        texts,
        encode_and_decode,
        "doc_id long, token_ids binary, decoded string",
        _TEXT_CHUNK_BYTES,
    )


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (octet_length(token_ids) / TOKEN_ID.itemsize).cast("long")
