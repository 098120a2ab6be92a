"""Tokenize documents with byte-level BPE and split the token IDs into pieces."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyband.llm.batches import (
    split_into_words,
    concat_word_ids,
    counts_to_offsets,
    slice_text_batches,
)
from tallyband.llm.columns import sanitised_text

# A worker clears its cache once the cached words and their token IDs exceed this size.
CACHE_BYTES = 32 * 1024 * 1024
WORDS_PER_CALL = 256

# Size limit for the tokenizer file, which is broadcast to every executor.
MAX_DEFINITION_BYTES = 64 * 1024 * 1024

# Unicode whitespace characters, encoded as UTF-8.
SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


def _build_pair_table(pairs: Iterable[bytes]) -> np.ndarray:
    return np.isin(np.arange(1 << 16), list(map(int.from_bytes, pairs)))


BYTES = [bytes([value]) for value in range(256)]
IS_SPACE_BOUNDARY = _build_pair_table(
    before + after
    for before in BYTES
    if before not in SPACES
    for after in (b" ", b"\n")
)
IS_PUNCTUATION_BOUNDARY = _build_pair_table(
    before + after for before in BYTES if before.isalpha() for after in (b".", b",")
)
ENDS_WIDE_SPACE = _build_pair_table(space[-2:] for space in SPACES if len(space) > 1)


def _is_word_boundary(pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer splits regardless of context."""
    is_boundary = (IS_SPACE_BOUNDARY | IS_PUNCTUATION_BOUNDARY)[pairs]
    prev_idx = np.flatnonzero(is_boundary[1:])
    is_boundary[prev_idx + 1] = ~ENDS_WIDE_SPACE[pairs[prev_idx]]
    return is_boundary


class CachedWordEncoder:
    """Wraps a byte-level tokenizer with a per-word cache to avoid re-encoding repeated words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token IDs for each text."""
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        words, offsets = split_into_words(texts, _is_word_boundary)
        # Keep the hash table small by building it on this batch's words and probing it with the much larger cache.
        batch_idx = pc.index_in(self.words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1, np.int32)
        cache_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        return concat_word_ids(self.ids.take(cache_idx).take(words.indices), offsets)

    def _learn(self, words: pa.Array) -> None:
        flat_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_numpy(False).tolist()
            flat_ids += self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.uint32)
        # Tokens and words cover the same bytes, so aligning their byte offsets gives each word's token range.
        offsets = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]),
            counts_to_offsets(pc.binary_length(words).to_numpy()),
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(offsets, ids)])


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file on the driver, rejecting it if a word's token IDs depend on the surrounding words."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported_tokens = [
        token
        for token in config["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or set(token["content"]) & set(" \n.,")
    ]
    if (
        not is_plain
        or unsupported_tokens
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32). Only a
    document's first piece can be shorter than ``max_length``. A null or empty text yields just ``eos_id``. Each row
    produces its own pieces, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_path)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachedWordEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in slice_text_batches(batches):
            encoded = tokenizer_bc.value["encoder"].encode(batch["text"].to_pylist())
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // max_length)
            row = np.repeat(np.arange(len(sizes)), piece_counts)
            piece = np.arange(len(row)) - counts_to_offsets(piece_counts)[row]
            length = np.where(
                piece == 0, (sizes[row] - 1) % max_length + 1, max_length
            ).astype(np.int64)
            piece_offsets = counts_to_offsets(length)
            buffers = [
                None,
                pa.py_buffer((4 * piece_offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece_offsets[:-1] - counts_to_offsets(sizes)[row],
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), buffers),
                }
            )

    texts = docs.select("doc_id", sanitised_text())
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["doc_id"], *piece_schema])
    )
