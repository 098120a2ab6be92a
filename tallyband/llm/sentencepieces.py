"""Encode documents as SentencePiece token IDs and decode them back to text.

Normalised text is split into words at boundaries that no piece can span, and each distinct word goes through lattice
segmentation once. Token IDs for common words are broadcast, and each text is dictionary-encoded as one character per
word. Only occurrences of rare words go through a shuffle join, so a frequent word never becomes a hot key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyband.llm.batches import (
    slice_by_size,
    byte_pairs,
    split_into_words,
    hash_words,
    concat_word_ids,
    counts_to_offsets,
    slice_text_batches,
)
from tallyband.llm.columns import document_key, sanitised_text
from tallyband.llm.lattice import MAX_WORD_CHARS, SPACE_MARK, PieceModel, segment_words
from tallyband.workspace import materialize

# Each common word is encoded as one Unicode code point, so this limit cannot be much higher.
MAX_COMMON_WORDS = 1_000_000

# Approximate sample size for selecting common words. Affects whether a word is broadcast or shuffled, never its IDs.
SAMPLE_BYTES = 64 * 1024 * 1024

SURROGATES = range(0xD800, 0xE000)

# Sentinels outside the byte range: a piece delimiter, and a space that is preserved even at the start of a text.
BETWEEN_SURFACES = chr(0x100)
KEPT_SPACE = chr(0x101)


class _PreTokenizer:
    """Normalises texts and splits them between characters whose bytes are not adjacent in any piece."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.is_free = np.arange(1 << 16) & 0xC0 != 0x80
        # 0xFF is a safe delimiter because it never occurs in UTF-8.
        self.is_free[
            byte_pairs(b"\xff".join(piece.encode() for piece, _, _ in model.pieces()))
        ] = False

    def cut(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
        """Yield size-limited batches, each with its words and per-text word offsets."""
        normalise = self.model.normaliser()
        for batch in slice_text_batches(batches):
            texts = list(map(normalise, batch["text"].to_pylist()))
            yield batch, *split_into_words(texts, lambda pairs: self.is_free[pairs])


class _CommonWords(NamedTuple):
    """Lookup table of words and token IDs by descending frequency. Ranks start at 1; 0 denotes a rare word."""

    words: pa.Array
    ids: pa.ListArray
    hashes: np.ndarray
    by_hash: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_CommonWords":
        ranked = table.sort_by([("count", "descending"), ("word", "ascending")])
        words = ranked["word"].combine_chunks()
        ids = ranked["ids"].combine_chunks()
        hashes = hash_words(words)
        hash_order = np.argsort(hashes).astype(np.int32)
        return cls(
            words, ids.cast(pa.list_(pa.int32())), hashes[hash_order], hash_order
        )

    def numbers(self, words: pa.DictionaryArray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int32)
        candidate_idx = self.by_hash.take(
            np.searchsorted(self.hashes, hash_words(words.dictionary)), mode="clip"
        )
        is_common = pc.equal(self.words.take(candidate_idx), words.dictionary).to_numpy(
            False
        )
        return np.where(is_common, candidate_idx + 1, 0)[words.indices.to_numpy()]


def encode(
    docs: DataFrame, model: PieceModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` and any existing ``ids`` column with the SentencePiece token ``ids`` of the full text.

    Null and empty texts yield no tokens. Each row is encoded from its own text, even with null or duplicate document IDs.
    """
    pre_tokenizer = _PreTokenizer(model)
    texts = docs.select(document_key(), sanitised_text())
    common_words = _collect_common_words(
        texts, pre_tokenizer, min(max_common_words, MAX_COMMON_WORDS)
    )
    common_words_bc = docs.sparkSession.sparkContext.broadcast(tuple(common_words))

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, offsets in pre_tokenizer.cut(batches):
            rare_idx = np.flatnonzero(
                _CommonWords(*common_words_bc.value).numbers(words) == 0
            )
            word_lists = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets),
                words.take(rare_idx).dictionary_decode(),
            )
            yield pa.record_batch({"key": batch["key"], "words": word_lists})

    def dictionary_encode_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, offsets in pre_tokenizer.cut(batches):
            ranks = _CommonWords(*common_words_bc.value).numbers(words)
            utf32_bytes = (
                (ranks + len(SURROGATES) * (ranks >= SURROGATES.start))
                .astype("<u4")
                .tobytes()
            )
            encoded_texts = [
                utf32_bytes[4 * start : 4 * end].decode("utf-32-le")
                for start, end in zip(offsets, offsets[1:])
            ]
            yield batch.set_column(
                1, "text", pa.array(encoded_texts, batch["text"].type)
            )

    unk_id = model.processor().unk_id()

    @arrow_udf("array<int>")
    def expand_ids(encoded_texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(encoded_texts))
        common_ids = _CommonWords(*common_words_bc.value).ids
        return pa.concat_arrays(
            [
                _expand_token_ids(
                    encoded_texts[rows], rare_ids[rows], common_ids, unk_id
                )
                for rows in slices
            ]
        )

    rare_words_df = texts.mapInArrow(
        extract_rare_words,
        StructType([texts.schema["key"], *StructType.fromDDL("words array<string>")]),
    )
    occurrences_df = materialize(rare_words_df, "rare-words").select(
        "key", posexplode("words").alias("place", "word")
    )
    segmented_df = occurrences_df.join(segment_words(occurrences_df, model), "word")
    ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
    rare_ids_df = materialize(
        segmented_df.groupBy("key").agg(ordered_ids.alias("rare")), "rare-ids"
    )
    keyed_df = docs.select(
        document_key(),
        sanitised_text(),
        struct("*").dropFields("text", "ids").alias("row"),
    )
    joined_df = keyed_df.mapInArrow(dictionary_encode_texts, keyed_df.schema).join(
        rare_ids_df, "key", "left"
    )
    return joined_df.select("row.*", expand_ids("text", "rare").alias("ids"))


def _collect_common_words(
    texts: DataFrame, pre_tokenizer: _PreTokenizer, max_words: int
) -> _CommonWords:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in pre_tokenizer.cut(batches):
            yield pa.record_batch(
                {
                    "word": words.dictionary,
                    "count": np.bincount(words.indices.to_numpy()),
                }
            )

    sample_fraction = SAMPLE_BYTES / (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    )
    sample_df = texts.filter(
        shiftrightunsigned(xxhash64("key"), 1) / 2.0**63 < sample_fraction
    ).select("text")
    counts_df = sample_df.mapInArrow(count_words, "word string, count long").filter(
        length("word") <= MAX_WORD_CHARS
    )
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    frequent_df = counts_df.filter(
        col("count") >= _find_count_threshold(counts_df, max_words)
    )
    return _CommonWords.of(
        segment_words(frequent_df, pre_tokenizer.model)
        .join(frequent_df, "word")
        .toArrow()
    )


def _find_count_threshold(counts_df: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that selects at most ``max_words`` words.

    The histogram is small enough to collect, since the distinct counts sum to at most the number of words read.
    """
    for count, num_words in sorted(
        counts_df.groupBy(col("count").alias("times")).count().collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return count + 1
    return 1


def _expand_token_ids(
    encoded_texts: pa.Array,
    rare_ids: pa.ListArray,
    common_ids: pa.ListArray,
    unk_id: int,
) -> pa.ListArray:
    """Expand dictionary-encoded texts into token IDs, given the IDs of each text's rare words in order."""
    code_points = np.frombuffer(
        "".join(encoded_texts.to_pylist()).encode("utf-32-le"), "<i4"
    )
    lookup_idx = code_points - len(SURROGATES) * (code_points >= SURROGATES.stop) - 1
    flat_rare_ids = rare_ids.flatten().cast(common_ids.type)
    lookup_idx[code_points == 0] = len(common_ids) + np.arange(len(flat_rare_ids))
    ids = concat_word_ids(
        pa.concat_arrays([common_ids, flat_rare_ids]).take(lookup_idx),
        counts_to_offsets(pc.utf8_length(encoded_texts).to_numpy()),
    )
    # A model without byte fallback emits a single ID for a run of unknown characters.
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    repeat_idx = np.setdiff1d(
        np.flatnonzero((values[1:] == unk_id) & (values[:-1] == unk_id)) + 1, offsets
    )
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(repeat_idx, offsets), np.delete(values, repeat_idx)
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token IDs back to normalised text.

    Control pieces are dropped, and invalid UTF-8 bytes become the replacement character. A null array returns null.
    Null and out-of-vocabulary IDs decode as the unknown piece.
    """
    spec = model.spec()
    unk_surface = _to_byte_chars(spec.trainer_spec.unk_surface).replace(" ", KEPT_SPACE)
    special_surfaces = {"UNKNOWN": unk_surface, "CONTROL": ""}
    surfaces = [
        (
            chr(int(p.piece[3:5], 16)).replace(" ", KEPT_SPACE)
            if p.type == p.BYTE
            else special_surfaces.get(p.Type.Name(p.type), _to_byte_chars(p.piece))
        )
        for p in spec.pieces
    ]
    # Spark constant-folds this into an array literal. Building it element by element would take one JVM call per piece.
    lookup = split(lit(BETWEEN_SURFACES.join(surfaces)), BETWEEN_SURFACES)
    byte_chars = array_join(
        transform(ids, lambda token_id: get(lookup, token_id.try_cast("int"))),
        "",
        unk_surface,
    )
    if spec.normalizer_spec.add_dummy_prefix:
        byte_chars = regexp_replace(byte_chars, "^ ", "")
    raw_bytes = F.encode(replace(byte_chars, lit(KEPT_SPACE), lit(" ")), "ISO-8859-1")
    return make_valid_utf8(raw_bytes.cast("string"))


def _to_byte_chars(piece: str) -> str:
    """Convert a piece to one character per byte, so it can be concatenated with partial UTF-8 sequences."""
    return piece.replace(SPACE_MARK, " ").encode().decode("latin-1")
