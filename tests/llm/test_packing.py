"""Test tokenization against the reference tokenizer and sequence packing against naive best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyband.llm import queries
from tallyband.llm.layouts import Layout, best_fit, plan_layouts
from tallyband.llm.packing import assemble_sequences, pack_pieces
from tallyband.llm.tokens import (
    CachedWordEncoder,
    read_tokenizer_definition,
    tokenize_into_pieces,
)
from tallyband.sources.literal import create_literal_df
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents

FRAGMENTS = [
    *"aé.,' \n\t\r\xa0\x85\x1c\u2003\u3000😀漢9-",
    "'s",
    "  ",
    "\n\n",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return CachedWordEncoder(read_tokenizer_definition(path))


def count_sequences_naively(histogram: dict[int, int], capacity: int) -> int:
    free_spaces = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if best_space < capacity:
            free_spaces.remove(best_space)
        free_spaces.append(best_space - length)
    return len(free_spaces)


def validate_and_count_sequences(
    layouts: list[Layout], histogram: dict[int, int], capacity: int
) -> int:
    """Assert that the layouts fit the capacity and match the histogram, then return the sequence count."""
    packed_counts = Counter()
    for num_sequences, lengths in layouts:
        assert num_sequences > 0 and 0 < sum(lengths) <= capacity
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert packed_counts == histogram
    return sum(layout.sequences for layout in layouts)


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoder_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.encode(texts).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_tokenizer_with_normaliser():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(queries.tokenizer_file("word_bpe_49k.json"))


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 20), max_size=25),
    st.sampled_from([1, 4, 32]),
)
def test_layouts_pack_all_pieces_within_tolerance_of_best_fit(histogram, num_groups):
    naive_count = count_sequences_naively(histogram, 100)
    assert (
        validate_and_count_sequences(best_fit([], histogram, 100), histogram, 100)
        == naive_count
    )
    assert (
        validate_and_count_sequences(
            plan_layouts(histogram, 100, num_groups), histogram, 100
        )
        <= 1.1 * naive_count + 1
    )


def test_plan_layouts_outperforms_best_fit_on_worst_case_input():
    histogram = {520: 6 * 10**9, 272: 6 * 10**9, 264: 6 * 10**9, 240: 12 * 10**9}
    assert (
        validate_and_count_sequences(best_fit([], histogram, 1024), histogram, 1024)
        == 11 * 10**9
    )
    assert (
        validate_and_count_sequences(plan_layouts(histogram, 1024), histogram, 1024)
        < 9.1 * 10**9
    )


def test_packing_query_packs_token_ids_contiguously_with_little_padding(
    spark, tokenizer, medium_dir
):
    manifest = collect_sorted_rows(queries.best_fit_packing(spark, medium_dir))
    pieces = expected_pieces(
        tokenizer,
        collect_sorted_rows(
            load_table(spark, medium_dir, "documents").select("doc_id", "text")
        ),
        1024,
    )
    assert_same_rows(
        [row[:5] for row in manifest],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in manifest:
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert len(sequences) <= 1.01 * sum(piece[3] for piece in pieces) / 1024


def test_assembled_sequences_contain_all_pieces_of_edge_case_rows(
    spark, tokenizer, path
):
    rng = random.Random(0)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, " a" * 15),
        (5, " a" * 16),
        (6, "long " * 9000),
    ]
    rows += [
        (doc_id, " b" * rng.choice([4, 4, rng.randrange(30)]))
        for doc_id in range(10, 200)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, 2, 16), 16
    )
    pieces = expected_pieces(tokenizer, rows, 16)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces)
    actual = []
    for _, ids, doc_ids, offsets in collect_sorted_rows(assemble_sequences(packed_df)):
        assert len(ids) <= 4 * 16
        actual += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 16])
        ]
    assert_same_rows(actual, [(piece[0], piece[4]) for piece in pieces])


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, 17), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            16,
        )
