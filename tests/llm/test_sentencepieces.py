"""Test the lattice encoder against the SentencePiece library."""

import random

import pytest
from pyspark.sql.functions import col, sort_array

from tallyband.llm import queries
from tallyband.llm.lattice import PieceModel, find_preempted_merges, segment_words
from tallyband.llm.sentencepieces import decode, encode
from tallyband.sources.literal import create_literal_df
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\tand\r\nbreaks ",
    "naïve 😀😀 ไทย 漢字 \U0010ffff\x00",
    "<s></s><unk><0x41>",
]
EDGE_CASE_TEXTS += [
    "a" * 62,
    "a" * 63,
    "-" * 5000,
    " " * 40 + "x",
    "the cat sat. " * 30_000,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.tokenizer_file("piece_bpe_32k.model"))


def to_unigram_model(model: PieceModel, byte_fallback: bool) -> PieceModel:
    """Build a unigram model from the given model's vocabulary, with random log-probabilities."""
    spec, rng = model.spec(), random.Random(0)
    spec.trainer_spec.model_type, spec.trainer_spec.byte_fallback = (
        spec.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    if not byte_fallback:
        del spec.pieces[3:259]
    for piece in spec.pieces:
        piece.score = -rng.uniform(4, 12)
    return PieceModel(spec.SerializeToString())


def generate_random_texts(model: PieceModel) -> list[str]:
    rng = random.Random(1)
    pieces = [piece for piece, _, _ in model.pieces()]
    return ["".join(rng.choices(pieces, k=12)).replace("▁", " ") for _ in range(300)]


@pytest.mark.parametrize("common_words", [0, 50])
def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, model, common_words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + generate_random_texts(model)),
        (None, "no id"),
        (1, "same id"),
        (1, "same id"),
    ]
    encoded_df = encode(documents(spark, rows), model, common_words)
    assert encoded_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "ids"]
    processor = model.processor()
    expected = [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode(col("ids"), model)), expected
    )


def test_applies_merges_that_become_available_out_of_rank_order(spark, model):
    # Random ranks produce many ties and many pieces that outrank their own sub-pieces.
    spec, rng = model.spec(), random.Random(2)
    for piece in spec.pieces:
        piece.score = -rng.randrange(30)
    random_rank_model = PieceModel(spec.SerializeToString())
    words = {
        f" {word}" for text in generate_random_texts(model) for word in text.split(" ")
    } | {" " * 40, "a" * 62}
    segmented_df = segment_words(
        create_literal_df(spark, zip(words), "word string"), random_rank_model
    )
    processor = random_rank_model.verbatim().processor()
    assert_same_rows(segmented_df, [(word, processor.encode(word)) for word in words])


def test_merge_is_preempted_only_by_containing_piece_with_equal_or_higher_score():
    scores = {"a": -9, "ab": -1, "abc": -2, "bc": -3, "cd": -4, "cde": -4, "abcd": -5}
    assert find_preempted_merges(scores) == {"bc", "cd"}


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_viterbi_matches_sentencepiece_ignoring_order(
    spark, model, byte_fallback
):
    unigram_model = to_unigram_model(model, byte_fallback)
    texts = EDGE_CASE_TEXTS[1:6] + generate_random_texts(model)
    processor = unigram_model.processor()
    encoded_df = encode(documents(spark, enumerate(texts)), unigram_model, 50).select(
        "doc_id", sort_array("ids")
    )
    # Compare sorted IDs: within a run of one repeated character, reordering the pieces gives the same score.
    assert_same_rows(
        encoded_df,
        [(doc_id, sorted(processor.encode(text))) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, False), (False, False), (True, True)]
)
def test_normalisation_matches_sentencepiece(model, prefix, squeeze):
    spec = model.spec()
    texts = [*EDGE_CASE_TEXTS[1:], "▁marked▁ space"]
    (
        spec.normalizer_spec.add_dummy_prefix,
        spec.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, squeeze)
    modified_model = PieceModel(spec.SerializeToString())
    expected = [
        text.replace("▁", " ") for text in modified_model.processor().normalize(texts)
    ]
    assert list(map(modified_model.normaliser(), texts)) == expected


def test_decode_handles_special_invalid_and_null_ids(spark, model):
    id_lists = [
        [1, 264, 2],
        [3 + 0xC3, 3 + 0xA9],
        [3 + 0xFF, 264],
        [0],
        [],
        [3 + 32, 264],
    ]
    expected = [*model.processor().decode(id_lists), " ⁇  ⁇  ⁇ ", None]
    ids_df = create_literal_df(
        spark,
        enumerate([*id_lists, [None, -1, 10**6], None]),
        "number int, ids array<int>",
    )
    assert_same_rows(
        ids_df.select("number", decode(col("ids"), model)), enumerate(expected)
    )


def test_round_trip_query_matches_sentencepiece_on_sample_data(
    spark, model, medium_dir
):
    processor = model.processor()
    rows = collect_sorted_rows(
        load_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(ids := processor.encode(text)), ids, True) for doc_id, text in rows
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark, model):
    assert encode(documents(spark, []), model).isEmpty()
