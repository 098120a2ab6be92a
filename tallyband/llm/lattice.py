"""SentencePiece segmentation of a DataFrame of words using relational operations.

Each word is exploded into substrings, which are joined to the vocabulary. The matches are grouped by word to form the
edges of its lattice, and a Viterbi fold over the edges finds the highest-scoring path.

This is sufficient for unigram models. BPE scores are merge ranks, so maximising their sum does not reproduce the
segmentation used in training. For BPE, a separate fold first prunes the lattice to the edges left after all merges.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    bit_count,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    get,
    getbit,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from tallyband.sources.literal import create_literal_df

# A word's character boundaries must fit in a 64-bit bitmask.
MAX_WORD_CHARS = 62

# The vocabulary is broadcast to every executor, so its size is capped.
MAX_PIECES = 1_000_000

# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0

# SentencePiece's whitespace marker. Words and pieces use plain spaces here, which take one byte instead of three.
SPACE_MARK = "▁"

# (Bit offset, width) per field. Edges are packed into a long, which Spark collects and sorts far faster than a struct.
EDGE_FIELDS = {
    "entry": (0, 20),
    "overtaken": (20, 1),
    "start": (21, 6),
    "end": (27, 6),
    "rank": (33, 20),
}


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model, serialised with the job so executors do not need the model file."""

    serialized: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file on the driver, raising ``ValueError`` if the model is unsupported."""
        model = cls(Path(path).read_bytes())
        spec = model.spec()
        piece = formats.ModelProto.SentencePiece
        if spec.trainer_spec.model_type not in (
            formats.TrainerSpec.UNIGRAM,
            formats.TrainerSpec.BPE,
        ):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        if len(spec.pieces) > MAX_PIECES or any(
            p.type in (piece.USER_DEFINED, piece.UNUSED) for p in spec.pieces
        ):
            raise ValueError(
                f"{path} has user-defined or unused pieces, or more than {MAX_PIECES} in all"
            )
        return model

    def spec(self) -> "formats.ModelProto":
        return formats.ModelProto.FromString(self.serialized)

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    def pieces(self) -> list[tuple[str, int, float]]:
        """Return the text, id and score of every piece that can match a substring."""
        indexed = enumerate(self.spec().pieces)
        return [
            (p.piece.replace(SPACE_MARK, " "), piece_id, p.score)
            for piece_id, p in indexed
            if p.type == p.NORMAL
        ]

    def normaliser(self) -> Callable[[str], str]:
        """Return the normalisation function applied before segmentation. Many models only prepend a space."""
        spec = self.spec()
        rules = spec.normalizer_spec
        if (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or spec.trainer_spec.treat_whitespace_as_suffix
        ):
            processor = self.processor()
            return lambda text: processor.normalize(text).replace(SPACE_MARK, " ")
        prefix = " " if rules.add_dummy_prefix else ""
        return lambda text: text and prefix + text.replace(SPACE_MARK, " ")

    def verbatim(self) -> "PieceModel":
        """Return a copy of the model with normalisation disabled, for text that is already normalised."""
        spec = self.spec()
        spec.normalizer_spec.CopyFrom(
            formats.NormalizerSpec(
                add_dummy_prefix=False, remove_extra_whitespaces=False
            )
        )
        return PieceModel(spec.SerializeToString())


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct normalised ``word`` with its token ``ids``.

    The folds are quadratic in word length. Words longer than ``MAX_WORD_CHARS``, such as a long run of dashes, fall
    back to the SentencePiece library, which produces the same ids.
    """
    spark = words.sparkSession
    # Each word explodes into tens of edges, which adaptive query execution cannot anticipate when sizing partitions.
    partitioned = words.select("word").repartition(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "word"
    )
    short_words = partitioned.filter(F.length("word") <= MAX_WORD_CHARS).distinct()
    lattices = (
        _edges(short_words, model)
        .groupBy("word")
        .agg(collect_list("edge").alias("edges"))
    )
    edges = col("edges")
    if model.spec().trainer_spec.model_type == formats.TrainerSpec.BPE:
        edges = _apply_bpe_merges(edges)
    sorted_edges = sort_array(_unpack_edges(edges, model))
    segmented = lattices.select(
        "word", _viterbi_path(sorted_edges, col("word"), model).alias("ids")
    )

    fallback_model = model.verbatim()

    @arrow_udf("array<int>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                fallback_model.processor().encode(batch.to_pylist(), num_threads=1),
                pa.list_(pa.int32()),
            )

    long_words = (
        words.select("word").filter(F.length("word") > MAX_WORD_CHARS).distinct()
    )
    return segmented.union(long_words.select("word", segment("word")))


def _edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return one ``edge`` per vocabulary match in a ``word``, plus one without an id per out-of-vocabulary character.

    The ``entry`` field is the piece id plus one, or 0 if there is no id. Packed edges sort in BPE merge order.
    """
    vocab_rows = _pack_vocabulary(model)
    vocab = create_literal_df(
        words.sparkSession, vocab_rows, "piece string, fields long"
    )
    max_piece_length = max(len(piece) for piece, _ in vocab_rows)
    start, length = col("start"), col("length")
    starts = words.select(
        "word", explode(sequence(lit(0), F.length("word") - 1)).alias("start")
    )
    starts = starts.withColumn("rest", F.substring("word", start + 1, max_piece_length))
    substrings = starts.withColumn(
        "length", explode(sequence(lit(1), F.length("rest")))
    )
    joined = substrings.withColumn("piece", F.substring("rest", 1, length)).join(
        broadcast(vocab), "piece", "left"
    )
    edge_rows = joined.filter(col("fields").isNotNull() | (length == 1))
    packed_span = _pack_edge(
        start=start.cast("long"), end=(start + length).cast("long")
    )
    return edge_rows.select(
        "word", (coalesce("fields", lit(0)) + packed_span).alias("edge")
    )


def _pack_vocabulary(model: PieceModel) -> list[tuple[str, int]]:
    """Return each piece with its packed position-independent edge fields. Merge ranks start at 1."""
    pieces = model.pieces()
    ranks = {
        score: rank
        for rank, score in enumerate(
            sorted({score for _, _, score in pieces}, reverse=True), start=1
        )
    }
    preempted = find_preempted_merges({piece: score for piece, _, score in pieces})
    return [
        (
            piece,
            _pack_edge(
                entry=piece_id + 1,
                overtaken=piece in preempted,
                rank=ranks[score] if len(piece) > 1 else 0,
            ),
        )
        for piece, piece_id, score in pieces
    ]


def find_preempted_merges(scores: dict[str, float]) -> set[str]:
    """Return the merges that are substrings of a longer merge with equal or higher priority."""
    return {
        substring
        for piece, score in scores.items()
        for start in range(len(piece))
        for end in range(start + 2, len(piece) + 1)
        if (substring := piece[start:end]) in scores
        and substring != piece
        and scores[substring] <= score
    }


def _pack_edge(**fields: Column | int) -> Column | int:
    return sum(value * (1 << EDGE_FIELDS[name][0]) for name, value in fields.items())


def _get_edge_field(edge: Column, name: str) -> Column:
    offset, width = EDGE_FIELDS[name]
    return shiftright(edge, offset).bitwiseAND((1 << width) - 1).cast("int")


def _unpack_edges(edges: Column, model: PieceModel) -> Column:
    """Unpack each edge into a struct of ``end``, ``start``, ``score`` and ``id``."""
    unknown_score = min(score for _, _, score in model.pieces()) - UNKNOWN_PENALTY
    scores_text = " ".join(
        map(repr, [unknown_score, *(piece.score for piece in model.spec().pieces)])
    )
    # Spark constant-folds this into a single array literal.
    scores = split(lit(scores_text), " ").cast("array<double>").cast("array<float>")

    def unpack(edge: Column) -> Column:
        entry = _get_edge_field(edge, "entry")
        span = [_get_edge_field(edge, name).alias(name) for name in ("end", "start")]
        return struct(
            *span,
            get(scores, entry).alias("score"),
            when(entry > 0, entry - 1).alias("id"),
        )

    return transform(edges, unpack)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once rather than at every use within a fold."""
    return transform(array(value), func)[0]


def _apply_bpe_merges(edges: Column) -> Column:
    """Merge adjacent pieces, highest priority and leftmost first, and return the edges of the final segmentation.

    Merges are visited once in rank order, updating a bitmask of piece boundaries. A skipped merge can only be enabled
    by a later merge within its span, so only earlier merges enclosing a new piece are retried, and only if that piece
    has its ``overtaken`` flag set.
    """

    def inner_mask(edge: Column) -> Column:
        return _bit_mask(_get_edge_field(edge, "end")) - _bit_mask(
            _get_edge_field(edge, "start") + 1
        )

    def spans_pieces(boundaries: Column, edge: Column, n_pieces: int) -> Column:
        at_start, at_end = (
            getbit(boundaries, _get_edge_field(edge, name)) == 1
            for name in ("start", "end")
        )
        return (
            at_start
            & at_end
            & (bit_count(boundaries.bitwiseAND(inner_mask(edge))) == n_pieces - 1)
        )

    def apply_merge(boundaries: Column, merge: Column) -> Column:
        return boundaries.bitwiseAND(bitwise_not(inner_mask(merge)))

    def retry_merges(boundaries: Column, candidates: Column) -> Column:
        def apply_best_merge(boundaries: Column, _: Column) -> Column:
            best = get(
                F.filter(candidates, lambda merge: spans_pieces(boundaries, merge, 2)),
                0,
            )
            return coalesce(
                _bind_once(best, lambda merge: apply_merge(boundaries, merge)),
                boundaries,
            )

        return aggregate(candidates, boundaries, apply_best_merge)

    def compute_boundaries(ranked: Column) -> Column:
        def try_merge(boundaries: Column, merge: Column) -> Column:
            mask = inner_mask(merge)
            merged = apply_merge(boundaries, merge)
            enclosing = F.filter(
                ranked,
                lambda other: (other < merge)
                & (inner_mask(other).bitwiseAND(mask) == mask),
            )
            retried = _bind_once(
                enclosing, lambda candidates: retry_merges(merged, candidates)
            )
            is_preempted = _get_edge_field(merge, "overtaken") == 1
            return (
                when(~spans_pieces(boundaries, merge, 2), boundaries)
                .when(is_preempted, retried)
                .otherwise(merged)
            )

        return aggregate(ranked, lit(-1).cast("long"), try_merge)

    def prune_edges(boundaries: Column) -> Column:
        return F.filter(edges, lambda edge: spans_pieces(boundaries, edge, 1))

    merges = F.filter(edges, lambda edge: edge >= _pack_edge(rank=1))
    return _bind_once(_bind_once(sort_array(merges), compute_boundaries), prune_edges)


def _viterbi_path(edges: Column, word: Column, model: PieceModel) -> Column:
    """Return the ids on the best path. ``edges`` must be sorted by end; the state is the best path to each position."""
    processor = model.processor()

    def get_edge_ids(edge: Column) -> Column:
        fallback_ids = array(lit(processor.unk_id()))
        if model.spec().trainer_spec.byte_fallback:
            character = translate(F.substring(word, edge["end"], 1), " ", SPACE_MARK)
            hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
            fallback_ids = transform(
                hex_bytes,
                lambda byte: conv(byte, 16, 10).cast("int") + processor["<0x00>"],
            )
        return when(edge["id"].isNotNull(), array(edge["id"])).otherwise(fallback_ids)

    def relax(best: Column, edge: Column) -> Column:
        prefix, end = best[edge["start"]], edge["end"]
        score = prefix["score"] + edge["score"]
        path = struct(
            score.alias("score"), concat(prefix["ids"], get_edge_ids(edge)).alias("ids")
        )
        extended = concat(best, array_repeat(path, end + 1 - size(best)))
        replaced = concat(F.slice(best, 1, end), array(path))
        return (
            when(size(best) <= end, extended)
            .when(score > best[end]["score"], replaced)
            .otherwise(best)
        )

    initial_state = array(struct(lit(0.0), array())).cast(
        "array<struct<score:double,ids:array<int>>>"
    )
    return aggregate(
        edges, initial_state, relax, lambda best: element_at(best, -1)["ids"]
    )
