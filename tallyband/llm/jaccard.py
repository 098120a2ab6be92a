"""Near-duplicate document clustering, using an exact Jaccard join that partitions the shingle universe into segments.

The join prunes candidates in four steps, none of which introduces false negatives:

1. Documents with identical shingle sets are merged into one node.
2. A set with more unshared segments than allowed differences cannot match. The remaining sets are the candidates.
3. Each candidate is compared with its leader, the most representative set it shares segments with. This connects most
   of a near-duplicate cluster in linear time, and connected sets need not be compared again.
4. The candidates' segments and their one-deletion neighbourhoods are indexed. Each candidate probes the cheapest
   posting lists, and the hits are verified in tiles of bounded size, which return star edges instead of all pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyband.llm.batches import slice_text_batches
from tallyband.llm.columns import (
    document_key,
    fingerprint,
    to_keyed_rows,
    sanitised_text,
)
from tallyband.llm.shingles import SegmentScheme, count_common_shingles, shingle_sets
from tallyband.operators.components import connected_components, star_edges
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.skew import salt_column, with_group_totals
from tallyband.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of shingles, and approximate maximum number of sets, on each side of a tile.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1024

# A set's first segments are enough to choose its leader in step 3.
VOTING_SEGMENTS = 16

# The index has one row per shingle, set and size band, so it is built from smaller text batches than other steps use.
INDEX_SLICE_BYTES = 512 * 1024

Batches = Iterator[pa.RecordBatch]


def jaccard_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` (its set size) and ``component_id`` (the smallest connected id).

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    Candidates are generated from hashes and verified on the actual words. Null and blank texts have empty sets and are
    never linked. Links depend only on the text, even when ids are duplicated; ``component_id`` is null only if every
    id in the component is null. Other columns are ignored.
    """
    members = _members(docs, width, threshold, block_shingles)
    labelled = with_group_totals(
        members, "root", "key", {"component_id": (F.min, col("key.doc_id"))}
    )
    return labelled.select("key.doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one unchanged copy of the row with the smallest id in each ``jaccard_groups`` component."""
    members = (
        _members(docs, width, threshold, BLOCK_SHINGLES).groupBy("root", "key").count()
    )
    members = with_group_totals(members, "root", "key", {"first": (F.min, col("key"))})
    is_canonical = col("key") == col("first")
    duplicate_keys = materialize(
        members.filter(~is_canonical | (col("count") > 1)).select(
            "key", is_canonical.alias("stays")
        ),
        "marked",
    )
    rows = to_keyed_rows(docs)
    unique_rows = rows.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    ).select("row")
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    return unique_rows.union(
        repeated_rows.groupBy("key").agg(F.first("row")).drop("key")
    ).select("row.*")


def _members(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the ``root`` of its connected component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    partition = SegmentScheme(width, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(document_key(), sanitised_text())
    profile_fields = StructType.fromDDL(
        "n_shingles long, node binary, member long, allowances array<long>"
    )
    profiles = texts.mapInArrow(
        partial(_profile_sets, partition),
        StructType([texts.schema["key"], *profile_fields]),
    )
    profiles = materialize(profiles, "profiles")
    candidates = materialize(_find_candidates(texts, profiles, partition), "suspects")
    leader_assignments = materialize(
        _compare_with_leaders(candidates, partition), "followers"
    )
    block_assignments = materialize(
        _assign_ranks_and_blocks(leader_assignments, block_shingles), "blocks"
    )
    ranked_candidates = candidates.join(broadcast_if_small(block_assignments), "node")
    edges = (
        leader_assignments.filter("linked")
        .select("node", "leader")
        .union(_find_cross_rank_edges(ranked_candidates, partition))
    )
    roots = connected_components(edges, "node", "leader")
    node_id = when(col("n_shingles") > 0, col("node")).otherwise(fingerprint("key"))
    profiles_with_roots = profiles.withColumn("node", node_id).join(
        broadcast_if_small(roots), "node", "left"
    )
    return profiles_with_roots.select(
        "key", "n_shingles", coalesce("root", "node").alias("root")
    )


class _ShingleSets:
    """Shingle sets for a batch of texts. A set's ``node`` is its 128-bit hash, and its ``member`` id is 62 bits of it.

    A ``seat`` identifies a set within a size band: ``2 * member`` in its own band, and ``2 * member + 1`` in the band
    it is replicated to.
    """

    def __init__(self, texts: pa.Array, partition: SegmentScheme):
        self.sets = shingle_sets(texts, partition.width)
        self.sizes = np.fromiter(map(len, self.sets), np.int64)
        self.nodes = [xxhash.xxh3_128_digest(shingles) for shingles in self.sets]
        self.members = np.frombuffer(b"".join(self.nodes), np.int64)[::2] >> 2
        self.tops = [
            partition.band_tops(self.sizes, is_replica) for is_replica in (False, True)
        ]


def _profile_sets(partition: SegmentScheme, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = _ShingleSets(batch["text"], partition)
        home_limits, replica_limits = (
            partition.allowances(sets.sizes, band_bounds).tolist()
            for band_bounds in sets.tops
        )
        diff_limits = [
            [home, replica] if band_bound else [home]
            for home, replica, band_bound in zip(
                home_limits, replica_limits, sets.tops[1]
            )
        ]
        columns = {
            "n_shingles": sets.sizes,
            "node": sets.nodes,
            "member": sets.members,
            "allowances": diff_limits,
        }
        yield pa.record_batch({"key": batch["key"], **columns})


def _non_empty_segments(
    partition: SegmentScheme, first: float, batches: Batches
) -> Batches:
    """Yield the ``seat`` and ``subset`` hash of each non-empty segment whose index is below ``first``."""
    for batch in slice_text_batches(batches):
        sets = _ShingleSets(batch["text"], partition)
        for is_replica, band_bounds in enumerate(sets.tops):
            segments, _, sizes = partition.split(sets.sets, band_bounds)
            mask = (sizes > 0) & (segments.segment < first)
            yield pa.record_batch(
                {
                    "seat": 2 * sets.members[segments.row[mask]] + is_replica,
                    "subset": segments.key[mask],
                }
            )


def _find_candidates(
    texts: DataFrame, profiles: DataFrame, partition: SegmentScheme
) -> DataFrame:
    """Return one text per set that may have a match, with the known used share of its difference limit (``oddity``)."""
    segments = texts.select("text").mapInArrow(
        partial(_non_empty_segments, partition, np.inf), "seat long, subset long"
    )
    subset_owners = segments.groupBy("subset").agg(
        F.min("seat").alias("seat"), F.max("seat").alias("last")
    )
    unshared_counts = (
        subset_owners.filter("seat = last")
        .groupBy("seat")
        .agg(count("*").alias("unshared"))
    )
    sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("node", "member", "n_shingles", "allowances")
        .agg(F.min("key").alias("key"))
    )
    set_bands = sets.select(
        "*", posexplode("allowances").alias("visiting", "allowance")
    )
    set_bands = set_bands.withColumn("seat", 2 * col("member") + col("visiting")).join(
        unshared_counts, "seat", "left"
    )
    unshared_ratio = coalesce("unshared", lit(0)) / (col("allowance") + 1)
    candidate_keys = (
        set_bands.groupBy("key", "node", "member", "n_shingles")
        .agg(F.min(unshared_ratio).alias("oddity"))
        .filter("oddity < 1")
    )
    candidates = texts.join(
        broadcast_if_small(materialize(candidate_keys, "wanted")), "key"
    )
    return candidates.drop("key").distinct()


def _compare_with_leaders(candidates: DataFrame, partition: SegmentScheme) -> DataFrame:
    """Assign each candidate a ``leader`` and check whether the two are ``linked``.

    Each of the candidate's posting lists casts a weighted vote for its most representative set (lowest ``oddity``).
    """
    extract_voting_segments = partial(_non_empty_segments, partition, VOTING_SEGMENTS)
    segments = candidates.select("text").mapInArrow(
        extract_voting_segments, "seat long, subset long"
    )
    segments = segments.select(shiftright("seat", 1).alias("member"), "subset")
    postings = materialize(
        segments.join(candidates.select("member", "node", "oddity"), "member"), "voters"
    )
    aggregations = {
        "best": (F.min, struct("oddity", "node")),
        "holders": (F.sum, lit(1)),
    }
    votes = with_group_totals(postings, "subset", "member", aggregations).filter(
        "holders > 1"
    )
    # Weight long posting lists higher, so a large cluster does not fragment into subgroups that share an edit.
    vote_totals = votes.groupBy("node", "best").agg(
        F.sum(ceil(log2("holders"))).alias("weight")
    )
    assignments = vote_totals.groupBy("node").agg(
        F.min(struct(-col("weight"), "best"))["best"]["node"].alias("leader")
    )
    followers = materialize(
        assignments.filter("node != leader").withColumn(
            "salt", salt_column(assignments, "node")
        ),
        "leaders",
    )
    # Replicate a leader's text once per follower salt to spread verification of a large cluster across tasks.
    leaders = candidates.select(
        col("node").alias("leader"), col("text").alias("leader_text")
    )
    leaders = leaders.join(followers.select("leader", "salt").distinct(), "leader")
    pairs = candidates.join(broadcast_if_small(followers), "node").join(
        leaders, ["leader", "salt"]
    )
    pairs = pairs.select("node", "n_shingles", "leader", "text", "leader_text")
    schema = "node binary, n_shingles long, leader binary, linked boolean"
    self_assigned = candidates.join(broadcast_if_small(followers), "node", "left_anti")
    verified = pairs.mapInArrow(partial(_verify_pairs, partition), schema)
    return verified.union(
        self_assigned.select(
            "node", "n_shingles", col("node").alias("leader"), lit(True)
        )
    )


def _verify_pairs(partition: SegmentScheme, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = shingle_sets(
            pa.concat_arrays([batch["text"], batch["leader_text"]]),
            partition.width,
            exact=True,
        )
        pairs = zip(sets, sets[batch.num_rows :])
        sizes = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            )
            for left, right in pairs
        ]
        is_linked = pa.array(partition.are_similar(*np.array(sizes).T))
        yield batch.drop_columns(["text", "leader_text"]).append_column(
            "linked", is_linked
        )


def _assign_ranks_and_blocks(
    leader_assignments: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate a ``rank`` and a ``block`` that co-locates it with others that share its leader.

    Sets linked to the same leader share a rank, which grows with their number. Only the lower-ranked side of a pair
    probes for it, so the members of a large cluster never search for its outliers.
    """
    weight = greatest("n_shingles", lit(block_shingles // BLOCK_SETS))
    aggregations = {
        "load": (F.sum, weight),
        "joined": (F.sum, col("linked").cast("long")),
    }
    rows = with_group_totals(leader_assignments, "leader", "node", aggregations)
    log_cluster_size = when(col("linked"), ceil(log2("joined"))).otherwise(0)
    cluster_id = when(col("linked"), col("leader")).otherwise(col("node"))
    rank = shiftleft(log_cluster_size, 57) + shiftrightunsigned(xxhash64(cluster_id), 7)
    block = xxhash64(
        "leader", pmod(xxhash64("node"), ceil(col("load") / block_shingles))
    )
    return rows.select("node", rank.alias("rank"), block.alias("block"))


def _build_index_entries(partition: SegmentScheme, batches: Batches) -> Batches:
    """Yield index entries for each segment's full subset and its one-deletion variants, flagged as ``deleted``.

    Probing a segment to depth 1 finds equal subsets; depth 2 also finds those that differ by one shingle. Every match
    is found once the depths sum to more than the difference limit, so ``spare`` depth steps can be skipped.
    """
    for batch in slice_text_batches(batches, INDEX_SLICE_BYTES):
        sets = _ShingleSets(batch["text"], partition)
        for is_replica, band_bounds in enumerate(sets.tops):
            spare_steps = 2 * partition.segment_counts(band_bounds) - (
                partition.allowances(sets.sizes, band_bounds) + 1
            )
            set_columns = {
                "seat": 2 * sets.members + is_replica,
                "spare": spare_steps,
                "rank": batch["rank"],
                "block": batch["block"],
            }
            for is_deletion, signatures in zip(
                (False, True), partition.split(sets.sets, band_bounds)
            ):
                entries = pa.record_batch(set_columns).take(signatures.row)
                new_columns = [
                    signatures.segment,
                    signatures.key,
                    np.full(len(signatures.row), is_deletion),
                ]
                yield pa.record_batch(
                    [*entries.columns, *new_columns],
                    [*set_columns, "segment", "subset", "deleted"],
                )


def _find_cross_rank_entries(
    ranked_candidates: DataFrame, partition: SegmentScheme
) -> DataFrame:
    """Return index entries whose subset spans multiple ranks, with the length and max rank of its two posting lists."""
    schema = "seat long, spare long, rank long, block long, segment long, subset long, deleted boolean"
    entries = ranked_candidates.select("text", "rank", "block").mapInArrow(
        partial(_build_index_entries, partition), schema
    )
    is_deletion = col("deleted")
    rank = col("rank")
    posting_stats = entries.groupBy("subset").agg(
        count_if(~is_deletion).alias("whole_length"),
        F.max(when(~is_deletion, rank)).alias("whole_top"),
        count_if(is_deletion).alias("deleted_length"),
        F.max(when(is_deletion, rank)).alias("deleted_top"),
        F.min(rank).alias("bottom"),
    )
    cross_rank_stats = posting_stats.filter(
        "whole_length > 0 AND greatest(whole_top, deleted_top) > bottom"
    ).drop("bottom")
    return entries.join(
        broadcast_if_small(materialize(cross_rank_stats, "lists")), "subset"
    )


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Return the index lookups that remain after skipping the ``spare`` most expensive steps of each ``seat``."""

    def build_lookup(list_type: str, depth: Column, condition: Column) -> Column:
        cost = when(
            condition & (col(f"{list_type}_top") > col("rank")),
            col(f"{list_type}_length"),
        )
        return struct(
            lit(list_type == "deleted").alias("in_deleted"),
            depth.alias("depth"),
            cost.alias("cost"),
        )

    is_deletion = col("deleted")
    whole_lookup = build_lookup("whole", when(is_deletion, 2).otherwise(1), lit(True))
    exploded_lookups = inline(
        array(whole_lookup, build_lookup("deleted", lit(2), ~is_deletion))
    )
    lookups = entries.select(
        "seat", "spare", "rank", "block", "segment", "subset", exploded_lookups
    ).filter("cost > 0")
    costs = [F.sum(when(col("depth") == depth, col("cost"))) for depth in (1, 2)]
    # Make depth 2 cost at least as much as depth 1, so that it is always skipped first.
    segments = lookups.groupBy("seat", "spare", "segment").agg(
        array(costs[0], greatest(*costs)).alias("prices")
    )
    steps = segments.select("*", posexplode("prices").alias("step", "price")).filter(
        "price > 0"
    )
    cost_desc_window = Window.partitionBy("seat").orderBy(
        desc("price"), desc("step"), "segment"
    )
    selected_steps = steps.withColumn(
        "turn", row_number().over(cost_desc_window)
    ).filter("turn > spare")
    selected_steps = selected_steps.select(
        "seat", "segment", (col("step") + 1).alias("depth")
    )
    probes = lookups.join(selected_steps, ["seat", "segment", "depth"], "left_semi")
    return probes.select(
        "seat", "rank", "block", "subset", col("in_deleted").alias("deleted")
    )


def _find_cross_rank_edges(
    ranked_candidates: DataFrame, partition: SegmentScheme
) -> DataFrame:
    """Return edges that connect all similar candidates of different rank."""
    entries = materialize(
        _find_cross_rank_entries(ranked_candidates, partition), "entries"
    )
    probes = materialize(_select_cheapest_probes(entries), "probes")
    tiles = materialize(_tile_members(probes, entries), "tiles")
    rows = ranked_candidates.select("member", "node", "text").join(
        broadcast_if_small(tiles), "member"
    )
    apply_per_tile = rows.groupBy("asking", "listed").applyInArrow
    return apply_per_tile(
        lambda tile: _verify_tile(partition, tile), "node binary, root binary"
    )


def _tile_members(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the probe-side (``asks``) and index-side members of each pair of blocks that share a posting list.

    Probes and entries are aggregated by block before the join, so a long posting list never produces a row per pair.
    """

    def aggregate_by_block(
        df: DataFrame, block_alias: str, rank_agg: Column
    ) -> DataFrame:
        members = collect_set(shiftright("seat", 1)).alias(f"{block_alias}_members")
        return df.groupBy("subset", "deleted", col("block").alias(block_alias)).agg(
            rank_agg, members
        )

    probe_blocks = aggregate_by_block(probes, "asking", F.min("rank").alias("bottom"))
    index_blocks = aggregate_by_block(entries, "listed", F.max("rank").alias("top"))
    block_pairs = probe_blocks.join(index_blocks, ["subset", "deleted"]).filter(
        "top > bottom"
    )
    sides = [
        array_distinct(flatten(collect_list(f"{block_alias}_members")))
        for block_alias in ("asking", "listed")
    ]
    tiles = block_pairs.groupBy("asking", "listed").agg(array(*sides).alias("sides"))
    tiles = tiles.select(
        "asking", "listed", posexplode("sides").alias("side", "members")
    )
    return tiles.select(
        "asking",
        "listed",
        (col("side") == 0).alias("asks"),
        explode("members").alias("member"),
    )


def _verify_tile(partition: SegmentScheme, tile: pa.Table) -> pa.Table:
    sets = shingle_sets(tile["text"].combine_chunks(), partition.width, exact=True)
    sizes = np.fromiter(map(len, sets), np.int64)
    is_probe = tile["asks"].to_numpy()
    left = np.flatnonzero(is_probe)
    right = np.flatnonzero(~is_probe)
    intersection_sizes = count_common_shingles(
        [sets[row] for row in left], [sets[row] for row in right]
    )
    left_idx, right_idx = np.nonzero(
        partition.are_similar(intersection_sizes, sizes[left, None], sizes[right])
    )
    return pa.table(
        star_edges(tile["node"].combine_chunks(), left[left_idx], right[right_idx])
    )
