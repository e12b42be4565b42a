"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The global shingle order is range-partitioned into balanced fragments, and every set is split at the
same boundaries. A pair's overlap is counted per fragment and then summed.

A group of near-duplicates has a quadratic number of edges, but few are needed to connect it, so
pairs are verified in two passes. The first checks a few likely candidates for each text. The second
checks every pair that passes the lossless filters and is not already connected by the first.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tapewright.llm.components import connected_components
from tapewright.llm.shingles import BITMAP_LONGS, build_ranked_shingle_sets, text_key
from tapewright.operators.joins import broadcast_if_small, salted_join
from tapewright.operators.latest import top_per_key
from tapewright.scratch import materialise_as_parquet

FRAGMENTS = 4
FIRST_PARTNERS = 2
TILE_TEXTS = 256

_HISTOGRAM_BIN_BITS = 52


def find_similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    fragments: int = FRAGMENTS,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words, or a single shingle of all its words if it is shorter.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's minimum id),
    `text_key` (the text's digest) and `leader_key` (the digest of the minimum-id document's text).
    A text that is null or has no words has no shingles and forms its own group. Duplicate rows are
    treated like any other copies, and texts that share an id are linked only if they are similar.
    Null ids sort last, and ties are broken by the smaller digest. Other columns are ignored, and
    empty input returns no rows.
    """
    shingle_sets = build_ranked_shingle_sets(documents, shingle_words, percent)
    candidate_sets = shingle_sets.where(size("prefix") > 0)
    boundaries = _compute_fragment_boundaries(candidate_sets, fragments)

    initial_edges = _verify_pairs(
        _generate_hub_candidates(candidate_sets, percent),
        candidate_sets,
        boundaries,
        percent,
    )
    components = connected_components(initial_edges)
    labelled_sets = candidate_sets.drop("ranks").join(components, "node", "left")
    labelled_sets = materialise_as_parquet(
        labelled_sets.withColumn("component", coalesce("component", "node")),
        "placed_sets",
    )
    new_edges = materialise_as_parquet(
        _verify_pairs(
            _generate_cross_component_candidates(labelled_sets, percent),
            candidate_sets,
            boundaries,
            percent,
        ),
        "links",
    )
    if not new_edges.isEmpty():
        components = connected_components(
            new_edges.select("left", "right").union(components)
        )

    document_keys = materialise_as_parquet(
        documents.select(col("doc_id").cast("long"), text_key()), "text_keys"
    )
    component_id = when(col("size") > 0, col("leader_id")).otherwise(col("doc_id"))
    return salted_join(
        document_keys,
        _get_group_representatives(shingle_sets, components),
        ["text_key"],
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "text_key",
        "leader_key",
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    fragments: int = FRAGMENTS,
) -> DataFrame:
    """Return each similar pair of distinct texts once: `left`, `right`, `overlap`, `similarity`.

    Each side holds the minimum `doc_id` with that text and the `text_key` shared by its copies.
    Edge cases are handled as in `find_similar_groups`. Prefer that function if only the groups are
    needed, since the output here is quadratic in the size of each near-duplicate group.
    """
    shingle_sets = build_ranked_shingle_sets(documents, shingle_words, percent).where(
        size("prefix") > 0
    )
    candidate_pairs = _generate_cross_component_candidates(
        shingle_sets.withColumn("component", col("node")), percent
    )
    edges = materialise_as_parquet(
        _verify_pairs(
            candidate_pairs,
            shingle_sets,
            _compute_fragment_boundaries(shingle_sets, fragments),
            percent,
        ),
        "links",
    )
    side = struct(col("first_id").alias("doc_id"), "text_key").alias("side")
    endpoints = edges.withColumn("node", explode(array("left", "right")))
    return (
        salted_join(endpoints, shingle_sets.select("node", side), ["node"])
        .groupBy(*edges.columns)
        .agg(F.min("side").alias("lesser"), F.max("side").alias("greater"))
        .selectExpr("lesser", "greater", "overlap", "overlap / (sizes - overlap)")
        .toDF("left", "right", "overlap", "similarity")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one minimum-id row per group from `find_similar_groups`, preserving all columns."""
    groups = find_similar_groups(documents, shingle_words, percent).where(
        "n_shingles > 0"
    )
    is_representative = expr("doc_id <=> component_id AND text_key = leader_key").alias(
        "leads"
    )
    key_counts = groups.groupBy(
        struct("doc_id", "text_key").alias("key"), is_representative
    ).count()
    duplicate_keys = materialise_as_parquet(
        key_counts.where("NOT leads OR count > 1").select("key", "leads"), "surplus"
    )

    join_key = struct(col("doc_id").cast("long").alias("doc_id"), text_key())
    keyed_rows = documents.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    duplicated_representatives = duplicate_keys.where("leads")
    if not duplicated_representatives.isEmpty():
        representative_rows = keyed_rows.join(
            broadcast_if_small(duplicated_representatives), "key", "left_semi"
        )
        deduplicated = deduplicated.union(representative_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _compute_fragment_boundaries(shingle_sets: DataFrame, fragments: int) -> list[int]:
    """Compute the rank boundaries of roughly balanced fragments from a 2,048-bin histogram."""
    histogram = (
        shingle_sets.select(explode("ranks"))
        .groupBy(shiftright("col", _HISTOGRAM_BIN_BITS))
        .count()
    )
    bins, counts = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 2).T
    fragment_ids = (np.cumsum(counts) - counts) * fragments // max(counts.sum(), 1)
    split_points = bins[1:][np.diff(fragment_ids) > 0] << _HISTOGRAM_BIN_BITS
    return [0, *split_points.tolist(), 2**63 - 1]


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, boundaries: list[int], percent: int
) -> DataFrame:
    """Return the pairs whose `overlap`, summed over fragments, meets the similarity threshold."""
    endpoints = materialise_as_parquet(pairs.distinct(), "pairs").withColumn(
        "node", explode(array("left", "right"))
    )

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))

    segments = posexplode(array(*map(filter_ranks, boundaries, boundaries[1:]))).alias(
        "fragment", "ranks"
    )
    intersection = array_intersect(col("both")[0], col("both")[1])
    return (
        salted_join(endpoints, shingle_sets.select("node", "size", "ranks"), ["node"])
        .select("left", "right", "size", segments)
        .where(size("ranks") > 0)
        .groupBy("left", "right", "fragment")
        .agg(collect_list("ranks").alias("both"), F.sum("size").alias("sizes"))
        .where(size("both") == 2)
        .groupBy("left", "right", "sizes")
        .agg(F.sum(size(intersection)).alias("overlap"))
        .where(_meets_threshold(col("overlap"), col("sizes"), percent))
    )


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)


def _build_prefix_postings(shingle_sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `rank`, with the count of preceding shingles as `before`."""
    postings = shingle_sets.select("*", posexplode("prefix").alias("place", "rank"))
    postings = postings.withColumn("before", col("unshared") + col("place"))
    return postings.drop("prefix", "ranks", "place", "text_key", "first_id")


def _passes_position_filter(percent: int) -> Column:
    """Check whether sets `a` and `b` can meet the threshold if this is their first shared rank."""
    max_overlap = least(
        col("a.size") - col("a.before"), col("b.size") - col("b.before")
    )
    return _meets_threshold(max_overlap, col("a.size") + col("b.size"), percent)


def _normalize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(
        least(one, other).alias("left"), greatest(one, other).alias("right")
    )


def _generate_hub_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Pair each text with the hubs it co-occurs with most often across its prefix ranks.

    Each rank has two hubs: the set with the fewest rarer shingles, and one chosen pseudo-randomly.
    """
    postings = _build_prefix_postings(shingle_sets).select(
        "rank", struct("before", "node", "size").alias("a")
    )
    hubs = array(F.min("a"), min_by("a", xxhash64("a.node")))
    hubs_by_rank = postings.groupBy("rank").agg(hubs.alias("hubs"))
    cooccurrence_counts = (
        salted_join(postings, hubs_by_rank, ["rank"])
        .select("a", explode("hubs").alias("b"))
        .where((col("a.node") != col("b.node")) & _passes_position_filter(percent))
        .groupBy(col("a.node").alias("node"), col("b.node").alias("hub"))
        .count()
    )
    top_hubs = top_per_key(
        cooccurrence_counts, ["node"], [desc("count"), "hub"], FIRST_PARTNERS, "choice"
    )
    return _normalize_pairs(top_hubs, "node", "hub")


def _generate_cross_component_candidates(
    shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return all pairs that differ in `component` and pass the prefix, position and bitmap filters.

    For each rank, the largest component is not compared with itself. The remaining comparisons are
    split into tiles of `TILE_TEXTS` per side, so that a skewed rank is spread over many tasks.
    """
    postings = _build_prefix_postings(shingle_sets)
    rank_stats = (
        postings.groupBy("rank", "component")
        .count()
        .groupBy("rank")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / TILE_TEXTS).alias("rows"),
            ceil(F.sum("count") / TILE_TEXTS).alias("columns"),
        )
        .where("rows > 0")
    )
    mixed_postings = materialise_as_parquet(
        salted_join(postings, rank_stats, ["rank"]), "mixed_postings"
    )

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "rank",
            pmod(xxhash64("node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            struct("node", "component", "size", "unshared", "before", "bitmap").alias(
                alias
            ),
        )

    # Each bit that differs between the bitmaps implies a shingle in the symmetric difference.
    min_symmetric_diff = col("a.unshared") + col("b.unshared")
    for index in range(BITMAP_LONGS):
        min_symmetric_diff += expr(f"bit_count(a.bitmap[{index}] ^ b.bitmap[{index}])")
    total_size = col("a.size") + col("b.size")
    candidate_pairs = (
        assign_tiles(
            mixed_postings.where("component != largest"), "a", "rows", "columns"
        )
        .join(
            assign_tiles(mixed_postings, "b", "columns", "rows"),
            ["rank", "rows", "columns"],
        )
        .where(col("a.component") != col("b.component"))
        .where(
            _passes_position_filter(percent)
            & _meets_threshold(total_size - min_symmetric_diff, 2 * total_size, percent)
        )
    )
    return _normalize_pairs(candidate_pairs, "a.node", "b.node")


def _get_group_representatives(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each text's `size` with the id and text key of its group's minimum-id document."""
    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "text_key")
    texts = shingle_sets.select("node", "text_key", "size", sort_key.alias("own"))
    members = materialise_as_parquet(
        components.join(texts, "node").select("node", "component", "own"), "members"
    )
    component_representatives = members.groupBy("component").agg(
        F.min("own").alias("leader")
    )
    node_representatives = salted_join(
        members, component_representatives, ["component"]
    ).select("node", "leader")
    representative = coalesce("leader", "own")
    return texts.join(node_representatives, "node", "left").select(
        "text_key",
        "size",
        representative["first_id"].alias("leader_id"),
        representative["text_key"].alias("leader_key"),
    )
