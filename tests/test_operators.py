"""Tests for the generic operators against brute-force reference results on skewed data."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tapewright.operators import asof, joins, latest, merge, quantiles, ranking, running
from tests.support.rows import get_physical_plan, table, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def make_skewed_rows(num_rows: int = 600, seed: int = 0) -> list[tuple[str, int, int]]:
    rng = random.Random(seed)
    keys = rng.choices(["a", "hot", "m", "z"], [1, 12, 2, 1], k=num_rows)
    return [(key, number, rng.randint(-9, 9)) for number, key in enumerate(keys)]


def group_by_key(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    return groups


@pytest.fixture
def skewed(spark):
    return table(spark, "key string, number bigint, step bigint", make_skewed_rows())


def test_row_index_is_contiguous_across_partitions(skewed):
    result_df = ranking.with_row_index(skewed, ["key", "number"], "position", "total")
    assert collect_sorted_rows(result_df) == [
        (*row, i, 600) for i, row in enumerate(sorted(make_skewed_rows()))
    ]
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_row_index_handles_empty_input(skewed):
    assert (
        collect_sorted_rows(
            ranking.with_row_index(skewed.where("step > 9"), ["number"], "p", "n")
        )
        == []
    )


def test_group_row_index_is_contiguous_across_partitions(skewed):
    result_df = ranking.with_group_row_index(
        skewed, ["key"], ["number"], "position", "total"
    )
    groups = group_by_key(make_skewed_rows()).values()
    expected = [(*row, i, len(rows)) for rows in groups for i, row in enumerate(rows)]
    assert collect_sorted_rows(result_df) == expected


def test_range_partitioning_distributes_hot_key(skewed):
    partitioned_df = ranking.range_partition_and_sort(skewed, ["key", "number"])
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(ranking.SLICE_ID_COLUMN)
            .count()
            .collect()
        )
        < 150
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sums_carry_across_chunks(skewed, include_current):
    chunk = expr("number div 37")
    values = {"total": col("step")}
    result_df = running.with_running_aggregate(
        skewed, ["key"], ["number"], chunk, F.sum, values, include_current
    )
    expected = []
    for rows in group_by_key(make_skewed_rows()).values():
        totals = list(accumulate(step for _, _, step in rows))
        expected_totals = totals if include_current else [None, *totals]
        expected += [(*row, total) for row, total in zip(rows, expected_totals)]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("limit", [5, 60])
def test_bounded_sum_clamps_at_every_step(skewed, configure, limit):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    result_df = running.with_bounded_sum(
        skewed, "key", ["number"], "step", limit, "before"
    )
    expected = []
    for rows in group_by_key(make_skewed_rows()).values():
        running_total = 0
        for row in rows:
            expected.append((*row, running_total))
            running_total = max(-limit, min(limit, running_total + row[2]))
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("slices", [1, 40])
def test_asof_join_matches_latest_row_with_unbounded_lookback(spark, configure, slices):
    configure("spark.sql.shuffle.partitions", str(slices))
    left = [(key, number // 3 - 50) for key, number, _ in make_skewed_rows()] + [
        ("alone", 5)
    ]
    right = [
        (key, number * 5 % 90 - 20, step)
        for key, number, step in make_skewed_rows(40, seed=1)
    ]
    result_df = asof.asof_join(
        table(spark, "key string, time bigint", left),
        table(spark, "key string, time bigint, value bigint", right),
        ["key"],
        "time",
        "found",
    )

    def find_latest_match(key: str, time: int) -> tuple:
        candidates = (row[1:] for row in right if row[0] == key and row[1] <= time)
        return max(candidates, default=(None, None))

    expected = [(*row, *find_latest_match(*row)) for row in sorted(left)]
    assert (
        collect_sorted_rows(result_df, "key", "time", "found.time", "found.value")
        == expected
    )


@pytest.mark.parametrize("order", [["version"], ["version", "part"]])
def test_latest_per_key_preserves_nulls(spark, order):
    rows = [("a", 1, 0, "old"), ("a", 2, 0, None), (None, 1, 0, "keyless")]
    versions_df = table(spark, "key string, version int, part int, value string", rows)
    assert collect_sorted_rows(latest.latest_per_key(versions_df, ["key"], order)) == [
        rows[2],
        rows[1],
    ]


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    result_df = latest.top_per_key(skewed, ["key"], ["number"], 2, "rank")
    groups = group_by_key(make_skewed_rows()).values()
    assert collect_sorted_rows(result_df) == [
        (*rows[i], i + 1) for rows in groups for i in (0, 1)
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(result_df)


def test_upsert_overwrites_values_with_nulls(spark):
    target_df = table(spark, "key int, value int", [(1, 1), (2, None), (3, 3), (4, 4)])
    updates_df = table(
        spark, "key int, value int", [(2, None), (3, None), (4, 4), (5, None)]
    )
    assert collect_sorted_rows(merge.upsert(target_df, updates_df, ["key"])) == [
        (1, 1, "kept"),
        (2, None, "kept"),
        (3, None, "updated"),
        (4, 4, "kept"),
        (5, None, "inserted"),
    ]


def routes_by_breadth_first_search(edges: list[tuple], root: str) -> list[tuple]:
    routes, frontier = {root: (0, None, 1.0)}, {root}
    while frontier:
        frontier_edges = sorted(
            edge for edge in edges if edge[1] in frontier and edge[0] not in routes
        )
        for node, parent, factor in frontier_edges:
            routes.setdefault(
                node, (routes[parent][0] + 1, parent, factor * routes[parent][2])
            )
        frontier = {node for node, _, _ in frontier_edges}
    return sorted((node, *route) for node, route in routes.items())


def make_random_pairs(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    return [[0, 1]] + [rng.sample(range(50), 2) for _ in range(60)]


def test_exact_quantiles_handle_ties_and_outliers(spark):
    amounts = [
        Decimal(step * number) / 100 for _, number, step in make_skewed_rows()
    ] + [0] * 300
    amounts = sorted(
        [*amounts, *(Decimal(f"-{10**30}.0{cents}") for cents in range(3))]
    )
    df = table(spark, "amount decimal(38,2)", zip(amounts[::-1]))
    probabilities = [0, 0.0012, 0.05, 0.5, 0.9999]
    quantile_specs = [
        *((lit(True), probability) for probability in probabilities),
        (lit(False), 0.5),
    ]
    expected = [
        amounts[int(probability * len(amounts))] for probability in probabilities
    ]
    assert quantiles.exact_quantiles(df, "amount", quantile_specs, ranges=8) == [
        *expected,
        None,
    ]


def test_restore_amounts_recovers_exact_decimals_from_estimates(spark):
    amounts = [(None, Decimal("123456789012345678.91")), ("small", Decimal("0.29"))]
    df = table(spark, "key string, amount decimal(35,2)", amounts)
    estimates_df = df.selectExpr("key", "double(amount) AS median")
    restored_df = quantiles.restore_amounts(
        estimates_df, "median", df, "amount", ["key"]
    )
    assert collect_sorted_rows(restored_df) == amounts


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10**6, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, configure, max_bytes, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = skewed.join(joins.broadcast_if_small(skewed, max_bytes), "number")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = table(
        spark, "key string, name string", [("hot", "x"), ("hot", "y"), ("a", "z")]
    )
    result_df = joins.salted_join(skewed, lookup_df, ["key"], how, hot_key_rows=30)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
