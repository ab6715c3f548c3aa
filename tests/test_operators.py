"""Test the distributed operators against brute-force results, including on skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reticent.operators.components import connected_components
from reticent.operators.constraints import with_broken_rule
from reticent.operators.execution import (
    MAX_BROADCAST_BYTES,
    checkpoint,
    checkpoint_as_table,
    measure,
)
from reticent.operators.graph import (
    find_reachable_and_bridges,
    shortest_paths,
    strongly_connected_components,
)
from reticent.operators.joins import fan_out_join, join_through
from reticent.operators.ordering import with_row_number, with_preceding_aggregates
from reticent.operators.overlap import largest_earlier_overlap, find_similar_pairs
from reticent.operators.periods import flags_at, reachable_periods
from reticent.operators.rows import append_rows
from reticent.sources.folders import get_shared_dir, list_subdir_suffixes
from reticent.sources.schemas import TABLES
from reticent.sources.store import Store
from tests.brute_force import bfs_depths
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    money,
    collect_rows,
    table,
)


def test_preceding_aggregates_span_blocks_for_skewed_key(scattered):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 12 + [None] * 5 + list("abcdz")),
            n,
            rng.choice([None, *range(-9, 9)]),
        )
        for n in range(600)
    ]
    df = make_dataframe(scattered, rows, "key string, n bigint, x bigint")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        [F.desc("n")],
        total=("sum", "x"),
        low=("min", "x"),
        high=("max", "x"),
    )

    def build_expected_row(key, n, x):
        preceding = [v for k, m, v in rows if k == key and m > n and v is not None]
        return (
            key,
            n,
            x,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )

    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


def test_global_row_number_uses_multiple_partitions(scattered):
    values = random.Random(2).sample(range(10**6), 4000)
    ranked_df = with_row_number(
        make_dataframe(scattered, [(v,) for v in values], "v bigint"), [], ["v"]
    )
    rows = collect_rows(ranked_df.selectExpr("*", "spark_partition_id()"))
    assert sorted((row_number, v) for v, row_number, _ in rows) == list(
        enumerate(sorted(values), 1)
    )
    assert len({partition_id for *_, partition_id in rows}) > 2


def test_measure_marks_only_small_tables_for_broadcast(spark):
    wide_df = spark.range(40).selectExpr(
        "id", f"array(repeat('x', {MAX_BROADCAST_BYTES // 32})) AS text"
    )
    filtered = measure(wide_df, "id < 3")
    full = measure(wide_df)
    assert (filtered.count, filtered.is_small, full.count, full.is_small) == (
        3,
        True,
        40,
        False,
    )
    assert filtered.rows.count() == 40 and filtered.lookup.count() == 3


@pytest.mark.parametrize(
    "keep",
    [
        checkpoint,
        checkpoint_as_table,
        lambda df: Store(df.sparkSession).write("pairs", df),
    ],
)
def test_cross_join_is_detected_on_materialization(spark, keep):
    with pytest.raises(AssertionError):
        keep(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_measure_in_loop_leaves_no_checkpoint_tables(spark):
    tables_before = list_subdir_suffixes(spark, get_shared_dir(spark), "tables-")
    assert measure(spark.range(5), step=0).rows.count() == 5
    assert (
        list_subdir_suffixes(spark, get_shared_dir(spark), "tables-") == tables_before
    )


def test_fan_out_join_spreads_skewed_key_across_partitions(scattered):
    left = (
        [("hot", n) for n in range(200)]
        + [("tall", n) for n in range(30)]
        + [("a", 0), (None, 0)] * 2
    )
    right = [("hot", n) for n in range(90)] + [
        ("tall", 0),
        ("a", 1),
        ("b", 1),
        (None, 0),
    ]
    joined_df = fan_out_join(
        make_dataframe(scattered, left, "key string, x bigint"),
        measure(make_dataframe(scattered, right, "key string, y bigint")),
        ["key"],
        tile_rows=10,
    )
    rows = collect_rows(joined_df.selectExpr("*", "spark_partition_id()"))
    expected = [
        (a, x, y) for a, x in left for b, y in right if a == b and a is not None
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("few_links", [2, 1000])
def test_join_through_finds_common_links_from_either_side(scattered, few_links):
    rng = random.Random(10)

    def generate_skewed_rows() -> set[tuple[int, int]]:
        return {(int(rng.paretovariate(1)), rng.randrange(20)) for _ in range(120)}

    pairs = generate_skewed_rows()
    left = generate_skewed_rows()
    right = generate_skewed_rows()
    joined_df = join_through(
        make_dataframe(scattered, pairs, "a bigint, b bigint"),
        measure(make_dataframe(scattered, left, "a bigint, via bigint")),
        measure(make_dataframe(scattered, right, "b bigint, via bigint")),
        "via",
        few_links,
    )
    expected = [
        (a, b, v)
        for a, b in pairs
        for v in range(20)
        if (a, v) in left and (b, v) in right
    ]
    assert_same_rows(joined_df.select("a", "b", "via"), expected)


def _create_edges_df(spark, edges):
    return make_dataframe(spark, edges, "src bigint, dst bigint")


def _generate_random_edges(
    seed: int, num_nodes: int, max_edges: int
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param({(n, (n + 1) % 130) for n in range(130)}, id="long cycle"),
        pytest.param(
            {edge for n in range(1, 30) for edge in [(0, n), (n, 0), (n, -n)]}, id="hub"
        ),
        pytest.param(
            {(-n, 0) for n in range(1, 40)}
            | {(max(n - 8, 0), n) for n in range(1, 240)},
            id="long chains behind a hub",
        ),
        pytest.param(_generate_random_edges(3, 40, 55), id="random"),
    ],
)
def test_shortest_paths(spark, edges):
    expected = [
        (start, end, depth)
        for start in {src for src, _ in edges}
        for end, depth in bfs_depths(start, edges).items()
    ]
    assert_same_rows(shortest_paths(_create_edges_df(spark, edges)), expected)


_GRAPH_CASES = {
    "sparse": _generate_random_edges(4, 18, 30),
    "two": _generate_random_edges(5, 18, 30)
    | {(a + 20, b + 20) for a, b in _generate_random_edges(6, 30, 42)},
    "ring with chords": {(n, (n + 1) % 50) for n in range(50)}
    | {(3, 30), (20, 41), (45, 10)},
}


@pytest.mark.parametrize("edges", _GRAPH_CASES.values(), ids=_GRAPH_CASES)
def test_bridges_are_edges_whose_removal_breaks_reachability(spark, edges):
    starts = range(0, 50, 2)
    expected = [
        (start, end, *edge)
        for edge in edges
        for start in starts
        for end in bfs_depths(start, edges).keys()
        - bfs_depths(start, edges - {edge}).keys()
        if end != start
    ]
    starts_df = make_dataframe(spark, zip(starts), "start bigint")
    reachable_df, bridges_df = find_reachable_and_bridges(
        starts_df, _create_edges_df(spark, edges)
    )
    assert_same_rows(
        reachable_df, [(s, end) for s in starts for end in {s, *bfs_depths(s, edges)}]
    )
    assert_same_rows(bridges_df.select("start", "node", "edge.*"), expected)


@pytest.mark.parametrize("edges", _GRAPH_CASES.values(), ids=_GRAPH_CASES)
def test_strongly_connected_components_group_mutually_reachable_nodes(spark, edges):
    reachable = {node: bfs_depths(node, edges) for node in range(50)}
    expected = {
        (a, b) for a in reachable for b in reachable[a] if a != b and a in reachable[b]
    }
    components = collect_rows(
        strongly_connected_components(_create_edges_df(spark, edges))
    )
    assert {
        (a, b) for a, x in components for b, y in components if a != b and x == y
    } == expected


def test_connected_components_on_long_paths_and_large_star(scattered):
    path = random.Random(3).sample(range(1000, 1300), 300)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(300)),
        (7, 7),
        (400, 400),
    ]
    edges += [(5000, n) for n in range(2000, 2500)] * 2
    expected = [(n, 0) for n in range(1, 301)] + [(n, 1000) for n in range(1001, 1300)]
    expected += [(n, 2000) for n in (*range(2001, 2500), 5000)]
    assert_same_rows(connected_components(_create_edges_df(scattered, edges)), expected)


def test_reachable_periods_are_merged_and_match_point_in_time_reachability(spark):
    rng = random.Random(11)
    edges = [
        (
            *edge,
            start := rng.randrange(20),
            rng.choice([None, start + rng.randint(1, 12)]),
        )
        for edge in [
            *_generate_random_edges(7, 14, 30),
            *((n, (n + 1) % 14) for n in range(14)),
        ]
        * 2
    ]
    reachable = {
        (src, dst, minute)
        for minute in range(40)
        for src in range(14)
        for dst in bfs_depths(
            src, [e[:2] for e in edges if e[2] <= minute < (e[3] or 40)]
        )
        if dst != src
    }
    expected = []
    for src, dst, start in (
        r for r in reachable if (*r[:2], r[2] - 1) not in reachable
    ):
        end = next(
            (at(m) for m in range(start, 40) if (src, dst, m) not in reachable), None
        )
        expected.append((src, dst, at(start), end))
    temporal_edges = [
        (src, dst, at(start), end and at(end)) for src, dst, start, end in edges
    ]
    schema = "src bigint, dst bigint, valid_from timestamp, valid_to timestamp"
    assert_same_rows(
        reachable_periods(make_dataframe(spark, temporal_edges, schema)), expected
    )


@pytest.mark.parametrize("max_joined", [0, 10, 1000])
def test_flags_at_join_and_sweep_strategies_match(scattered, max_joined):
    rng = random.Random(6)
    periods = []
    for _ in range(70):
        start = rng.randrange(200)
        end = None if rng.random() < 0.03 else at(start + rng.randint(1, 6))
        periods.append((rng.choice("aaaaaaaabc"), rng.random() < 0.3, at(start), end))
    points = [
        (n, rng.choice(["a", "a", "b", "d", None]), at(rng.randrange(210)))
        for n in range(400)
    ]
    result_df = flags_at(
        make_dataframe(scattered, points, "n bigint, key string, ts timestamp"),
        make_dataframe(
            scattered,
            periods,
            "key string, flag boolean, valid_from timestamp, valid_to timestamp",
        ),
        ["key"],
        "flag",
        max_joined,
    )

    def get_active_flags(key, ts):
        return {
            f
            for k, f, start, end in periods
            if k == key and start <= ts < (end or at(999))
        }

    expected = {
        (n, key, ts, flag)
        for n, key, ts in points
        for flag in get_active_flags(key, ts) or [None]
    }
    assert set(collect_rows(result_df)) == expected


def _generate_skewed_sets(seed: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    sets = []
    for _ in range(60):
        base = {int(rng.paretovariate(0.6)) for _ in range(rng.randint(1, 25))}
        sets += [base ^ set(rng.sample(range(60), rng.randint(0, 2))) for _ in range(3)]
    return {
        n: elements
        for n, elements in enumerate(rng.sample(sets, len(sets)))
        if elements
    }


def _members(spark, sets):
    return make_dataframe(
        spark,
        [(n, x) for n, xs in sets.items() for x in xs],
        "set_id bigint, element bigint",
    )


def _generate_sets_with_frequent_elements(seed: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    return {n: set(rng.sample(range(30), 10)) for n in range(500)}


@pytest.mark.parametrize(
    "sets, rare_degree, block_sets",
    [
        pytest.param(_generate_skewed_sets(7), 2, 16, id="hot elements in many tiles"),
        pytest.param(_generate_skewed_sets(7), 32, 1024, id="hot elements"),
        pytest.param(
            _generate_sets_with_frequent_elements(7), 32, 64, id="only popular elements"
        ),
    ],
)
def test_largest_earlier_overlap_is_exact(spark, sets, rare_degree, block_sets):
    overlaps = {
        a: max((len(sets[a] & sets[b]) for b in sets if b < a), default=0) for a in sets
    }
    result_df = largest_earlier_overlap(_members(spark, sets), rare_degree, block_sets)
    assert_same_rows(
        result_df, [(a, overlap) for a, overlap in overlaps.items() if overlap]
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_find_similar_pairs_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    sets = _generate_skewed_sets(8)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] - sets[b]), len(sets[b] - sets[a]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert_same_rows(find_similar_pairs(_members(spark, sets), threshold), expected)


def _generate_small_equation_systems() -> list[list[set[int]]]:
    rng, systems = random.Random(9), []
    for system_id in range(25):
        unknowns = range(100 * system_id, 100 * system_id + rng.randint(4, 8))
        sizes = [rng.randint(2, 4) for _ in range(rng.randint(2, 7))]
        systems.append([set(rng.sample(unknowns, size)) for size in sizes])
    return systems


def _create_terms_df(spark, systems):
    equations = (
        (100 * s + n, xs)
        for s, system in enumerate(systems)
        for n, xs in enumerate(system)
    )
    rows = [
        (equation_id, unknown)
        for equation_id, unknowns in equations
        for unknown in unknowns
    ]
    return make_dataframe(spark, rows, "equation bigint, unknown bigint")


def test_append_rows_fills_missing_columns_with_defaults_or_nulls(spark):
    existing_df = make_dataframe(
        spark, [(1, "a", 5)], "key bigint, text string, n bigint"
    )
    result_df = append_rows(
        existing_df,
        make_dataframe(spark, [(2,)], "key bigint"),
        {"n": F.expr("key * 10")},
    )
    assert_same_rows(result_df, [(1, "a", 5), (2, None, 20)])
    with pytest.raises(ValueError, match="no column named other"):
        append_rows(existing_df, make_dataframe(spark, [(2,)], "other bigint"))


def test_reports_first_constraint_violation_per_row(spark):
    salary = money(1)
    cases = [
        ((1, "𝔸" * 100, salary, None, " " * 50), None),
        ((2, "", salary), "duplicate_key"),
        ((2, None, salary), "null_name"),
        ((None, "a", salary), "null_key"),
        ((None, "b", salary), "null_key"),
        ((3, "c", None), "null_salary"),
        ((4, "d" * 101, salary), "long_name"),
        ((5, "e", salary, None, " " * 51), "long_title"),
    ]
    validated_df = with_broken_rule(
        table(spark, "employees", [row for row, _ in cases]), TABLES["employees"]
    )
    assert_same_rows(
        validated_df.select("full_name", "broken_rule"),
        [(row[1], rule) for row, rule in cases],
    )
