"""Test the DataFrame operators against plain Python reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from starword.operators import aggregates, ordered, ranking
from starword.operators.graphs import connected_components, iterate
from starword.operators.joins import (
    LOOKUP_TYPES,
    RepeatedLookup,
    alternating_lookups,
    lookup_join,
)
from starword.operators.skew import SALT, Lanes
from starword.operators.tiles import tiled_self_join, with_large_group_size
from starword.operators.unseen import top_k_unseen
from tests.support import (
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    get_physical_plan,
    collect_tuples,
)

HOT_KEY = 7


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third each of identical rows, null keys and uniform keys."""
    bucket, row_id = col("id") % 3, col("id")
    key = when(bucket == 0, HOT_KEY).when(bucket == 1, row_id % 1000)
    value = when(bucket == 0, 0).otherwise(row_id)
    return spark.range(0, 60_000, numPartitions=16).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def table(spark):
    rows = [(key, f"row {key}") for key in [None, *range(500)]]
    return create_df(spark, rows, "key int, name string")


def test_lookup_join_broadcasts_small_table(facts, table):
    plan = get_physical_plan(lookup_join(facts, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", LOOKUP_TYPES)
def test_salted_lookup_join_matches_plain_join(facts, table, how):
    joined_df = lookup_join(facts, table, ["key"], how)
    assert SALT in get_physical_plan(joined_df)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(facts.join(table, "key", how))
    )


def test_salting_splits_duplicates_and_null_keys_and_replicates_only_hot_keys(
    facts, table
):
    salting = Lanes.measure(facts, ["key"])
    sizes = [
        size
        for *_, size in collect_tuples(
            salting.split(facts).groupBy(*salting.columns).count()
        )
    ]
    assert max(sizes) < facts.count() / 8
    replica_counts = Counter(key for key, *_ in collect_tuples(salting.copy(table)))
    assert {key for key, count in replica_counts.items() if count > 1} == {
        HOT_KEY,
        None,
    }


def test_uniform_keys_are_not_salted(spark):
    assert Lanes.measure(spark.range(50_000), ["id"]).columns == ["id"]


def test_lookup_join_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError, match="not 'full'"):
        lookup_join(facts, table, ["key"], "full")


def test_repeated_lookup_shuffles_only_lookup_table(spark, facts):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with RepeatedLookup(facts, ["key"]) as lookup:
        joined_df = lookup.join(lookup_df)
        assert (
            "Exchange" not in get_physical_plan(joined_df).split("InMemoryTableScan")[0]
        )
        assert Counter(collect_tuples(joined_df)) == Counter(
            collect_tuples(facts.join(lookup_df, "key"))
        )


def test_iterate_recovers_from_loss_of_all_executors(spark, facts):
    sizes = dict(collect_tuples(facts.filter("key < 10").groupBy("key").count()))
    with RepeatedLookup(facts, ["key"]) as lookup:

        def multiply_by_size(state_df):
            simulate_executor_loss(spark)
            return lookup.join(state_df).groupBy("key").agg(F.sum("n").alias("n"))

        initial_df = create_df(
            spark, [(key, 1) for key in sizes], "key bigint, n bigint"
        )
        cubes_df = iterate(initial_df, multiply_by_size, times=3, checkpoint_every=2)
    simulate_executor_loss(spark)
    assert_same_rows(cubes_df, [(key, size**3) for key, size in sizes.items()])


@pytest.mark.parametrize(
    ("numbers_per_key", "is_broadcast"), [(1, True), (10**6, False)]
)
def test_alternating_lookups_broadcast_only_small_tables(
    spark, numbers_per_key, is_broadcast
):
    facts_df = spark.range(600).selectExpr("id % 6 AS movie", "id % 100 AS user")
    movies_df = spark.range(3).toDF("movie")
    users_df = spark.range(10).toDF("user")
    with alternating_lookups(facts_df, "movie", "user", numbers_per_key) as (
        join_movies,
        join_users,
    ):
        assert (
            "Broadcast" in get_physical_plan(join_movies(movies_df))
        ) == is_broadcast
        assert_same_rows(
            join_movies(movies_df), collect_tuples(facts_df.join(movies_df, "movie"))
        )
        assert_same_rows(
            join_users(users_df), collect_tuples(facts_df.join(users_df, "user"))
        )


def test_last_record_per_key_preserves_null_values(spark):
    rows = [(1, 1, "old"), (5, 1, None), (2, 2, "only"), (9, None, "no key")]
    records_df = create_df(spark, rows, "line_no int, key int, value string")
    latest_df = aggregates.last_record_per_key(records_df, "key", "line_no")
    assert_same_rows(latest_df, [(1, None), (2, "only")])


def test_rows_at_max_keeps_all_ties(spark):
    rows = [
        ("a", "x", 3),
        ("a", "y", 3),
        ("a", "z", 1),
        (None, "x", 2),
        ("b", "x", None),
    ]
    counts_df = create_df(spark, rows, "team string, name string, n int")
    assert_same_rows(ranking.rows_at_max(counts_df, "n"), rows[:2])
    assert_same_rows(
        ranking.rows_at_max(counts_df, "n", ["team"]), [*rows[:2], rows[3]]
    )


def test_top_k_breaks_ties_and_limits_before_shuffle(spark):
    ids_df = spark.range(0, 100, numPartitions=4)
    scored_df = ids_df.selectExpr("id % 2 AS team", "id", "least(id, 50) AS n")
    top_df = ranking.top_k_per_group(scored_df, ["team"], "n", 2, "id")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_same_rows(
        top_df, [(0, 50, 50, 1), (0, 52, 50, 2), (1, 51, 50, 1), (1, 53, 50, 2)]
    )


def test_order_by_count_breaks_ties_by_code_point(spark):
    rows = [("z", 9), (None, 2), ("Z", 2), ("a", 2), ("é", 2), ("b", 1)]
    counts_df = create_df(spark, reversed(rows), "word string, n int")
    assert collect_tuples(ranking.order_by_count(counts_df, "n", "word")) == rows


@pytest.mark.usefixtures("many_partitions")
class TestOrderedGroups:
    GROUPS = {
        "hot": list(range(0, 600, 2)),
        None: list(range(90)),
        "one": [5],
        "two": [8, 9],
    }

    @pytest.fixture
    def rows(self, spark):
        pairs = [
            (key, value) for key, values in self.GROUPS.items() for value in values
        ]
        random.Random(1).shuffle(pairs)
        return create_df(spark, pairs, "key string, value bigint")

    def test_row_numbers_span_range_partitions(self, rows):
        expected = [
            (key, value, row_number)
            for key, values in self.GROUPS.items()
            for row_number, value in enumerate(reversed(values), 1)
        ]
        assert_same_rows(
            ordered.with_row_number(rows, ["key"], [desc("value")], "n"), expected
        )

    def test_running_totals_span_range_partitions(self, rows):
        expected = [
            (key, value, sum(values[: index + 1]), sum(values))
            for key, values in self.GROUPS.items()
            for index, value in enumerate(values)
        ]
        assert_same_rows(
            ordered.with_running_totals(rows, ["key"], ["value"], ["value"]), expected
        )

    def test_consecutive_pairs_span_range_partitions(self, rows):
        expected = [
            (key, *pair)
            for key, values in self.GROUPS.items()
            if key
            for pair in pairwise(values)
        ]
        assert_same_rows(
            ordered.consecutive_pairs(rows, ["key"], ["value"], "value"), expected
        )


def test_top_k_unseen_skips_fully_seen_pages(spark):
    rankings = {"up": list(range(30)), "down": list(range(29, 9, -1))}
    team_by_person = {
        "new": "up",
        "most": "up",
        "all": "down",
        "gaps": "down",
        "lost": "nowhere",
    }
    seen = {
        "most": range(28),
        "all": range(40),
        "gaps": [29, 29, 28, 26, 25, 24, 23, 22, 3],
    }
    rank_rows = [
        (team, item, n) for team in rankings for n, item in enumerate(rankings[team], 1)
    ]
    seen_rows = [(person, item) for person in seen for item in seen[person]]
    actual_df = top_k_unseen(
        create_df(spark, team_by_person.items(), "person string, team string"),
        create_df(spark, rank_rows, "team string, item int, rank bigint"),
        create_df(spark, seen_rows, "person string, item int"),
        3,
        person="person",
        group="team",
        item="item",
        page_size=4,
    )
    expected = {"new": [0, 1, 2], "most": [28, 29], "gaps": [27, 21, 20]}
    assert_same_rows(
        actual_df.select("person", "item", "place"),
        [
            (p, item, rank)
            for p, items in expected.items()
            for rank, item in enumerate(items, 1)
        ],
    )


def test_tiled_self_join_emits_each_pair_once(spark):
    groups = {"large": range(40), "small": range(3), "single": range(1)}
    rows = [(key, member) for key, members in groups.items() for member in members]
    sized_df = with_large_group_size(
        create_df(spark, rows, "key string, member int"), ["key"], above=8
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert_same_rows(
        tiled_self_join(sized_df, ["key"], "member", tile_side=8), expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = range(200)
    star = range(1000, 1050)
    pair = [-5, -6]
    edges = [
        *pairwise(chain),
        *[(1025, leaf) for leaf in star],
        pair,
        pair[::-1],
        (77_777, 77_777),
    ]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(pair), set(star), set(chain)]
    assert all(component in nodes for component, nodes in members.items())
