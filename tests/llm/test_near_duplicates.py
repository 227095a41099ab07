"""Test near-duplicate grouping against a brute-force, all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starword.llm import components, crowds, joins, queries
from starword.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starword.llm.shingles import SimilarityConfig
from tests.conftest import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_document_rows,
    reference_duplicate_groups,
    apply_random_edits,
    generate_text,
    shingles,
    write_table,
)
from tests.support import (
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    collect_tuples,
)

GROUPED_TEXT_SCHEMA = "node bigint, text string, group bigint"


def expected_rows(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    groups = reference_duplicate_groups(texts, threshold_pct)
    return [
        (n, len(shingles(texts[n])), group, n == group)
        for n, group in enumerate(groups)
    ]


def test_groups_match_reference_on_sample_edge_case_and_borderline_documents(
    spark, tmp_path
):
    base = generate_text(1, 104).split()
    chain = generate_text(2, 400).split()
    long_text = generate_text(3, 30_000)
    texts = [
        row[1] for row in read_sample_rows("sf0.001", "documents")
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        " ".join(base),
        " ".join(base[:89]),
        " ".join(base[16:]),
        long_text,
        apply_random_edits(long_text, 400, 1),
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 200, 15)]
    texts += ["Two  WORDS", "two\nwords", "two words more", "\u00c4 b", "\u00e4 b"]
    texts += ["a " * 6, "a " * 9]
    result_df = queries.near_duplicates(
        spark, write_table(tmp_path, to_document_rows(texts))
    )
    assert_same_rows(result_df, expected_rows(texts, 85))


@pytest.mark.usefixtures("no_broadcast")
def test_small_tiles_preserve_edges_in_large_clusters_without_a_hub(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_BYTES", 100_000)
    original = generate_text(1, 150)
    shared_passage = generate_text(2, 80)
    texts = [
        apply_random_edits(original, 2 + seed % 3, seed) for seed in range(400)
    ] + [generate_text(3, 50)] * 300
    texts += [
        f"{shared_passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(200)
    ]
    random.Random(1).shuffle(texts)
    result_df = near_duplicate_groups(
        create_df(spark, enumerate(texts), TEXT_SCHEMA), SimilarityConfig(85)
    )
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected_rows(texts, 85))


def test_prefix_filter_prunes_texts_that_only_share_boilerplate(spark):
    rows = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 15)}", n) for n in range(1, 200)
    ]
    assert crowds._prefix_filter_edges(
        create_df(spark, rows, GROUPED_TEXT_SCHEMA), SimilarityConfig(85)
    ).isEmpty()


def test_tiles_pair_largest_group_with_other_groups_but_not_itself(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_BYTES", 100 * crowds.TEXT_OVERHEAD_BYTES)
    rows = [(node, "", min(node, 5)) for node in range(2005)]
    tiles_df = crowds._assign_tiles(
        create_df(spark, rows, GROUPED_TEXT_SCHEMA).withColumn("crowd", lit(0))
    )
    sizes = [
        size for *_, size in collect_tuples(tiles_df.groupBy("low", "high").count())
    ]
    assert len(sizes) == 20 and sum(sizes) == 2000 + 20 * 5 and max(sizes) < 150


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_keeps_exactly_one_row_per_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    texts = [generate_text(seed, 100) for seed in range(120)]
    expected = [
        (1, texts[0], "a"),
        (1, texts[1], "b"),
        (5, texts[2], "c"),
        (None, texts[3], "d"),
    ]
    expected += [(7, None, "e"), (7, None, "e"), (8, " ", "f"), (9, " ", "g")]
    expected += [(n, texts[n], "h") for n in range(10, 120)]
    duplicates = [
        expected[0],
        expected[3],
        (2, apply_random_edits(texts[0], 1, 1), "x"),
        (None, texts[2].upper(), "x"),
    ]
    duplicates += [(n + 1000, texts[n], "x") for n in range(10, 60)]
    docs_df = create_df(
        spark, duplicates + expected, "doc_id bigint, text string, digest string"
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)


@pytest.mark.parametrize("max_task_edges", [10, 1000])
def test_distributed_and_single_task_plans_find_same_components(
    spark, monkeypatch, max_task_edges
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", max_task_edges)
    nodes = random.Random(1).sample(range(1000), 30)
    edges = [*zip(nodes[:19], nodes[1:20]), *[(node, nodes[20]) for node in nodes[20:]]]
    labels = dict(
        collect_tuples(components.components(create_df(spark, edges, "a long, b long")))
    )
    subsets = nodes[:20], nodes[20:], nodes
    assert [len({labels[node] for node in subset}) for subset in subsets] == [1, 1, 2]


def test_half_key_collision_rate_matches_lsh_banding_assumption():
    config = SimilarityConfig(85)
    texts = [generate_text(seed, 104) for seed in range(500)]
    truncated_texts = [" ".join(text.split()[:89]) for text in texts]
    original_keys, truncated_keys = (
        np.array([half_keys for _, half_keys in config.sketches(pa.array(batch))])
        for batch in (texts, truncated_texts)
    )
    matches = (original_keys == truncated_keys).sum(axis=1)
    collision_prob = 0.85**4
    assert config.halves == 24 and matches.min() >= 2
    assert matches.mean() == pytest.approx(24 * collision_prob, rel=0.03)
    assert matches.var() == pytest.approx(
        24 * collision_prob * (1 - collision_prob), rel=0.2
    )
