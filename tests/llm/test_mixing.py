"""Test that mixing meets each source's token budget exactly and samples deterministically."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from starword.llm import joins, queries
from starword.llm.mixing import allocate_tokens, mix_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words, write_table
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            s: remaining * weights[s] / sum(weights[o] for o in uncapped)
            for s in uncapped
        }
        newly_capped = {s: 3 * sizes[s] for s in uncapped if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_redistributes_targets_until_none_exceeds_three_epochs(spark, tmp_path):
    counts = {
        "hot": 300,
        "B": 2,
        "a": 9,
        "": 25,
        "\uffff": 60,
        "\U0001f600": 1,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 1 + n % 40), None, source, None)
        for n, source in enumerate(sources)
    ]
    rows += [(-1 - n, text, None, "a", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None, "hot", None),
        (1000, None, None, "blank", None),
        *rows[:20],
    ]
    result = queries.source_mix(spark, write_table(tmp_path, rows))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(result)
    )

    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )
    result = result.collect()
    expected = [
        (row[0], len(words(row[1])), sizes[row[3]], float(targets[row[3]]))
        for row in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in result)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % max(row.size, 1) > 0 for row in source_rows) <= 1


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_allocates_tokens_in_hash_order_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 1)
    rng = random.Random(1)
    rows = [(n, "hot" if n % 3 else f"s{n % 2}", rng.randrange(50)) for n in range(900)]
    weights_df = create_df(
        spark, [("hot", 1.0), ("s0", 0.5), ("s0", 0.5), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    sort_key = xxhash64(lit(0), "doc_id")
    docs_df = (
        create_df(spark, rows, SIZE_SCHEMA).repartition(5).withColumn("key", sort_key)
    )
    allocations = (
        allocate_tokens(docs_df, weights_df, share=0.5).orderBy("key").collect()
    )
    for source in ("hot", "s0", "s1"):
        source_rows = [row for row in allocations if row.source == source]
        remaining = 0 if source == "s1" else int(sum(row[2] for row in rows) / 4 + 0.5)
        expected = Counter()
        for row in source_rows * 3:
            expected[row.doc_id] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert {row.doc_id: row.taken for row in source_rows} == expected


def test_mix_upsamples_and_truncates_texts_with_duplicate_rows(spark):
    rows = [(1, "big", " a\tb  c d ", "x", 7)] * 5 + [(2, "small", "e f\ng", "y", 8)]
    rows += [(3, "small", None, "z", 9)]
    docs_df = create_df(
        spark, rows, "doc_id bigint, source string, text string, Epoch string, size int"
    )
    weights_df = create_df(spark, [("big", 15.0), ("small", 8.0)], WEIGHT_SCHEMA)
    mixed_df = mix_documents(docs_df.repartition(3), weights_df)
    assert mixed_df.columns == ["doc_id", "source", "text", "epoch", "size"]
    # Words are counted once for the rows at the budget cutoff and once for all other rows.
    assert get_physical_plan(mixed_df).count("regexp_extract_all") <= 2
    texts = defaultdict(list)
    for _, source, text, epoch, size in collect_tuples(mixed_df):
        texts[source, size].append((epoch, text))
    assert sorted(texts.pop(("big", 7))) == [(0, " a\tb  c"), *[(0, " a\tb  c d ")] * 3]
    assert sorted(texts.pop(("small", 8))) == [(0, "e f\ng"), (1, "e f\ng"), (2, "e f")]
    assert not texts
