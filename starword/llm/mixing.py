"""Mix data sources according to target weights, using DataFrame functions only.

Each source gets a token budget. It is repeated for as many full epochs as fit, followed by a
partial epoch that uses exactly the remaining budget. Documents are ordered by a hash of their ID,
so the partial epoch is a reproducible random sample.

Only IDs and sizes are sorted. This yields one cutoff key per source, which is then compared with
each document's key, so the texts do not have to be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from starword.llm.joins import skew_aware_join, unpack_row
from starword.llm.texts import text_digest
from starword.operators.ordered import with_row_number, with_running_totals
from starword.runtime.scratch import materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in name order with nulls last."""
    sources_df = docs.select("source").distinct()
    numbered_df = with_row_number(sources_df, [], [asc_nulls_last("source")], "place")
    cycle_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", lit(list(map(float, weight_cycle)))[cycle_index].alias("weight")
    )


def allocate_tokens(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens each (``doc_id``, ``source``, ``size``) row contributes to the mix.

    The total budget, ``share`` times the total token count, is split across sources by ``weight``.
    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    others by weight. Adds ``source_size``, the source's ``target``, and ``taken``, the row's token
    count across all epochs. Per source, ``taken`` sums to the rounded target, and at most one row
    is partially included.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for one source are summed. A null size is treated as 0. Every row
    counts, including duplicates and rows with a null ID; rows with the same ID are allocated
    consecutively. Other columns are preserved unless they have the same name as an added column.
    Empty input gives empty output.
    """
    size = greatest(col("row.size").cast("long"), lit(0))
    allocated_df = _allocate(docs, size, weights_df, share, max_epochs, seed)
    return unpack_row(
        allocated_df, {name: col(name) for name in ("source_size", "target", "taken")}
    )


def mix_documents(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset, with one row per document and ``epoch``, counting words as tokens.

    The document that exhausts a source's budget has its ``text`` truncated after the last allocated
    word. Null and blank texts have no words and are dropped. Otherwise see ``allocate_tokens``.
    """
    allocated_df = _allocate(
        docs, word_count("row.text"), weights_df, share, max_epochs, seed
    )
    epochs = sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    # Avoid filtering on ``taken``: Spark would rewrite the filter to count the words several times.
    exploded_df = allocated_df.withColumn(
        "epoch", explode(when(col("taken") > 0, epochs))
    )
    remaining = col("taken") - col("epoch") * col("size")
    truncated_text = array_join(
        F.slice(split("row.text", WORD_END_PATTERN), 1, remaining.cast("int")), ""
    )
    text = when(remaining >= col("size"), col("row.text")).otherwise(truncated_text)
    return unpack_row(exploded_df, {"text": text, "epoch": col("epoch")})


def _allocate(
    docs: DataFrame,
    size: Column,
    weights_df: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return each input ``row`` with its ``size``, its source's budget columns and ``taken``."""
    if share < 0 or max_epochs < 1:
        raise ValueError("share cannot be negative, and max_epochs is at least 1")
    key = xxhash64(lit(seed), "doc_id").alias("key")
    df = docs.select(struct("*").alias("row"), _source_key().alias("source"), key)
    agg_exprs = [F.sum(size).alias("size"), count("*").alias("rows")]
    sizes_df = materialize_to_parquet(df.groupBy("source", "key").agg(*agg_exprs))
    cutoffs_df = _add_cutoff_keys(
        sizes_df, _compute_source_budgets(sizes_df, weights_df, share, max_epochs)
    )

    df = skew_aware_join(df, cutoffs_df, "source", "source_rows")
    is_at_cutoff = col("key").eqNullSafe(col("cut_key"))
    remainder_df = _allocate_remainder(
        df.filter(is_at_cutoff).withColumn("size", size)
    ).drop("size")
    df = df.filter(~is_at_cutoff).unionByName(remainder_df, allowMissingColumns=True)
    size_if_before_cutoff = when(col("key") < col("cut_key"), col("size")).otherwise(0)
    allocated_tokens = col("epochs") * col("size") + coalesce(
        "last_epoch", size_if_before_cutoff
    )
    return df.withColumn("size", size).withColumn("taken", allocated_tokens)


def _source_key() -> Column:
    """Build a fixed-width, non-null join key that distinguishes null from empty sources."""
    return text_digest(concat(lit("="), col("source").cast("string")))


def _compute_source_budgets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a token ``remainder``."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    keyed_weights_df = weights_df.select(
        _source_key().alias("source"), weight.alias("weight")
    )
    sources_df = materialize_to_parquet(
        sizes_df.unionByName(keyed_weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("rows").alias("source_rows"),
            coalesce(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_rows") > 0)
        .withColumn("limit", col("source_size") * max_epochs)
    )
    total_budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    target = least(
        col("limit").cast("double"),
        col("weight") * _water_filling_level(sources_df, total_budget),
    )
    return sources_df.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    ).select(
        "source",
        "source_size",
        "source_rows",
        "target",
        expr("budget div greatest(source_size, 1)").alias("epochs"),
        expr("budget % greatest(source_size, 1)").alias("remainder"),
    )


def _water_filling_level(sources_df: DataFrame, total_budget: float) -> float:
    """Return the tokens per unit of weight at which the capped allocations sum to the budget.

    Sources saturate in ascending order of limit / weight. Assuming that the first k are saturated
    and splitting the remaining budget among the others never overestimates the level, and is exact
    for the correct k. The result is therefore the maximum over all k, with no iteration needed.
    """
    active_df = sources_df.filter(col("weight") > 0)
    reverse_saturation_order = [desc(col("limit") / col("weight")), "source"]
    cumulative_df = with_running_totals(
        active_df, [], reverse_saturation_order, ["limit", "weight"]
    )
    saturated_tokens = col("limit_overall") - col("limit_so_far")
    return (
        cumulative_df.agg(
            F.max((total_budget - saturated_tokens) / col("weight_so_far"))
        ).first()[0]
        or 0.0
    )


def _add_cutoff_keys(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Add the key at which each source's partial epoch ends and the tokens left for that key."""
    cumulative_df = with_running_totals(
        sizes_df.drop("rows"), ["source"], ["key"], ["size"]
    )
    remaining = col("remainder") - (col("size_so_far") - col("size"))
    cutoffs_df = (
        skew_aware_join(cumulative_df, budgets_df, "source", "source_rows")
        .filter(remaining.between(1, col("size")))
        .select("source", col("key").alias("cut_key"), remaining.alias("cut_tokens"))
    )
    return materialize_to_parquet(budgets_df.join(cutoffs_df, "source", "left"))


def _allocate_remainder(df: DataFrame) -> DataFrame:
    """Allocate leftover tokens to the cutoff rows: one per source, unless its ID is duplicated."""
    indexed_df = df.withColumn("place", monotonically_increasing_id())
    order_by = ["size", xxhash64(col("row").cast("string")), "place"]
    cumulative_df = with_running_totals(
        materialize_to_parquet(indexed_df), ["source"], order_by, ["size"]
    )
    remaining = col("cut_tokens") - (col("size_so_far") - col("size"))
    last_epoch_tokens = greatest(least("size", remaining), lit(0))
    return cumulative_df.select(*df.columns, last_epoch_tokens.alias("last_epoch"))
