"""Select each user's top-k unseen items from a ranking shared by their group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
)

from starword.operators.joins import lookup_join
from starword.operators.ranking import top_k_per_group
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.sizing import fits_broadcast

PAGE_SIZE = 1024


def top_k_unseen(
    users: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    k: int,
    *,
    person: str,
    group: str,
    item: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return, for each user, the ``k`` top-ranked items of their group that they have not seen.

    ``person``, ``group`` and ``item`` name the key columns. ``users`` maps each user to one group,
    ``ranking`` has a 1-based ``rank`` for each group's items, and ``seen`` holds user-item pairs.
    The result has the user key, the ranking's columns and ``place``. The inputs are read more than
    once, so materialize them.

    Users are never joined to a full ranking. A user who has seen n items only needs the first
    n + k ranks, so the work is linear in the input. Those ranks are scanned in pages, which keeps
    the arrays small even for a user who has seen every item.
    Ranks that no user can reach, and the ``seen`` rows for their items, are pruned from all joins.
    """
    max_seen_count = seen.groupBy(person).count().agg(F.max("count")).first()[0] or 0
    ranking = materialize_to_parquet(ranking.filter(col("rank") <= max_seen_count + k))
    candidate_items = materialize_to_parquet(ranking.select(item).distinct())
    seen_candidates = materialize_to_parquet(
        lookup_join(seen.select(person, item), candidate_items, [item], "left_semi")
    )
    seen_by_group = lookup_join(seen_candidates, users.select(person, group), [person])
    seen_ranks = lookup_join(
        seen_by_group, ranking.select(group, item, "rank"), [group, item]
    )
    page_index = floor((col("rank") - 1) / page_size).alias("page")
    seen_by_page = materialize(
        seen_ranks.groupBy(person, page_index).agg(collect_set("rank").alias("taken"))
    )

    seen_counts = seen_by_page.groupBy(person).agg(
        F.sum(size("taken")).alias("num_seen")
    )
    last_page = floor((coalesce("num_seen", lit(0)) + k - 1) / page_size)
    pages = users.join(seen_counts, person, "left").select(
        person, group, explode(sequence(lit(0), last_page)).alias("page")
    )

    excluded_ranks = coalesce("taken", array())
    page_start = col("page") * page_size
    scan_size = least(size(excluded_ranks) + k, lit(page_size))
    unseen_ranks = array_except(
        sequence(page_start + 1, page_start + scan_size), excluded_ranks
    )
    unseen = pages.join(seen_by_page, [person, "page"], "left").select(
        person, group, explode(F.slice(unseen_ranks, 1, k)).alias("rank")
    )
    top_unseen = top_k_per_group(unseen, [person], -col("rank"), k, "rank")
    if not fits_broadcast(ranking):
        # The top ranks are hot keys. Materialize so that detecting them does not rerun the scan.
        top_unseen = materialize(top_unseen)
    return lookup_join(top_unseen, ranking, [group, "rank"]).drop("rank")
