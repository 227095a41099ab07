"""Allow or block URLs using character n-gram language models, with DataFrame functions only.

URLs that match a rule take its verdict and serve as labelled data. Two variable-order Markov models
with Witten-Bell smoothing are trained on them, one for allowed URLs and one for blocked URLs. A
URL's score is its log-likelihood ratio, normalized by length. The decision threshold is calibrated
on labelled URLs that are held out from both models.

The models are stored as tables, so they scale with the data. They use only the host and path, since
the scheme, query and fragment say little about a page's content.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from starword.llm.joins import skew_aware_join, unpack_row
from starword.llm.texts import text_digest
from starword.runtime.scratch import materialize_to_parquet

ALLOW, BLOCK = VERDICTS = ("allow", "block")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
START_MARK, END_MARK = "\x02", "\x03"
# Uniform prior probability of a character, the base case of the interpolation.
UNIFORM_PROBABILITY = 1 / 256
# One fold of the labelled URLs is held out for calibration.
NUM_FOLDS = 5
# Calibration histogram: bins per unit of score, with scores clipped to +/- SCORE_RANGE.
BINS_PER_UNIT = 500
SCORE_RANGE = 10


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    max_context: int = 4,
    min_context_count: int = 5,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``score`` and ``verdict``.

    The longest matching rule sets the verdict; ties go to the first rule. If no rule matches, a URL
    is allowed when its score is at least the calibrated threshold. The models use up to
    ``max_context`` characters of context, backing off from contexts seen fewer than
    ``min_context_count`` times across both models. Unless the rules label both allowed and blocked
    URLs, every score is 0 and all unmatched URLs are allowed.

    A URL that is null or lacks ``://`` is scored with an empty host and path. URLs are never
    truncated. Duplicate rows are preserved but count once in training. Other columns are kept,
    unless their names collide with the added ones. Empty input gives empty output.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url_text = coalesce(url, lit(""))
    host = translate(
        regexp_extract(url_text, HOST_AND_PATH_PATTERN, 1),
        UPPER_CASE,
        UPPER_CASE.lower(),
    )
    path = regexp_extract(url_text, HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    address = concat("host", "path")
    parsed = parsed.withColumns(
        {"rule": _longest_matching_rule(rules), "key": text_digest(address)}
    )

    by_address = parsed.groupBy(
        "key", address.alias("address"), col("rule.verdict").alias("label")
    )
    is_held_out = pmod(xxhash64("address"), lit(NUM_FOLDS)) == 0
    addresses = materialize_to_parquet(
        by_address.agg(count("*").alias("pages")).withColumn("held_out", is_held_out)
    )
    scores = materialize_to_parquet(
        _score_addresses(addresses, max_context + 1, min_context_count)
    )
    threshold = _select_threshold(scores.filter("held_out").dropna(subset="label"))

    scored = skew_aware_join(
        parsed, scores.select("key", "pages", "score"), "key", "pages"
    )
    model_verdict = when(col("score") >= threshold, ALLOW).otherwise(BLOCK)
    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "score": col("score"),
        "verdict": coalesce("rule.verdict", model_verdict),
    }
    return unpack_row(scored, added_cols)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(matches_host & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _score_addresses(
    addresses: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Replace each address with its ``score``: the mean log ratio per character and end marker."""
    passthrough_cols = ["key", "label", "held_out", "pages"]
    train_label = when(~col("held_out"), col("label")).alias("taught")
    if addresses.select(train_label).dropna().distinct().count() < len(VERDICTS):
        return addresses.select(*passthrough_cols, lit(0.0).alias("score"))

    padded = concat(lit(START_MARK * (order - 1)), "address", lit(END_MARK))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1)
    ngrams = addresses.select(*passthrough_cols, explode(ngram_array).alias("gram"))
    label_counts = [
        count_if(train_label == verdict).alias(verdict) for verdict in VERDICTS
    ]
    counts = ngrams.groupBy("gram").agg(count("*").alias("uses"), *label_counts)
    log_ratios = materialize_to_parquet(
        _compute_log_ratios(_smoothing_terms(counts, order, min_context_count), order)
    )
    scored = skew_aware_join(ngrams, log_ratios, "gram", "uses")
    # Decimal sums are order-independent, so verdicts do not depend on the partitioning.
    total = F.sum(col("log_ratio").cast("decimal(12, 9)")).cast("double")
    return scored.groupBy(*passthrough_cols).agg((total / count("*")).alias("score"))


def _smoothing_terms(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the terms of P(c | context) = own + rest * P(c | shorter context) for every order.

    Witten-Bell smoothing gives more weight to the shorter context when more distinct characters
    follow the longer one. Each window partition has at most one row per character.
    """
    suffixes = array(
        *[substring("gram", start, order) for start in range(1, order + 1)]
    )
    totals = [F.sum(name).alias(name) for name in ("uses", *VERDICTS)]
    ngrams = counts.withColumn("gram", explode(suffixes)).groupBy("gram").agg(*totals)

    context_window = Window.partitionBy(left("gram", F.length("gram") - 1))
    meets_min_count = (
        F.sum(col(ALLOW) + col(BLOCK)).over(context_window) >= min_context_count
    )
    terms = []
    for verdict in VERDICTS:
        num_distinct = count_if(col(verdict) > 0).over(context_window)
        denominator = when(
            meets_min_count & (num_distinct > 0),
            F.sum(verdict).over(context_window) + num_distinct,
        )
        terms.append(
            coalesce(col(verdict) / denominator, lit(0.0)).alias(f"{verdict}_own")
        )
        terms.append(
            coalesce(num_distinct / denominator, lit(1.0)).alias(f"{verdict}_rest")
        )
    return materialize_to_parquet(ngrams.select("gram", "uses", *terms))


def _compute_log_ratios(terms: DataFrame, order: int) -> DataFrame:
    """Interpolate from unigrams up, and return the allow/block log ratio at the highest order."""
    interpolated = [
        (col(f"{verdict}_own") + col(f"{verdict}_rest") * col(verdict)).alias(verdict)
        for verdict in VERDICTS
    ]
    current = terms.filter(F.length("gram") == 1).withColumns(
        dict.fromkeys(VERDICTS, lit(UNIFORM_PROBABILITY))
    )
    for length in range(2, order + 1):
        lower_order = current.select(col("gram").alias("ending"), *interpolated)
        higher_order = terms.filter(F.length("gram") == length)
        current = higher_order.withColumn("ending", substring("gram", 2, order)).join(
            lower_order, "ending"
        )
    highest_order = current.select("gram", "uses", *interpolated)
    return highest_order.select(
        "gram", "uses", log(col(ALLOW) / col(BLOCK)).alias("log_ratio")
    )


def _select_threshold(held_out: DataFrame) -> float:
    """Return the threshold with the lowest balanced error rate, or 0 if either label is missing.

    Ties go to the threshold closest to 0, where both models give the same likelihood.
    """
    clipped = least(greatest("score", lit(-SCORE_RANGE)), lit(SCORE_RANGE))
    counts = [count_if(col("label") == verdict).alias(verdict) for verdict in VERDICTS]
    bins = sorted(
        held_out.groupBy(floor(clipped * BINS_PER_UNIT)).agg(*counts).collect()
    )
    num_allowed, num_blocked = (
        sum(row[verdict] for row in bins) for verdict in VERDICTS
    )
    candidates, gain = [(0, 0.0)], 0
    for lower_bin, upper_bin in pairwise(bins):
        gain += lower_bin[BLOCK] * num_allowed - lower_bin[ALLOW] * num_blocked
        candidates.append(
            (gain, min(max(0, lower_bin[0] + 1), upper_bin[0]) / BINS_PER_UNIT)
        )
    return max(candidates, key=lambda candidate: (candidate[0], -abs(candidate[1])))[1]
