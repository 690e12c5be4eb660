"""PageRank centrality of accounts in the payment graph.

Scores are proportional to the solution of ``visits = 1 + inflow``, in which every account passes a
damped fraction of its visits to its recipients. This formulation needs no special handling of
dangling nodes (accounts with no outgoing payments), and so no global sum between iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.operators.metrics import filter_payments
from tallymill.session import clone_session
from tallymill.sources.scratch import Scratch

# Senders with more recipients than this are salted into buckets (``lane``) to spread their edges across tasks.
LINKS_PER_LANE = 100_000
# Sorting this many edges takes about 100 MB per task.
LINKS_PER_TASK = 2_000_000

_PARTITIONS = "spark.sql.shuffle.partitions"
# All iterations have the same plan, so they don't need adaptive execution and can reuse generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def account_pagerank(
    transactions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_lane: int = LINKS_PER_LANE,
) -> DataFrame:
    """Compute each account's PageRank, its stationary probability in a random walk along payments.

    With probability ``damping`` the walk follows one of the current account's outgoing payments;
    otherwise it teleports to a random account. Iteration stops once every score's relative error
    is bounded by ``tolerance``.
    """
    spark = transactions.sparkSession
    loop_session = clone_session(spark, _LOOP_SETTINGS)
    with Scratch(spark) as scratch, Scratch(loop_session) as loop_scratch:
        edges = loop_scratch.save(
            _build_transition_edges(transactions, links_per_lane, scratch)
        )
        edge_count, max_salt_buckets = edges.agg(F.count("*"), F.max("lanes")).first()
        key = ["account"] if max_salt_buckets == 1 else ["account", "lane"]
        loop_session.conf.set(_PARTITIONS, _choose_partition_count(spark, edge_count))

        initial_state = edges.dropna(subset="lanes").select(
            "account", "lanes", F.lit(1.0).alias("visits")
        )
        edges = edges.repartition(*key).sortWithinPartitions(key).persist()
        try:
            scores = _iterate(
                initial_state, edges, key, damping, tolerance, loop_scratch
            )
        finally:
            edges.unpersist()
        return Scratch(spark).save(scores)


def _choose_partition_count(spark: SparkSession, edge_count: int) -> int:
    """Use at most one partition per core until those are full, then scale up to the session's shuffle partitions.

    Each task reports metrics for all earlier iterations in its job. Over dozens of iterations, the
    metrics from many small tasks would be larger than the scores themselves.
    """
    cores = spark.sparkContext.defaultParallelism
    size_based_count = min(
        math.ceil(edge_count / LINKS_PER_TASK), int(spark.conf.get(_PARTITIONS))
    )
    return max(size_based_count, min(cores, 2 + edge_count // LINKS_PER_LANE))


def _build_transition_edges(
    transactions: DataFrame, links_per_lane: int, scratch: Scratch
) -> DataFrame:
    """Build sender-to-recipient edges, weighted by their ``share`` of the sender's payment count.

    Every account also gets a zero-weight self-loop, which keeps it in each iteration's result and
    stores its salt bucket count in ``lanes``.
    """
    pair_counts = scratch.save(
        filter_payments(transactions)
        .filter(F.col("account_number_from") != F.col("account_number_to"))
        .groupBy("account_number_from", "account_number_to")
        .count()
        .toDF("account", "recipient", "payments")
    )
    salt_buckets = F.greatest(F.ceil(F.count("payments") / links_per_lane), F.lit(1))
    accounts = scratch.save(
        union_all(
            [pair_counts, pair_counts.select(F.col("recipient").alias("account"))]
        )
        .groupBy("account")
        .agg(F.sum("payments").alias("sent"), salt_buckets.alias("lanes"))
    )
    # Force a sort-merge join: accounts compress so well that Spark would otherwise broadcast a million rows.
    outgoing_edges = pair_counts.join(accounts.hint("merge"), "account").select(
        "account",
        "recipient",
        F.pmod(F.xxhash64("recipient"), "lanes").alias("lane"),
        (F.col("payments") / F.col("sent")).alias("share"),
    )
    self_loops = accounts.selectExpr(
        "account", "account AS recipient", "0 AS lane", "0 AS share", "lanes"
    )
    return union_all([outgoing_edges, self_loops])


def _iterate(
    state: DataFrame,
    edges: DataFrame,
    key: list[str],
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Iterate until convergence. Cached edges are partitioned by join key, so only summed visits are shuffled."""
    visits = F.col("visits")
    salt_buckets = F.col("lanes")
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    state_aggs = [
        (1 + damping * F.sum(visits * F.col("share"))).alias("visits"),
        F.max(F.when(salt_buckets.isNotNull(), visits)).alias("before"),
        F.max(salt_buckets).alias("lanes"),
    ]
    while True:
        for _ in range(math.ceil(1 / (1 - damping))):
            if "lane" in key:
                state = state.withColumn("lane", exploded_salts)
            contributions = edges.join(
                state.selectExpr(*key, "visits").hint("merge"), key
            )
            state = (
                contributions.groupBy("recipient")
                .agg(*state_aggs)
                .withColumnRenamed("recipient", "account")
            )
        state = scratch.save(state)
        stats = _compute_convergence_stats(state)
        if not stats.accounts or _error_bound(stats, damping) <= tolerance:
            return state.select("account", visits / stats.total).toDF(
                "account_number", "score"
            )
        # Rescaling the inflow so that the changes sum to zero removes the slowest-decaying error term.
        state = state.withColumn("visits", 1 + (visits - 1) / (1 - stats.mean_change))


def _compute_convergence_stats(state: DataFrame) -> Row:
    change = F.col("visits") - F.col("before")
    relative_change = change / F.col("before")
    return state.agg(
        F.count("*").alias("accounts"),
        F.sum("visits").alias("total"),
        F.avg(change).alias("mean_change"),
        F.min(change).alias("least_change"),
        F.max(change).alias("greatest_change"),
        F.max(F.abs(relative_change)).alias("relative_change"),
    ).first()


def _error_bound(stats: Row, damping: float) -> float:
    """Return an upper bound on any score's relative error, given the last iteration's changes.

    The previous visits are exact for a walk whose teleport weight for each account is 1 minus its
    change, so the range of the changes bounds the error. That bound is loose when hubs have
    millions of visits. In that case the relative change, times the maximum mean number of steps
    that visits take to reach an account, is tighter.
    """
    mean_steps = math.log((1 - damping) / stats.accounts, damping) + 1 / (1 - damping)
    relative_change_bound = 2 * stats.relative_change * mean_steps
    if stats.greatest_change >= 1:
        return relative_change_bound
    range_bound = (stats.greatest_change - stats.least_change) / (
        1 - stats.greatest_change
    )
    return min(range_bound, relative_change_bound)
