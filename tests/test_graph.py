"""Test graph algorithms against brute-force Python reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.graph import rank
from tallymill.graph.components import account_components, connected_components
from tallymill.graph.rank import account_pagerank
from tallymill.graph.trace import trace_funds
from tallymill.session import clone_session
from tallymill.sources.dataset import Dataset
from tallymill.sources.scratch import Scratch
from tests.support import at, to_multiset, october, transactions, tx


def filter_payments(rows):
    return [
        r
        for r in rows
        if r.status == "done" and min(r.account_number_from, r.account_number_to) > 0
    ]


def links(rows):
    return [
        (row.account_number_from, row.account_number_to)
        for row in filter_payments(rows)
    ]


def make_graph_transactions():
    """Build a hub, long chain, cycle, isolated self-loop and random edges, with timestamp ties and edge cases."""
    rng = random.Random(11)
    chain = [1, *rng.sample(range(1_000, 2_000), 150)]
    rows = [tx(0, at(16, ms=n), *edge) for n, edge in enumerate(zip(chain, chain[1:]))]
    edges = [(1, n) for n in range(2, 40)] + [(n, 2) for n in range(3, 40)] * 2
    edges += [
        (500, 501),
        (501, 502),
        (502, 500),
        (2**62, 2**62),
        (600, 0),
        (0, 601),
        (-1, 602),
    ]
    edges += [(rng.randrange(30, 200), rng.randrange(30, 200)) for _ in range(200)]
    rows += [
        tx(0, at(rng.choice([14, 15, 15, 16]), ms=rng.randrange(4)), *edge)
        for edge in edges
    ]
    rows += [tx(0, at(17), 1, 700, amount=0), tx(0, at(17), 1, 701, status="Done")]
    blocked = [
        (at(15), 1),
        (at(15, "23:00:00"), 1),
        (at(15, "23:00:00"), 2),
        (at(15), 0),
        (at(14), 500),
    ]
    return rows + [tx(0, ts, sender, status="blocked") for ts, sender in blocked]


@pytest.fixture(params=["tangle", "delivered"])
def rows(request, spark, data_dir):
    if request.param == "tangle":
        return make_graph_transactions()
    return Dataset(spark, str(data_dir / "sf0.01")).transactions.collect()


@pytest.mark.usefixtures("tiny_tasks")
def test_connected_components_match_reference(spark, rows):
    components = {}
    for edge in links(rows):
        merged = set(edge).union(*(components.get(account, ()) for account in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (account, min(component), len(component))
        for account, component in components.items()
    ]
    assert to_multiset(account_components(transactions(spark, rows))) == to_multiset(
        expected
    )


def test_skew_join_splits_giant_component_across_tasks(spark, no_broadcasts):
    size_config_keys = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    session = clone_session(
        spark, {f"spark.sql.adaptive.{key}": "10000" for key in size_config_keys}
    )
    star_edges_df = session.range(1, 30_000).select("id", F.lit(0).cast("long"))
    actual = (
        connected_components(star_edges_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in actual}) > 1 and {row[1:3] for row in actual} == {
        (0, 30_000)
    }


def exact_scores(rows):
    accounts = sorted({account for edge in links(rows) for account in edge})
    index = {account: n for n, account in enumerate(accounts)}
    size = len(accounts)
    transitions = np.zeros((size, size))
    for sender, recipient in links(rows):
        transitions[index[recipient], index[sender]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(size, 0.15 / size),
    )
    return dict(zip(accounts, scores))


def test_pagerank_matches_exact_scores(spark, rows):
    # This threshold splits the synthetic graph's hub across salt buckets, but no sender in the delivered dataset.
    edges_per_bucket = 5 if len(rows) < 1_000 else 10_000
    scores = dict(
        account_pagerank(
            transactions(spark, rows), links_per_lane=edges_per_bucket
        ).collect()
    )
    without_self_loops = [
        row for row in rows if row.account_number_from != row.account_number_to
    ]
    assert scores == pytest.approx(exact_scores(without_self_loops), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(("links_per_task", "expected"), [(10_000, 4), (10, 12)])
def test_pagerank_partitions_exceed_cores_only_above_edge_limit(
    spark, monkeypatch, links_per_task, expected
):
    monkeypatch.setattr(rank, "LINKS_PER_LANE", 10)
    monkeypatch.setattr(rank, "LINKS_PER_TASK", links_per_task, raising=False)
    original_iterate = rank._iterate
    partition_counts = []

    def record_partition_count(state, edges_df, *args):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return original_iterate(state, edges_df, *args)

    monkeypatch.setattr(rank, "_iterate", record_partition_count)
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "12"})
    rows = [
        row
        for row in make_graph_transactions()
        if row.account_number_from != row.account_number_to
    ]
    scores = dict(
        account_pagerank(transactions(session, rows), links_per_lane=10).collect()
    )
    assert partition_counts == [expected]
    assert scores == pytest.approx(exact_scores(rows), rel=0.01)


def test_pagerank_avoids_broadcast_joins(spark, monkeypatch, capsys):
    original_save = Scratch.save

    def explain_and_save(scratch, df):
        df.explain()
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    scores_df = account_pagerank(
        transactions(spark, [tx(1, at(1), 1, 2), tx(2, at(1), 2, 1)])
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert to_multiset(scores_df) == to_multiset([(1, 0.5), (2, 0.5)])


def test_trace_funds_matches_reference(spark, rows):
    rows = sorted(rows, key=lambda row: row.transaction_dt)
    reached_at = {}
    for row in rows:
        on_start_day = row.transaction_dt.date() == october(15)
        if on_start_day and row.status == "blocked" and row.account_number_from > 0:
            reached_at.setdefault(row.account_number_from, row.transaction_dt)
    origins = set(reached_at)
    for row in filter_payments(rows):
        ts = row.transaction_dt
        if row.amount > 0 and reached_at.get(row.account_number_from, ts) < ts:
            reached_at[row.account_number_to] = min(
                ts, reached_at.get(row.account_number_to, ts)
            )

    actual_df = trace_funds(transactions(spark, rows), october(15))
    assert len(reached_at) > 150
    assert to_multiset(actual_df) == to_multiset(
        (account, ts, account in origins) for account, ts in reached_at.items()
    )
