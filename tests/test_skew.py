"""Test that skew-handling plans for hot keys return the same results as the standard plans."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.operators import skew
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.timeline import SlicedTimeline, Timeline
from tallymill.queries.catalog import QUERIES
from tallymill.reports.risk import suspected_double_payments
from tallymill.session import create_local_df
from tests.support import to_multiset, run_sql, transactions, tx


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    non_hot_df, hot_df = skew.find_hot_keys(
        skew.sample_for_hot_keys(df), ["key"]
    ).split(df)
    assert to_multiset(hot_df.distinct()) == to_multiset([(-1,)])
    assert skew.find_hot_keys(skew.sample_for_hot_keys(non_hot_df), ["key"]) is None


def test_hot_key_count_is_not_capped(spark):
    assert (
        skew.find_hot_keys(
            spark.range(300_000).select((F.col("id") % 3_000).alias("key")), ["key"]
        ).count
        == 3_000
    )


@pytest.mark.parametrize(
    ("wanted", "strays"), [(1_000, 0), (2_000, 0.01), (16_000, 0.2), (16_001, 1)]
)
def test_join_prefilter_keeps_all_matches_and_limits_false_positives(
    spark, monkeypatch, wanted, strays
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 250)
    df = spark.range(100_000)
    candidate_ids = {
        row.id
        for row in skew.prefilter_by_join_keys(
            df, df.filter(F.col("id") < wanted), ["id"], wanted
        ).collect()
    }
    assert candidate_ids >= set(range(wanted)) and len(
        candidate_ids
    ) - wanted <= strays * (100_000 - wanted)


def test_burst_of_distinct_ids_is_counted_across_partitions(
    spark, monkeypatch, tiny_tasks, no_broadcasts
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    burst_rows = [
        tx(operation_id=f"{n:03x}00000-0000-4000-8000-000000000000") for n in range(600)
    ]
    result_rows = (
        suspected_double_payments(transactions(spark, burst_rows))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.earlier_operations for row in result_rows) == list(range(1, 600))
    assert len({row.task for row in result_rows}) > 1


HOT_KEY_QUERIES = [
    "transaction_versions",
    "status_transitions",
    "amount_outliers",
    "suspected_double_payments",
]


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
@pytest.mark.parametrize("hot_rows", [1, 3])
def test_query_matches_reference_sql_with_some_or_all_keys_hot(
    spark, awkward_dataset, monkeypatch, name, hot_rows
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    query = QUERIES[name]
    assert to_multiset(query.run(spark, awkward_dataset)) == to_multiset(
        run_sql(awkward_dataset, query.sql)
    )


def test_sliced_timeline_matches_standard_window_functions(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(3), rng.randrange(-50, 50), n, rng.choice([None, n]))
        for n in range(400)
    ]
    rows = create_local_df(spark, rows, "key int, time int, id int, value int")
    slice_exprs = [
        F.floor(F.col("time") / 7),
        F.col("time"),
        F.floor(F.col("id") / 150),
    ]

    def collect_window_results(timeline):
        lagged_df = timeline.with_previous(rows, "previous", F.col("value"))
        return to_multiset(
            timeline.with_number(
                timeline.with_next(lagged_df, "next", F.col("value")), "number"
            )
        )

    baseline = Timeline(["key"], ["time", "id"])
    assert collect_window_results(
        SlicedTimeline(baseline.keys, baseline.order, slice_exprs)
    ) == collect_window_results(baseline)


def test_exact_quantiles_match_nearest_rank_of_sorted_values(spark):
    rng = random.Random(5)
    rows = [("one", 7), *[("ties", rng.randrange(3)) for _ in range(100)]]
    rows += [("close", 2**62 + rng.randrange(500)) for _ in range(301)]
    rows += [
        ("wide", rng.randrange(-(2 ** rng.randrange(64)), 2**20)) for _ in range(1_000)
    ]
    values_by_key = defaultdict(list)
    for key, value in sorted(rows):
        values_by_key[key].append(value)

    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    result_df = exact_quantiles(
        create_local_df(spark, rows, "key string, value bigint"),
        ["key"],
        "value",
        percentiles,
    )
    assert to_multiset(result_df) == to_multiset(
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * pct / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    )
