"""Anomaly detection for account-days that deviate from the account's own baseline.

An account's baseline is the distribution of its payments over four features: time of day, amount,
country and recipient. Each day is compared with the account's other days (leave-one-out), so a burst
can't skew its own baseline. Baselines are smoothed with pseudo-counts from the distribution across
all accounts, so even a new account can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.columns import as_map
from tallymill.operators.metrics import filter_payments, transaction_day
from tallymill.operators.timeline import SlicedTimeline
from tallymill.sources.scratch import materialize

# Pseudo-counts, in payments: the weight of the population prior, and additive smoothing for any value.
POPULATION_PRIOR_WEIGHT = 4.0
UNSEEN_WEIGHT = 0.5

UNAUTHORISED = "unauthorised"

_ACCOUNT_DAY_KEYS = ["account_number", "transaction_date"]


def _feature_columns() -> dict[str, Column]:
    amount_magnitude = F.floor(F.log10(1 + F.abs(F.col("amount").cast("double"))))
    return {
        "time": F.floor(F.hour("transaction_dt") / 3),
        "amount": F.xxhash64("currency_code", amount_magnitude),
        "country": F.xxhash64("country"),
        "recipient": F.col("account_number_to"),
    }


def behaviour_scores(transactions: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for every account-day with payments.

    A payment's surprisal for a feature is the negative log of its value's frequency on the other days.
    Only surprisal above the account's baseline counts, so always paying new recipients isn't anomalous.
    Bernstein's inequality converts that excess into a feature score, which approximates the negative
    log probability of such a day. ``score`` is their sum and ``main_facet`` the top-scoring feature.
    """
    features = _feature_columns()
    value_counts = materialize(
        filter_payments(transactions)
        .select(
            F.col("account_number_from").alias("account_number"),
            transaction_day().alias("transaction_date"),
            F.explode(as_map(features)).alias("facet", "value"),
        )
        .groupBy(*_ACCOUNT_DAY_KEYS, "facet", "value")
        .count()
    )
    scores = {
        name: F.max(F.when(F.col("facet") == name, F.col("score"))) for name in features
    }
    score_structs = (
        F.struct(score.alias("score"), F.lit(name).alias("name"))
        for name, score in scores.items()
    )
    return (
        _compute_feature_scores(
            value_counts.join(
                materialize(_compute_population_priors(value_counts)),
                ["facet", "value"],
            )
        )
        .groupBy(_ACCOUNT_DAY_KEYS)
        .agg(
            F.max("payments").alias("cnt_transactions"),
            F.round(sum(scores.values()), 4).alias("score"),
            F.greatest(*score_structs)["name"].alias("main_facet"),
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
    )


def unusual_account_days(transactions: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Add ``day_rank`` by descending score and flag account-days at or above ``min_score`` as ``unusual``."""
    scored = behaviour_scores(transactions).withColumn(
        "unusual", F.col("score") >= min_score
    )
    slices = [F.col("place"), F.shiftright("account_number", 20)]
    timeline = SlicedTimeline(["transaction_date"], ["place", "account_number"], slices)
    return timeline.with_number(
        scored.withColumn("place", -F.col("score")), "day_rank"
    ).drop("place")


def takeover_review(
    history: DataFrame, recent: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return the ranked account-days of ``recent`` with their count of operations disputed as unauthorised.

    Claims don't affect the score. An anomalous day without a claim may be an account takeover that the
    owner hasn't noticed, and a claim on a normal day may be the owner's own payment.
    """
    claims = disputes.filter(F.lower("reason") == UNAUTHORISED).select(
        "operation_id", F.lit(True).alias("claimed")
    )
    claimed_operation = F.when(F.col("claimed"), F.col("operation_id"))
    daily_claims = (
        filter_payments(recent)
        .join(materialize(claims.distinct()), "operation_id", "left")
        .groupBy(
            F.col("account_number_from").alias("account_number"),
            transaction_day().alias("transaction_date"),
        )
        .agg(F.count_distinct(claimed_operation).alias("claimed_operations"))
    )
    return unusual_account_days(history.unionByName(recent)).join(
        daily_claims, _ACCOUNT_DAY_KEYS
    )


def _compute_population_priors(value_counts: DataFrame) -> DataFrame:
    """Compute each value's ``prior`` weight and the first two moments of surprisal for a new account.

    Each account counts once per value, so high-volume senders don't dominate the distribution.
    """
    account_counts = materialize(
        value_counts.groupBy("facet", "value").agg(
            F.count_distinct("account_number").alias("users")
        )
    )
    share = F.col("users") / F.col("all_users")
    surprisal = F.log((POPULATION_PRIOR_WEIGHT + UNSEEN_WEIGHT) / F.col("prior"))
    totals = materialize(
        account_counts.groupBy("facet").agg(F.sum("users").alias("all_users"))
    )
    priors = account_counts.join(totals, "facet").withColumn(
        "prior", share * POPULATION_PRIOR_WEIGHT + UNSEEN_WEIGHT
    )
    moments = priors.groupBy("facet").agg(
        *(F.sum(share * surprisal**power).alias(f"common_{power}") for power in (1, 2))
    )
    return priors.select("facet", "value", "prior").join(materialize(moments), "facet")


def _compute_feature_scores(value_counts: DataFrame) -> DataFrame:
    """Score each account-day per feature. Windows hold one row per day, regardless of payment volume.

    The baseline is the mean leave-one-out surprisal of the payments on the account's other days. Its
    terms are summed once per account, and each day then subtracts its own contribution.
    """
    count = F.col("count")
    total_count = F.col("ever")
    day_payments = F.col("payments")
    other_payments = F.col("others")
    account_window = Window.partitionBy("account_number", "facet")

    def log_count_term(occurrences: Column, power: int) -> Column:
        return (
            occurrences
            * F.log(F.greatest(occurrences - 1, F.lit(0)) + F.col("prior")) ** power
        )

    def sum_other_days(power: int) -> Column:
        return F.sum(f"share_{power}").over(account_window) - F.col(f"own_{power}")

    daily_stats = (
        value_counts.withColumn(
            "ever",
            F.sum(count).over(Window.partitionBy("account_number", "facet", "value")),
        )
        .groupBy(*_ACCOUNT_DAY_KEYS, "facet", "common_1", "common_2")
        .agg(
            F.sum(count).alias("payments"),
            F.sum(count * F.log(total_count - count + F.col("prior"))).alias("today"),
            *(
                F.sum(log_count_term(total_count, power) * count / total_count).alias(
                    f"share_{power}"
                )
                for power in (1, 2)
            ),
            *(
                F.sum(
                    log_count_term(total_count, n)
                    - log_count_term(total_count - count, n)
                ).alias(f"own_{n}")
                for n in (1, 2)
            ),
        )
        .withColumns(
            {
                "others": F.sum(day_payments).over(account_window) - day_payments,
                "sum": sum_other_days(1),
                "squares": sum_other_days(2),
            }
        )
    )
    sample_size = other_payments + POPULATION_PRIOR_WEIGHT
    log_total = F.log(sample_size - 1 + UNSEEN_WEIGHT)
    baseline = (
        other_payments * log_total
        - F.col("sum")
        + POPULATION_PRIOR_WEIGHT * F.col("common_1")
    ) / sample_size
    sum_squares = (
        other_payments * log_total**2
        - 2 * log_total * F.col("sum")
        + F.col("squares")
        + POPULATION_PRIOR_WEIGHT * F.col("common_2")
    )
    variance = (
        day_payments
        * F.abs(sum_squares / sample_size - baseline**2)
        * (1 + day_payments / sample_size)
    )
    excess = F.col("excess")
    max_surprisal = F.log1p(sample_size / UNSEEN_WEIGHT)
    score = F.when(
        excess > 0, excess**2 / (2 * (variance + max_surprisal * excess / 3))
    ).otherwise(0.0)
    surprisal = day_payments * F.log(sample_size + UNSEEN_WEIGHT) - F.col("today")
    return daily_stats.withColumn(
        "excess", surprisal - day_payments * baseline
    ).withColumn("score", F.round(score, 4))
