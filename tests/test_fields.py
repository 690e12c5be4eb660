"""Test parsing raw strings into typed values. The corrupted fields are synthetic test data."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.functions.fields import parse_error_reason, null_if_missing, parse_field
from tallymill.functions.times import from_millis, hour_start, millis_between, to_millis
from tallymill.operators.validation import (
    validate_records,
    filter_by_days,
    null_normalize,
    split_valid_and_rejected,
)
from tallymill.schemas import MISSING_MARKERS, RATES, TRANSACTIONS
from tallymill.session import create_local_df
from tests.support import at, to_multiset, october, make_operation_id, transactions, tx

CASES = {
    TRANSACTIONS.field("operation_id"): {
        make_operation_id(1).upper(): make_operation_id(1),
        make_operation_id(1) + "\n": "malformed",
        " " + make_operation_id(1): "malformed",
        make_operation_id(1).replace("-", ""): "malformed",
    },
    TRANSACTIONS.field("amount"): {
        " +007.00 ": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [str(2**63), "1.5", "1.", ".0", "1e3", "１２", "\t1", "1\n", " ", "- 1"],
            "malformed",
        ),
    },
    RATES.field("currency_with_div"): {
        "0.9235": Decimal("0.924"),
        "-0.9235": Decimal("-0.924"),
        " +2 ": Decimal("2.000"),
        "99.9994" + "9" * 60: Decimal("99.999"),
        **dict.fromkeys(["99.9995", "100", "-100.0", "9" * 60], "oversize"),
        **dict.fromkeys(["1,5", ".5", "1.", "1e-2"], "malformed"),
    },
    TRANSACTIONS.field("transaction_dt"): {
        "2022-10-01": at(1, "00:00:00"),
        "2022-10-01T23:30:00-03:00": at(1, "23:30:00"),
        "2022-10-01 23:59:59.999999999Z": at(1, "23:59:59", 999),
        "2022-10-02 02:30:00.5": at(2, "02:30:00", 500),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2022", "2022-02-29", "0000-01-01", "2022-10-01Z", "2022-10-01 "],
            "malformed",
        ),
        **dict.fromkeys(
            ["2022-10-01 24:00:00", "2022-10-01 10:00", "2022-10-01 10:00:00."],
            "malformed",
        ),
    },
    RATES.field("date_update"): {
        "2022-10-01T23:30:00-11:00": date(2022, 10, 1),
        "2022-10-01 25:00:00": "malformed",
    },
    TRANSACTIONS.field("status"): {
        " NA": " NA",
        "é" * 7 + "x": "é" * 7 + "x",
        "é" * 8: "oversize",
    },
}


@pytest.mark.parametrize("field", CASES, ids=lambda field: field.name)
def test_parsing_yields_either_value_or_error_reason(spark, field):
    expected = {**CASES[field], **dict.fromkeys([None, *MISSING_MARKERS], "missing")}
    text_col = null_if_missing(F.col("raw"))
    parsed_col = parse_field(text_col, field)
    raw_df = create_local_df(spark, [(raw,) for raw in expected], "raw string")
    rows = raw_df.select(
        "raw", parsed_col, parse_error_reason(text_col, parsed_col, field)
    ).collect()
    assert {raw: reason or parsed for raw, parsed, reason in rows} == expected
    assert all((parsed is None) != (reason is None) for _, parsed, reason in rows)


def make_raw_records_df(spark, *rows):
    ddl = ", ".join(f"{name} string" for name in TRANSACTIONS.columns)
    return create_local_df(spark, [list(map(str, row)) for row in rows], ddl)


def test_rejected_record_keeps_raw_fields_and_reports_first_error(spark):
    invalid_row = tx(2, country="NA", amount="abc")
    validated_df = validate_records(
        make_raw_records_df(spark, tx(1), invalid_row), TRANSACTIONS
    )
    valid_df, rejected_df = split_valid_and_rejected(validated_df, TRANSACTIONS)
    assert to_multiset(valid_df) == to_multiset([tx(1)])
    assert to_multiset(rejected_df) == to_multiset(
        [("country", "missing", *map(str, invalid_row))]
    )


def test_missing_markers_are_configurable(spark):
    raw_df = make_raw_records_df(spark, tx(1, country="NA"), tx(2, country="?"))
    spec = replace(TRANSACTIONS, missing_markers=("?",))
    assert to_multiset(null_normalize(raw_df, spec).select("country")) == to_multiset(
        [("NA",), (None,)]
    )
    validated_df = validate_records(raw_df, spec)
    assert to_multiset(validated_df.select("country", "reason")) == to_multiset(
        [("NA", None), (None, "missing")]
    )


def test_filter_by_days_ignores_utc_offset(spark):
    timestamps = [
        "2022-10-01T23:59:59.9999-12:00",
        "2022-10-02T00:00:00+12:00",
        "2022-10-01 noon",
    ]
    raw_df = make_raw_records_df(spark, *(tx(time=ts) for ts in timestamps))
    filtered_df = filter_by_days(raw_df, TRANSACTIONS, [october(1)])
    assert [row.transaction_dt for row in filtered_df.collect()] == timestamps[:1]


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = at(2, "02:30:00", 7)
    ts_col = F.col("transaction_dt")
    midnight_col = ts_col.cast("date").cast("timestamp_ntz")
    result_df = transactions(spark, [tx(time=dst_gap_ts)]).select(
        from_millis(to_millis(ts_col)),
        hour_start(ts_col),
        millis_between(midnight_col, ts_col),
    )
    assert tuple(result_df.first()) == (dst_gap_ts, at(2, "02:00:00"), 9_000_007)
