"""Currency conversion and rounding, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = 420
EXACT_AMOUNT_TYPE = "decimal(38,3)"


def convert_amount(amount: Column, rate: Column) -> Column:
    """Return ``amount * rate`` as an exact decimal, or ``amount`` if the rate is null. Zero is a valid rate."""
    return F.coalesce(amount * rate, amount).cast(EXACT_AMOUNT_TYPE)


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. A plain cast would truncate."""
    return F.round(value, 0).cast("bigint")


def convert_and_round(amount: Column, rate: Column) -> Column:
    """Convert an aggregated amount and then round it once, as published in the mart."""
    return round_to_integer(convert_amount(amount, rate))
