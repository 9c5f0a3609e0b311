"""Timestamps built from numbers found in log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch microseconds of 0001-01-01 and of 9999-12-31 23:59:59.999999 (UTC).
MIN_MICROS = -62135596800 * 1_000_000
MAX_MICROS = 253402300800 * 1_000_000 - 1


def micros_to_timestamp(micros: Column) -> Column:
    """A timestamp from epoch microseconds; null outside years 1..9999."""
    return F.when(micros.between(F.lit(MIN_MICROS), F.lit(MAX_MICROS)), F.timestamp_micros(micros))


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds (integral or not) to a timestamp truncated to microseconds.

    The division is exact decimal arithmetic: a double cannot hold a
    nanosecond epoch (about 1.7e18) to the unit.
    """
    micros = F.floor(ns.try_cast("decimal(38,3)") / F.lit(1000)).try_cast("bigint")
    return micros_to_timestamp(micros)
