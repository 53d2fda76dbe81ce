"""Conversions between Wei, Gwei and ETH."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    floor,
    get,
    lit,
    pmod,
    split,
    when,
    zeroifnull,
)

from chainsieve.schemas import WEI

ETH_DECIMALS = 18
GWEI_DECIMALS = 9


def to_eth(wei: Column) -> Column:
    return wei.cast("double") / 10.0**ETH_DECIMALS


def to_gwei(wei: Column) -> Column:
    return wei.cast("double") / 10.0**GWEI_DECIMALS


def to_wei(amount: Column, decimals: int) -> Column:
    """Convert a finite double in units of ``10**decimals`` Wei to integer Wei, truncating toward zero.

    The decimal point is shifted in the string representation. Multiplying the double instead would turn
    1.1 ETH into 1100000000000000128 Wei.
    """
    parts = split(_to_shortest_string(amount), "E")
    exponent = zeroifnull(get(parts, 1).cast("int")) + decimals
    scaled = concat_ws("E", parts[0], exponent)
    abs_wei = F.abs(amount) * 10.0**decimals
    # Casting to bigint truncates, whereas casting to decimal rounds. With at most 17 significant
    # digits, larger values have no fractional part to truncate.
    return when(
        abs_wei < 1e18, scaled.cast("decimal(38,19)").cast("bigint").cast(WEI)
    ).otherwise(scaled.cast(WEI))


def _to_shortest_string(number: Column) -> Column:
    """Format a double below 1e20 with the fewest significant digits that round-trip.

    Java versions before 19 print extra digits from 2**53 upward. Doubles in that range are integers, so the
    exact value is rounded to the fewest digits that still round-trip.
    """
    radix = 2**32
    exact = floor(number / radix).cast("decimal(20,0)") * radix + pmod(
        number, lit(radix)
    ).cast("bigint")
    candidates = [bround(exact, -digits) for digits in range(5, -1, -1)]
    shortest = coalesce(
        *(
            when(value.cast("double") == number, value.cast("string"))
            for value in candidates
        )
    )
    return when(F.abs(number) < 2.0**53, number.cast("string")).otherwise(shortest)
