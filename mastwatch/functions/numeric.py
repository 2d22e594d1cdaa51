"""Deterministic rounding and summation, independent of row order and partitioning."""

from pyspark.sql.types import DecimalType

EXACT_SUM_TYPE = DecimalType(38, 6)

_LIMB_BASE = 10_000_000


def round_half_even(value: str, places: int) -> str:
    """Round a double by its exact binary value, as Python's ``round`` does (2.675 gives 2.67).

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead and give 2.68.
    """
    return f"""if(abs(({value}) * 1e{places}) >= {2**53}D,
        {value}, {_to_scaled_integer(value, places)} / 1e{places})"""


def exact_sum(value: str) -> str:
    """Aggregate doubles into an exact decimal sum, rounding each to six decimal places first.

    Each value is split into three small integers that are summed separately, which is several
    times faster than summing decimals. Values must be finite and below 1e18.
    """
    integer_part = f"bigint({value})"
    micros = f"bigint({_to_scaled_integer(f'({value}) - {integer_part}', 6)})"
    return f"""CAST(
        CAST(sum({integer_part} div {_LIMB_BASE}) AS DECIMAL(19, 0)) * {_LIMB_BASE}
        + sum({integer_part} % {_LIMB_BASE})
        + sum({micros}) * 0.000001 AS {EXACT_SUM_TYPE.simpleString()})"""


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def ceil_div(value: str, divisor: str | int) -> str:
    """Divide non-negative integers, rounding up."""
    return f"((({value}) + ({divisor}) - 1) div ({divisor}))"


def _to_scaled_integer(value: str, places: int) -> str:
    """Scale by ``10**places`` and round to the nearest integer, using the exact binary value.

    Floating-point error only matters when the product is exactly halfway between two integers. In
    that case the value is split into high and low parts, whose exact products break the tie.
    """
    if not 0 <= places <= 8:
        raise ValueError(f"places must be between 0 and 8, not {places}")
    scale = f"1e{places}"
    scaled = f"(({value}) * {scale})"
    high_part = f"double(float({value}))"
    error = f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    return f"rint({scaled} + if(abs({scaled} - rint({scaled})) = 0.5D, sign({error}) / 2, -0D))"
