"""Number and text formatting for exported files and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_DIGITS = 18
_NUM_LIMBS = 18


def _integer_digits_sql(magnitude: str) -> str:
    """Build SQL for the exact digits of the integer part of a large positive double.

    A double is an integer times a power of two, so the integer is doubled once per power, using
    big-integer arithmetic with 18-digit limbs. Values below 2**59 need no doubling.
    """
    base = 10**_LIMB_DIGITS
    exponent = f"int(greatest(ceil(log2({magnitude})) - 59, 0))"
    return f"""aggregate(
        array_repeat(0, {exponent}),
        array_append(array_repeat(0L, {_NUM_LIMBS - 1}), bigint({magnitude} / pow(2, {exponent}))),
        (limbs, step) -> transform(
            limbs, (limb, place) -> limb * 2 % {base} + coalesce(get(limbs, place + 1), 0) * 2 div {base}),
        limbs -> trim(LEADING '0' FROM array_join(transform(limbs, limb -> lpad(limb, {_LIMB_DIGITS}, '0')), '')))"""


def format_fixed_point(number: str, decimals: int) -> Column:
    """Format a double with exactly ``decimals`` decimal places and no exponent or thousands separators.

    Like ``printf``, this rounds the exact binary value half to even: 0.25 gives ``0.2``, 0.35
    gives ``0.3`` and -0.004 gives ``-0.0``. ``format_number`` only matches that while a double has
    enough precision for the last decimal place, so the digits of larger values are computed explicitly.
    """
    magnitude = f"abs({number})"
    pattern = f"0.{'0' * decimals}".rstrip(".")
    return F.expr(
        f"""CASE WHEN {magnitude} < {2**52 / 10**decimals}D THEN format_number({number}, '{pattern}')
            WHEN {magnitude} < double('inf') THEN concat(
                if({number} < 0, '-', ''), {_integer_digits_sql(magnitude)}, substr(format_number({magnitude} % 1, '{pattern}'), 2))
            ELSE lower(replace(string({number}), 'Infinity', 'inf')) END"""
    )


def format_currency(amount: str, unit: str = "") -> Column:
    """Format a double as currency, e.g. ``$1.2B``. Nulls are preserved."""
    return F.concat(F.lit("$"), format_fixed_point(amount, 1), F.lit(unit))


def format_percent(percent: str) -> Column:
    """Format a double that is already a percentage, e.g. ``1.2%``. Nulls are preserved."""
    return F.concat(format_fixed_point(percent, 1), F.lit("%"))


def truncate_text(text: str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points, appending ``..`` if it was longer."""
    return F.expr(
        f"CASE WHEN length({text}) > {max_length} THEN left({text}, {max_length}) || '..' ELSE {text} END"
    )
