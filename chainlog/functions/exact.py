"""Exact arithmetic on integers that overflow ``DECIMAL(38, 0)``.

Token amounts have up to 78 digits and their sums can have more, so they are stored as *decimal strings*:
base 10, a leading ``-`` if negative, no leading zeros. For addition, each string is split into five *limbs*
of 18 digits. Limbs are summed independently with Spark's built-in ``sum``, including map-side aggregation,
and carries are propagated once per result. This supports 10^20 rows per group and 110 digits per
result. Nearly all values fit ``DECIMAL(38, 0)`` and skip carry propagation.
"""

from collections.abc import Sequence

from chainlog.functions.expressions import let

LIMB_DIGITS = 18
LIMB_COUNT = 5
LIMB_BASE = 10**LIMB_DIGITS
WIDE_DECIMAL_TYPE = "DECIMAL(38, 0)"


def to_limbs(number: str) -> list[str]:
    """Split a decimal string into signed limbs, least significant first. Limbs beyond its length are null."""
    sign = f"if(startswith({number}, '-'), '-0', '0')"
    digits = f"trim(LEADING '-' FROM {number})"
    limbs = []
    for index in range(LIMB_COUNT):
        offset = index * LIMB_DIGITS
        if index < LIMB_COUNT - 1:
            limb = f"CAST({sign} || substr({digits}, -{offset + LIMB_DIGITS}, {LIMB_DIGITS}) AS BIGINT)"
        else:
            limb = f"{sign} || substr({digits}, 1, length({digits}) - {offset})"
        limbs.append(
            f"if(octet_length({number}) > {offset}, CAST({limb} AS {WIDE_DECIMAL_TYPE}), NULL)"
        )
    return limbs


def from_limbs(limbs: Sequence[str]) -> str:
    """Combine limbs of any sign and magnitude into a decimal string, treating null limbs as zero."""
    values = ", ".join(
        f"coalesce(CAST({limb} AS {WIDE_DECIMAL_TYPE}), 0)" for limb in limbs
    )
    high_limbs_zero = " AND ".join(
        f"limb[{index}] = 0" for index in range(2, LIMB_COUNT)
    )
    fits_decimal = (
        f"{high_limbs_zero} AND abs(limb[1]) < {10**19} AND abs(limb[0]) < {10**37}"
    )
    body = f"if({fits_decimal}, CAST(limb[1] * {LIMB_BASE} + limb[0] AS STRING), {_propagate_carries('limb')})"
    return let("limb", f"array({values})", body)


def _propagate_carries(limb_array: str) -> str:
    """Propagate carries for both the value and its negation, using the non-negative result as the magnitude."""
    limb_sum = "(sign * part + state.carry)"
    remainder = f"pmod({limb_sum}, {LIMB_BASE})"
    return f"""get(array_compact(transform(array(1, -1), sign -> aggregate(
        {limb_array},
        named_struct('carry', CAST(0 AS {WIDE_DECIMAL_TYPE}), 'digits', ''),
        (state, part) -> named_struct(
            'carry', CAST(({limb_sum} - {remainder}) / {LIMB_BASE} AS {WIDE_DECIMAL_TYPE}),
            'digits', lpad(CAST({remainder} AS STRING), {LIMB_DIGITS}, '0') || state.digits),
        state -> CASE WHEN state.carry >= 0 THEN if(sign < 0, '-', '')
            || regexp_replace(CAST(state.carry AS STRING) || state.digits, '^0+(?=.)', '') END))), 0)"""


def total(
    number: str,
    *,
    where: str | None = None,
    weight: str | None = None,
    over: str | None = None,
) -> str:
    """Sum decimal strings, returning ``'0'`` if there are no values.

    ``where`` filters the rows, ``weight`` multiplies each value by an integer before summing, and
    ``over`` is a window specification that turns the sum into a window function.
    """
    limbs = to_limbs(number)
    if weight:
        limbs = [f"{limb} * ({weight})" for limb in limbs]
    if where:
        limbs = [f"if({where}, {limb}, NULL)" for limb in limbs]
    window = f" OVER ({over})" if over else ""
    return from_limbs([f"sum({limb}){window}" for limb in limbs])


def add(left: str, right: str) -> str:
    """Compute ``left + right``."""
    return _combine(left, "+", right)


def subtract(left: str, right: str) -> str:
    """Compute ``left - right``."""
    return _combine(left, "-", right)


def _combine(left: str, operator: str, right: str) -> str:
    limb_pairs = zip(to_limbs("term[0]"), to_limbs("term[1]"), strict=True)
    slow_path = from_limbs(
        [f"coalesce({lhs}, 0) {operator} coalesce({rhs}, 0)" for lhs, rhs in limb_pairs]
    )
    fast_path = f"CAST(CAST(term[0] AS {WIDE_DECIMAL_TYPE}) {operator} CAST(term[1] AS {WIDE_DECIMAL_TYPE}) AS STRING)"
    body = f"""CASE WHEN term[0] IS NULL OR term[1] IS NULL THEN NULL
        WHEN octet_length(term[0]) < 38 AND octet_length(term[1]) < 38 THEN {fast_path}
        ELSE {slow_path} END"""
    return let("term", f"array({left}, {right})", body)


def negate(number: str) -> str:
    """Compute ``-number``."""
    return f"""CASE WHEN {number} = '0' THEN '0'
        WHEN startswith({number}, '-') THEN substr({number}, 2)
        ELSE '-' || {number} END"""


def absolute_value(number: str) -> str:
    """Compute ``abs(number)``."""
    return f"trim(LEADING '-' FROM {number})"


def is_positive(number: str) -> str:
    """Check whether ``number > 0``. String comparison works because the minus sign sorts before every digit."""
    return f"({number} > '0')"


def is_negative(number: str) -> str:
    """Check whether ``number < 0``."""
    return f"startswith({number}, '-')"


def sort_key(number: str) -> str:
    """Build a length-prefixed key that sorts non-negative decimal strings in numeric order."""
    return f"lpad(CAST(octet_length({number}) AS STRING), 3, '0') || {number}"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def shift_decimal_point(number: str, places: str) -> str:
    """Divide a non-negative number by ``10^places``, returning a string without trailing fractional zeros."""
    padded = f"lpad({number}, greatest(length({number}), {places} + 1), '0')"
    scaled = f"left({padded}, length({padded}) - {places}) || '.' || right({padded}, {places})"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {scaled}))"
