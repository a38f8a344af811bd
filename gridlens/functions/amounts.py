"""Exact summation of doubles of any magnitude, with arithmetic, comparison and rounding for reports.

Published figures treat a measure as its printed decimal representation. This keeps sums, ranks and rounding ties
independent of the order in which the cluster aggregates rows.

Spark decimals have 38 digits, while doubles span 600 orders of magnitude. An *amount* is therefore a struct of two
partial sums: the decimal ``exact``, and the double ``beyond`` for the residual that does not fit, namely values of
10^16 or more and digits past the 18th decimal place. For typical measures ``beyond`` is zero. Otherwise results have
double precision.
"""

from __future__ import annotations

from collections.abc import Callable

_DECIMAL = "DECIMAL(34, 18)"


def amount(exact: str, residual: str = "0D") -> str:
    return f"named_struct('exact', {exact}, 'beyond', {residual})"


def _held(value: str, decimal_type: str = _DECIMAL) -> str:
    return f"coalesce(try_cast({value} AS {decimal_type}), 0)"


def to_amount(value: str, decimal_type: str = _DECIMAL) -> str:
    """Convert a number to an amount."""
    exact = _held(value, decimal_type)
    return f"IF({value} IS NULL, NULL, {amount(exact, f'{value} - CAST({exact} AS DOUBLE)')})"


def _combine_partial_sums(exact: str, residual: str, approx: str) -> str:
    """Build an amount from its partial sums, falling back to the ``approx`` total if the exact sum overflowed."""
    return f"IF({approx} IS NULL, NULL, {amount(f'coalesce({exact}, 0)', f'IF({exact} IS NULL, {approx}, {residual})')})"


def exact_sum(value: str) -> str:
    """Sum doubles using their printed decimal representation; null if there are no values.

    Casting every row to a wide decimal is about eight times slower than summing doubles. Each value is therefore
    split into an integer part, millionths and a remainder in units of 10^-18, which are summed as primitive types.
    Only values with more than six decimal places have a remainder and need decimal arithmetic to be split. The sum
    of the remainders is exact below 0.009, and keeps 16 significant digits above that.
    """
    use_fast_path = f"abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value}"
    decimal = _held(value)
    fraction = f"CAST({decimal} % 1 AS DECIMAL(18, 18)) * 1000000"
    integer_part = f"IF({use_fast_path}, CAST({value} AS BIGINT), {decimal} DIV 1)"
    millionths = f"CAST(IF({use_fast_path}, rint(({value} - CAST({value} AS BIGINT)) * 1e6), round({fraction})) AS INT)"
    remainder = f"IF({use_fast_path}, 0D, rint(CAST({fraction} - round({fraction}) AS DOUBLE) * 1e12))"
    exact = (
        f"(try_cast(try_sum({integer_part}) + sum({millionths}) * 0.000001 AS DECIMAL(25, 6))"
        f" + CAST(sum({remainder}) / 1e18 AS DECIMAL(36, 18)))"
    )
    return _combine_partial_sums(
        exact,
        f"sum(IF({use_fast_path}, 0D, {value} - CAST({decimal} AS DOUBLE)))",
        f"sum({value})",
    )


def total(amounts: str, clause: str = "") -> str:
    """Sum amounts, with an optional ``FILTER`` or ``OVER`` clause; null if there are no values."""
    sums = (
        f"try_sum({amounts}.exact)",
        f"sum({amounts}.beyond)",
        f"sum({as_double(amounts)})",
    )
    return _combine_partial_sums(*(f"{aggregate} {clause}" for aggregate in sums))


def coalesce_zero(value: str) -> str:
    return f"coalesce({value}, {amount('0BD')})"


def add_amounts(left: str, right: str) -> str:
    return amount(f"{left}.exact + {right}.exact", f"{left}.beyond + {right}.beyond")


def subtract_amounts(left: str, right: str) -> str:
    return amount(f"{left}.exact - {right}.exact", f"{left}.beyond - {right}.beyond")


def as_double(value: str) -> str:
    return f"(CAST({value}.exact AS DOUBLE) + {value}.beyond)"


def amount_sort_key(value: str, sign: str = "") -> str:
    """Build a key that sorts and compares amounts numerically, nulls first. A ``sign`` of "-" negates the amount."""
    fields = {
        "size": as_double(value),
        "exact": f"{value}.exact",
        "beyond": f"{value}.beyond",
    }
    return f"struct({', '.join(f'{sign}{expression} AS {name}' for name, expression in fields.items())})"


def holds(predicate: Callable[..., str], *values: str) -> str:
    """Evaluate a predicate on amounts as decimals, falling back to doubles if any has a non-zero residual."""
    all_exact = " AND ".join(f"{value}.beyond = 0" for value in values)
    return f"IF({all_exact}, {predicate(*(f'{v}.exact' for v in values))}, {predicate(*map(as_double, values))})"


def leader(label: str, value: str, where: str = "true", *, lowest: bool = False) -> str:
    """Aggregate to the ``label`` and ``amount`` of the row with the largest amount, or the smallest if ``lowest``.

    Null amounts rank last and ties are broken by label in code point order, so the result is deterministic.
    """
    sort_key = f"struct({value} IS NULL, {amount_sort_key(value, '' if lowest else '-')}, {label})"
    return f"min_by(named_struct('label', {label}, 'amount', {value}), {sort_key}) FILTER (WHERE {where})"


def round_amount(value: str, scale: int) -> str:
    """Round an amount half away from zero."""
    return amount(f"round({value}.exact, {scale})", f"round({value}.beyond, {scale})")


def round_to_double(value: str, scale: int = 2) -> str:
    """Round an amount half away from zero and convert it to a double."""
    return f"(CAST(round({value}.exact, {scale}) AS DOUBLE) + round({value}.beyond, {scale}))"


def rounded_quotient(
    dividend: str,
    divisor: str,
    scale: int = 2,
    *,
    times: int = 1,
    to_even: bool = False,
) -> str:
    """Compute ``times * dividend / divisor`` for decimals below 10^19, rounding once; null for a zero divisor.

    Spark's decimal division keeps as few as six places, so rounding its result causes double-rounding errors just
    below a tie. Integer division avoids this. Rounds half away from zero, or half to even if ``to_even`` is set.
    """
    abs_divisor = f"abs(try_cast({divisor} AS DECIMAL(31, 12)))"
    scaled_dividend = f"({2 * times * 10**scale} * abs(try_cast({dividend} AS DECIMAL(31, 12))) + {abs_divisor})"
    quotient = f"{scaled_dividend} DIV (2 * {abs_divisor})"
    if to_even:
        quotient += (
            f" - IF({scaled_dividend} % (4 * {abs_divisor}) = 2 * {abs_divisor}, 1, 0)"
        )
    sign = f"IF(({dividend} < 0) = ({divisor} < 0), 1, -1)"
    return (
        f"IF({abs_divisor} = 0, NULL, {sign} * ({quotient}) * {10**-scale:.{scale}f})"
    )


def rounded_ratio(
    part: str,
    whole: str,
    scale: int = 2,
    *,
    times: int = 1,
    to_even: bool = False,
    result_type: str = "DOUBLE",
) -> str:
    """Compute ``times * part / whole`` for amounts, rounding once; null on zero divisor or ``result_type`` overflow."""
    approx = f"({times} * try_divide({as_double(part)}, {as_double(whole)}))"
    fits_decimal = f"""abs({part}.beyond) + abs({whole}.beyond) < 1e-13 AND abs({approx}) < 1e15
        AND abs({part}.exact) < 1e18BD AND abs({whole}.exact) < 1e18BD AND abs({whole}.exact) >= 0.000001"""
    exact = rounded_quotient(
        f"{part}.exact", f"{whole}.exact", scale, times=times, to_even=to_even
    )
    rounded_approx = f"{'bround' if to_even else 'round'}({approx}, {scale})"
    return f"IF({fits_decimal}, try_cast({exact} AS {result_type}), try_cast({rounded_approx} AS {result_type}))"


def rounded_percent(
    part: str, whole: str, scale: int = 2, *, to_even: bool = False
) -> str:
    """Compute ``100 * part / whole`` for amounts as a double, rounding once; null for a zero divisor."""
    return rounded_ratio(part, whole, scale, times=100, to_even=to_even)
