"""Numeric expression helpers."""

from __future__ import annotations


def array_sum(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def signed_log(value: str) -> str:
    """Apply an order-preserving signed log transform. Avoids ``asinh``, which is infinite for large negative values."""
    return f"(signum({value}) * log1p(abs({value})))"


def percent(part: str, whole: str) -> str:
    """Compute ``100 * part / whole`` without rounding; null for a zero divisor."""
    return f"try_divide(100 * CAST({part} AS DOUBLE), CAST({whole} AS DOUBLE))"


def parse_double(text: str) -> str:
    """Parse a decimal string with an optional exponent as a finite double; null for any other input.

    A plain cast would also accept ``NaN``, ``1d``, hexadecimal and surrounding whitespace.
    """
    number = f"try_cast({text} AS DOUBLE)"
    is_decimal = rf"{text} RLIKE r'\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z'"
    return f"IF({is_decimal} AND abs({number}) < double('inf'), {number}, NULL)"
