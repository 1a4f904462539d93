"""Number formatting for exported reports. Nulls are rendered as a dash."""

from __future__ import annotations

from marketloom.functions.expressions import literal


def show_count(number: str) -> str:
    """Format a count as '1,234', rounding half to even."""
    return show_currency(number, symbol="")


def show_currency(amount: str, symbol: str = "₩") -> str:
    """Format an amount as '₩1,234', rounding half to even."""
    return (
        f"coalesce(concat({literal(symbol)}, format_number(bround({amount}), 0)), '-')"
    )


def show_percent(share: str) -> str:
    """Format a ratio as a percentage, e.g. 0.0325 as '3.25%'."""
    return f"coalesce(concat(format_number(100 * {share}, 2), '%'), '-')"


def show_change(change: str) -> str:
    """Format a relative change as a signed percentage, e.g. 0.125 as '+12.5%'."""
    return _format_signed(change, decimals=1, unit="%")


def show_points(difference: str) -> str:
    """Format the difference between two ratios in percentage points, e.g. -0.004 as '-0.40%p'."""
    return _format_signed(difference, decimals=2, unit="%p")


def _format_signed(share: str, decimals: int, unit: str) -> str:
    magnitude = f"format_number(abs(100 * {share}), {decimals})"
    return f"coalesce(concat(if({share} < 0, '-', '+'), {magnitude}, {literal(unit)}), '-')"
