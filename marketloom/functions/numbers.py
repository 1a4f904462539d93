"""Helpers for parsing numbers from text and computing ratios without division-by-zero errors."""

from __future__ import annotations

from marketloom.functions.text import extract, replace_all, trim

MONEY_TYPE = "decimal(18,2)"

# Enough precision to round a parsed number exactly and to represent any bigint.
EXACT_DECIMAL_TYPE = "decimal(38,19)"

NUMBER_PATTERN = r"^-?[0-9]{1,15}(?:\.[0-9]+)?\z"


def to_money(amount: str) -> str:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0; null on overflow."""
    return f"try_cast(coalesce({amount}, 0) AS {MONEY_TYPE})"


def parse_number(text: str, result_type: str = EXACT_DECIMAL_TYPE) -> str:
    """Trim ``text`` and parse it as a plain decimal number; null if invalid."""
    return f"try_cast(nullif({extract(trim(text), NUMBER_PATTERN, 0)}, '') AS {result_type})"


def parse_grouped_number(text: str, result_type: str = EXACT_DECIMAL_TYPE) -> str:
    """Like :func:`parse_number`, ignoring commas."""
    return parse_number(f"replace({text}, ',', '')", result_type)


def parse_digits(text: str) -> str:
    """Parse ``text`` as a bigint; null unless it consists of 1 to 18 digits."""
    digits = extract(text, r"^[0-9]{1,18}\z", 0)
    return f"bigint(nullif({digits}, ''))"


def parse_price(text: str) -> str:
    """Parse a price label such as '₩129,000' by stripping all non-digit characters."""
    return parse_digits(replace_all(text, "[^0-9]+"))


def array_sum(numbers: str, result_type: str) -> str:
    """Sum an array, treating null elements and a null array as 0."""
    zero = f"cast(0 AS {result_type})"
    add = f"(_sum, _n) -> cast(_sum + coalesce(_n, 0) AS {result_type})"
    return f"coalesce(aggregate({numbers}, {zero}, {add}), {zero})"


def safe_divide(numerator: str, denominator: str, on_zero: str = "0D") -> str:
    """Return ``numerator / denominator`` as a double, or ``on_zero`` if the denominator is 0."""
    return f"if(({denominator}) = 0, {on_zero}, double({numerator}) / double({denominator}))"


def growth(current: str, baseline: str) -> str:
    """Compute the relative change. Any change from a zero baseline counts as +100%."""
    return safe_divide(
        f"({current}) - ({baseline})", baseline, on_zero=f"if(({current}) = 0, 0D, 1D)"
    )


def growth_or_null(current: str, baseline: str) -> str:
    """Compute the relative change; null if the baseline is zero or null."""
    return safe_divide(f"({current}) - ({baseline})", baseline, on_zero="NULL")


def growth_percent(current: str, baseline: str) -> str:
    """Compute the percent change between two counts, rounded half to even to one decimal; 100 for growth from zero."""
    tenths = divide_half_even(f"1000 * ({current} - {baseline})", baseline)
    return f"if({baseline} = 0, if({current} > 0, 100D, 0D), {tenths} / 10D)"


def smoothed_idf(doc_freq: str, num_docs: int) -> str:
    """Compute the smoothed inverse document frequency of a term in ``doc_freq`` of ``num_docs`` documents; never 0."""
    return f"(ln({1 + num_docs} / (1 + {doc_freq})) + 1)"


def rounded_percent(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, rounded half up using exact integer arithmetic."""
    return f"int((200 * {count} + {total}) DIV (2 * {total}))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Divide two integers and round the exact quotient half to even."""
    return f"bigint(bround(cast({dividend} AS decimal(19,0)) / cast({divisor} AS decimal(18,0))))"
