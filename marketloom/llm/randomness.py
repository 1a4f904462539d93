"""Spark SQL expressions that test whether a string was drawn at random from an alphabet.

Generated keys pass these tests. Words, identifiers, paths and counters fail them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from marketloom.functions.expressions import array_literal, case_when, let, literal

# Order matters: a string is assigned the first encoding whose alphabet contains all of its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# The ten letters that make up about three quarters of text in the Latin alphabet.
COMMON_LETTERS = "aehilnorst"

# Candidate p-value thresholds for classifying a string as random. Very little ordinary text exceeds the highest.
SIGNIFICANCE_LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5)
_STANDARD_ERRORS = 2.0


def score_randomness(token: str) -> str:
    """Return a struct of the token's ``encoding``, ``length_class`` and randomness test ``p_value``.

    The p-value is the minimum over four tests, with a Sidak correction: chi-squared uniformity over symbols and over
    symbol groups, a runs test on the lower and upper halves of the alphabet, and serial correlation. There are two
    length classes per doubling of length. The struct is null for plain numbers and when no encoding matches.
    """

    def build_score(encoding: str) -> str:
        centred_indices = f"transform(split({token}, ''), symbol -> instr({encoding}.alphabet, symbol) - ({encoding}.size + 1) / 2D)"
        p_values = [
            _uniformity_p_value(token, encoding, f"split({encoding}.alphabet, '')"),
            _uniformity_p_value(token, encoding, f"{encoding}.groups"),
            let(
                centred_indices,
                lambda indices: f"least({_runs_p_value(indices)}, {_serial_correlation_p_value(indices, encoding)})",
            ),
        ]
        fields = f"{encoding}.name AS encoding, int(2 * log2({encoding}.n + 0.5)) AS length_class"
        return f"if({encoding} IS NULL, NULL, struct({fields}, 1 - pow(1 - least({', '.join(p_values)}), 4) AS p_value))"

    return let(_infer_encoding(token), build_score)


def select_significance_level(
    pass_counts: Sequence[int], false_discovery_rate: float
) -> float:
    """Return the lowest of ``SIGNIFICANCE_LEVELS`` that meets ``false_discovery_rate``, or the highest if none does.

    ``pass_counts`` holds the number of strings that reach each level, for one encoding and length class. Random
    strings have uniform p-values, so their total is estimated from the count above the highest level (Storey, 2002).
    False discoveries at a lower level are estimated as the excess over the expected random count, less a margin for
    sampling noise. This raises the level for short strings, where the tests have low power; long ones keep the lowest.
    """
    estimated_random_count = pass_counts[-1] / (1 - SIGNIFICANCE_LEVELS[-1])
    for level, discoveries in zip(SIGNIFICANCE_LEVELS, pass_counts):
        false_discoveries = (
            discoveries
            - estimated_random_count * (1 - level)
            - _STANDARD_ERRORS * math.sqrt(discoveries)
        )
        if false_discoveries <= false_discovery_rate * discoveries:
            return level
    return SIGNIFICANCE_LEVELS[-1]


def _infer_encoding(token: str) -> str:
    cases = [(f"NOT {token} RLIKE '[A-Za-z]'", "NULL")]
    for name, alphabet in ENCODINGS.items():
        condition = f"btrim({token}, {literal(alphabet)}) = ''"
        # A single-case token without digits is usually a word, not a key, so test it against a mixed-case alphabet.
        if alphabet.islower() or alphabet.isupper():
            condition += f" AND {token} RLIKE '[0-9]'"
        fields = f"{literal(name)} AS name, {literal(alphabet)} AS alphabet, {len(alphabet)} AS size"
        cases.append(
            (
                condition,
                f"struct({fields}, {array_literal(_split_alphabet(alphabet))} AS groups, length({token}) AS n)",
            )
        )
    return case_when(cases, "NULL")


def _split_alphabet(alphabet: str) -> list[str]:
    """Split an alphabet into common and uncommon letters of each case, plus one group of non-letters."""
    groups: dict[tuple, str] = {}
    for symbol in alphabet:
        group_key = (
            symbol.islower(),
            symbol.isupper(),
            symbol.lower() in COMMON_LETTERS,
        )
        groups[group_key] = groups.get(group_key, "") + symbol
    return list(groups.values())


def _uniformity_p_value(token: str, encoding: str, cells: str) -> str:
    occurrences = f"{encoding}.n - octet_length(replace({token}, symbol))"
    observed = f"aggregate(split(cell, ''), 0, (seen, symbol) -> seen + {occurrences})"
    expected = f"double({encoding}.n) * length(cell) / {encoding}.size"
    statistic = f"aggregate({cells}, double(-{encoding}.n), (total, cell) -> total + pow({observed}, 2) / ({expected}))"
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    dof = f"(size({cells}) - 1D)"
    return _upper_tail_p_value(
        f"(cbrt({statistic} / {dof}) - 1 + 2 / (9 * {dof})) / sqrt(2 / (9 * {dof}))"
    )


def _runs_p_value(centred_indices: str) -> str:
    """Return the runs test p-value. All alphabet sizes are even, so a symbol starts a new run with probability 0.5."""
    return _two_tailed_p_value(_scaled_adjacent_sum(centred_indices, "signum({} * {})"))


def _serial_correlation_p_value(centred_indices: str, encoding: str) -> str:
    return _two_tailed_p_value(
        f"{_scaled_adjacent_sum(centred_indices, '{} * {}')} / ((pow({encoding}.size, 2) - 1) / 12)"
    )


def _scaled_adjacent_sum(values: str, term_template: str) -> str:
    """Sum ``term_template`` over adjacent pairs and divide by the square root of the number of pairs."""
    term = term_template.format(f"{values}[i - 1]", f"{values}[i]")
    return f"aggregate(sequence(1, size({values}) - 1), 0D, (total, i) -> total + {term}) / sqrt(size({values}) - 1)"


def _two_tailed_p_value(z: str) -> str:
    """Approximate the two-tailed p-value of a z-score following Lin (1989), since Spark has no normal CDF."""
    return let(
        f"abs({z})",
        lambda abs_z: f"exp(-0.717D * {abs_z} - 0.416D * {abs_z} * {abs_z})",
    )


def _upper_tail_p_value(z: str) -> str:
    return let(
        z,
        lambda value: f"if({value} > 0, 0D, 1D) + if({value} > 0, 0.5D, -0.5D) * {_two_tailed_p_value(value)}",
    )
