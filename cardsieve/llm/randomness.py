"""Statistical tests, as column expressions, of whether a token was drawn uniformly from its alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from cardsieve.llm.expressions import let, total

# Encoding name -> (token regex, alphabet in value order), most restrictive first.
# Single-case base32 and base36 require a digit; otherwise every long word would match one of them.
ENCODINGS = {
    "decimal": ("[0-9]+", digits),
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", ascii_uppercase + "234567"),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": ("[0-9A-Za-z+/]+", "+/" + digits + ascii_uppercase + ascii_lowercase),
    "base64url": ("[0-9A-Za-z_-]+", "-_" + digits + ascii_uppercase + ascii_lowercase),
}

# Symbol classes whose frequencies in words and identifiers differ from those in random strings.
SYMBOL_CLASSES = (
    digits,
    ascii_uppercase,
    "aeiou",
    "hlnrst",
    "bcdfgmpwy",
    "jkqvxz",
    "+/-_",
)


def infer_encoding(token: Column) -> Column:
    """Return the (name, alphabet) of the most restrictive matching encoding, or null if none matches."""
    return coalesce(
        *(
            when(
                token.rlike(f"^{pattern}$"),
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, (pattern, alphabet) in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return the p-values of four tests: symbol uniformity, symbol class uniformity, runs and serial correlation."""
    midpoint = (F.length(alphabet) + 1) / 2
    centred = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - midpoint
    )
    uniformity = _symbol_uniformity(token, alphabet), _class_uniformity(token, alphabet)
    return let(
        centred,
        lambda values: array(
            *uniformity, _runs_test(values), _serial_correlation(values, alphabet)
        ),
    )


def combined_p_value(p_values: Column) -> Column:
    """Combine p-values with Simes' method, which remains valid for positively dependent tests such as these."""

    def apply_simes(sorted_p: Column) -> Column:
        return array_min(
            transform(
                sorted_p, lambda p_value, idx: p_value * size(sorted_p) / (idx + 1)
            )
        )

    return let(sort_array(p_values), apply_simes)


def normal_tail(z: Column) -> Column:
    """Return P(Z > z) using the Börjesson-Sundberg approximation (relative error within 0.3% for all z)."""

    def approximate_tail(value: Column) -> Column:
        scale = 0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)
        tail_prob = exp(-value * value / 2) / (math.sqrt(2 * math.pi) * scale)
        return when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(X > statistic) using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    squares = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    return chi_squared_tail(
        total(squares) * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol classes. Pooling keeps expected counts large enough for short tokens."""

    def count(text: Column, symbols: str) -> Column:
        return F.length(text) - F.length(translate(text, symbols, ""))

    def compute_p_value(cells: Column) -> Column:
        scaled = total(
            transform(cells, lambda cell: F.pow(cell["seen"], 2) / cell["size"])
        )
        return chi_squared_tail(
            scaled * F.length(alphabet) / F.length(token) - F.length(token),
            size(cells) - 1,
        )

    cells = [
        struct(count(token, cls).alias("seen"), count(alphabet, cls).alias("size"))
        for cls in SYMBOL_CLASSES
    ]
    pooled = F.filter(array(*cells), lambda cell: cell["size"] > 0)
    return let(
        pooled,
        lambda classes: when(size(classes) > 1, compute_p_value(classes)).otherwise(
            1.0
        ),
    )


def _neighbour_products(values: Column) -> Column:
    n_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )


def _runs_test(values: Column) -> Column:
    """Test runs above and below the alphabet midpoint. In a random token, each step starts a run with p = 0.5."""
    n_steps = size(values) - 1
    sign_changes = size(
        F.filter(_neighbour_products(values), lambda product: product < 0)
    )
    # Subtract 1 as a continuity correction.
    return least(
        2 * normal_tail((F.abs(2 * sign_changes - n_steps) - 1) / sqrt(n_steps)),
        lit(1.0),
    )


def _serial_correlation(values: Column, alphabet: Column) -> Column:
    variance = (F.pow(F.length(alphabet), 2) - 1) / 12
    z = total(_neighbour_products(values)) / variance / sqrt(size(values) - 1)
    return least(2 * normal_tail(F.abs(z)), lit(1.0))
