"""Statistical randomness tests for short tokens, implemented as column expressions.

Each token is assigned the narrowest encoding whose alphabet covers it. Three tests then compare it
with uniform, independent symbols from that alphabet: a chi-squared test of symbol frequencies, a
runs test above and below the alphabet's midpoint, and a serial correlation test.

Passing is not sufficient, because short words pass too. A token's *evidence* score measures how
unlikely readable text of the same length is to be as uniform and to have as many runs of digits,
uppercase and lowercase letters. Only long tokens can score high.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichflow.functions.evaluation import let

# A token fails if the absolute z-score of any test exceeds this. About one in a thousand truly
# random tokens fails.
MAX_DEVIATION = 3.6

# Cap on the evidence score, which is -10 log10 of a p-value, rounded down.
MAX_EVIDENCE = 200

_RUN_PATTERN = "[a-z]+|[A-Z]+|[^A-Za-z]+"


class Encoding(NamedTuple):
    """An alphabet and the baseline statistics of readable tokens that use it.

    ``text_coincidence`` is a lower bound on their index of coincidence. ``text_switching`` is an
    upper bound on how often adjacent symbols differ in character class (0 if there is one class).
    """

    name: str
    alphabet: str
    text_coincidence: float
    text_switching: float


# Ordered from narrowest to widest alphabet.
ENCODINGS = (
    Encoding("decimal", digits, 0.2, 0.0),
    Encoding("hex", digits + "abcdef", 0.125, 0.2),
    Encoding("hex", digits + "ABCDEF", 0.125, 0.2),
    Encoding("letters", ascii_lowercase, 0.06, 0.0),
    Encoding("letters", ascii_uppercase, 0.06, 0.0),
    Encoding("base32", ascii_uppercase + "234567", 0.06, 0.12),
    Encoding("base36", digits + ascii_lowercase, 0.055, 0.12),
    Encoding("base36", digits + ascii_uppercase, 0.055, 0.12),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, 0.045, 0.35),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/", 0.045, 0.35),
)


def judge_token(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and ``evidence`` score (0 if it fails a test).

    The token must have at least two characters, all from the base64 or URL-safe base64 alphabet.
    """

    def score(normalized: Column) -> Column:
        return let(
            _detect_encoding(normalized),
            lambda encoding: _score_randomness(normalized, encoding),
        )

    return let(F.translate(token, "-_", "+/"), score)


def _detect_encoding(token: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in encoding._asdict().items())
        )

    def prepend_case(fallback: Column, encoding: Encoding) -> Column:
        matches_alphabet = token.rlike(f"^[{encoding.alphabet}]+$")
        return F.when(matches_alphabet, to_struct(encoding)).otherwise(fallback)

    return reduce(prepend_case, reversed(ENCODINGS[:-1]), to_struct(ENCODINGS[-1]))


def _score_randomness(token: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    length = F.octet_length(token).cast("double")
    alphabet_size = F.octet_length(alphabet).cast("double")
    # Each symbol's index in the alphabet, centered on the midpoint.
    symbols = F.transform(
        F.split(token, ""),
        lambda char: F.instr(alphabet, char) - (alphabet_size + 1) / 2,
    )
    counts = F.transform(
        F.array_distinct(F.split(token, "")),
        lambda char: length - F.octet_length(F.replace(token, char)),
    )
    equal_pairs = _array_sum(F.transform(counts, lambda count: count * (count - 1) / 2))
    lag_products = let(symbols, _neighbour_products)

    def score_if_random(stats: Column) -> Column:
        z_scores = (
            _chi_squared_deviation(stats["equal_pairs"], length, alphabet_size),
            _runs_deviation(stats["neighbours"]),
            _serial_deviation(stats["neighbours"], alphabet_size),
        )
        passes_tests = F.greatest(*map(F.abs, z_scores)) <= MAX_DEVIATION
        return F.when(
            passes_tests, _compute_evidence(token, stats["equal_pairs"], encoding)
        ).otherwise(0)

    stats = F.struct(equal_pairs.alias("equal_pairs"), lag_products.alias("neighbours"))
    return F.struct(
        encoding["name"].alias("encoding"),
        let(stats, score_if_random).alias("evidence"),
    )


def _neighbour_products(symbols: Column) -> Column:
    num_pairs = F.size(symbols) - 1
    return F.zip_with(
        F.slice(symbols, 1, num_pairs),
        F.slice(symbols, 2, num_pairs),
        lambda a, b: a * b,
    )


def _chi_squared_deviation(
    equal_pairs: Column, length: Column, alphabet_size: Column
) -> Column:
    """Return the chi-squared z-score. Both tails count, since an alphabet listing is too uniform."""
    chi_squared = alphabet_size * (2 * equal_pairs + length) / length - length
    return _cube_root_deviation(
        chi_squared / (alphabet_size - 1), 2 / (alphabet_size - 1)
    )


def _runs_deviation(lag_products: Column) -> Column:
    """Return the runs test z-score. A run ends where the symbols cross the alphabet's midpoint."""
    sign_changes = F.size(F.filter(lag_products, lambda product: product < 0))
    return (2.0 * sign_changes - F.size(lag_products)) / F.sqrt(F.size(lag_products))


def _serial_deviation(lag_products: Column, alphabet_size: Column) -> Column:
    return (
        _array_sum(lag_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(F.size(lag_products))
    )


def _compute_evidence(token: Column, equal_pairs: Column, encoding: Column) -> Column:
    """Score how unlikely a readable token is to have so few repeated symbols and so many runs.

    The two z-scores are combined with Stouffer's method.
    """
    length = F.octet_length(token).cast("double")
    coincidence = encoding["text_coincidence"]
    expected_pairs = coincidence * length * (length - 1) / 2
    # Pairs that share a symbol are correlated, since letter frequencies are not uniform.
    relative_variance = (1 - coincidence) / expected_pairs + (length - 2) / (
        length * (length - 1)
    )
    uniformity_z = -_cube_root_deviation(
        equal_pairs / expected_pairs, relative_variance
    )

    # In text, class switches come in pairs around a capital or a number, doubling their variance.
    switches = F.regexp_count(token, F.lit(_RUN_PATTERN)) - 1
    switch_rate = encoding["text_switching"]
    stddev = F.sqrt(2 * (length - 1) * switch_rate * (1 - switch_rate))
    runs_z = F.try_divide(switches - switch_rate * (length - 1), stddev)

    def to_decibans(z: Column) -> Column:
        # Approximate the normal tail probability as 1 / (1 + exp(1.5976 z + 0.070566 z^3)).
        return 10 * F.log10(1 + F.exp(1.5976 * z + 0.070566 * z * z * z))

    combined_z = F.coalesce((uniformity_z + runs_z) / 2**0.5, uniformity_z)
    return F.least(let(combined_z, to_decibans), F.lit(MAX_EVIDENCE)).cast("int")


def _cube_root_deviation(ratio: Column, relative_variance: Column) -> Column:
    """Convert a skewed statistic's ratio to its mean into a z-score (Wilson-Hilferty transform)."""
    return (F.cbrt(ratio) - 1 + relative_variance / 9) / F.sqrt(relative_variance / 9)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
