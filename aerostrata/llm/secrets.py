"""Detect and mask secrets using known patterns and statistical randomness tests.

Each long token is decoded with the smallest matching alphabet and then tested for randomness.
Everything runs in the JVM, row by row, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    btrim,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    get,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from aerostrata.functions.constants import collection_literal
from aerostrata.llm.expressions import let, scan, total


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. A match counts if ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_lowercase + "234567",
    "BASE32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# These letters make up most natural-language text but only a third of the alphabet.
_FREQUENT_LETTERS = "etaoinshr"
# A token is a candidate if it mixes letters and digits or has a lowercase-to-uppercase transition.
_MIXED_TOKEN_PATTERN = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
# Correlation between the runs score and the serial score for a uniformly random string.
_SCORE_CORRELATION = 0.75


@dataclass(frozen=True)
class RandomnessConfig:
    """Thresholds for classifying a token as random.

    Keys pass the randomness tests at significance level ``key_level``. Many short identifiers also
    pass by chance, but identifiers, paths and words deviate from randomness by at least ``drift``
    per character, so false positives become less likely with length. The Benjamini-Hochberg
    procedure keeps their expected share in each document below ``false_discovery_rate``.
    """

    min_chars: int = 20
    key_level: float = 1e-4
    drift: float = 1.0
    false_discovery_rate: float = 0.05


STANDARD_RANDOMNESS_CONFIG = RandomnessConfig()


def find_secrets(
    docs: DataFrame, config: RandomnessConfig = STANDARD_RANDOMNESS_CONFIG
) -> DataFrame:
    """Add a ``secrets`` array with the ``start``, ``kind`` and ``end`` of each detected secret.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by kind
    in ``SECRET_PATTERNS`` order with ``random`` last. Spans of different kinds may overlap.

    Null or empty text yields an empty array. Rows are scanned independently and in full, so
    duplicate rows and null ids pass through and empty input stays empty. An existing ``secrets``
    column is overwritten. Runtime is linear in text length and O(n log n) in the number of spans.
    """
    spans = _detect_secret_spans(coalesce("text", lit("")), config, length)
    # Wrap the scan in a generator so it runs once, however many downstream expressions use it.
    return docs.withColumn("secrets", explode(array(spans)))


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    config: RandomnessConfig = STANDARD_RANDOMNESS_CONFIG,
) -> DataFrame:
    """Mask the spans ``find_secrets`` detects in ``text``, merging overlapping or adjacent ones.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def replace_spans(raw: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            unmasked = substring(raw, prev_end + 1, span.start - prev_end).cast(
                "string"
            )
            return when((i == 0) | (span.start > prev_end), concat(unmasked, lit(mask)))

        suffix = substr(raw, element_at(max_ends, -1) + 1).cast("string")
        return concat_ws("", transform(spans, build_segment), suffix)

    def mask_text(spans: Column) -> Column:
        max_ends = let(spans.end, lambda ends: scan(ends, greatest))
        bindings = struct(text.cast("binary").alias("raw"), max_ends.alias("reach"))
        masked_text = let(
            bindings, lambda bound: replace_spans(bound.raw, spans, bound.reach)
        )
        return when(size(spans) > 0, masked_text).otherwise(text)

    text = col("text")
    # Byte offsets allow random access; code point offsets need a scan from the start each time.
    spans = _detect_secret_spans(coalesce(text, lit("")), config, octet_length)
    return docs.withColumn("text", explode(array(let(spans, mask_text))))


def randomness_scores(token: Column) -> Column:
    """Score a token of two or more characters for randomness; null if no ``encoding`` matches.

    ``symbols``, ``runs`` and ``serial`` are approximately standard normal for a random string. They
    come from a chi-squared test of symbol counts, a test for too few runs above and below the
    alphabet midpoint, and the lag-1 serial correlation. Symbol counts are too sparse in short
    strings, so ``groups`` is the chi-squared statistic over ``n_groups`` pooled character classes.
    """

    def compute_scores(encoding: Column, values: Column) -> Column:
        n, k = size(values), length(encoding.alphabet)
        mean = (k - 1) / 2
        products = transform(
            sequence(lit(1), n - 1),
            lambda i: (values[i - 1] - mean) * (values[i] - mean),
        )

        def chi_squared(bins: Column) -> Column:
            def compute_term(chars: Column) -> Column:
                expected = n * (length(chars) / k)
                observed = n - length(call_function("translate", token, chars, lit("")))
                return F.pow(observed - expected, 2) / expected

            return total(transform(bins, compute_term))

        symbol_z = (chi_squared(split(encoding.alphabet, "")) - (k - 1)) / sqrt(
            2 * (k - 1)
        )
        return struct(
            encoding["name"].alias("encoding"),
            symbol_z.alias("symbols"),
            chi_squared(encoding.groups).alias("groups"),
            size(encoding.groups).alias("n_groups"),
            (total(transform(products, lambda x: signum(x))) / sqrt(n - 1)).alias(
                "runs"
            ),
            (total(products) / ((k * k - 1) / 12) / sqrt(n - 1)).alias("serial"),
        )

    def decode_and_score(encoding: Column) -> Column:
        values = transform(split(token, ""), lambda c: instr(encoding.alphabet, c) - 1)
        return when(
            isnotnull(encoding), let(values, lambda v: compute_scores(encoding, v))
        )

    def can_decode(encoding: Column) -> Column:
        return call_function("translate", token, encoding.alphabet, lit("")) == ""

    rows = [
        {"name": name, "alphabet": alphabet, "groups": _symbol_groups(alphabet)}
        for name, alphabet in ENCODINGS.items()
    ]
    encodings = collection_literal(
        rows, "array<struct<name:string,alphabet:string,groups:array<string>>>"
    )
    return let(get(F.filter(encodings, can_decode), 0), decode_and_score)


def fdr_threshold(p_values: Column, rate: float) -> Column:
    """Return the largest significant p-value under Benjamini-Hochberg, or null if there is none."""
    return let(
        sort_array(p_values),
        lambda ranked: array_max(
            F.filter(ranked, lambda p, i: p * size(ranked) <= rate * (i + 1))
        ),
    )


def _symbol_groups(alphabet: str) -> list[str]:
    groups = {}
    for symbol in alphabet:
        char_class = (
            symbol.isalpha(),
            symbol.isupper(),
            symbol.lower() in _FREQUENT_LETTERS,
        )
        groups[char_class] = groups.get(char_class, "") + symbol
    return list(groups.values())


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with the logistic form of Bowling et al. (2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))


def _randomness_p_value(token: Column, config: RandomnessConfig) -> Column:
    """Return the probability that a non-secret this long looks as random; 1 if the tests fail."""

    def combine_scores(scores: Column) -> Column:
        serial_residual = scores.serial - _SCORE_CORRELATION * scores.runs
        statistic = (
            F.pow(greatest(scores.symbols, lit(0.0)), 2)
            + scores.groups
            + F.pow(scores.runs, 2)
            + F.pow(serial_residual, 2) / (1 - _SCORE_CORRELATION**2)
        )
        return struct(
            statistic.alias("statistic"), (scores.n_groups + 2).alias("degrees")
        )

    def compute_p_value(test: Column) -> Column:
        # A chi-squared variable is roughly normal after a cube root (square root if noncentral).
        variance = 2 / (9 * test.degrees)
        key_z_score = (1 - variance - cbrt(test.statistic / test.degrees)) / sqrt(
            variance
        )
        expected = sqrt(config.drift * length(token) + test.degrees - 1)
        is_random = let(key_z_score, _normal_cdf) >= config.key_level
        return when(
            is_random, let(sqrt(test.statistic) - expected, _normal_cdf)
        ).otherwise(1.0)

    return let(let(randomness_scores(token), combine_scores), compute_p_value)


def _detect_secret_spans(
    text: Column, config: RandomnessConfig, length_fn: Callable[[Column], Column]
) -> Column:
    def locate_matches(pattern: str, is_secret: Column, rank: int) -> Column:
        """Return spans for matches flagged by ``is_secret``, using gap lengths to get offsets."""

        def build_spans(lengths: Column, flags: Column) -> Column:
            gaps = transform(split(text, pattern), lambda gap: length_fn(gap))
            deltas = F.slice(
                zip_with(gaps, lengths, lambda a, b: a + b), 1, size(lengths)
            )

            def build_span(end: Column, i: Column) -> Column:
                start = (end - lengths[i]).alias("start")
                span = struct(start, lit(rank).alias("rank"), end.alias("end"))
                return when(flags[i], span)

            return array_compact(
                transform(let(deltas, lambda v: scan(v, add)), build_span)
            )

        lengths = transform(extract_matches(pattern), lambda match: length_fn(match))
        return let(
            is_secret,
            lambda flags: when(
                array_contains(flags, True),
                let(lengths, lambda v: build_spans(v, flags)),
            ).otherwise(array()),
        )

    def extract_matches(pattern: str, group: int = 0) -> Column:
        return regexp_extract_all(text, lit(pattern), group)

    def meets_min_length(rule: SecretPattern) -> Column:
        captures = extract_matches(rule.pattern, rule.group)
        return transform(captures, lambda capture: length(capture) >= rule.min_chars)

    def flag_significant(p_values: Column) -> Column:
        threshold = fdr_threshold(array_compact(p_values), config.false_discovery_rate)
        return let(threshold, lambda cutoff: transform(p_values, lambda p: p <= cutoff))

    def compute_p_value(match: Column) -> Column:
        p_value = let(
            btrim(match, lit("=")), lambda token: _randomness_p_value(token, config)
        )
        return when(match.rlike(_MIXED_TOKEN_PATTERN), p_value)

    token_pattern = rf"[A-Za-z0-9+/_-]{{{config.min_chars},}}=*"
    rule_spans = [
        locate_matches(rule.pattern, meets_min_length(rule), rank)
        for rank, rule in enumerate(SECRET_PATTERNS)
    ]
    is_random = let(
        transform(extract_matches(token_pattern), compute_p_value), flag_significant
    )
    kinds = lit([*(rule.kind for rule in SECRET_PATTERNS), RANDOM_KIND])
    return transform(
        sort_array(
            concat(
                *rule_spans,
                locate_matches(token_pattern, is_random, len(SECRET_PATTERNS)),
            )
        ),
        lambda span: struct(
            span.start.alias("start"),
            kinds[span["rank"]].alias("kind"),
            span.end.alias("end"),
        ),
    )
