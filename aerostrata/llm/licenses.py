"""Detect license statements using prioritized regex rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerostrata.llm import arrays, license_rules

_SCAN_SCHEMA = (
    "struct<n_words:long,detections:"
    "array<struct<start:long,end:long,label:string,confidence:double,base:boolean>>>"
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Rule:
    """A license detection rule, evaluated only on texts that contain all of its keywords.

    Matches of a ``base`` rule are always reported and never suppress other matches. Matches of a
    zero-confidence rule suppress others but are not reported.
    """

    label: str
    pattern: re.Pattern[bytes]
    keywords: frozenset[bytes]
    priority: int
    confidence: float
    base: bool


def parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    """Parse a rule table in the ``license_rules`` format. ``priority`` must be from 1 to 255."""
    rules = []
    for line in table.strip().splitlines():
        label, _, pattern = line.partition(": ")
        keywords = _keywords(pattern)
        if not base:
            pattern = re.sub(r"\blicense\b", "licen[cs]e", pattern)
        pattern = re.sub(r"@(\d+)\.(\d+)", _version_pattern, pattern)
        whole_word_regex = re.compile(f" {pattern}(?= )".encode())
        rules.append(
            Rule(label, whole_word_regex, keywords, priority, confidence, base)
        )
    return rules


def standard_rules() -> list[Rule]:
    """Return the built-in rules: base rules first, then each tier in descending priority."""
    rules = parse_rules(
        license_rules.BASE_RULES, 1, license_rules.BASE_CONFIDENCE, base=True
    )
    for rank, (table, confidence) in enumerate(license_rules.RULE_TIERS):
        rules += parse_rules(table, len(license_rules.RULE_TIERS) - rank, confidence)
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add a ``licenses`` column with each full text's ``n_words`` and ``detections`` in text order.

    A word is a run of letters, digits and non-ASCII characters. A detection spans the zero-based
    word range ``[start, end)``. It is suppressed if it overlaps a retained match of higher priority
    or is contained in one of equal priority. Ties go to the earlier rule.

    Null or empty text has no words and no detections. Rows are scanned independently, so duplicate
    rows and null IDs pass through, and empty input gives empty output. An existing ``licenses``
    column is replaced. Runtime is linear in the text length.
    """
    scanner = Scanner(standard_rules() if rules is None else rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        span_fields = [(name, pa.int64()) for name in ("start", "end")]
        rule_fields = [
            ("label", pa.string()),
            ("confidence", pa.float64()),
            ("base", pa.bool_()),
        ]
        fields = [
            ("n_words", pa.int64()),
            ("detections", pa.list_(pa.struct(span_fields + rule_fields))),
        ]
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [scanner.scan(text or b"") for text in encoded], pa.struct(fields)
        )

    return docs.withColumn(
        "licenses", arrays.make_text_udf(scan_batch, _SCAN_SCHEMA)(col("text"))
    )


class Scanner:
    """License scanner that indexes rules by longest keyword to skip those that cannot match."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._keywords = frozenset([b"licence"]).union(
            *(rule.keywords for rule in rules)
        )
        self._filed = defaultdict(list)
        for index, rule in enumerate(rules):
            self._filed[max(sorted(rule.keywords), key=len)].append(index)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for a UTF-8 text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        found_keywords = self._keywords.intersection(words)
        if b"licence" in found_keywords:
            found_keywords |= {b"license"}
        rule_indices = sorted(
            index for word in found_keywords for index in self._filed.get(word, ())
        )
        candidates = [
            self._rules[index]
            for index in rule_indices
            if self._rules[index].keywords <= found_keywords
        ]
        if not candidates:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        matches = [
            (*span, rule)
            for rule in candidates
            for span in _find_word_spans(rule.pattern, normalized_text)
        ]
        return len(words), sorted(
            (start, end, rule.label, rule.confidence, rule.base)
            for start, end, rule in _resolve_overlaps(matches, len(words))
            if rule.confidence
        )


def _keywords(pattern: str) -> frozenset[bytes]:
    """Extract the literal words that every match of the pattern must contain."""
    masked_pattern, n_replaced = pattern, 1
    while n_replaced:
        masked_pattern, n_replaced = re.subn(
            r"\[[^]]*\]|\([^()]*\)", "#", masked_pattern
        )
    literals = [word for word in masked_pattern.split(" ") if word.isalnum()]
    if not literals or re.search(r"\|| [?*{]", masked_pattern):
        raise ValueError(
            f"A rule needs a plain word, and choices must be in groups: {pattern}"
        )
    return frozenset(word.encode() for word in literals)


def _version_pattern(version: re.Match) -> str:
    major, minor = version.groups()
    minor_pattern = "( 0|(?! [0-9] ))" if minor == "0" else f" {minor}"
    return f"(version |ver |v ?)?{major}{minor_pattern}"


def _find_word_spans(
    pattern: re.Pattern[bytes], normalized_text: bytes
) -> Iterator[tuple[int, int]]:
    byte_offset = start = 0
    for match in pattern.finditer(normalized_text):
        start += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield start, start + match[0].count(b" ")


def _resolve_overlaps(
    matches: list[tuple[int, int, Rule]], n_words: int
) -> Iterator[tuple]:
    """Yield unsuppressed matches by descending priority, then left to right, longest first."""
    word_priorities = bytearray(n_words)
    max_end_by_priority = defaultdict(int)
    for start, end, rule in sorted(
        matches, key=lambda match: (-match[2].priority, match[0], -match[1])
    ):
        if rule.base:
            yield start, end, rule
        elif (
            end > max_end_by_priority[rule.priority]
            and max(word_priorities[start:end]) <= rule.priority
        ):
            word_priorities[start:end] = bytes([rule.priority]) * (end - start)
            max_end_by_priority[rule.priority] = end
            yield start, end, rule
