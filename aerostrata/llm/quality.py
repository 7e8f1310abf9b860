"""Quality rules that check whether a document's statistics are typical of its language.

Each document's character class and common word histograms are compared with a per-language
reference using Jensen-Shannon distance. Everything runs in the JVM, and evaluation requires no
shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from aerostrata.functions.constants import collection_literal
from aerostrata.llm.expressions import (
    WORD_PATTERN,
    carried,
    let,
    with_columns_once,
    restore_columns,
    total,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Uppercase letters, digits and prose punctuation. In the histogram, these classes follow
# lowercase or caseless letters and whitespace, and precede the catch-all class.
_RARE_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}]""")
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_WINDOW_WORDS = 3
_REFERENCES_SCHEMA = (
    "array<struct<lang:string,class_shares:array<double>,"
    "words:array<string>,word_shares:array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. ``word_shares`` covers only the listed words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Histograms of short texts are mostly noise, so each check applies only from a minimum length.
    Its threshold is also relaxed by ``noise`` times the divergence expected from sampling alone.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.28
    class_test_min_chars: int = 200
    word_test_min_words: int = 80
    noise: float = 2.0


STANDARD_RULES = QualityRules()


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    max_word_chars: int = 5,
    min_chars: int = 200,
    min_documents: int = 10,
    max_languages: int = 250,
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` from all its documents of at least ``min_chars`` characters.

    Class shares are medians across documents, so they are robust to a minority of junk. Function
    words are approximated by the ``common_words`` most frequent words that contain a letter and
    have at most ``max_word_chars`` characters. A language needs at least ``min_documents``, and
    only the top ``max_languages`` by document count are returned. Ties are broken by name. Rows
    with a null ``lang`` or text are ignored, and duplicate rows count each time.
    """
    text = col("text")
    training_docs = docs.select("lang", "text").filter(
        isnotnull("lang") & (length(text) >= min_chars)
    )
    references = (
        _median_class_shares(training_docs)
        .filter(col("documents") >= min_documents)
        .join(_common_words(training_docs, common_words, max_word_chars), "lang")
        .orderBy(desc("documents"), "lang")
        .select("lang", "class_shares", "common.word", "common.share")
    )
    return [LanguageReference(*row) for row in references.take(max_languages)]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = STANDARD_RULES,
) -> DataFrame:
    """Add quality metrics over each full text and a ``kept`` flag for documents that pass.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are raw
    counts; ``base_failed`` flags texts that are too short or too repetitive. ``class_distance`` and
    ``word_distance`` (0 to 1) are measured against ``reference_lang``: the document's own ``lang``
    or, if that is null or has no reference, the nearest by word distance (then by class distance,
    then by name).

    A null text is treated as empty: it has zero counts and null distances, and is not kept. Without
    references, distances are null and only the counts are checked. Rows are evaluated
    independently, so duplicates and null ids pass through and empty input stays empty. Input
    columns with the same names as the added ones are replaced. Runs in O(n log n) per text.
    """
    text = col("text")
    tokens = col("tokens")
    n_chars = col("chars")
    df = docs.select(*carried(docs), "lang", coalesce(text, lit("")).alias("text"))
    # Steps without lambdas come first, since Spark uses codegen for those and interprets the rest.
    df = with_columns_once(_with_class_counts(df), tokens=words(text))
    df = with_columns_once(df, windows=_sorted_windows(tokens))
    counts = {
        "n_words": size(tokens),
        "word_chars": n_chars - col("spaces"),
        "n_symbols": _count(col("rare"), SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    metrics = with_columns_once(
        df,
        nearest=_nearest_reference(col("class_counts"), tokens, references),
        **{name: count.cast("long") for name, count in counts.items()},
    )

    n_words = col("n_words")
    nearest = col("nearest")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    n_word_bins = 1 + max((len(reference.words) for reference in references), default=0)
    class_limit = _noise_adjusted_limit(
        rules.max_class_distance, len(_RARE_CLASSES) + 3, n_chars, rules
    )
    word_limit = _noise_adjusted_limit(
        rules.max_word_distance, n_word_bins, n_words, rules
    )
    is_class_outlier = (n_chars >= rules.class_test_min_chars) & (
        nearest.class_distance > class_limit
    )
    is_word_outlier = (n_words >= rules.word_test_min_words) & (
        nearest.word_distance > word_limit
    )
    return restore_columns(
        metrics,
        docs,
        **{name: col(name) for name in counts},
        base_failed=base_failed,
        kept=~base_failed & ~(is_class_outlier | is_word_outlier).eqNullSafe(True),
        **{
            name: nearest[name]
            for name in ("reference_lang", "class_distance", "word_distance")
        },
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance (0 to 1) between arrays of counts or shares; null if either sums to 0."""

    def normalize(counts: Column) -> Column:
        return let(
            total(counts), lambda n: transform(counts, lambda k: try_divide(k, n))
        )

    def compute_bin_divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q)
        )
        return sum(kl_terms) / 2

    return sqrt(
        F.abs(
            total(
                zip_with(
                    let(first, normalize),
                    let(second, normalize),
                    compute_bin_divergence,
                )
            )
        )
    )


def _noise_adjusted_limit(
    limit: float, n_bins: int, sample_size: Column, rules: QualityRules
) -> Column:
    sampling_divergence = try_divide(lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return sqrt(limit**2 + rules.noise * sampling_divergence)


def _count(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Add ``chars``, ``spaces``, ``class_counts`` and the ``rare`` characters of each ``text``.

    Each step strips the most frequent characters, so the more expensive patterns scan less text.
    """
    text, remainder, rare_chars, n_chars, n_spaces = map(
        col, ("text", "rest", "rare", "chars", "spaces")
    )
    frequent_pattern = f"[{ascii_lowercase} ]+"
    df = with_columns_once(
        df, chars=length(text), rest=regexp_replace(text, frequent_pattern, "")
    )
    n_plain_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    df = with_columns_once(
        df,
        spaces=n_plain_spaces + _count(remainder, r"[\x09-\x0D]"),
        rare=regexp_replace(remainder, rf"[\x09-\x0D{_LOWERCASE_PATTERN}]+", ""),
    )
    rare_counts = [_count(rare_chars, char_class) for char_class in _RARE_CLASSES]
    n_lowercase = n_chars - n_spaces - length(rare_chars)
    n_other = length(rare_chars) - sum(rare_counts)
    return with_columns_once(
        df, class_counts=array(n_lowercase, n_spaces, *rare_counts, n_other)
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _sorted_windows(tokens: Column) -> Column:
    """Return sorted word n-grams with their ``start`` offsets. Trailing n-grams are null-padded."""
    n = size(tokens)
    shifted = (
        F.slice(tokens, offset + 1, n).alias(f"word{offset}")
        for offset in range(_WINDOW_WORDS)
    )
    return sort_array(arrays_zip(*shifted, sequence(lit(0), n).alias("start")))


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def is_duplicate(pair: Column) -> Column:
        # Compare the last word first, since adjacent sorted n-grams most often differ there.
        names = (f"word{offset}" for offset in reversed(range(_WINDOW_WORDS)))
        return reduce(and_, (pair.left[name] == pair.right[name] for name in names))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

        return total(transform(starts, count_new_words), "long")

    next_ngrams = F.slice(ngrams, 2, size(ngrams))
    duplicate_pairs = F.filter(
        arrays_zip(ngrams.alias("left"), next_ngrams.alias("right")), is_duplicate
    )
    starts = let(
        duplicate_pairs,
        lambda pairs: sort_array(concat(pairs.left.start, pairs.right.start)),
    )
    return let(starts, count_covered_words)


def _nearest_reference(
    class_counts: Column, tokens: Column, references: Sequence[LanguageReference]
) -> Column:
    def compute_distances(vocab_tokens: Column, reference: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            return size(vocab_tokens) - size(array_remove(vocab_tokens, word))

        counts = let(
            transform(reference.words, count_occurrences),
            lambda word_counts: array_append(
                word_counts, size(tokens) - total(word_counts, "int")
            ),
        )
        other_share = greatest(1 - total(reference.word_shares), lit(0.0))
        shares = array_append(reference.word_shares, other_share)
        return struct(
            jensen_shannon_distance(counts, shares).alias("word_distance"),
            jensen_shannon_distance(class_counts, reference.class_shares).alias(
                "class_distance"
            ),
            reference.lang.alias("reference_lang"),
        )

    all_refs = collection_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    same_lang_refs = F.filter(all_refs, lambda reference: reference.lang == col("lang"))
    candidates = when(size(same_lang_refs) > 0, same_lang_refs).otherwise(all_refs)
    vocabulary = sorted({word for reference in references for word in reference.words})
    nearest = let(
        F.filter(tokens, lambda word: word.isin(vocabulary)),
        lambda vocab_tokens: array_min(
            transform(candidates, lambda ref: compute_distances(vocab_tokens, ref))
        ),
    )
    return when(size(tokens) > 0, nearest)


def _median_class_shares(docs: DataFrame) -> DataFrame:
    """Compute median shares to 3 decimals, so each language and class ranks at most 1,001 rows."""
    counts = _with_class_counts(docs).select(
        "lang", "chars", posexplode("class_counts")
    )
    share = F.round(try_divide("col", "chars"), 3).alias("share")
    histogram = counts.groupBy("lang", col("pos").alias("class"), share).count()
    class_window = Window.partitionBy("lang", "class")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(class_window.orderBy("share")),
            "documents": F.sum("count").over(class_window),
        }
    )
    medians = (
        cumulative_counts.filter(2 * col("so_far") >= col("documents"))
        .groupBy("lang", "class", "documents")
        .agg(F.min("share").alias("share"))
    )
    sorted_classes = sort_array(collect_list(struct("class", "share")))
    return medians.groupBy("lang", "documents").agg(
        sorted_classes.share.alias("class_shares")
    )


def _common_words(docs: DataFrame, top_n: int, max_chars: int) -> DataFrame:
    """Return the ``top_n`` most frequent short words per language, with their shares.

    An empty-string sentinel carries the total word count in the same pass, and always ranks first.
    """
    tokens, word = col("tokens"), col("word")
    tokenized = with_columns_once(docs, tokens=words(col("text"))).withColumn(
        "size", size(tokens)
    )
    counts = (
        tokenized.select(
            "lang", "size", explode(array_append(tokens, "")).alias("word")
        )
        .filter(length(word) <= max_chars)
        .groupBy("lang", "word")
        .agg(F.sum(when(word == "", col("size")).otherwise(1)).alias("count"))
        # Reference the count so that the expensive regex is not pushed down below the aggregate.
        .filter(when((word == "") | word.rlike(r"\p{L}"), col("count")) > 0)
    )
    # Spark applies the limit within each partition first, so no task sorts a whole vocabulary.
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    ranked = counts.withColumn("rank", row_number().over(rank_window))
    top_words = ranked.filter(col("rank") <= top_n + 1)
    shares = top_words.withColumn(
        "share", try_divide("count", F.first("count").over(rank_window))
    )
    sorted_words = sort_array(collect_list(struct("rank", "word", "share")))
    return (
        shares.filter(col("rank") > 1).groupBy("lang").agg(sorted_words.alias("common"))
    )
