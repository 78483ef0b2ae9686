"""Quality filters using only built-in Spark functions: base length and repetition rules, and a likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams are hashed into buckets, and the trusted documents and the raw corpus each define a multinomial over the
buckets. A document's score is the mean of log(trusted / raw) over its n-grams. There is no random sampling: every
document is compared with the same threshold.
"""

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.frames import expand_struct, evaluate_once, text_or_empty

_WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# A token is a run of ASCII punctuation or a run of other non-whitespace characters. Case is preserved.
# Characters are listed individually because Java matches those in one lookup, but checks a union of classes one by one.
_TOKEN_PATTERN = rf"[^{_WHITESPACE_CHARS}{re.escape(string.punctuation)}]+|\p{{Punct}}+"

# Exceeds any array length, so a trigram's hash and position can be packed into one long.
_MAX_POSITIONS = 1 << 31

# Log-ratios are stored as integer thousandths, so sums are exact and results never depend on floating-point error.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. ``min_log_ratio`` is negative so a corpus like the trusted one passes intact."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    text_column: str = "text",
) -> list[int]:
    """Count the n-grams in both tables and return log(trusted frequency / raw frequency) per bucket, in thousandths.

    Counts are aggregated map-side, and only the per-bucket totals are collected. Rows are not deduplicated.
    Trusted counts are smoothed toward the raw distribution, so with no trusted text every log-ratio is 0.
    """
    ngrams = _explode_ngram_buckets(raw, text_column, buckets).withColumn(
        "trusted", F.lit(0)
    )
    ngrams = ngrams.union(
        _explode_ngram_buckets(trusted, text_column, buckets).withColumn(
            "trusted", F.lit(1)
        )
    )
    counts = dict(
        ngrams.groupBy(F.col("trusted") * buckets + F.col("bucket")).count().collect()
    )
    raw_counts = [counts.get(bucket, 0) + 1 for bucket in range(buckets)]
    trusted_counts = [counts.get(buckets + bucket, 0) for bucket in range(buckets)]
    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)

    def compute_log_ratio(raw_count: int, trusted_count: int) -> int:
        raw_freq = raw_count / raw_total
        trusted_freq = (trusted_count + buckets * raw_freq) / (trusted_total + buckets)
        return round(_UNITS_PER_NAT * math.log(trusted_freq / raw_freq))

    return list(map(compute_log_ratio, raw_counts, trusted_counts))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Apply the quality rules to each row's full text, without a shuffle. Words are split on ASCII whitespace.

    Adds these columns, replacing any with the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by word trigrams that occur more than once in the text;
    - ``log_ratio``: the mean log-likelihood ratio of the text's n-grams, or 0 if there are none;
    - ``base_failed``: too short or too repetitive; ``kept``: passes the base rules and the log-ratio threshold.

    Null text is treated as empty: its counts are 0 and it fails. Duplicate rows get the same result.
    """
    text = text_or_empty(text_column)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    # Stage these two as temporary columns so they use codegen, which they would not inside a higher-order function.
    words_col, trigrams_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("words", "windows")
    )
    staged = docs.withColumn(
        words_col, F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    )
    staged = staged.withColumn(trigrams_col, _hash_trigrams(F.col(words_col)))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, f"{_SYMBOL_PATTERN}+", "")),
        "n_dup_lines": evaluate_once(
            lines,
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        ),
        "n_repeat_words": _count_repeated_words(
            F.col(words_col), _find_repeat_candidates(F.col(trigrams_col))
        ),
    }
    log_ratio = evaluate_once(
        _tokenize(text), lambda tokens: _mean_log_ratio(tokens, log_ratios)
    ).alias("log_ratio")
    metrics = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()), log_ratio
    )
    with_metrics = expand_struct(staged, metrics).drop(words_col, trigrams_col)
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | too_repetitive
    passed = ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio)
    return with_metrics.drop("base_failed", "kept").withColumns(
        {"base_failed": base_failed, "kept": passed}
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _unigram_bigram_buckets(
    tokens: Column, token: Column, position: Column, buckets: int
) -> list[Column]:
    """Return the hash buckets of the unigram and bigram at ``position``. The last bigram is padded with a space."""
    next_token = F.coalesce(F.get(tokens, position + 1), F.lit(" "))
    return [
        F.pmod(F.hash(*ngram), F.lit(buckets))
        for ngram in ([token], [token, next_token])
    ]


def _explode_ngram_buckets(
    docs: DataFrame, text_column: str, buckets: int
) -> DataFrame:
    tokens = docs.select(_tokenize(text_or_empty(text_column)).alias("tokens"))
    exploded = tokens.select(
        "tokens", F.posexplode_outer("tokens").alias("place", "token")
    ).dropna(subset=["token"])
    bucket_ids = _unigram_bigram_buckets(
        F.col("tokens"), F.col("token"), F.col("place"), buckets
    )
    return exploded.select(F.explode(F.array(*bucket_ids)).alias("bucket"))


def _mean_log_ratio(tokens: Column, log_ratios: list[int]) -> Column:
    # Spark constant-folds this into one array. A list of literals would need one JVM call per element.
    lookup = F.from_json(F.lit(json.dumps(log_ratios, separators=",:")), "array<int>")

    def score_token(token: Column, position: Column) -> Column:
        unigram_bucket, bigram_bucket = _unigram_bigram_buckets(
            tokens, token, position, len(log_ratios)
        )
        return F.get(lookup, unigram_bucket) + F.get(lookup, bigram_bucket)

    total = F.aggregate(
        F.transform(tokens, score_token), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return total / (2.0 * _UNITS_PER_NAT * F.greatest(F.size(tokens), F.lit(1)))


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array of longs, each packing the hash and position of one word trigram."""

    def pack_trigram(word: Column, i: Column) -> Column:
        return (
            F.hash(word, F.get(words, i + 1), F.get(words, i + 2)).cast("long")
            * _MAX_POSITIONS
            + i
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
        )
    )


def _find_repeat_candidates(trigram_keys: Column) -> Column:
    """Return the positions of trigrams whose key is close to a neighbor's: all repeats, plus a few false positives."""

    def is_candidate(key: Column, i: Column) -> Column:
        return (
            F.least(key - F.get(trigram_keys, i - 1), F.get(trigram_keys, i + 1) - key)
            < _MAX_POSITIONS
        )

    return F.transform(
        F.filter(trigram_keys, is_candidate),
        lambda key: F.pmod(key, F.lit(_MAX_POSITIONS)).cast("int"),
    )


def _count_repeated_words(words: Column, positions: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting "word word word position" keys to make repeats adjacent."""

    def build_key(position: Column) -> Column:
        return F.concat_ws(
            " ",
            *(F.get(words, position + offset) for offset in range(3)),
            position.cast("string"),
        )

    def filter_repeats(keys: Column) -> Column:
        def keep_adjacent_matches(trigrams: Column) -> Column:
            return F.filter(
                keys,
                lambda _, i: F.get(trigrams, i).isin(
                    F.get(trigrams, i - 1), F.get(trigrams, i + 1)
                ),
            )

        return evaluate_once(
            F.transform(keys, lambda key: F.substring_index(key, " ", 3)),
            keep_adjacent_matches,
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    keys = F.sort_array(F.transform(positions, build_key))
    starts = F.transform(
        evaluate_once(keys, filter_repeats),
        lambda key: F.substring_index(key, " ", -1).cast("int"),
    )
    return evaluate_once(F.sort_array(starts), count_covered_words)
