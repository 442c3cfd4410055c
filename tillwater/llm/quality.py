"""Quality filtering by hashed n-gram likelihood ratio, using only DataFrame functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial distribution is
fitted on trusted texts and another on the full raw corpus. A document's score is the mean log ratio
of the two over its n-grams (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). The corpus is scanned twice, and only the bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater.llm.columns import WORD_PATTERN, let, with_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved: both help distinguish prose from junk.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Fixed-point scale: log ratios are stored as integers so that their sums are exact.
_STEPS_PER_NAT = 10_000


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, bucket_bits: int = 15
) -> list[int]:
    """Return the fixed-point log-likelihood ratio of ``trusted`` to ``raw`` for each n-gram bucket.

    Both tables are counted in full. Raw counts are scaled to the trusted total before add-one
    smoothing, so sparse buckets stay near 0. If there is no trusted text, all ratios are 0.
    """
    texts = raw.selectExpr("text", "false AS trusted").union(
        trusted.selectExpr("text", "true")
    )
    # Unlike lambdas, generators support codegen, as does everything after them up to the shuffle.
    tokens = F.col("tokens")
    n_buckets = 1 << bucket_bits
    tokenised = texts.select("trusted", _tokens(F.col("text")).alias("tokens"))
    token_pairs = F.inline(F.arrays_zip(tokens, _tail(tokens))).alias(
        "token", "following"
    )
    ngram_buckets = _buckets(F.hash("token"), F.hash("following"), n_buckets)
    ngrams = tokenised.select("trusted", token_pairs).withColumn(
        "bucket", F.explode(F.array(*ngram_buckets))
    )
    counts = ngrams.groupBy("bucket").agg(
        F.count_if("trusted").alias("seen"), F.count_if(~F.col("trusted")).alias("raw")
    )
    all_buckets = Window.partitionBy()
    scale = F.try_divide(
        F.sum("seen").over(all_buckets), F.sum("raw").over(all_buckets)
    )
    log_ratio = F.log1p("seen") - F.log1p(F.col("raw") * F.coalesce(scale, F.lit(0.0)))
    ratio_by_bucket = dict(
        counts.select(
            "bucket", F.round(log_ratio * _STEPS_PER_NAT).cast("int")
        ).collect()
    )
    return [ratio_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def score_quality(
    documents: DataFrame, log_ratios: Sequence[int], min_score: float = -0.5
) -> DataFrame:
    """Compute quality metrics and filter flags from each document's full ``text``. Adds:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words inside any trigram that occurs more than once;
    * ``base_failed``: the text has too few words or too many repeated words;
    * ``score``: the mean of ``log_ratios`` over the text's n-grams, in nats;
    * ``kept``: the base rules pass and the score is at least ``min_score``.

    Null text is treated as empty: it scores 0 and fails the base rules. Rows are scored
    independently, so duplicates get the same result and empty input gives empty output. A text of
    n words takes O(n log n) time. Other columns pass through unchanged, including nulls, unless an
    output column has the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # One string is much faster to pass to Spark than thousands of literals, and is constant-folded.
    ratio_lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<long>"
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        score = _mean_log_ratio(text, ratio_lookup, len(log_ratios))
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_columns, score.alias("score"))

    scored = with_fields(
        documents,
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _tail(items: Column, offset: int = 1) -> Column:
    return F.slice(items, offset + 1, F.size(items))


def _buckets(
    token_hash: Column, next_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. The last token's ``next_hash`` is hash(null)."""
    bigram_hash = F.shiftrightunsigned(token_hash, 16).bitwiseXOR(next_hash)
    return token_hash.bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _mean_log_ratio(text: Column, ratio_lookup: Column, n_buckets: int) -> Column:
    def sum_ngram_ratios(token_hash: Column, next_hash: Column) -> Column:
        unigram, bigram = _buckets(token_hash, next_hash, n_buckets)
        return ratio_lookup[unigram] + ratio_lookup[bigram]

    def compute_mean(hashes: Column) -> Column:
        ratios = F.zip_with(
            hashes,
            F.concat(_tail(hashes), F.array(F.hash(F.lit(None)))),
            sum_ngram_ratios,
        )
        total = F.aggregate(
            ratios, F.lit(0).cast("long"), lambda acc, ratio: acc + ratio
        )
        return F.coalesce(
            F.try_divide(total, 2.0 * _STEPS_PER_NAT * F.size(hashes)), F.lit(0.0)
        )

    return let(F.transform(_tokens(text), lambda token: F.hash(token)), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low
    bits, so sorting makes duplicates adjacent.
    """

    def find_repeated_positions(hash_mask: Column) -> Column:
        def pack_trigram(third_word: Column, start: Column) -> Column:
            return (
                F.xxhash64(words[start], words[start + 1], third_word).bitwiseAND(
                    hash_mask
                )
                + start
            )

        def get_positions_if_equal(left: Column, right: Column) -> Column:
            starts = [
                packed.bitwiseAND(F.bitwise_not(hash_mask)).cast("int")
                for packed in (left, right)
            ]
            same_hash = left.bitwiseXOR(right).bitwiseAND(hash_mask) == 0
            same_words = F.slice(words, starts[0] + 1, 3) == F.slice(
                words, starts[1] + 1, 3
            )
            positions = F.concat(*(F.sequence(start, start + 2) for start in starts))
            return F.when(same_hash & same_words, positions)

        trigrams = F.sort_array(F.transform(_tail(words, 2), pack_trigram))
        return let(
            trigrams,
            lambda ordered: F.zip_with(ordered, _tail(ordered), get_positions_if_equal),
        )

    position_limit = F.pow(2, F.ceil(F.log2(F.size(words) + 1))).cast("long")
    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(let(-position_limit, find_repeated_positions)))
        )
    )
