"""Exact self-join of texts on the Jaccard similarity of their trigram sets.

Uses prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): with trigrams sorted by ascending
frequency, similar sets must have overlapping prefixes. A single trigram is no longer selective
once texts far outnumber trigrams, so candidate pairs must share three prefix trigrams. To keep
the number of combinations proportional to text length, trigrams are hashed into classes and only
combined within a class: of 2c + 1 shared trigrams in c classes, three must be in the same class
(Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.evaluation import evaluate_once
from placebook.functions.numbers import floor_divide
from placebook.functions.text import trigrams
from placebook.scratch import materialize

_SIGNATURE_WIDTH = 3

_TRIGRAMS_PER_CLASS = 40


def find_similar_text_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct texts in the same group with similarity of at least `threshold`.

    `texts` has `group` and `text`. The result has `group`, `text_a`, `text_b` and `similarity`.
    """
    if threshold <= Fraction(1, 2):
        raise ValueError("the threshold must be above one half")
    texts_with_ids = materialize(
        texts.filter(length("text") >= 3)
        .select("group", "text")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    token_sets = materialize(_sort_tokens_by_frequency(texts_with_ids))
    pairs = _candidates(token_sets, threshold)
    text_lookup = texts_with_ids.join(token_sets, "id").select("id", "text", "tokens")
    for side in ("small", "large"):
        pairs = join_skewed(
            pairs, text_lookup.toDF(side, f"{side}_text", f"{side}_tokens"), [side]
        )

    text_cols = ("small_text", "large_text")
    union_size = col("sizes") - col("shared")
    return (
        pairs.withColumn(
            "shared",
            evaluate_once(F.size(array_intersect("small_tokens", "large_tokens"))),
        )
        .filter(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "group",
            least(*text_cols).alias("text_a"),
            greatest(*text_cols).alias("text_b"),
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _sort_tokens_by_frequency(texts_with_ids: DataFrame) -> DataFrame:
    tokens = texts_with_ids.select(
        "group", "id", explode(trigrams("text")).alias("token")
    )
    frequencies = tokens.groupBy("group", "token").agg(count("*").alias("frequency"))
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))["token"]
    return (
        join_skewed(tokens, frequencies, ["group", "token"])
        .groupBy("group", "id")
        .agg(sorted_tokens.alias("tokens"), count("*").alias("size"))
    )


def _candidates(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return id pairs (`small`, `large`) that share a signature and pass the size filter."""
    size = col("size")

    def scale_size(ratio: Fraction) -> Column:
        return floor_divide(size * ratio.numerator, lit(ratio.denominator))

    def get_signature_scheme(smaller_size: Column) -> Column:
        width = least(smaller_size, lit(_SIGNATURE_WIDTH))
        log2_classes = greatest(ceil(log2(smaller_size / _TRIGRAMS_PER_CLASS)), lit(0))
        return struct(
            width.alias("width"), F.pow(2, log2_classes).cast("int").alias("classes")
        )

    # Maximum number of unmatched trigrams a set can have as the smaller or larger side of a pair.
    max_unmatched_small = scale_size((1 - threshold) / (1 + threshold))
    max_unmatched_large = scale_size(1 - threshold)
    candidate_schemes = array_distinct(
        transform(sequence(size - max_unmatched_large, size), get_signature_scheme)
    )

    small_signatures = _signatures(
        token_sets.select("*", inline(array(get_signature_scheme(size)))),
        max_unmatched_small,
    )
    large_signatures = _signatures(
        token_sets.select("*", inline(candidate_schemes)), max_unmatched_large
    )
    matches = join_skewed(
        large_signatures.withColumnRenamed("set", "large"),
        small_signatures.withColumnRenamed("set", "small"),
        ["group", "signature"],
    )
    small_size = col("small.size")
    large_size = col("large.size")
    return (
        matches.filter(col("small") < col("large"))
        .filter(small_size * threshold.denominator >= large_size * threshold.numerator)
        .select("group", "small.id", "large.id", small_size + large_size)
        .toDF("group", "small", "large", "sizes")
        .distinct()
    )


def _signatures(token_sets: DataFrame, max_unmatched: Column) -> DataFrame:
    """Hash every combination of `width` same-class trigrams in each set's prefix."""
    num_classes = col("classes")
    prefix = F.slice(
        "tokens", 1, (max_unmatched + num_classes * (col("width") - 1) + 1).cast("int")
    )

    def get_class_tokens(class_id: Column) -> Column:
        return F.filter(
            prefix, lambda token: pmod(F.hash(token), num_classes) == class_id
        )

    combinations = token_sets.select(
        "group",
        struct("size", "id").alias("set"),
        "width",
        explode(transform(sequence(lit(0), num_classes - 1), get_class_tokens)).alias(
            "rest"
        ),
        num_classes.cast("bigint").alias("signature"),
    )
    width, remaining = col("width"), col("rest")
    for position in range(_SIGNATURE_WIDTH):
        # Exploding copies the remaining tokens to every row, so null them out once not needed.
        choices = when(width > position, remaining).otherwise(array(lit("")))
        combinations = (
            combinations.withColumns(
                {"choices": choices, "rest": when(width > position + 1, remaining)}
            )
            .select("*", posexplode("choices").alias("index", "token"))
            .withColumn("signature", xxhash64("signature", "token"))
            .withColumn(
                "rest", F.slice(remaining, col("index") + 2, array_size(remaining))
            )
            .drop("choices", "index", "token")
        )
    return combinations.select("group", "signature", "set")
