"""Collocation mining: find phrases whose parts rarely occur independently."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    split,
    struct,
)

from placebook.algorithms.skew import join_skewed, top_per_group
from placebook.llm.phrases import PhraseCounter
from placebook.scratch import Workspace, materialize
from placebook.session import overridden

PERFECT_SCORE = 1_000_000

_SCORES_PER_BAND = 1000
# For per-group limits up to this threshold, Spark applies top-k in each task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def mine_collocations(
    documents_df: DataFrame, per_language: int, counter: PhraseCounter = PhraseCounter()
) -> DataFrame:
    """Return the top collocations per `lang` among the frequent phrases found by `counter`.

    The output schema matches `rank_collocations`. See `PhraseCounter.count` for the definition of a
    phrase and the handling of nulls, empty and long texts, duplicate rows, empty input and extra
    columns.
    """
    return rank_collocations(counter.count(documents_df), per_language)


def rank_collocations(
    counts_df: DataFrame, per_language: int, coverage_percent: int = 50
) -> DataFrame:
    """Rank phrases, returning `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count and `n` is the total word count for its language. Each two-way split has
    left and right counts `l` and `r`, and scores floor(PERFECT_SCORE * a * a / (l * r)). The
    lowest-scoring split is used, with ties broken by earliest position.

    A phrase is dropped as a fragment if a longer frequent phrase contains it and has at least
    `coverage_percent` of its count. Ranking ties are broken by higher count, then by byte order.
    """
    phrases_df = counts_df.filter(col("phrase").contains(" ")).select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    )
    superphrase_counts_df = _max_superphrase_counts(phrases_df)
    is_fragment = 100 * _to_decimal("longer") >= coverage_percent * _to_decimal("a")
    standalone_df = phrases_df.join(
        superphrase_counts_df, ["lang", "phrase"], "left"
    ).filter(~is_fragment.eqNullSafe(True))

    sort_order = [desc("score"), desc("a"), asc("phrase")]
    word_totals_df = counts_df.filter(col("phrase") == "").select(
        "lang", col("count").alias("n")
    )
    rank = col("place").cast("bigint").alias("rank")
    with (
        Workspace(counts_df.sparkSession) as workspace,
        overridden(
            counts_df.sparkSession, {_WINDOW_GROUP_LIMIT_CONF: str(per_language)}
        ),
    ):
        candidates_df = _filter_top_score_bands(
            workspace.table(_find_weakest_splits(standalone_df, counts_df)),
            per_language,
            workspace,
        )
        top_df = top_per_group(candidates_df, ["lang"], sort_order, per_language).join(
            word_totals_df, "lang"
        )
        return materialize(
            top_df.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        )


def _filter_top_score_bands(
    scored_df: DataFrame, per_language: int, workspace: Workspace
) -> DataFrame:
    """Keep only the score bands needed to cover each language's top `per_language` phrases."""
    banded_df = scored_df.withColumn("band", floor(col("score") / _SCORES_PER_BAND))
    band_size = count("*")
    window = Window.partitionBy("lang").orderBy(desc("band"))
    bands_df = banded_df.groupBy("lang", "band").agg(
        (F.sum(band_size).over(window) - band_size).alias("better")
    )
    top_bands_df = workspace.table(bands_df.filter(col("better") < per_language))
    return join_skewed(banded_df, top_bands_df, ["lang", "band"], "left_semi")


def _max_superphrase_counts(phrases_df: DataFrame) -> DataFrame:
    """Return each nested `phrase` with the highest count among its superphrases as `longer`."""
    num_words = size("words")
    return (
        phrases_df.filter(num_words > 2)
        .withColumn("length", explode(sequence(lit(2), num_words - 1)))
        .withColumn("first", explode(sequence(lit(1), num_words - col("length") + 1)))
        .groupBy("lang", _subphrase(col("first"), col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )


def _find_weakest_splits(phrases_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    split_pos = col("cut")
    num_words = size("words")
    splits_df = phrases_df.withColumn(
        "cut", explode(sequence(lit(1), num_words - 1))
    ).select(
        "lang",
        "phrase",
        "a",
        "cut",
        _subphrase(lit(1), split_pos).alias("first_part"),
        _subphrase(split_pos + 1, num_words).alias("rest"),
    )
    # A subphrase is at least as frequent as its phrase, so these joins always find a match.
    for part_column, count_column in (("first_part", "l"), ("rest", "r")):
        part_counts_df = counts_df.select("lang", "phrase", "count").toDF(
            "lang", part_column, count_column
        )
        splits_df = join_skewed(splits_df, part_counts_df, ["lang", part_column])
    numerator = PERFECT_SCORE * _to_decimal("a") * _to_decimal("a")
    denominator = _to_decimal("l") * _to_decimal("r")
    score = call_function("div", numerator, denominator).alias("score")
    weakest_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    group_keys = "lang", "phrase", "a"
    return (
        splits_df.groupBy(*group_keys)
        .agg(weakest_split)
        .select(*group_keys, "weakest.*")
    )


def _subphrase(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _to_decimal(count_column: str) -> Column:
    """Cast a count column to decimal so that products are exact up to 38 digits."""
    return col(count_column).cast("decimal(19, 0)")
