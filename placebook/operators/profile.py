"""Graph profiling with approximate sketches, whose state size is independent of the graph size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from placebook import vocabulary as terms
from placebook.algorithms.skew import join_skewed
from placebook.functions.text import is_blank, text_array
from placebook.operators import facts

# A HyperLogLog sketch with 2**16 registers takes 32 KB and has a standard error of 0.4%.
_LOG_REGISTERS = 16

# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 1_000

# A frequent-items sketch with this many counters has a count error below 0.1% of all rows.
_TRACKED_TARGETS = 4_096


def profile_graph(triples: DataFrame) -> DataFrame:
    """Return exact triple counts and approximate distinct subjects and objects per predicate."""
    return triples.groupBy("predicate").agg(
        count("*").alias("facts"),
        count_if(col("object").isNull()).alias("null_objects"),
        hll_sketch_estimate(_distinct_sketch("subject")).alias("subjects"),
        hll_sketch_estimate(_distinct_sketch("object")).alias("objects"),
    )


def estimate_population_quantiles(
    triples: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate city population percentiles for each country."""
    populated_cities = facts.cities(triples, facts.POPULATION).filter(
        col("population") > 0
    )
    countries = facts.links(triples, terms.COUNTRY).toDF("city_id", "country_id")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("population", fractions, _QUANTILE_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        join_skewed(countries, populated_cities, ["city_id"])
        .groupBy("country_id")
        .agg(count("*").alias("cities"), quantiles.alias("quantiles"))
        .select("*", explode(by_percentile).alias("percentile", "population"))
        .select("country_id", "percentile", "cities", "population")
    )


def find_frequent_link_targets(
    triples: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find classes, countries and regions with at least `min_share` of a predicate's links.

    Counts are approximate. The default includes every target at 1% or more and none below 0.5%.
    """
    max_targets = int(1 / min_share) + 1
    top_targets = call_function(
        "approx_top_k", col("object"), lit(max_targets), lit(_TRACKED_TARGETS)
    )
    return (
        facts.stated(triples, terms.INSTANCE_OF, terms.COUNTRY, terms.LOCATED_IN)
        .groupBy("predicate")
        .agg(top_targets.alias("heaviest"), count("*").alias("total_links"))
        .select(
            "predicate", inline("heaviest").alias("target_id", "links"), "total_links"
        )
        .filter(col("links") >= col("total_links") * min_share)
    )


def estimate_language_overlap(
    triples: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """For each pair of `languages`, estimate how many cities have a label in both and in either.

    Cities are read once and aggregated into one sketch per language. Only the sketches are joined.
    """
    sketches = (
        facts.filter_label_triples(triples, languages)
        .filter(~is_blank("object"))
        .select(col("subject").alias("city_id"), "lang")
        .distinct()
        .transform(facts.of_cities, triples)
        .groupBy("lang")
        .agg(_distinct_sketch("city_id"))
    )
    language_array = text_array(languages)
    remaining_languages = F.slice(language_array, col("index") + 2, len(languages))
    pairs = (
        triples.sparkSession.tvf.posexplode(language_array)
        .toDF("index", "language_a")
        .select("language_a", explode(remaining_languages).alias("language_b"))
        .join(sketches.toDF("language_a", "a"), "language_a", "left")
        .join(sketches.toDF("language_b", "b"), "language_b", "left")
    )

    def estimate_count(sketch: Column | str) -> Column:
        return zeroifnull(hll_sketch_estimate(sketch))

    either = col("either_cities")
    both = least(
        greatest(estimate_count("a") + estimate_count("b") - either, lit(0)), either
    )
    union_sketch = coalesce(hll_union("a", "b"), "a", "b")
    return pairs.withColumn("either_cities", estimate_count(union_sketch)).select(
        "language_a", "language_b", both.alias("both_cities"), either
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing first so empty strings are not skipped."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _LOG_REGISTERS)
