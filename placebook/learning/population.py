"""Population imputation for cities with no population in the graph."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, exp, lit, log, sqrt

from placebook.functions.numbers import positive_or_null
from placebook.learning.features import PROMINENCE_FEATURES, fit_linear, with_prominence
from placebook.learning.holdout import TEST, TRAIN, has_role, role
from placebook.operators import facts
from placebook.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

# A small ridge penalty keeps the fit stable when features are collinear.
_L2_PENALTY = 1e-3


def estimate_populations(triples: DataFrame) -> DataFrame:
    """Estimate the population of each held-out or unlabelled city from its prominence features.

    Fits a linear regression on log population and logs its RMSE on the holdout set.
    """
    city_populations = (
        facts.cities(triples, facts.POPULATION)
        .select(
            "city_id", positive_or_null(col("population")).alias("known_population")
        )
        .withColumn("role", role("city_id", "known_population"))
        .withColumn("label", log("known_population"))
    )
    cities, train_count = materialize_with_metric(
        with_prominence(city_populations, triples, "city_id"), count_if(has_role(TRAIN))
    )
    inference_df = cities.filter(~has_role(TRAIN))
    if train_count:
        train_df = cities.filter(has_role(TRAIN))
        prediction = fit_linear(
            LinearRegression(regParam=_L2_PENALTY), train_df, PROMINENCE_FEATURES
        )
        inference_df = inference_df.withColumn("prediction", prediction)
        _log_holdout_rmse(inference_df.filter(has_role(TEST)))
    else:
        inference_df = inference_df.withColumn("prediction", lit(None).cast("double"))
    predicted_population = exp("prediction").alias("predicted_population")
    return inference_df.select(
        "city_id", "role", "known_population", predicted_population
    )


def _log_holdout_rmse(test_df: DataFrame) -> None:
    rmse = test_df.agg(sqrt(avg((col("prediction") - col("label")) ** 2))).first()[0]
    if rmse is not None:
        logger.info(
            "root mean square error of log population on the held-out cities: %.3f",
            rmse,
        )
