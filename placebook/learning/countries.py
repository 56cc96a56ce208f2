"""Country imputation for cities with no country."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, struct, when

from placebook.algorithms.spatial import find_nearest_sites
from placebook.learning.holdout import TEST, TRAIN, has_role, role
from placebook.operators import facts
from placebook.operators.places import filter_valid_locations
from placebook.scratch import materialize, materialize_with_metric

logger = logging.getLogger(__name__)


def predict_countries(triples: DataFrame) -> DataFrame:
    """Predict the country of each held-out or unlabelled city from the nearest training city.

    Borders are irregular and there are hundreds of classes, so a nearest-neighbour classifier is a
    better fit than a parametric model. Logs the accuracy on the holdout set.
    """
    cities = materialize(
        filter_valid_locations(
            facts.cities(triples, facts.LOCATION, facts.FIRST_COUNTRY)
        ).select(
            "city_id",
            role("city_id", "country_id").alias("role"),
            col("country_id").alias("known_country_id"),
            "at",
        )
    )
    inference_df = cities.filter(~has_role(TRAIN))
    neighbours = find_nearest_sites(
        inference_df.select(col("city_id").alias("probe"), "at"),
        cities.filter(has_role(TRAIN)).select(
            struct("city_id", "known_country_id").alias("site"), "at"
        ),
    )
    nearest_countries = neighbours.select("probe", "site.known_country_id")
    nearest_countries = nearest_countries.toDF("city_id", "predicted_country_id")

    is_correct = col("predicted_country_id").eqNullSafe(col("known_country_id"))
    predictions, accuracy = materialize_with_metric(
        inference_df.drop("at").join(nearest_countries, "city_id", "left"),
        avg(when(has_role(TEST), is_correct.cast("double"))),
    )
    if accuracy is not None:
        logger.info("accuracy on the held-out cities: %.3f", accuracy)
    return predictions
