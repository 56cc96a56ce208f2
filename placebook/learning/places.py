"""Detection of cities missing from the gazetteer because they have no class in the graph."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from placebook import vocabulary as terms
from placebook.functions.numbers import positive_or_null
from placebook.learning.features import PROMINENCE_FEATURES, fit_linear, with_prominence
from placebook.learning.holdout import TEST, TRAIN, has_role, role
from placebook.operators import facts
from placebook.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

UNTYPED = "untyped"

_FEATURES = [*PROMINENCE_FEATURES, "has_population", "log_population"]
_L2_PENALTY = 1e-3


def score_places(triples: DataFrame) -> DataFrame:
    """Predict the probability that each held-out or untyped entity with a location is a city.

    Fits a logistic regression on prominence and population features, and logs its ROC AUC on the
    holdout set.
    """
    class_count = facts.Attribute("classes", terms.INSTANCE_OF, count)
    is_city = when(col("classes") > 0, col("is_city"))
    population = positive_or_null(col("population"))
    located_entities = (
        facts.extract_entities(triples, facts.LOCATION, facts.POPULATION, class_count)
        .filter(col("location").isNotNull())
        .select(
            "entity_id",
            is_city.alias("is_city"),
            is_city.cast("double").alias("label"),
            population.isNotNull().cast("double").alias("has_population"),
            zeroifnull(log(population)).alias("log_population"),
        )
        .withColumn("role", role("entity_id", "is_city", UNTYPED))
    )
    places, (train_positive_rate, test_positive_rate) = materialize_with_metric(
        with_prominence(located_entities, triples, "entity_id"),
        array(*(avg(when(has_role(name), col("label"))) for name in (TRAIN, TEST))),
    )

    if _has_both_classes(train_positive_rate):
        train_df = places.filter(has_role(TRAIN))
        log_odds = fit_linear(
            LogisticRegression(regParam=_L2_PENALTY), train_df, _FEATURES
        )
        score = 1 / (1 + exp(-log_odds))
    else:
        score = lit(0.5 if train_positive_rate is None else train_positive_rate)
    predictions = places.filter(~has_role(TRAIN)).withColumn("score", score)

    if _has_both_classes(test_positive_rate):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(predictions.filter(has_role(TEST)))
        logger.info("area under the ROC curve on the held-out entities: %.3f", auc)
    return predictions.select("entity_id", "role", "is_city", "score")


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
