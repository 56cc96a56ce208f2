"""Prominence features based on fact counts. Large and well-known places have more facts."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, log1p, when

from placebook import vocabulary as terms

PROMINENCE_FEATURES = [
    "label_tags",
    "alias_tags",
    "other_predicates",
    "has_country",
    "has_region",
]


def with_prominence(
    entities: DataFrame, triples: DataFrame, id_column: str
) -> DataFrame:
    """Add the `PROMINENCE_FEATURES` columns to `entities`, which must be unique by `id_column`.

    Class and population are the prediction targets, so both are excluded to avoid target leakage.
    """
    predicate = col("predicate")
    has_language_tag = col("lang").isNotNull()
    feature_predicates = (terms.LABEL, terms.ALIAS, terms.COUNTRY, terms.LOCATED_IN)
    features = [
        log1p(count_if((predicate == terms.LABEL) & has_language_tag)),
        log1p(count_if((predicate == terms.ALIAS) & has_language_tag)),
        log1p(count_if(~predicate.isin(*feature_predicates))),
        bool_or(predicate == terms.COUNTRY).cast("double"),
        bool_or(predicate == terms.LOCATED_IN).cast("double"),
    ]
    entity_features = (
        triples.filter(~predicate.isin(terms.INSTANCE_OF, terms.POPULATION))
        .select(
            col("subject").alias(id_column),
            predicate,
            when(predicate.isin(terms.LABEL, terms.ALIAS), col("lang")).alias("lang"),
        )
        .distinct()
        .groupBy(id_column)
        .agg(
            *(
                feature.alias(name)
                for name, feature in zip(PROMINENCE_FEATURES, features, strict=True)
            )
        )
    )
    return entities.join(entity_features, id_column, "left").fillna(
        0.0, PROMINENCE_FEATURES
    )


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model of `label` and return its linear predictor as a column expression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weighted_terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(weighted_terms, lit(model.intercept))
