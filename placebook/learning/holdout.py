"""Deterministic train/test split by entity ID."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

TRAIN = "train"
TEST = "test"
MISSING = "missing"


def is_held_out(id_column: str) -> Column:
    """Check whether the ID ends in 0 or 1, giving a deterministic holdout of about 20%."""
    return substring(id_column, -1, 1).isin("0", "1")


def role(id_column: str, label_column: str, unlabelled_role: str = MISSING) -> Column:
    """Assign each row to train or test, or to `unlabelled_role` if `label_column` is null."""
    return (
        when(col(label_column).isNull(), unlabelled_role)
        .when(is_held_out(id_column), TEST)
        .otherwise(TRAIN)
    )


def has_role(name: str) -> Column:
    return col("role") == name
