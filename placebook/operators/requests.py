"""Failure metrics and lookup status for requests to the query service."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.text import local_name
from placebook.sources.answers import parse_response_cells, has_data_line
from placebook.summaries import collect_summary

logger = logging.getLogger(__name__)

LOOKUP_KEY = ["language", "pass_name", "city_id"]
REQUEST_COLUMNS = [
    "response_id",
    "language",
    "pass_name",
    "requested_ids",
    "received_at",
]

_PASS_KEY = ["language", "pass_name"]
_BATCH_KEY = [*_PASS_KEY, "batch_id"]


def summarize_batch_failures(responses: DataFrame) -> DataFrame:
    """Count attempts, batches, retried and failed batches, and lost ids per language and pass.

    A batch counts as failed if none of its attempts returned a data row.
    """
    batches = _aggregate_by_batch(responses)
    failed_requests = join_skewed(
        responses.select(*_BATCH_KEY, "requested_ids"),
        batches.filter("failed"),
        _BATCH_KEY,
        "left_semi",
    )
    lost_counts = (
        failed_requests.select(*_PASS_KEY, explode("requested_ids").alias("city_id"))
        .groupBy(*_PASS_KEY)
        .agg(count_distinct("city_id").alias("lost_ids"))
    )
    return (
        _aggregate_by_pass(batches)
        .join(lost_counts, _PASS_KEY, "left")
        .fillna({"lost_ids": 0})
    )


def report_batch_failures(responses: DataFrame) -> None:
    """Log a warning for each language and pass that has failed batches."""
    failures = _aggregate_by_pass(_aggregate_by_batch(responses)).filter(
        col("failed_batches") > 0
    )
    for row in sorted(collect_summary(failures)):
        logger.warning(
            "%(language)s: %(failed_batches)d of %(batches)d %(pass_name)s batches failed",
            row.asDict(),
        )


def get_lookup_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each lookup's attempt count, last attempt time and whether any response has its city.

    `requests` has one row per response; `responses` may contain duplicates. Both may be streaming.
    """
    city_id = explode(array_distinct("requested_ids")).alias("city_id")
    requested = requests.select(*_PASS_KEY, city_id, "received_at")
    answered = parse_response_cells(responses).select(
        *_PASS_KEY, local_name("city").alias("city_id")
    )
    return (
        requested.unionByName(answered, allowMissingColumns=True)
        .filter(col("city_id").isNotNull())
        .groupBy(*LOOKUP_KEY)
        .agg(
            count("received_at").alias("attempts"),
            F.max("received_at").alias("last_attempt_at"),
            bool_or(col("received_at").isNull()).alias("is_answered"),
        )
    )


def _aggregate_by_batch(responses: DataFrame) -> DataFrame:
    attempts = responses.select(
        *_BATCH_KEY, "response_id", has_data_line().alias("succeeded")
    )
    return (
        attempts.distinct()
        .groupBy(*_BATCH_KEY)
        .agg(count("*").alias("attempts"), (~bool_or("succeeded")).alias("failed"))
    )


def _aggregate_by_pass(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*_PASS_KEY).agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("batches"),
        count_if(col("attempts") > 1).alias("retried_batches"),
        count_if("failed").alias("failed_batches"),
    )
