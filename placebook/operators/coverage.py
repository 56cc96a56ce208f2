"""Completeness metrics for city records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from placebook.functions.numbers import floor_percent
from placebook.functions.values import known_counts
from placebook.schemas import LOOKUP_FIELDS
from placebook.summaries import collect_summary

logger = logging.getLogger(__name__)


def coverage(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's country, population and region coverage as counts and percentages."""
    counts = records.groupBy(*group_cols).agg(
        count("*").alias("cities"), *known_counts(LOOKUP_FIELDS)
    )
    return counts.withColumns(
        {
            f"{field}_pct": floor_percent(col(f"with_{field}"), col("cities"))
            for field in LOOKUP_FIELDS
        }
    )


def report_coverage(records: DataFrame) -> list[str]:
    """Log the coverage of each language that has records, and return these languages."""
    rows = sorted(collect_summary(coverage(records, "language")))
    for row in rows:
        logger.info(
            "%(language)s: %(cities)d cities, %(country_pct)d%% with a country, "
            "%(population_pct)d%% with a population, %(admin_region_pct)d%% with a region",
            row.asDict(),
        )
    return [row.language for row in rows]
