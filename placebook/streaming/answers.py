"""Streaming tables built from a run's raw responses, which may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from placebook.operators.requests import LOOKUP_KEY, REQUEST_COLUMNS, get_lookup_status
from placebook.operators.results import assemble_gazetteer
from placebook.schemas import KEY, RECORD_SCHEMA
from placebook.session import get_shuffle_partitions
from placebook.sources.answer_parts import split_responses, is_large
from placebook.sources.answers import parse_result_rows
from placebook.streaming.live_table import LiveTable
from placebook.streaming.runtime import deduplicate_stream, drop_nearby_duplicates

_RESPONSE_KEY = ["response_id"]


def repartition_large_responses(stream_df: DataFrame) -> DataFrame:
    """Return successful responses, with large ones split and repartitioned across all tasks.

    Small responses are not shuffled. Duplicates may remain, and are split at the same boundaries.
    """

    def split_matching(condition: Column) -> DataFrame:
        return split_responses(
            drop_nearby_duplicates(stream_df.filter(condition), _RESPONSE_KEY)
        )

    repartitioned_df = split_matching(is_large()).repartition(
        get_shuffle_partitions(stream_df.sparkSession)
    )
    return split_matching(~is_large()).union(repartitioned_df)


class LiveGazetteer(LiveTable):
    """Gazetteer built from the responses so far. Lookups stay in state until their city arrives."""

    schema = RECORD_SCHEMA
    key = KEY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return assemble_gazetteer(
            parse_result_rows(repartition_large_responses(stream_df))
        )


class UnansweredLookups(LiveTable):
    """Requested lookups that appear in no response and need to be retried."""

    schema = (
        "language string, pass_name string, city_id string, attempts bigint, "
        "last_attempt_at timestamp"
    )
    key = LOOKUP_KEY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        requests_df = deduplicate_stream(
            stream_df.select(*REQUEST_COLUMNS), _RESPONSE_KEY
        )
        return get_lookup_status(requests_df, repartition_large_responses(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requested_df = batch_df.filter(col("attempts") > 0)
        self._table.upsert(requested_df, batch_id, delete_if=col("is_answered"))
