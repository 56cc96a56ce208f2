"""Jobs that build the gazetteer from each input type and report coverage and failures."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from placebook.errors import EmptyRunError
from placebook.operators.coverage import report_coverage
from placebook.operators.extraction import Gazetteer
from placebook.operators.requests import report_batch_failures
from placebook.operators.results import (
    combine_results,
    assemble_gazetteer,
    get_rejected_rows,
)
from placebook.scratch import materialize
from placebook.sinks.tables import read_triples, write_gazetteer, write_triples
from placebook.sources.answer_parts import split_and_deduplicate_responses
from placebook.sources.answers import parse_result_rows
from placebook.sources.ntriples import (
    Namespaces,
    select_malformed_lines,
    parse_dump,
    select_triples,
)

logger = logging.getLogger(__name__)


def build_from_graph(triples: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the records produced by `build_graph_gazetteer`."""
    return build_graph_gazetteer(triples, languages).records()


def build_graph_gazetteer(triples: DataFrame, languages: Sequence[str]) -> Gazetteer:
    """Build the gazetteer from a triples table and log per-language coverage."""
    gazetteer = Gazetteer(triples, languages)
    report_coverage(gazetteer.records())
    return gazetteer


def build_from_results(core_results: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Build the gazetteer from saved query results, skipping invalid rows."""
    return assemble_gazetteer(combine_results(core_results, lookup_results))


def quarantine_results(
    core_results: DataFrame, lookup_results: DataFrame, path: str
) -> DataFrame:
    """Write the full rows rejected by `build_from_results` to `path` and return that table."""
    rejected_rows = get_rejected_rows(core_results, lookup_results)
    rejected_rows.write.parquet(path)
    return core_results.sparkSession.read.schema(rejected_rows.schema).parquet(path)


def build_from_responses(responses: DataFrame) -> DataFrame:
    """Build the gazetteer from raw CSV responses. Log failed batches; their fields stay null."""
    report_batch_failures(responses)
    return assemble_gazetteer(
        parse_result_rows(split_and_deduplicate_responses(responses))
    )


def load_dump(
    lines: DataFrame, output_dir: str, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Load a dump into `<output_dir>/triples`, quarantining bad lines in `<output_dir>/malformed`.

    Returns the stored triples.
    """
    parsed_lines = materialize(parse_dump(lines, namespaces).distinct())
    write_triples(select_triples(parsed_lines), f"{output_dir}/triples")
    observation = Observation()
    malformed_lines = select_malformed_lines(parsed_lines).observe(
        observation, F.count("*").alias("lines")
    )
    malformed_lines.write.parquet(f"{output_dir}/malformed")
    if count := observation.get["lines"]:
        logger.warning(
            "%d malformed lines were set aside in %s/malformed", count, output_dir
        )
    return read_triples(lines.sparkSession, f"{output_dir}/triples")


def write_gazetteer_from_dump(
    lines: DataFrame,
    output_dir: str,
    languages: Sequence[str],
    namespaces: Namespaces = Namespaces(),
) -> str:
    """Load a dump, write its gazetteer to `<output_dir>/gazetteer` and return that path."""
    gazetteer = Gazetteer(load_dump(lines, output_dir, namespaces), languages)
    if not report_coverage(gazetteer.records()):
        raise EmptyRunError("the dump has no city in any language")
    path = f"{output_dir}/gazetteer"
    write_gazetteer(gazetteer.ranged(), path)
    return path
