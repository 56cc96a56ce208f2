"""Build, publish and maintain a multilingual city gazetteer on Apache Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from placebook import __version__
from placebook.errors import PlacebookError
from placebook.jobs import build, export, refresh
from placebook.operators.coverage import report_coverage
from placebook.operators.extraction import Gazetteer
from placebook.plans.catalog import find_queries
from placebook.scratch import materialize, new_scratch_path
from placebook.session import create_session
from placebook.sinks.documents import write_published_documents
from placebook.sinks.manifest import DEFAULT_SOURCE
from placebook.sinks.tables import FLAT_FORMATS
from placebook.sources.answer_parts import read_response_files
from placebook.sources.ntriples import Namespaces, read_dump
from placebook.sources.tables import read_table, stream_table
from placebook.store import SnapshotStore
from placebook.streaming.answers import LiveGazetteer, UnansweredLookups
from placebook.streaming.fetches import (
    CityChanges,
    FetchArchive,
    HourlyCoverage,
    NewCities,
)
from placebook.streaming.refresh import start_refresh
from placebook.vocabulary import DEFAULT_LANGUAGES

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# Streaming jobs that do not require a snapshot store, with their source tables.
_LIVE_TABLES = {
    "gazetteer": (LiveGazetteer, "responses"),
    "unanswered": (UnansweredLookups, "responses"),
    "archive": (FetchArchive, "fetched_cities"),
    "coverage": (HourlyCoverage, "fetched_cities"),
    "changes": (CityChanges, "fetched_cities"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placebook").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or create_session(), options)
    except PlacebookError as error:
        logger.error("%s", error)
        return 1
    return 0


def _export(spark: SparkSession, options: Options) -> None:
    """Build the gazetteer and write one JSON document per language, then the manifest."""
    records = (
        _build_graph_gazetteer(spark, options).ranged()
        if _has_graph_input(options)
        else _load_response_records(spark, options)
    )
    export_args = options.output, options.languages, options.started_at
    export.export_documents(records, *export_args, source=options.source)


def _update(spark: SparkSession, options: Options) -> None:
    """Merge a fresh build into the store, publish it with a backup, and export the result."""
    store = SnapshotStore(spark, options.store)
    updates = (
        _build_graph_gazetteer(spark, options)
        if _has_graph_input(options)
        else _load_response_records(spark, options)
    )
    export_args = options.output, options.languages, options.started_at, options.source
    if options.publish:
        records = updates.records() if _has_graph_input(options) else updates
        refresh.update_and_publish(store, records, *export_args)
    else:
        refresh.update_without_publishing(store.latest(), updates, *export_args)


def _load_dump(spark: SparkSession, options: Options) -> None:
    """Load an N-Triples dump into a triples table and quarantine malformed lines."""
    build.load_dump(
        read_dump(spark, options.dump), options.output, _namespaces(options)
    )


def _build_table(spark: SparkSession, options: Options) -> None:
    """Build a gazetteer table, partitioned by language, from an N-Triples dump."""
    lines = read_dump(spark, options.dump)
    build.write_gazetteer_from_dump(
        lines, options.output, options.languages, _namespaces(options)
    )


def _flatten(spark: SparkSession, options: Options) -> None:
    """Flatten a directory of language documents into files for loading into a database."""
    export.flatten_folder(spark, options.documents, options.output, options.formats)


def _import_documents(spark: SparkSession, options: Options) -> None:
    """Publish a directory of language documents to a store, rejecting invalid documents."""
    store = SnapshotStore(spark, options.store)
    run_key = f"adopted {datetime.now(UTC).isoformat()}"
    refresh.import_documents(spark, options.documents, store, run_key, options.report)


def _pull(spark: SparkSession, options: Options) -> None:
    """Export the requested snapshots as published documents and report any that are missing."""
    store = SnapshotStore(spark, options.store)
    if options.requests:
        export.pull_documents(store, options.requests, options.output, options.source)
    else:
        write_published_documents(
            store.tagged(), store.log(), options.output, options.source
        )


def _rollback(spark: SparkSession, options: Options) -> None:
    """Roll back a published version, restoring the previous version as the latest."""
    languages = SnapshotStore(spark, options.store).roll_back(options.version)
    logger.info("rolled back %d languages: %s", len(languages), ", ".join(languages))


def _compact(spark: SparkSession, options: Options) -> None:
    """Copy each language's latest and previous snapshot to a new store."""
    SnapshotStore(spark, options.store).compact_into(options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Update a table or the store by streaming Parquet files from a directory."""
    if options.job in _LIVE_TABLES:
        job_class, table_name = _LIVE_TABLES[options.job]
        stream = stream_table(spark, options.arrivals, table_name)
        query = job_class(spark, options.output).start(stream, options.every)
    elif options.store:
        store = SnapshotStore(spark, options.store)
        stream = stream_table(spark, options.arrivals, "fetched_cities")
        if options.job == "refresh":
            query = start_refresh(stream, store, options.output, options.every)
        else:
            query = NewCities(spark, options.output, store.latest()).start(
                stream, options.every
            )
    else:
        raise PlacebookError(f"following {options.job} needs --store")
    query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a directory of tables, and show or save the result."""
    result = find_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _has_graph_input(options: Options) -> bool:
    return bool(options.triples or options.dump)


def _build_graph_gazetteer(spark: SparkSession, options: Options) -> Gazetteer:
    if options.triples:
        triples = read_table(spark, options.triples, "triples")
    else:
        lines = read_dump(spark, options.dump)
        scratch_dir = new_scratch_path(spark, "dump")
        triples = build.load_dump(lines, scratch_dir, _namespaces(options))
    return build.build_graph_gazetteer(triples, options.languages)


def _load_response_records(spark: SparkSession, options: Options) -> DataFrame:
    """Build gazetteer records from saved query service responses."""
    if options.results:
        core_path, lookups_path = options.results
        records = build.build_from_results(
            read_table(spark, core_path, "core_results"),
            read_table(spark, lookups_path, "lookup_results"),
        )
    elif options.responses:
        records = build.build_from_responses(
            read_table(spark, options.responses, "responses")
        )
    else:
        records = build.build_from_responses(
            read_response_files(spark, options.answers)
        )
    records = materialize(records)
    report_coverage(records)
    return records


def _namespaces(options: Options) -> Namespaces:
    return Namespaces(options.fact_prefix, options.label_iri)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parser() -> argparse.ArgumentParser:
    dump_parser = argparse.ArgumentParser(add_help=False)
    dump_parser.add_argument(
        "--fact-prefix", default=Namespaces.fact_prefix, help="namespace of facts"
    )
    dump_parser.add_argument(
        "--label-iri", default=Namespaces.label, help="predicate of labels"
    )

    languages_parser = argparse.ArgumentParser(add_help=False)
    languages_parser.add_argument(
        "--languages",
        type=lambda tags: list(dict.fromkeys(tags.split(","))),
        default=list(DEFAULT_LANGUAGES),
        help=f"tags with commas between them; by default {len(DEFAULT_LANGUAGES)} languages",
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", default=DEFAULT_SOURCE, help="what documents name as source"
    )

    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[dump_parser, languages_parser, source_parser]
    )
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--triples", help="a Parquet table of triples")
    input_group.add_argument("--dump", help="N-Triples files")
    input_group.add_argument("--responses", help="a Parquet table of raw answers")
    input_group.add_argument("--answers", help="a folder of raw answers as CSV files")
    input_group.add_argument(
        "--results", nargs=2, metavar=("CORE", "LOOKUPS"), help="result row tables"
    )
    run_parser.add_argument(
        "--started-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="start of the run; give a stopped update's own to finish it",
    )

    parser = argparse.ArgumentParser(prog="placebook", description=__doc__)
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str, parents=()
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("export", _export, "output", parents=[run_parser])
    update_parser = add_command(
        "update", _update, "store", "output", parents=[run_parser]
    )
    update_parser.add_argument(
        "--no-publish", dest="publish", action="store_false", help="only export"
    )
    add_command("load-dump", _load_dump, "dump", "output", parents=[dump_parser])
    add_command(
        "build-table",
        _build_table,
        "dump",
        "output",
        parents=[dump_parser, languages_parser],
    )
    flatten_parser = add_command("flatten", _flatten, "documents", "output")
    flatten_parser.add_argument(
        "--formats", nargs="+", choices=FLAT_FORMATS, default=FLAT_FORMATS
    )
    adopt_parser = add_command("adopt", _import_documents, "documents", "store")
    adopt_parser.add_argument(
        "report", nargs="?", help="where to list the rejected files, as Parquet"
    )
    pull_parser = add_command("pull", _pull, "store", "output", parents=[source_parser])
    pull_parser.add_argument(
        "requests",
        nargs="*",
        metavar="language[:tag]",
        help="such as de or de:previous; by default every language under both tags",
    )
    add_command("rollback", _rollback, "store").add_argument("version", type=int)
    add_command("compact", _compact, "store", "output")

    follow_parser = add_command("follow", _stream)
    follow_parser.add_argument("job", choices=[*_LIVE_TABLES, "new-cities", "refresh"])
    follow_parser.add_argument("arrivals")
    follow_parser.add_argument("output", help="holds the job's table and checkpoint")
    follow_parser.add_argument(
        "--store", help="the snapshot store, for new-cities and refresh"
    )
    follow_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument("--output", help="store the result as Parquet")
    return parser
