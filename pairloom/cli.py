"""Mine association graphs from co-occurrence data."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pairloom.analysis.quality import audit_facts
from pairloom.columns import DESCRIPTION, NODE, OCCURRENCE
from pairloom.functions.encoders import BigramEncoder, Encoder, HostedEncoder
from pairloom.functions.scores import DEFAULT_SCORES, Score
from pairloom.operators.cooccurrence import CohortTooSmallError
from pairloom.plans.clinical import ClinicalEdgeJob, mine_clinical_graph
from pairloom.plans.mining import EdgeOptions, mine_graph
from pairloom.queries.index import all_queries
from pairloom.session import build_session
from pairloom.sources.clinical import roster_size
from pairloom.sources.files import SharedPath
from pairloom.sources.state import StateStore
from pairloom.sources.tables import MissingInputError, Tables
from pairloom.streaming import jobs
from pairloom.streaming.sources import streaming_tables

_SCORES_BY_NAME = {score.name: score for score in DEFAULT_SCORES}
_STREAMING_JOBS = {
    "node-frequency": jobs.node_frequency_job,
    "pair-counts": jobs.pair_count_job,
    "monthly-pairs": jobs.monthly_pair_job,
    "node-registry": jobs.node_registry_job,
    "clinical-edges": jobs.clinical_edge_job,
    "care-episodes": jobs.care_episode_job,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        CohortTooSmallError,
        FileExistsError,
        FileNotFoundError,
        MissingInputError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_mine(arguments: argparse.Namespace) -> None:
    """Mine and save a graph from any table of nodes and occurrences."""
    SharedPath(_get_or_create_session(), arguments.output).require_absent()
    encoder = _encoder(arguments)
    columns = {NODE: arguments.node_column, OCCURRENCE: arguments.occurrence_column}
    if encoder:
        columns[DESCRIPTION] = arguments.description_column
    mine_graph(
        _tables(arguments).read(arguments.table, *columns.values()).toDF(*columns),
        arguments.cohort_size,
        arguments.top_n,
        _scores(arguments),
        encoder,
        observed_only=arguments.observed_only,
        symmetric=arguments.symmetric,
        work_folder=arguments.work_folder,
    ).save(arguments.output)


def _run_clinical_graph(arguments: argparse.Namespace) -> None:
    """Mine and save a graph from the clinical tables, with concept names as descriptions."""
    SharedPath(_get_or_create_session(), arguments.output).require_absent()
    options = EdgeOptions(
        arguments.top_n,
        _scores(arguments),
        arguments.observed_only,
        arguments.symmetric,
    )
    mine_clinical_graph(
        _tables(arguments), options, _encoder(arguments), arguments.work_folder
    ).save(arguments.output)


def _run_clinical_edges(arguments: argparse.Namespace) -> None:
    """Score all concept pairs into a catalog table, and export their dictionary."""
    tables = _tables(arguments)
    scores = _scores(arguments)
    job = ClinicalEdgeJob(
        tables, arguments.output, arguments.edge_table, scores, arguments.replace_table
    )
    if arguments.resume:
        job.resume()
    else:
        job.run()


def _run_audit(arguments: argparse.Namespace) -> None:
    """Split the clinical facts into valid and quarantined rows, and show the audit results."""
    audit_facts(_tables(arguments), arguments.output).orderBy(
        "source_table", "verdict"
    ).show(100, truncate=False)


def _stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a folder."""
    job_kwargs = (
        {"cohort_size": roster_size(_tables(arguments))}
        if arguments.job == "clinical-edges"
        else {}
    )
    streams = streaming_tables(
        _get_or_create_session(), arguments.arrivals, arguments.max_files_per_batch
    )
    _STREAMING_JOBS[arguments.job](streams, arguments.output, **job_kwargs).start(
        arguments.every
    ).awaitTermination()


def _list_expired(arguments: argparse.Namespace) -> None:
    """List the folders of a stored result that are no longer referenced by any readable version."""
    for folder in StateStore(
        _get_or_create_session(), arguments.result
    ).expired_folders():
        print(folder)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a built-in query, and write its result as Parquet or show its first rows."""
    result = all_queries()[arguments.name].run(
        _get_or_create_session(), arguments.tables
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query.run).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _tables(arguments: argparse.Namespace) -> Tables:
    if arguments.tables:
        return Tables.in_folder(_get_or_create_session(), arguments.tables)
    return Tables.in_catalog(_get_or_create_session(), arguments.database)


def _scores(arguments: argparse.Namespace) -> list[Score]:
    return [_SCORES_BY_NAME[name] for name in arguments.scores]


def _encoder(arguments: argparse.Namespace) -> Encoder | None:
    if arguments.hosted_encoder:
        url, model, dimension = arguments.hosted_encoder
        return HostedEncoder(
            url, model, int(dimension), arguments.key_variable, arguments.key_header
        )
    return BigramEncoder() if arguments.bigram_encoder else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *options: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    mine = add_command(
        "mine", _run_mine, _add_io_options, _add_score_options, _add_graph_options
    )
    mine.add_argument("table", help="name of the input table")
    mine.add_argument("--node-column", default=NODE)
    mine.add_argument("--occurrence-column", default=OCCURRENCE)
    mine.add_argument("--description-column", default=DESCRIPTION)
    mine.add_argument(
        "--cohort-size", type=int, default=0, help="0 counts the occurrences"
    )

    add_command(
        "clinical-graph",
        _run_clinical_graph,
        _add_io_options,
        _add_score_options,
        _add_graph_options,
    )

    edges = add_command(
        "clinical-edges", _run_clinical_edges, _add_io_options, _add_score_options
    )
    edges.add_argument("--edge-table", default="edges")
    edges.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    edges.add_argument(
        "--replace-table",
        action="store_true",
        help="switch an existing table to the new edges at once",
    )

    add_command("audit", _run_audit, _add_io_options)

    stream = add_command("stream", _stream, _add_io_options)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--arrivals",
        required=True,
        metavar="FOLDER",
        help="has one subfolder per streamed table",
    )
    stream.add_argument(
        "--every",
        help="time between batches, such as '5 minutes'; by default, stop when caught up",
    )
    stream.add_argument("--max-files-per-batch", type=int)

    add_command("expired", _list_expired).add_argument("result", metavar="FOLDER")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="folder of <name>.parquet tables",
    )
    query.add_argument("--output", metavar="FOLDER")

    add_command("list", _list_queries)
    return parser


def _add_io_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--tables", metavar="FOLDER", help="read <name>.parquet tables from this folder"
    )
    source.add_argument(
        "--database",
        help="read tables from this catalog database; by default, the current one",
    )
    parser.add_argument("--output", required=True, metavar="FOLDER")


def _add_score_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--scores", nargs="+", choices=_SCORES_BY_NAME, default=list(_SCORES_BY_NAME)
    )


def _add_graph_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--top-n",
        type=int,
        default=10,
        help="edges to keep per node and score; 0 keeps all",
    )
    parser.add_argument(
        "--observed-only", action="store_true", help="leave out pairs that never meet"
    )
    parser.add_argument(
        "--symmetric",
        action="store_true",
        help="rank all other nodes, not only those with larger ids",
    )
    parser.add_argument(
        "--work-folder",
        metavar="FOLDER",
        help="keep finished stages here, and reuse those it has",
    )
    encoder = parser.add_mutually_exclusive_group()
    encoder.add_argument(
        "--bigram-encoder",
        action="store_true",
        help="embed descriptions by their spelling",
    )
    encoder.add_argument(
        "--hosted-encoder", nargs=3, metavar=("URL", "MODEL", "DIMENSION")
    )
    parser.add_argument(
        "--key-variable",
        help="environment variable that holds the service's key on the executors",
    )
    parser.add_argument("--key-header", default="Authorization")
