"""The command line: extract a subset, run or revise the study, or run any single job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

import pyarrow as pa

from releasewake.jobs import find_jobs
from releasewake.operators.releases import (
    release_metadata,
    create_release_table,
    create_title_table,
)
from releasewake.plans.study.extract import STUDY_SCOPE, Scope, extract_subset
from releasewake.plans.study.revision import study_revision
from releasewake.plans.study.study import run_study_on_subset
from releasewake.session import build_session
from releasewake.sources.schemas import TITLE_DOCS, TITLES
from releasewake.sources.scratch import scratch_scope
from releasewake.sources.tables import TableReader
from releasewake.streaming.subset import start_extract_subset


def _run_extract(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.communities:
        communities_df = spark.createDataFrame(
            pa.table({"subreddit": arguments.communities})
        )
    else:
        communities_df = spark.read.schema("subreddit string").parquet(arguments.titles)
    scope = Scope(arguments.years, arguments.since, arguments.months)
    if not arguments.follow:
        extract_subset(
            arguments.submissions,
            arguments.comments,
            communities_df,
            arguments.output,
            scope,
        )
        return
    source_paths = {
        "submissions": arguments.submissions,
        "comments": arguments.comments,
    }
    for query in start_extract_subset(
        source_paths, communities_df, arguments.output, scope
    ):
        query.awaitTermination()


def _run_study(arguments: argparse.Namespace) -> None:
    if bool(arguments.titles) != bool(arguments.title_docs):
        raise SystemExit("--titles and --title-docs go together.")
    spark = build_session()
    if arguments.releases:
        releases = create_release_table(spark, arguments.releases)
    else:
        titles = spark.read.schema(TITLES).parquet(arguments.titles)
        title_docs = spark.read.schema(TITLE_DOCS).parquet(arguments.title_docs)
        releases = release_metadata(titles, title_docs)
    with scratch_scope(spark):
        run_study_on_subset(arguments.subset, releases, arguments.output).show()


def _run_revision_study(arguments: argparse.Namespace) -> None:
    spark = build_session()
    tables = TableReader(spark, arguments.data)
    titles = (
        create_title_table(spark, arguments.communities)
        if arguments.communities
        else tables.titles
    )
    study_revision(
        tables.archives, tables.deliveries, titles, tables.title_docs, arguments.output
    ).show()


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    options = {"store": arguments.store} if arguments.store else {}
    if options and "store" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps no tables, so it takes no --store.")
    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, arguments.data, **options)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _parse_optional_year(text: str) -> int | None:
    return None if text == "none" else int(text)


def _parse_release(text: str) -> tuple[str, int, int, int]:
    name, release_date = text.rsplit("=", 1)
    return name, *date.fromisoformat(release_date).timetuple()[:3]


def _parse_title(text: str) -> tuple[str, int]:
    name, title_id = text.rsplit("=", 1)
    return name, int(title_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="releasewake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    extract = subparsers.add_parser("extract", help="cut the archives down to a subset")
    extract.add_argument(
        "--submissions", required=True, help="JSON Lines folder of posts"
    )
    extract.add_argument(
        "--comments", required=True, help="JSON Lines folder of comments"
    )
    community_group = extract.add_mutually_exclusive_group(required=True)
    community_group.add_argument(
        "--titles", help="Parquet table of tracked communities"
    )
    community_group.add_argument(
        "--communities", nargs="+", metavar="NAME", help="or their names"
    )
    extract.add_argument(
        "--output", required=True, help="subset folder; its tables are replaced"
    )
    extract.add_argument("--years", type=int, nargs="*", default=STUDY_SCOPE.years)
    extract.add_argument(
        "--since",
        type=_parse_optional_year,
        default=STUDY_SCOPE.since,
        help="also keep this and all later years, or 'none' (default: %(default)s)",
    )
    extract.add_argument(
        "--months",
        type=int,
        nargs="+",
        choices=range(1, 13),
        default=STUDY_SCOPE.months,
    )
    extract.add_argument(
        "--follow",
        action="store_true",
        help="append the files that have arrived in year=/month= folders since the last such run",
    )
    extract.set_defaults(action=_run_extract)

    study = subparsers.add_parser("study", help="run the whole study on a subset")
    study.add_argument("--subset", required=True, help="folder that 'extract' wrote")
    release_group = study.add_mutually_exclusive_group(required=True)
    release_group.add_argument(
        "--releases", nargs="+", type=_parse_release, metavar="NAME=YYYY-MM-DD"
    )
    release_group.add_argument(
        "--titles", help="or a Parquet table of subreddit, title_id"
    )
    study.add_argument(
        "--title-docs", help="with --titles, a Parquet table of title_id, payload"
    )
    study.add_argument(
        "--output", required=True, help="folder for the results; a rerun resumes"
    )
    study.set_defaults(action=_run_study)

    revise = subparsers.add_parser(
        "revise", help="run the study again with a late delivery"
    )
    revise.add_argument("--data", required=True, help="folder of input tables")
    revise.add_argument(
        "--communities",
        nargs="+",
        type=_parse_title,
        metavar="NAME=TITLE_ID",
        help="the communities to study, in place of the folder's titles table",
    )
    revise.add_argument(
        "--output", required=True, help="study folder; its tables are replaced"
    )
    revise.set_defaults(action=_run_revision_study)

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=sorted(find_jobs()), metavar="job", help="see 'list'"
    )
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run.add_argument(
        "--store", help="folder for the tables that the job keeps between runs"
    )
    run.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
