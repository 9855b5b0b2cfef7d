"""Command-line interface. Each command's options are derived from its function's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from linkloom import scratch
from linkloom.jobs import graphs, scoring, searching, site_update, top_lists
from linkloom.plans.catalog import QUERIES
from linkloom.session import get_session
from linkloom.sources.snapshots import write_table
from linkloom.streaming import crawl, discovery, edges, history

log = logging.getLogger("linkloom")

JOBS = (
    graphs.build_url_index,
    graphs.build_link_graph,
    graphs.build_reverse_graph,
    scoring.rank_pages,
    scoring.resume_rank,
    scoring.score_hubs_authorities,
    scoring.resume_hubs_authorities,
    top_lists.rank_site,
    site_update.update_site_ranking,
    searching.search_site,
    history.export_links_at,
    history.keep_link_history,
    crawl.grow_link_graph,
    crawl.keep_latest_pages,
    crawl.watch_crawl_health,
    discovery.discover_urls,
    discovery.measure_discovery_lag,
    edges.flag_link_bursts,
    edges.keep_ranks_current,
)

OPTION_HELP = {
    "adjacency": "adjacency files: id TAB list",
    "authority_state": "authority state files: id TAB in-list TAB score",
    "crawl": "crawl files: doc_id TAB payload",
    "cutoff": "ISO time, UTC unless it says otherwise, from which data is held out",
    "damping": "chance that the surfer follows a link",
    "dimensions": "length of each vector",
    "error": "greatest relative error of any rank",
    "every": "keep watching the inbox at this interval, such as '10 minutes'",
    "exact": "compare also the pages that share only popular targets one by one",
    "files": "number of files to write",
    "hub_state": "hub state files: id TAB out-list TAB score",
    "inbox": "folder with a subfolder of arriving Parquet files for each table",
    "index": "URL index files: id TAB url",
    "iterations": "number of iterations",
    "keep_isolated": "keep pages that have no links at all",
    "length": "number of entries in each list",
    "link_history": "the output folder of keep-link-history",
    "max_distance": "greatest number of clicks",
    "max_error": "likely sum of all errors, as a share of the sum of all values",
    "min_estimate": "least probability to report",
    "min_shared": "least number of sources that a pair must have in common",
    "min_targets": "least number of targets that a page must have to take part",
    "moment": "ISO time, UTC unless it says otherwise",
    "negligible_mass": "share of the surfers that may be stopped early",
    "output": "folder whose subfolders receive the results",
    "pattern": "Java regular expression for links, with the href as its first group",
    "prior_days": "days between changes to assume for a page without history",
    "search_index": "the table that build-search-index wrote",
    "share": "share of all links or linking pages that singles a page out",
    "site": "text that the hosts of the site contain",
    "sources": "pages to search from before the error is first estimated",
    "state": "rank state files: id TAB rank TAB list",
    "strict": "fail if any input has to be quarantined",
    "tables": "folder of the warehouse's Parquet tables",
    "threshold": "least Jaccard similarity to report",
    "tolerance": "summed change of all ranks below which the run stops",
    "topic": "the topic whose pages are trusted",
    "urls": "URL table files: doc_id TAB url",
    "vertex_count": "page count to use in place of the graph's own",
    "weekly_fetches": "fetches to share out each week; by default one for every page",
    "words": "what to search for",
}


def _parse_moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    kwargs = {"help": OPTION_HELP.get(parameter.name, "")}
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _parse_moment if arg_type is datetime else arg_type
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs["default"] = parameter.default
        kwargs["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _add_command(
    subparsers, func: Callable, skip: Sequence[str] = ()
) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    command_name = func.__name__.replace("_", "-")
    summary = description.splitlines()[0]
    subparser = subparsers.add_parser(
        command_name, help=summary, description=description
    )
    for name, parameter in inspect.signature(func).parameters.items():
        if name not in ("spark", *skip):
            _add_option(subparser, parameter)
    return subparser


def _run_query(
    spark: SparkSession, query: Callable, output: str, **options: object
) -> None:
    if "output" in inspect.signature(query).parameters:
        options["output"] = output
    write_table(query(spark, **options), f"{output}/result")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and named queries."""
    parser = argparse.ArgumentParser(
        "linkloom", description="Link analysis of web crawls."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job).set_defaults(run=job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query and write <output>/result."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES.values():
        subparser = _add_command(query_subparsers, query, skip=["output"])
        subparser.add_argument("--output", required=True, help=OPTION_HELP["output"])
        subparser.set_defaults(run=_run_query, query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark, run = get_session(), options.pop("run")
    try:
        with scratch.scope(spark):
            run(spark, **options)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
