"""Command-line interface. Each job's arguments and help come from its signature and docstring."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import validate_output_paths
from tallyloom.jobs import (
    lists,
    text_files,
    user_log,
    visit_archive,
    visit_log,
    word_index,
)
from tallyloom.operators.folds import ADD, MAX, MIN, SUBTRACT, Merge, Rule
from tallyloom.queries import numbers, pairs, streams, users, visits, words
from tallyloom.session import get_job_session
from tallyloom.streaming import follow

RULES = {"add": ADD, "subtract": SUBTRACT, "largest": MAX, "smallest": MIN}

QUERIES = {
    name: func
    for module in (numbers, pairs, streams, users, visits, words)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

JOBS = {
    "copy-folder": text_files.copy_folder,
    "count-words-cached": text_files.count_words_cached,
    "count-words-on-disk": text_files.count_words_on_disk,
    "merge-saved-counts": text_files.merge_saved_counts,
    "save-long-lines": text_files.save_long_lines,
    "build-index": word_index.build_index,
    "files-with-word": word_index.files_with_word,
    "search-files": word_index.search_files,
    "save-token-counts": lists.save_token_counts,
    "save-token-groups": lists.save_token_groups,
    "save-key-totals": lists.save_key_totals,
    "save-repartitioned": lists.save_repartitioned,
    "save-coalesced": lists.save_coalesced,
    "export-in-order": lists.export_in_order,
    "count-visits": visit_log.count_visits,
    "save-course-reports": visit_log.save_course_reports,
    "save-course-ranking": visit_log.save_course_ranking,
    "archive-visits": visit_archive.archive_visits,
    "read-archive": visit_archive.read_archive,
    "upsert-visit-counts": visit_log.upsert_visit_counts,
    "load-user-days": user_log.load_user_days,
    "upsert-user-states": user_log.upsert_user_states,
    "store-daily-sketches": user_log.store_daily_sketches,
    "estimate-monthly-users": user_log.estimate_monthly_users,
    "follow-words": follow.words,
    "follow-visits": follow.visits,
    "follow-daily-visits": follow.daily_visits,
    "follow-long-lines": follow.long_lines,
    "follow-daily-users": follow.daily_users,
    "follow-streaks": follow.streaks,
    "follow-pairs": follow.pairs,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job or query."""
    args = vars(build_parser().parse_args(argv))
    job, save_path, num_rows = (args.pop(name) for name in ("run", "save", "show"))
    spark = get_job_session(f"tallyloom {job.__name__}")
    validate_output_paths(spark, save_path)
    result = job(spark, **args)
    if result is not None:
        _output_result(spark, result, save_path, num_rows)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and, under ``query``, one per query."""
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_subcommand(subparsers, name, job)
    query = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query.add_subparsers(required=True, metavar="QUERY")
    for name, func in QUERIES.items():
        _add_subcommand(query_subparsers, name, func)
    return parser


def _add_subcommand(subparsers, name: str, func: Callable) -> None:
    description = inspect.getdoc(func).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(run=func)

    type_hints = get_type_hints(func)
    _, *params = inspect.signature(func).parameters.values()
    for param in params:
        option = f"--{param.name.replace('_', '-')}"
        param_type = type_hints[param.name]
        if param.kind is param.KEYWORD_ONLY:
            continue
        if param.default is param.empty:
            command.add_argument(param.name)
        elif param_type is bool:
            command.add_argument(option, action="store_true")
        else:
            convert = {int: int, Rule: _rule, Merge: _rule}.get(param_type, str)
            command.add_argument(option, type=convert, default=param.default)
    command.add_argument(
        "--save", metavar="PATH", help="also write the result there as Parquet"
    )
    command.add_argument(
        "--show", metavar="N", type=int, default=20, help="print N result rows"
    )


def _rule(name: str) -> Rule:
    if name not in RULES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RULES)}")
    return RULES[name]


def _output_result(
    spark: SparkSession, df: DataFrame, path: str | None, num_rows: int
) -> None:
    if path is not None:
        df.write.parquet(path)
        df = spark.read.parquet(path)
    if num_rows:
        df.show(num_rows, truncate=60)
