"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from pkgutil import resolve_name

from tillcast.functions.metrics import METRICS, Metric
from tillcast.jobs import JOBS, Job
from tillcast.models.budgets import BUDGETS, Budget, override_budget
from tillcast.operators.summaries import Statistics, Median, Series, Sum
from tillcast.operators.user_functions import (
    ByPeriod,
    ByRows,
    SplitStrategy,
    WholeGroup,
)
from tillcast.session import local_session, get_or_create_session
from tillcast.settings import FeatureSettings
from tillcast.sources.exports import export_table
from tillcast.streaming.sink import TriggerSettings

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_COUNT_OPTION = {"type": int, "metavar": "N"}
_FLAG_OPTION = {"action": "store_true"}
_FUNCTION_OPTION = {"type": resolve_name, "metavar": "MODULE:NAME"}
_AGGREGATES_OPTION = {
    "nargs": "+",
    "type": lambda text: text.split("=", 1),
    "metavar": "NAME=SQL",
}

_OPTIONS = {
    "workspace": {
        "metavar": "URI",
        "help": "where matrices, models, runs and state are kept",
    },
    "output": {"metavar": "URI", "help": "where to export; results lie in URI/current"},
    "files": {"metavar": "URI", "help": "a folder of delivered files to load"},
    "weather_files": {"metavar": "URI", "help": "a folder of weather files to load"},
    "labels": {"metavar": "URI", "help": "a table of id, board and actual sales"},
    "plan": {"metavar": "URI", "help": "a table of future days to forecast instead"},
    "horizon_days": {**_COUNT_OPTION, "help": "how many days to forecast"},
    "strict": {**_FLAG_OPTION, "help": "fail if the job's checks do not pass"},
    "delivery": {"help": "the name by which a repeated delivery is recognised"},
    "delivered_from": {
        "type": datetime.fromisoformat,
        "help": "when the delivery began",
    },
    "after": {**_DATE_OPTION, "help": "take only later days"},
    "before": {**_DATE_OPTION, "help": "take only earlier days"},
    "stores": {"type": int, "nargs": "+", "help": "take only these stores"},
    "top": {**_COUNT_OPTION, "help": "how many of the best to take"},
    "bins": {**_COUNT_OPTION, "help": "the number of bins"},
    "size": {**_COUNT_OPTION, "help": "the number of rows in the window"},
    "accuracy": {**_COUNT_OPTION, "help": "the inverse of the greatest error in rank"},
    "columns": {"nargs": "+", "help": "the columns to look at"},
    "row_function": {**_FUNCTION_OPTION, "help": "a function from a dict to a dict"},
    "store_function": {
        **_FUNCTION_OPTION,
        "help": "a function from a pandas table to a pandas table",
    },
    "row_columns": {"metavar": "DDL", "help": "the columns that the row function adds"},
    "store_columns": {
        "metavar": "DDL",
        "help": "the columns that the store function adds",
    },
    "group_function": {
        **_FUNCTION_OPTION,
        "help": "a function from a table and figures to a table",
    },
    "group_columns": {
        "metavar": "DDL",
        "help": "the columns that the group function adds",
    },
    "by": {"nargs": "+", "metavar": "COLUMN", "help": "group by each of these in turn"},
    "key": {"metavar": "COLUMN", "help": "group by this"},
    "window_function": {
        **_FUNCTION_OPTION,
        "help": "a function that adds columns to ordered rows",
    },
    "window_columns": {
        "metavar": "DDL",
        "help": "the columns that the window function adds",
    },
    "preceding": {**_COUNT_OPTION, "help": "how many rows the function looks back"},
    "following": {**_COUNT_OPTION, "help": "how many rows the function looks ahead"},
    "sums": {
        **_AGGREGATES_OPTION,
        "help": "sums over the whole group that the function takes",
    },
    "medians": {
        **_AGGREGATES_OPTION,
        "help": "medians of the whole group that the function takes",
    },
    "aggregates": {
        **_AGGREGATES_OPTION,
        "help": "other aggregates that the function takes",
    },
    "series": {
        **_AGGREGATES_OPTION,
        "help": "aggregates per date that the function takes",
    },
    "cut": {
        "choices": ("rows", "period", "whole"),
        "help": "how a group may be cut into pieces",
    },
    "period_days": {**_COUNT_OPTION, "help": "cut groups into periods of this length"},
    "overlap_days": {
        **_COUNT_OPTION,
        "help": "the days needed before and after a period",
    },
    "schema": {"metavar": "DDL", "help": "the columns that the function returns"},
    "budget": {"choices": BUDGETS, "help": "how large the models are (default: full)"},
    "sizes": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "values of the budget to change",
    },
    "models": {
        "nargs": "+",
        "choices": ("linear", "forest", "boosted"),
        "help": "which to fit",
    },
    "suite": {"help": "the name of an ensemble"},
    "model_name": {"help": "the name of a saved model"},
    "rank_by": {
        "metavar": "COLUMN",
        "help": "the column whose lowest values mark the best runs",
    },
    "ntree_limit": {**_COUNT_OPTION, "help": "use only the first trees"},
    "save_below": {
        "type": float,
        "metavar": "ERROR",
        "help": "save only a model this good",
    },
    "grid": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "the values to try for each setting",
    },
    "n_draws": {**_COUNT_OPTION, "help": "how many points of the grid to try"},
    "metric": {"choices": METRICS, "help": "the error by which models are judged"},
    "files_per_batch": {**_COUNT_OPTION, "help": "the most files in one batch"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for files this often",
    },
    "cutoff": {**_DATE_OPTION, "help": "the last training day"},
    "as_of": {**_DATE_OPTION, "help": "the day to which ages are counted"},
    "history_end": {
        **_DATE_OPTION,
        "help": "the last day that enters medians and ratios",
    },
    "year_days": {**_COUNT_OPTION, "help": "the length of the last year"},
    "quarter_days": {**_COUNT_OPTION, "help": "the length of the last three months"},
    "week_days": {**_COUNT_OPTION, "help": "the length of the last week"},
    "outlier_alpha": {
        "type": float,
        "metavar": "P",
        "help": "the level of the Grubbs test",
    },
    "holiday_window": {
        **_COUNT_OPTION,
        "help": "the number of dates in which holidays are counted",
    },
    "newest_first": {
        **_FLAG_OPTION,
        "help": "read the holiday windows backwards in time",
    },
    "min_event_days": {**_COUNT_OPTION, "help": "the shortest run that is an event"},
    "keep_last_run": {
        **_FLAG_OPTION,
        "help": "count a store's last run as an event too",
    },
    "truncate_cycle_weight": {
        **_FLAG_OPTION,
        "help": "cut the campaign weight to a whole number",
    },
}


def _build_budget(budget: str = "full", sizes: dict | None = None) -> Budget:
    return override_budget(BUDGETS[budget], sizes or {})


def _get_metric(metric: str) -> Metric:
    return METRICS[metric]


def _build_partitioning(
    cut: str = "period", period_days: int = 28, overlap_days: int = 0
) -> SplitStrategy:
    return {
        "rows": ByRows(),
        "period": ByPeriod(period_days, overlap_days),
        "whole": WholeGroup(),
    }[cut]


def _build_aggregates(
    sums: Sequence = (),
    medians: Sequence = (),
    aggregates: Sequence = (),
    series: Sequence = (),
) -> Statistics:
    specs_by_type = {Sum: sums, Median: medians, str: aggregates, Series: series}
    return {
        name: agg_type(sql)
        for agg_type, specs in specs_by_type.items()
        for name, sql in specs
    }


# Builders for composite job parameters. Each builder parameter is exposed as a CLI option.
_BUILDERS = {
    "settings": FeatureSettings,
    "pace": TriggerSettings,
    "budget": _build_budget,
    "metric": _get_metric,
    "cut": _build_partitioning,
    "figures": _build_aggregates,
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job parameters to expose as CLI options.

    Skips the Spark session, the data directory and keyword-only parameters, which only
    other jobs can pass.
    """
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _get_option_names(parameter_name: str) -> list[str]:
    builder = _BUILDERS.get(parameter_name)
    return list(inspect.signature(builder).parameters) if builder else [parameter_name]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run a sales data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder of the input tables, as a path or URI"
        )
        subparser.add_argument(
            "--local", **_COUNT_OPTION, help="run on this many cores of this machine"
        )
        subparser.add_argument(
            "--save", metavar="URI", help="export the result to URI/current"
        )
        subparser.add_argument(
            "--show", **_COUNT_OPTION, default=20, help="how many rows to print"
        )
        for parameter in _get_job_parameters(job):
            for option in _get_option_names(parameter.name):
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    required=parameter.default is parameter.empty,
                    **_OPTIONS[option],
                )
    return parser


def build_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build keyword arguments for the selected job. Omitted options keep the job's defaults."""
    provided = vars(options)
    kwargs = {}
    for parameter in _get_job_parameters(JOBS[options.job]):
        name = parameter.name
        values = {
            option: provided[option]
            for option in _get_option_names(name)
            if option in provided
        }
        if values and is_dataclass(_BUILDERS.get(name)):
            kwargs[name] = replace(parameter.default, **values)
        elif values:
            kwargs[name] = (
                _BUILDERS[name](**values) if name in _BUILDERS else values[name]
            )
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, log its output paths and print the first rows of the result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = local_session(options.local) if options.local else get_or_create_session()
    result_df = JOBS[options.job](
        spark, options.data_dir, **build_job_arguments(options)
    )
    if options.save:
        result_df = export_table(result_df, options.save)
    result_df.show(options.show)
