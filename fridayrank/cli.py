"""Run a job from the command line: ``python -m fridayrank weekly_run --input IN --output OUT``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pkgutil import resolve_name

from fridayrank.jobs import JOBS
from fridayrank.models.boosting import DEFAULT_BOOSTING_PARAMS
from fridayrank.run_log import FAILED
from fridayrank.session import build_session
from fridayrank.settings import get_default_run_date
from fridayrank.sources.kept_prices import DEFAULT_REFRESH_POLICY
from fridayrank.sources.sinks import PublishOptions
from fridayrank.storage.table import Table

# Options that take a user-supplied callback as module:function, mapped to their help text.
_CALLBACKS = {
    "price_source": "download prices through this instead of reading the log",
    "trend_source": "download search interest through this instead of reading the log",
    "upload": "call this with the name and submission path of each job or model",
    "notify": "call this with each start, success and failure of a write or an upload",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the first rows of its result.

    The exit status is 1 if a submission could not be written or uploaded.
    """
    parser = _parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    optional_args = ("panel_dir", "ticker", "keep_prices", *_CALLBACKS)
    job_kwargs = {name: vars(args)[name] for name in optional_args if vars(args)[name]}
    if unsupported_flags := [
        _format_flag(name) for name in job_kwargs if name not in job_params
    ]:
        parser.error(f"{args.job} doesn't take {', '.join(unsupported_flags)}")
    publish_options = PublishOptions(
        ticker_col=args.ticker_header, in_parts=args.in_parts
    )
    common_options = {
        "output_dir": args.output,
        "run_date": args.run_date,
        "boosting": replace(
            DEFAULT_BOOSTING_PARAMS,
            max_rounds=args.max_rounds,
            patience=args.patience,
            seed=args.seed,
        ),
        "delivery": publish_options,
        "price_delivery": publish_options,
        "trend_delivery": replace(
            publish_options, ticker_col=args.trend_header or args.ticker_header
        ),
    }
    common_kwargs = {
        name: value for name, value in common_options.items() if name in job_params
    }
    events = []

    def notify(entry: dict) -> None:
        events.append(entry["event"])
        if args.notify:
            args.notify(entry)

    if "notify" in job_params:
        job_kwargs["notify"] = notify

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fridayrank").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.input, **common_kwargs, **job_kwargs)
    if args.store_result or "output_dir" not in job_params:
        result_df = Table(spark, f"{args.output}/results/{args.job}").replace(result_df)
    result_df.show()
    return int(FAILED in events)


def _parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="fridayrank",
        description="Weekly stock signals from daily prices and search interest.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=get_default_run_date(),
        help="YYYY-MM-DD (default: $FRIDAYRANK_RUN_DATE, else today in UTC)",
    )
    parser.add_argument(
        "--max-rounds",
        type=int,
        default=DEFAULT_BOOSTING_PARAMS.max_rounds,
        help="most trees per model",
    )
    parser.add_argument(
        "--patience",
        type=int,
        default=DEFAULT_BOOSTING_PARAMS.patience,
        help="how many trees in a row may fail to improve validation before training stops",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_BOOSTING_PARAMS.seed,
        help="the model's seed",
    )
    parser.add_argument(
        "--panel-dir", help="a stored feature panel to use instead of building one"
    )
    parser.add_argument(
        "--ticker", help="the ticker to look up (default: $FRIDAYRANK_TICKER)"
    )
    parser.add_argument(
        "--ticker-header", default="ticker", help="a submission's ticker header"
    )
    parser.add_argument(
        "--trend-header", help="another one for a weekly run's trend submission"
    )
    parser.add_argument(
        "--in-parts",
        action="store_true",
        help="publish submissions as folders of CSV parts, written in parallel, not as one file",
    )
    parser.add_argument(
        "--keep-prices",
        action="store_const",
        const=DEFAULT_REFRESH_POLICY,
        help="keep downloaded prices in the output folder, and next time fetch only what they lack",
    )
    parser.add_argument(
        "--store-result",
        action="store_true",
        help="write the result to results/JOB; always done for a job that writes nothing itself",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for name, help_text in _CALLBACKS.items():
        parser.add_argument(
            _format_flag(name),
            type=resolve_name,
            metavar="MODULE:FUNCTION",
            help=help_text,
        )
    return parser


def _format_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"
