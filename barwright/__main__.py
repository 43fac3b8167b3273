"""Run one job from the command line: ``python -m barwright <job> --data <folder>``."""

import argparse
import inspect
from dataclasses import fields
from datetime import date, datetime

from barwright.catalog import jobs
from barwright.runtime import build_session
from barwright.settings import Settings
from barwright.sources.sinks import write_table


def _build_parser() -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name:25}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="barwright",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=jobs(), metavar="job", help="one of the jobs listed below")
    add_arg(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    add_arg("--output", dest="output_dir", help="folder for what the job writes")
    add_arg(
        "--landing",
        dest="landing_dir",
        help="folder of landed JSON and CSV files, in place of their tables",
    )
    add_arg("--store", dest="store_dir", help="price store to load into and to analyze")
    add_arg("--save", help="also write the job's result as Parquet to this new folder")
    add_arg(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time of the run (default: now); repeat it to resume a run",
    )
    add_arg(
        "--report-start",
        type=date.fromisoformat,
        help="first day of the period reports",
    )
    add_arg(
        "--chart-start", type=date.fromisoformat, help="first day of the chart data"
    )
    add_arg(
        "--analysis-start",
        type=date.fromisoformat,
        help="first day that the risk and watchlist jobs analyze",
    )
    add_arg(
        "--analysis-end", type=date.fromisoformat, help="last day that they analyze"
    )
    add_arg(
        "--symbols",
        type=lambda text: tuple(text.split(",")),
        help="analyze only these comma-separated stocks",
    )
    add_arg("--market-symbol", help="the index that stocks are measured against")
    add_arg("--risk-free-rate", type=float, help="annual rate, as a fraction")
    add_arg(
        "--target-return", type=float, help="target of the Sortino ratio, as a fraction"
    )
    add_arg(
        "--return-unit",
        choices=["auto", "percent", "fraction"],
        help="how risk metrics read daily returns",
    )
    add_arg(
        "--gap-fill",
        choices=["ffill", "zero", "drop"],
        help="how a watchlist treats a member's missing day",
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="most input files in one micro-batch of a stream",
    )
    add_arg(
        "--buckets",
        type=int,
        help="groups of stocks into which a new store or stream splits its tables",
    )
    add_arg(
        "--grace-days",
        type=int,
        help="days for which a replaced copy of stored prices is kept for its readers",
    )
    add_arg(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    settings = Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    result = jobs()[args.job](build_session(args.master), args.data, settings)
    (write_table(result, args.save) if args.save else result).show(
        args.show, truncate=False
    )


if __name__ == "__main__":
    main()
