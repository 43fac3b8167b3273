"""Run one corpus query from the command line: ``python -m barwright.llm <query> --data <folder>``."""

import argparse
import inspect

from barwright.llm import queries
from barwright.runtime import build_session
from barwright.sources.sinks import write_table

QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if inspect.isfunction(query)
    and query.__module__ == queries.__name__
    and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    query_list = "\n".join(
        f"  {name:23}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="barwright.llm",
        epilog=f"queries:\n{query_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=QUERIES,
        metavar="query",
        help="one of the queries listed below",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--save", help="also write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(args.master), args.data)
    (write_table(result, args.save) if args.save else result).show(
        args.show, truncate=80
    )


if __name__ == "__main__":
    main()
