"""Run a corpus job: ``python -m courtside.llm <job> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from courtside.jobs import find_module_jobs
from courtside.llm import queries
from courtside.scratch import removed_afterwards
from courtside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job of :mod:`courtside.llm.queries` and write its result as Parquet."""
    jobs = find_module_jobs(queries)
    listing = "\n".join(
        f"  {name:22}{inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m courtside.llm",
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "data_dir", help="folder of the Parquet tables documents, labels and embeddings"
    )
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with removed_afterwards(spark):
        jobs[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
