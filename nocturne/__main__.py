"""Run one job from the command line.

    python -m nocturne JOB INPUT_FOLDER [OUTPUT_FOLDER]

JOB is the name of a function in :mod:`nocturne.plans.jobs` (for example
``block_report`` or ``label_report``). With an output folder the result is
written there as Parquet (the folder must not exist); without one, the first
rows are printed.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from nocturne.plans import jobs
from nocturne.session import configure


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3) or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        print(__doc__)
        return 2
    spark = configure(SparkSession.builder.appName(f"nocturne {argv[0]}").getOrCreate())
    result = getattr(jobs, argv[0])(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
