"""Run one job and write its result.

    spark-submit --py-files ledgerstream.zip ledgerstream/run.py \\
        JOB DATA_DIR OUTPUT [--format parquet] [--mode errorifexists] \\
        [--raw TABLE] [--typed TABLE] [--rejects TABLE] [--checkpoint FOLDER]

``JOB`` is the name of a job in :mod:`ledgerstream.plans` (for example
``backfill_transfers`` or ``transfer_volume_by_source_account``),
``DATA_DIR`` the folder of ``<table>.parquet`` inputs and ``OUTPUT`` where
the result is written.  An ingestion job writes to the existing tables named by
``--raw``, ``--typed`` and ``--rejects``; one that streams goes on where its
``--checkpoint`` ended.  The session takes the cluster's settings; those of
:func:`ledgerstream.session.build_session` fill in what is unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.plans import accounts, analyses, feed_lines, ingest_jobs, investigations, suspicions
from ledgerstream.session import RECOMMENDED_CONF
from ledgerstream.streaming.ingest import Targets

PLAN_MODULES = (feed_lines, accounts, analyses, ingest_jobs, investigations, suspicions)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and name.islower() \
                and getattr(job, "__module__", None) == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one ledgerstream job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    for option in ("--raw", "--typed", "--rejects", "--checkpoint"):
        parser.add_argument(option)
    args = parser.parse_args(argv)

    job, options = find_job(args.job), {}
    if args.raw or args.typed or args.rejects:
        options["targets"] = Targets(args.raw, args.typed, args.rejects)
    if args.checkpoint:
        options["checkpoint"] = args.checkpoint
    if unknown := options.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    builder = SparkSession.builder.appName(f"ledgerstream-{args.job}")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None and not key.startswith("spark.ui"):
            spark.conf.set(key, value)
    job(spark, args.data_dir, **options).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
