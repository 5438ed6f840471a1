"""Command-line entry for scheduled runs.

Run any job by name, for example from a scheduler::

    spark-submit --py-files acctflow.zip acctflow/cli.py daily_sync \\
        --root s3://bucket/warehouse --run-date 2024-03-10 \\
        --out-dir s3://bucket/sync --output s3://bucket/reports/accounts-2024-03-10

``--output`` writes the job's result as parquet; without it the row count is
printed.  An option that the job does not take is an error.  A job
with a run date runs for today's (UTC) unless ``--run-date`` names another.
Jobs that send to the CRM need ``--sender module:function``, the function that
makes a request (see :mod:`acctflow.operators.delivery`); workers must be able to import it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from acctflow.plans import jobs
from acctflow.session import build_session
from acctflow.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty or p.name == "sender" for p in params[2:])
            if fn.__module__ == module.__name__ and runnable:
                out[name] = fn
    return out


def main(argv: list[str] | None = None, spark=None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="acctflow", description="Run an acctflow job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--root", required=True, help="folder holding one parquet table per name")
    parser.add_argument("--run-date", dest="run_date")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--cutoff")
    parser.add_argument("--out-dir", dest="out_dir", help="where jobs that write tables put them")
    parser.add_argument("--sender", help="module:function that sends one request batch")
    parser.add_argument("--output", help="write the job's result here as parquet")
    args = parser.parse_args(argv)
    job = known[args.job]
    accepted = inspect.signature(job).parameters
    kwargs = {k: v for k, v in vars(args).items() if k not in ("job", "root", "output") and v is not None}
    if unknown := sorted(k for k in kwargs if k not in accepted):
        parser.error(f"{args.job} does not take --{unknown[0].replace('_', '-')}")
    if "sender" in kwargs or "sender" in accepted and accepted["sender"].default is inspect.Parameter.empty:
        module, _, function = kwargs.get("sender", "").partition(":")
        if not (module and function):
            parser.error(f"{args.job} needs --sender module:function")
        kwargs["sender"] = getattr(importlib.import_module(module), function)
    if "run_date" in accepted:
        kwargs.setdefault("run_date", dt.datetime.now(dt.timezone.utc).date())
    spark = spark or build_session(app_name=f"acctflow-{args.job}")
    result = job(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
