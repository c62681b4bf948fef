"""Run one job over a folder of input tables and write its result as Parquet.

    python -m meteolake JOB INPUT_FOLDER OUTPUT_FOLDER [--master local[8]] [--PARAMETER VALUE ...]
    python -m meteolake --list

JOB is the name of a job function in ``meteolake.plans`` (for example
``monthly_metrics`` or ``stream_window_store``).  Parameters of the job are
given by name, as in ``quarterly_forecast_run IN OUT --months 2 --model-type
climatology``; ``--list`` shows them.  Errors end the program with a non-zero
status.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meteolake.plans import climate, daily, forecast, landed, station, stream, synthetic
from meteolake.session import build_session

MODULES = (climate, daily, station, stream, landed, forecast, synthetic)


def jobs() -> dict:
    """Public job functions: module-level functions taking (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def parameters(job) -> dict:
    """The parameters of a job that the command line can set, with their defaults; their types are those defaults'."""
    found = list(inspect.signature(job).parameters.values())[2:]
    return {p.name: p.default for p in found if p.name != "output_path"}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run a meteolake job.", allow_abbrev=False)
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args, rest = parser.parse_known_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, job in sorted(registry.items()):
            print(name, *[f"--{p.replace('_', '-')} {default}" for p, default in parameters(job).items()])
        return 0
    if args.job not in registry or not (args.input_folder and args.output_folder):
        parser.error("give a known JOB, an INPUT_FOLDER and an OUTPUT_FOLDER (see --list)")
    job = registry[args.job]
    options = argparse.ArgumentParser(prog=f"{parser.prog} {args.job}", allow_abbrev=False)
    for name, default in parameters(job).items():
        options.add_argument(f"--{name.replace('_', '-')}", type=type(default), default=default)
    chosen = vars(options.parse_args(rest))
    spark = build_session(f"meteolake-{args.job}", master=args.master)
    if "output_path" in inspect.signature(job).parameters:  # the job writes its outputs there itself
        job(spark, args.input_folder, **chosen, output_path=args.output_folder)
    else:
        job(spark, args.input_folder, **chosen).write.mode("overwrite").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
