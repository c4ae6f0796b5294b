"""Run one job from the command line and write its result as Parquet.

    python -m sluice JOB DATA_DIR OUTPUT [--master local[8]] [--checkpoint-dir DIR]
    python -m sluice --list
"""

from __future__ import annotations

import argparse
import inspect

from sluice.plans import ads, city, events, flights, fraud, points, quality, sensors
from sluice.session import build_session

MODULES = [ads, city, events, flights, fraud, points, quality, sensors]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(app=f"sluice-{args.job}", master=args.master, conf=conf)
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
