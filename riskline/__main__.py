"""Command line: run, resume or score from raw tables.

    python -m riskline run --raw /data/raw --out /data/run
    python -m riskline run --raw /data/raw --out /data/run --start features --stop scoring
    python -m riskline resume --raw /data/raw --out /data/run
    python -m riskline score --raw /data/raw --to /data/scores

On a cluster, submit ``riskline/__main__.py`` with ``spark-submit`` and the
same arguments.

``--raw`` holds ``txn_train``, ``ident_train``, ``txn_score`` and
``ident_score`` as ``<name>.parquet`` or, with ``--format csv``, as
``<name>.csv`` files with a header row (types inferred per file). ``run``
stores every layer under ``--out`` and publishes the scored table to
``<out>/final/scored_transactions``; ``resume`` restarts a stopped run at its
first unfinished layer; ``score`` computes the scores in one session and
checks and publishes them at ``--to``, storing no layer but the scores.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from riskline.operators.publish import publish
from riskline.plans.layers import LAYERS, RAW_TABLES, Layout, resume, run_layers, score_tables
from riskline.sources.csv import scan_csv
from riskline.sources.tables import read_folder_table, stored


def raw_inputs(spark: SparkSession, folder: str, fmt: str) -> dict:
    if fmt == "csv":
        return {name: scan_csv(spark, f"{folder.rstrip('/')}/{name}.csv") for name in RAW_TABLES}
    return {name: read_folder_table(spark, folder, name) for name in RAW_TABLES}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="riskline", description=__doc__.split("\n\n")[0])
    commands = top.add_subparsers(dest="command", required=True)
    for name in ("run", "resume", "score"):
        command = commands.add_parser(name)
        command.add_argument("--raw", required=True, help="folder of the raw tables")
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        if name == "score":
            command.add_argument("--to", required=True, help="path of the published table")
        else:
            command.add_argument("--out", required=True, help="root folder of the stored layers")
        if name == "run":
            command.add_argument("--start", choices=LAYERS, default=LAYERS[0])
            command.add_argument("--stop", choices=LAYERS, default=LAYERS[-1])
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"riskline-{args.command}").getOrCreate()
    raw = raw_inputs(spark, args.raw, args.format)
    if args.command == "run":
        layout = Layout(args.out)
        run_layers(spark, raw, layout, start=args.start, stop=args.stop)
        print(f"stored layers {args.start}..{args.stop} under {args.out}")
    elif args.command == "resume":
        resume(spark, raw, Layout(args.out))
        print(f"published {Layout(args.out).published}")
    else:
        scores = stored(score_tables(raw["txn_train"], raw["ident_train"],
                                     raw["txn_score"], raw["ident_score"]), "scores")
        rows = publish(scores, args.to)
        print(f"published {rows} rows to {args.to}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
