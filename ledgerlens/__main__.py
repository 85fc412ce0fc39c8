"""Command line for the audit and the scale-out jobs.

    python -m ledgerlens audit --gl GL --tb TB --output OUT [--variant default|single_file|concurrent]
    python -m ledgerlens scale --gl GL_SEED --tb TB_SEED --number N --output OUT [--chunks 10]

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py audit ...``.
Both commands print one line per written report or file.
"""

from __future__ import annotations

import argparse
import dataclasses
import sys

from ledgerlens.plans import audit, scaleout
from ledgerlens.session import build_session

VARIANTS = {"default": audit.DEFAULT, "single_file": audit.SINGLE_FILE,
            "concurrent": audit.CONCURRENT}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("audit", help="write the unbalanced and completeness reports")
    run.add_argument("--gl", required=True)
    run.add_argument("--tb", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--variant", choices=sorted(VARIANTS), default="default")
    run.add_argument("--single-pass", action="store_true",
                     help="compute journal totals and account activity from one ledger scan")
    run.add_argument("--sequential", action="store_true",
                     help="build and write the reports one after the other")
    grow = commands.add_parser("scale", help="grow seed GL and TB into N stacks")
    grow.add_argument("--gl", required=True)
    grow.add_argument("--tb", required=True)
    grow.add_argument("--number", type=int, required=True)
    grow.add_argument("--output", required=True)
    grow.add_argument("--chunks", type=int, default=10)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "audit":
        options = VARIANTS[args.variant]
        if args.single_pass:
            options = dataclasses.replace(options, single_pass=True)
        if args.sequential:
            options = dataclasses.replace(options, concurrent=False)
        result = audit.run_audit(spark, args.gl, args.tb, args.output, options)
    else:
        result = scaleout.scale_ledger(spark, args.gl, args.tb, args.number, args.output, args.chunks)
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
