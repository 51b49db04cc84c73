"""Command line: run the lakehouse jobs against a root folder or URI.

    python -m clickflow refresh --root /lake          # landing -> bronze -> silver -> gold
    python -m clickflow bronze  --root /lake
    python -m clickflow gate    --root /lake          # bronze without the files that hold too many bad lines
    python -m clickflow silver  --root /lake [--with-stream [--compactable]]
    python -m clickflow gold    --root /lake
    python -m clickflow ingest  --root /lake [--files-per-batch N] [--compactable]
    python -m clickflow compact --root /lake          # what "ingest --compactable" wrote, at any time
    python -m clickflow report daily_kpis --tables /warehouse [--show 20]
"""

from __future__ import annotations

import argparse

from clickflow.plans import gate, jobs, warehouse
from clickflow.plans.layout import Layout
from clickflow.session import build_session
from clickflow.streaming import batches, ingest

REPORTS = sorted(
    name for name in dir(warehouse)
    if not name.startswith("_") and callable(getattr(warehouse, name))
    and getattr(getattr(warehouse, name), "__module__", "") == warehouse.__name__ and name != "table"
)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickflow")
    parser.add_argument("command", choices=["refresh", "bronze", "gate", "silver", "gold", "ingest", "compact", "report"])
    parser.add_argument("name", nargs="?", help="report name (for 'report')")
    parser.add_argument("--root", help="lakehouse root holding landing/, bronze/, silver/ and gold/")
    parser.add_argument("--tables", help="folder holding <name>.parquet tables (for 'report')")
    parser.add_argument("--with-stream", action="store_true", help="silver from batch and streaming bronze")
    parser.add_argument("--files-per-batch", type=int, default=1)
    parser.add_argument("--compactable", action="store_true", help="use the streaming table that 'compact' works on")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("clickflow", master=args.master)
    layout = Layout(args.root) if args.root else None
    if args.command == "refresh":
        written = jobs.refresh_all_layers(spark, layout)
    elif args.command == "bronze":
        written = [jobs.build_bronze(spark, layout.landing, layout.bronze)]
    elif args.command == "gate":
        gate.gate_landing_files(spark, layout.landing, layout.bronze, layout.held_lines).filter("NOT admitted").show(
            args.show, truncate=False)
        return
    elif args.command == "silver":
        streamed = layout.stream_batches if args.compactable else layout.stream_bronze
        sources = [layout.bronze, streamed] if args.with_stream else [layout.bronze]
        written = [jobs.build_silver(spark, sources, layout.silver)]
    elif args.command == "gold":
        written = jobs.build_gold(spark, layout.silver, layout.gold)
    elif args.command == "compact":
        done = batches.compact(spark, layout.stream_batches)
        print(f"{layout.stream_batches}: {done.files_before} files -> {done.files_after}")
        return
    elif args.command == "ingest":
        if args.compactable:
            run = batches.ingest_batches(spark, layout.landing, layout.stream_batches, layout.batches_checkpoint,
                                         files_per_batch=args.files_per_batch)
        else:
            run = ingest.ingest_incremental(spark, layout.landing, layout.stream_bronze, layout.stream_checkpoint,
                                            files_per_batch=args.files_per_batch)
        print(f"ingested {run.rows} rows in {len(run.batches)} micro-batches")
        return
    else:
        if args.name not in REPORTS:
            parser.error(f"unknown report; choose one of: {', '.join(REPORTS)}")
        getattr(warehouse, args.name)(spark, args.tables).show(args.show, truncate=False)
        return
    for w in written:
        print(f"{w.name}: {w.rows} rows -> {w.path}")


if __name__ == "__main__":
    main()
