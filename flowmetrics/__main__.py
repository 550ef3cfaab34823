"""Command line: ``spark-submit -m flowmetrics`` or ``python -m flowmetrics``.

    python -m flowmetrics refresh --root /data/tracker --store /data/store [--as-of TS] [--reset]
    python -m flowmetrics run stale_issues --root /data/tracker --out /data/out/stale

``refresh`` runs the whole load-and-metrics cycle against a persistent store
(created from the root's stored tables the first time); with ``--reset`` the
stored tables start anew from the landed pages alone.  ``run`` executes one
named job and writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from flowmetrics.plans import jobs
from flowmetrics.plans.refresh import rebuild, refresh
from flowmetrics.plans.store import TrackerStore
from flowmetrics.session import build_session, new_run_dir
from flowmetrics.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load landed pages and recompute all metrics")
    r.add_argument("--root", required=True, help="folder with the registry and landed pages")
    r.add_argument("--store", required=True, help="folder of the stored tables")
    r.add_argument("--as-of", default=None, help="evaluation time, default now")
    r.add_argument("--reset", action="store_true", help="forget everything stored before")
    j = sub.add_parser("run", help="run one named job and write its rows")
    j.add_argument("name")
    j.add_argument("--root", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("flowmetrics")
    if args.command == "refresh":
        as_of = args.as_of or _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        t = {n: read_table(spark, args.root, n)
             for n in ("tracker_servers", "tracker_projects", "issue_pages")}
        store = TrackerStore(spark, args.store)
        landed = (t["tracker_servers"], t["tracker_projects"], t["issue_pages"], store, as_of,
                  new_run_dir(spark, "refresh"))
        if args.reset:
            rebuild(spark, *landed)
        else:
            seeds = {f"seed_{name}": read_table(spark, args.root, table)
                     for name, table in (("issues", "issue_rows"), ("changes", "change_rows"))
                     if not store.exists(name)}
            refresh(spark, *landed, **seeds)
    else:
        job = getattr(jobs, args.name)
        job(spark, args.root).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
