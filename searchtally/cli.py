"""Command line: run a named batch job over stored tables, or a live job.

    python -m searchtally.cli batch search_term_counts /data/tables /data/out/terms
    python -m searchtally.cli serve --servers broker:9092 --serving /data/serving \\
        --initial /data/tables/served_counts.parquet --checkpoint /data/ckpt/serve
    python -m searchtally.cli serve --servers broker:9092 --checkpoint /data/ckpt/serve \\
        --jdbc-url jdbc:mysql://db/search --jdbc-table serving_counts --dialect mysql
    python -m searchtally.cli archive --servers broker:9092 --archive /data/archive \\
        --checkpoint /data/ckpt/archive

Batch jobs write their result as Parquet.  Live jobs read the ``weblog``
topic from Kafka (from the latest offset when first started, from their
checkpoint afterwards) with a processing-time trigger and run until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import os

from searchtally.plans import archive, demos, logs, offsets, release, searches, serving, streams, topics
from searchtally.session import build_session
from searchtally.sinks.jdbc import upsert_jdbc
from searchtally.sinks.stream import ServingTable
from searchtally.sources.topics import stream_topic
from searchtally.streaming import jobs

PLAN_MODULES = (logs, topics, archive, offsets, serving, demos, release, searches, streams)


def batch_jobs() -> dict:
    """Every job of the plan modules that takes (spark, base) first."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "base"], ["spark", "directory"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="searchtally")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("batch", help="run a named job over stored tables")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("out")
    for name in ("serve", "archive"):
        live = sub.add_parser(name, help=f"live {name} job over the weblog topic")
        live.add_argument("--servers", required=True)
        live.add_argument("--topic", default="weblog")
        live.add_argument("--checkpoint", required=True)
        live.add_argument("--trigger", default="5 seconds")
        live.add_argument("--max-offsets-per-trigger", type=int, default=None)
        if name == "serve":
            live.add_argument("--serving", help="folder of the serving table's change log")
            live.add_argument("--initial", help="serving table before the first batch")
            live.add_argument("--jdbc-url", help="serve into a relational table instead")
            live.add_argument("--jdbc-table", default="serving_counts")
            live.add_argument("--jdbc-user", default=None)
            live.add_argument("--jdbc-password-env", default=None,
                              help="name of an environment variable holding the password")
            live.add_argument("--dialect", choices=["ansi", "mysql"], default="ansi")
        else:
            live.add_argument("--archive", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"searchtally-{args.command}")
    if args.command == "batch":
        jobs_by_name = batch_jobs()
        if args.job not in jobs_by_name:
            raise SystemExit(f"unknown job {args.job}; known: {', '.join(sorted(jobs_by_name))}")
        jobs_by_name[args.job](spark, args.base).write.mode("overwrite").parquet(args.out)
        return

    envelopes = stream_topic(spark, args.servers, topics=[args.topic],
                             max_offsets_per_trigger=args.max_offsets_per_trigger)
    lines = jobs.weblog_text(envelopes, args.topic)
    if args.command == "serve" and args.jdbc_url:
        password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", password)) if v}

        def to_database(batch, batch_id):
            upsert_jdbc(batch, batch_id, args.jdbc_url, args.jdbc_table, props,
                        dialect=args.dialect)

        query = jobs.serving_stream(lines, None, args.checkpoint, trigger=args.trigger,
                                    sink=to_database)
    elif args.command == "serve":
        if not (args.serving and args.initial):
            raise SystemExit("serve needs --serving and --initial, or --jdbc-url")
        table = ServingTable(args.serving, args.initial)
        query = jobs.serving_stream(lines, table, args.checkpoint, trigger=args.trigger)
    else:
        query = jobs.archive_stream(lines, args.archive, f"{args.archive}.rejects",
                                    args.checkpoint, trigger=args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
