"""Command line: run a job against a data folder.

  python -m enrichlab batch   --data DIR --out DIR [--as-of YYYY-MM-DD]
  python -m enrichlab drain   --data DIR --inbox DIR --out DIR [--format parquet|xlsx]
  python -m enrichlab snapshot --data DIR --table DIR [--as-of YYYY-MM-DD]
  python -m enrichlab table NAME --data DIR --out DIR   (any job below, written as Parquet)
  python -m enrichlab clean   --data DIR --out DIR      (clean sale lines, for --lines of batch, drain and snapshot)
  python -m enrichlab store   --data DIR --out DIR      (keyed master and lookups, bucketed by key)

Without --master the session uses whatever spark-submit configured.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from enrichlab.operators import profile
from enrichlab.plans import batch, buyers, features, history, models, reports, requests, star_schema
from enrichlab.plans import profile as profile_jobs
from enrichlab.plans.run import AS_OF_CONF, feature_params
from enrichlab.session import build_session
from enrichlab.sources.tables import Tables
from enrichlab.streaming import inbox

TABLE_JOBS = {}
for _mod in (features, profile_jobs, requests, reports, buyers, models, history, star_schema):
    for _name in dir(_mod):
        _fn = getattr(_mod, _name)
        if callable(_fn) and getattr(_fn, "__module__", "") == _mod.__name__ and not _name.startswith("_"):
            if list(inspect.signature(_fn).parameters)[:2] == ["spark", "data_dir"]:
                TABLE_JOBS[_name] = _fn


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="enrichlab")
    ap.add_argument("command", choices=["batch", "drain", "snapshot", "table", "store", "clean"])
    ap.add_argument("name", nargs="?")
    ap.add_argument("--data", required=True)
    ap.add_argument("--out")
    ap.add_argument("--inbox")
    ap.add_argument("--table")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--archive", help="drain: move finished inbox files here")
    ap.add_argument("--lines", help="clean sale lines to use instead of sell_out")
    ap.add_argument("--as-of", help="ISO date; today unless enrichlab.as_of is set")
    ap.add_argument("--master")
    a = ap.parse_args(argv)
    spark = build_session(master=a.master)
    t = Tables(spark, a.data, {"sell_out": spark.read.parquet(a.lines)} if a.lines else None)
    spark.conf.set(AS_OF_CONF, a.as_of or spark.conf.get(AS_OF_CONF, None) or dt.date.today().isoformat())
    p = feature_params(spark)
    if a.command == "batch":
        out = batch.run_batch(spark, t, a.out, p)
        print(f"finished files: {out['outbox'].count()}, rejected: {out['rejects'].count()}")
    elif a.command == "drain":
        outbox = inbox.drain_request_inbox(spark, t, a.inbox, a.out, p, fmt=a.format, archive_dir=a.archive)
        print(f"finished files: {outbox.count()}")
    elif a.command == "clean":
        print(*batch.write_clean_sell_out(t.sell_out, a.out))
    elif a.command == "store":
        from enrichlab.plans import keyed_store

        print(keyed_store.write_keyed_store(t, a.out))
    elif a.command == "snapshot":
        batch.write_profile_snapshot(profile.entity_profile(t, p), p.as_of, a.table)
    else:
        fn = TABLE_JOBS[a.name]
        fn(spark, a.data).write.mode("overwrite").parquet(a.out)


if __name__ == "__main__":
    main()
