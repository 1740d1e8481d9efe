"""Command-line jobs, for ``spark-submit`` or ``python -m aquaflux.cli``.

    load-silver   --bronze PATH --silver PATH [--mode new_only|append] [--as-of YYYY-MM-DD]
                  [--modified-after ISO-INSTANT]
    build-gold    --silver PATH --gold PATH
    refresh-gold  --silver PATH --gold PATH --load-date YYYY-MM-DD
    train-model   --silver PATH --models PATH [--k 3]
    publish-gold  --silver PATH --gold PATH [--set-back VERSION]
    merge-corrections --messages PATH --silver PATH [--as-of YYYY-MM-DD]
    export-masked --silver PATH --out PATH [--secret-env NAME]
    register      --silver PATH --gold PATH --models PATH
    refresh       --bronze PATH --silver PATH --gold PATH --models PATH [--as-of YYYY-MM-DD]

Each prints one JSON line with what it did.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aquaflux", description="Water telemetry lakehouse jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("load-silver", help="bronze JSON lines -> silver Parquet")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--mode", choices=("new_only", "append"), default="new_only")
    p.add_argument("--as-of", type=_date)
    p.add_argument("--modified-after", type=_instant)

    p = sub.add_parser("build-gold", help="silver -> gold, replacing gold wholly")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)

    p = sub.add_parser("refresh-gold", help="recompute the gold unit-days one silver load touched")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--load-date", type=_date, required=True)

    p = sub.add_parser("train-model", help="retrain and store the operating profiles")
    p.add_argument("--silver", required=True)
    p.add_argument("--models", required=True)
    p.add_argument("--k", type=int, default=3)

    p = sub.add_parser("publish-gold", help="silver -> a new version of gold, or back to an earlier one")
    p.add_argument("--silver")
    p.add_argument("--gold", required=True)
    p.add_argument("--set-back", type=int)

    p = sub.add_parser("merge-corrections", help="give every event in a Parquet table of messages its latest version in silver")
    p.add_argument("--messages", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--as-of", type=_date)

    p = sub.add_parser("export-masked", help="silver with pseudonyms in place of operator names")
    p.add_argument("--silver", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--secret-env", default="AQUAFLUX_SECRET", help="environment variable that holds the secret")

    p = sub.add_parser("register", help="register tables and views over the files as they are")
    for name in ("--silver", "--gold", "--models"):
        p.add_argument(name, required=True)

    p = sub.add_parser("refresh", help="daily full refresh: load, gold, model, tables and views")
    for name in ("--bronze", "--silver", "--gold", "--models"):
        p.add_argument(name, required=True)
    p.add_argument("--as-of", type=_date)
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one job and return its report."""
    from aquaflux.operators.profiles import train_kmeans
    from aquaflux.plans.correction_jobs import merge_corrections
    from aquaflux.plans.export_jobs import export_masked
    from aquaflux.plans.gold_jobs import build_gold, gold_versions, publish_gold, refresh_gold
    from aquaflux.plans.refresh import LakehousePaths, refresh, register
    from aquaflux.plans.silver_jobs import load_silver
    from aquaflux.schemas import MEASURES
    from aquaflux.session import use_utc
    from aquaflux.sources.layers import read_silver
    from aquaflux.sources.model_store import save_model

    use_utc(spark)
    if args.job == "load-silver":
        _, c = load_silver(spark, args.bronze, args.silver, args.mode, args.as_of, args.modified_after)
        return {"job": args.job, "bronze_lines": c.read, "unique_events": c.unique, "appended": c.written}
    if args.job == "build-gold":
        c = build_gold(spark, args.silver, args.gold)
        return {"job": args.job, "skipped": c.skipped, "silver_rows": c.read, "gold_rows": c.written}
    if args.job == "refresh-gold":
        load = read_silver(spark, args.silver).where(F.col("data_processamento") == F.lit(args.load_date))
        c = refresh_gold(spark, args.silver, args.gold, load)
        return {"job": args.job, "silver_rows": c.read, "gold_rows": c.written}
    if args.job == "train-model":
        silver = read_silver(spark, args.silver).select(*MEASURES)
        model = train_kmeans(silver, k=args.k, trained_at=dt.datetime.now(dt.timezone.utc))
        path = save_model(spark, model, args.models)
        return {"job": args.job, "model": path, "cluster_sizes": {str(k): v for k, v in model.sizes.items()}}
    if args.job == "publish-gold":
        if args.set_back:
            gold_versions(spark, args.gold).make_current(args.set_back)
            return {"job": args.job, "version": args.set_back}
        return {"job": args.job, "version": publish_gold(spark, args.silver, args.gold)}
    if args.job == "merge-corrections":
        m = merge_corrections(spark, spark.read.parquet(args.messages), args.silver, args.as_of)
        return {"job": args.job, "inserted": m.inserted, "replaced": m.replaced}
    if args.job == "export-masked":
        export_masked(read_silver(spark, args.silver), args.out, os.environ[args.secret_env])
        return {"job": args.job, "out": args.out}
    if args.job == "register":
        return {"job": args.job, "views": register(spark, LakehousePaths("", args.silver, args.gold, args.models))}
    paths = LakehousePaths(args.bronze, args.silver, args.gold, args.models)
    kpis, report = refresh(spark, paths, args.as_of, dt.datetime.now(dt.timezone.utc))
    return {
        "job": args.job,
        "appended": report.silver.written,
        "gold_rows": report.gold.written,
        "cluster_sizes": {str(k): v for k, v in report.clusters.items()},
        "kpi_rows": kpis.count(),
    }


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"aquaflux-{args.job}").getOrCreate()
    print(json.dumps(run(args, spark), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
