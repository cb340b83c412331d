"""Launch the ride job from the command line.

    spark-submit --py-files ridepulse.zip ridepulse/streaming/cli.py \\
        --source /landing/rides --checkpoint /checkpoints/rides \\
        --status-counts /tables/status_counts --passenger-counts /tables/passenger_counts \\
        --rejects /tables/rejects --window-seconds 3600 --deduplicate \\
        --archive /tables/filtered_records --purge

``--purge`` skips everything published before the launch; the cutoff is
stored with the checkpoint, so a later launch on the same checkpoint keeps
the first cutoff.  Target tables must exist.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from ridepulse.session import build_session
from ridepulse.sources.messages import LIVE
from ridepulse.streaming import job as J
from ridepulse.streaming.options import JobOptions


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ridepulse.streaming.cli", description=__doc__.split("\n")[0])
    p.add_argument("--source", required=True, help="landing folder of envelope files")
    p.add_argument("--format", default="parquet", help="file format of the landing folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--subscription", default=LIVE)
    p.add_argument("--window-seconds", type=int, default=3600)
    p.add_argument("--deduplicate", action="store_true", help="count each ride once per window and status")
    p.add_argument("--purge", action="store_true", help="skip messages published before the launch")
    p.add_argument("--delay-seconds", type=float, default=20.0, help="watermark delay")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--trigger", default="30 seconds", help="processing-time trigger interval")
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    p.add_argument("--status-counts", required=True)
    p.add_argument("--passenger-counts", required=True)
    p.add_argument("--rejects", default=None)
    p.add_argument("--duplicate-log", default=None)
    p.add_argument("--late-records", default=None, help="table for kept messages that arrive after their window has closed")
    p.add_argument("--archive", default=None, help="filtered_records table; archiving is on when given")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session(app="ridepulse-job")
    start_at = datetime.now(timezone.utc).isoformat() if args.purge else None
    options = JobOptions(
        subscription=args.subscription, window_seconds=args.window_seconds, deduplicate=args.deduplicate,
        archive=args.archive is not None, start_at=start_at, delay_seconds=args.delay_seconds,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    targets = J.Targets(status_counts=args.status_counts, passenger_counts=args.passenger_counts,
                        rejects=args.rejects, filtered_records=args.archive, duplicate_log=args.duplicate_log,
                        late_records=args.late_records)
    queries = [J.start_aggregates(spark, args.source, args.checkpoint, targets, options,
                                  args.available_now, args.trigger, args.format)]
    if targets.rejects or targets.filtered_records:
        queries.append(J.start_records(spark, args.source, args.checkpoint, targets, options,
                                       args.available_now, args.trigger, args.format))
    if args.available_now:
        J.await_all(*queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
