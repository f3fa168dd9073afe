"""The command line: ``python -m wattspan <job> ...``, or ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wattspan.functions.fields import RAW_EXPORT
from wattspan.operators.activity import INACTIVE_SHARE
from wattspan.operators.daily import DailyUsage
from wattspan.operators.export_cleaning import inspect_files
from wattspan.operators.features import FeatureSpec
from wattspan.operators.feed_cleaning import CleaningRules
from wattspan.operators.forecasting import HORIZON
from wattspan.operators.resample import METHODS
from wattspan.operators.screening import STUCK_SHARE
from wattspan.operators.splits import TEST_SHARE
from wattspan.plans import deliveries, exports, fleet_reports, modelling, study, upkeep
from wattspan.session import build_session
from wattspan.sources.dataset import replace_nan_with_null
from wattspan.sources.inputs import read_input
from wattspan.sources.outputs import Outputs, log
from wattspan.sources.scratch import temporary_scratch
from wattspan.sources.wide_files import WideFiles
from wattspan.streaming import feed, history

Job = Callable[[argparse.Namespace, Outputs], None]


def _load_input(args: argparse.Namespace, out: Outputs) -> DataFrame:
    return read_input(out.spark, args.input)


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        args.stuck_share, not args.keep_kw, drop_snapshots=not args.keep_snapshots
    )


def _compact_if_requested(args: argparse.Namespace, out: Outputs) -> None:
    if args.keep_versions:
        maintain(args, out)


def inspect(args: argparse.Namespace, out: Outputs) -> None:
    """Describe raw exports and list the lines and cells that can't be read."""
    lines = _load_input(args, out)
    out.report("export_overview", inspect_files(WideFiles(lines, RAW_EXPORT)))
    exports.quarantine_faults(lines, out)


def convert(args: argparse.Namespace, out: Outputs) -> None:
    """Rewrite semicolon exports as comma files with decimal points."""
    log.info("wrote %s", exports.convert_exports(_load_input(args, out), out).folder())


def clean(args: argparse.Namespace, out: Outputs) -> None:
    """Clean raw exports into a long table and wide comma files."""
    exports.clean_exports(_load_input(args, out), out, _build_cleaning_rules(args))


def rollup(args: argparse.Namespace, out: Outputs) -> None:
    """Clean raw exports and sum their energy by calendar period."""
    exports.exports_to_rollups(
        out.spark, args.input, out.folder, args.freqs, _build_cleaning_rules(args)
    )


def clean_feed(args: argparse.Namespace, out: Outputs) -> None:
    """Clean the long feed into a complete panel."""
    fleet_reports.clean_feed(
        replace_nan_with_null(_load_input(args, out)), out, _build_cleaning_rules(args)
    )


def merge(args: argparse.Namespace, out: Outputs) -> None:
    """Merge the feed's daily deliveries into the table of current readings."""
    deliveries.merge_daily_deliveries(
        replace_nan_with_null(_load_input(args, out)), out
    )
    _compact_if_requested(args, out)


def refresh(args: argparse.Namespace, out: Outputs) -> None:
    """Apply new deliveries of energy reads to the stored rollups and features."""
    reads = _load_input(args, out)
    deliveries.refresh_rollups(reads, out, args.initial_before)
    deliveries.refresh_features(reads, out, args.initial_before)
    _compact_if_requested(args, out)


def profile(args: argparse.Namespace, out: Outputs) -> None:
    """Report every meter's statistics, histogram, moving averages, activity and seasons."""
    fleet_reports.profile_fleet(_load_input(args, out), out, args.meters)


def segment(args: argparse.Namespace, out: Outputs) -> None:
    """Cluster meters by load profile and report the segments' load."""
    usage = DailyUsage.of(_load_input(args, out)).stored()
    fleet_reports.report_segments(
        usage,
        out,
        args.clusters,
        inactive_share=args.inactive_share,
        n_components=args.components,
    )


def forecast(args: argparse.Namespace, out: Outputs) -> None:
    """Tune, train and store a model per meter or cluster, and forecast with each."""
    modelling.run_forecast(
        out.spark,
        args.input,
        out.folder,
        time_column=args.time_column,
        freq=args.freq,
        method=args.method,
        meters=args.meters,
        clustering=args.clusters > 0,
        n_clusters=args.clusters,
        test_share=args.test_share,
        n_candidates=args.candidates,
        horizon=args.horizon,
        history=args.history,
        features=FeatureSpec(lags=args.lags, frames=args.frames, causal=args.causal),
    )


def train(args: argparse.Namespace, out: Outputs) -> None:
    """Train the meters that have no stored model yet. Safe to stop and start again."""
    features = FeatureSpec(causal=args.causal)
    options = modelling.TrainingOptions(
        features, args.test_share, n_candidates=args.candidates
    )
    out.report(
        "training_status",
        modelling.train_missing_models(_load_input(args, out), out, options),
    )


def predict(args: argparse.Namespace, out: Outputs) -> None:
    """Forecast from the latest reads with every model stored in the output folder."""
    modelling.forecast_stored_models(out, _load_input(args, out), args.horizon)


def full_study(args: argparse.Namespace, out: Outputs) -> None:
    """Run every stage from cleaning to forecasting, resuming after the last finished one."""
    options = modelling.TrainingOptions(n_candidates=args.candidates)
    study.run_study(out.spark, args.input, args.reads, args.panels, out.folder, options)


def stream(args: argparse.Namespace, out: Outputs) -> None:
    """Keep a table current from the files that arrive in a folder."""
    inputs = {}
    if args.kind == "group-load":
        inputs["meters"] = read_input(out.spark, args.lookup)
    elif args.kind == "next-day":
        inputs["models"] = modelling.get_model_store(
            Outputs(out.spark, args.lookup)
        ).models()
    STREAMS[args.kind](args.input, out, every=args.every, **inputs).awaitTermination()


STREAMS = {
    "exports": feed.ingest_exports,
    "daily-energy": feed.track_daily_energy,
    "meter-stats": feed.track_meter_stats,
    "group-load": feed.track_group_load,
    "activity": history.track_activity,
    "next-day": history.track_next_day_forecasts,
}


def maintain(args: argparse.Namespace, out: Outputs) -> None:
    """Compact the tables of an output folder, and list the old versions that may be removed."""
    upkeep.maintain(out, args.keep_versions).show(truncate=False, vertical=True)


def export(args: argparse.Namespace, out: Outputs) -> None:
    """Copy a table to a folder of plain files that other tools open by its path."""
    upkeep.publish(out.table(args.table), args.format, args.target)


def show(args: argparse.Namespace, out: Outputs) -> None:
    """List the tables of an output folder, or print the start of one."""
    if args.table:
        out.read(args.table).show(args.rows, truncate=40)
    else:
        print("\n".join(out.table_names()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattspan")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, source: str | None) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = jobs.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        if source:
            command.add_argument("input", help=source)
        command.add_argument("output", help="the folder of the job's tables")
        return command

    raw = "a raw export, a folder of them, or a .parquet archive of their lines"
    readings = "the Parquet feed"
    reads = "Parquet energy reads: meter, ts and kwh"
    add(inspect, raw)
    add(convert, raw)
    cleaners = [add(clean, raw), add(clean_feed, readings)]
    for command in cleaners:
        command.add_argument(
            "--keep-kw", action="store_true", help="don't convert to kWh"
        )
    summing = add(rollup, raw)
    summing.add_argument("--freqs", nargs="+", default=["D", "M"])
    summing.set_defaults(keep_kw=False)
    for command in (*cleaners, summing):
        command.add_argument("--stuck-share", type=float, default=STUCK_SHARE)
        command.add_argument(
            "--keep-snapshots",
            action="store_true",
            help="keep equal values at different times",
        )

    refreshing = add(refresh, f"{reads}, with loaded_on")
    refreshing.add_argument("--initial-before", type=date.fromisoformat, required=True)
    for command in (refreshing, add(merge, readings)):
        command.add_argument(
            "--keep-versions", type=int, help="maintain the tables afterwards"
        )
    add(maintain, None).add_argument("--keep-versions", type=int, default=1)

    command = add(export, None)
    command.add_argument("table")
    command.add_argument("target", help="a folder that doesn't exist yet")
    command.add_argument("--format", choices=upkeep.FORMATS, default="parquet")

    add(profile, reads).add_argument("--meters", nargs="+", help="by default all")
    command = add(segment, reads)
    command.add_argument("--inactive-share", type=float, default=INACTIVE_SHARE)
    command.add_argument("--components", type=int, default=20)
    command.add_argument("--clusters", type=int, default=5)

    command = add(
        forecast, "wide comma files, or a .parquet table of their lines or of reads"
    )
    command.add_argument("--time-column", help="by default the first column")
    command.add_argument("--freq", default="D")
    command.add_argument("--method", choices=METHODS, default="sum")
    command.add_argument("--meters", nargs="+", help="by default all")
    command.add_argument(
        "--clusters", type=int, default=0, help="model groups, not meters"
    )
    command.add_argument("--test-share", type=float, default=TEST_SHARE)
    command.add_argument(
        "--candidates", type=int, default=25, help="settings to try; 0 for none"
    )
    command.add_argument("--horizon", type=int, default=HORIZON)
    command.add_argument(
        "--history", choices=modelling.HISTORY_MODES, default="holdout"
    )
    command.add_argument("--lags", type=int, nargs="+", default=FeatureSpec.lags)
    command.add_argument("--frames", type=int, nargs="+", default=FeatureSpec.frames)
    command.add_argument(
        "--causal", action="store_true", help="use earlier periods only"
    )

    command = add(train, reads)
    command.add_argument("--test-share", type=float, default=TEST_SHARE)
    command.add_argument("--candidates", type=int, default=0, help="settings to try")
    command.add_argument("--causal", action="store_true", help="use earlier days only")

    add(predict, reads).add_argument("--horizon", type=int, default=HORIZON)

    command = add(full_study, raw)
    command.add_argument(
        "--reads", help="reads to study instead of the cleaned exports"
    )
    command.add_argument(
        "--panels", help="wide comma files to model instead of those reads"
    )
    command.add_argument("--candidates", type=int, default=25)

    command = add(stream, "the folder in which files arrive")
    command.add_argument("--kind", choices=STREAMS, required=True)
    command.add_argument(
        "--every", help='such as "5 minutes"; by default stop when up to date'
    )
    command.add_argument(
        "--lookup",
        help="for group-load the register; for next-day a forecast job's output folder",
    )

    command = add(show, None)
    command.add_argument("table", nargs="?")
    command.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.job is stream
        and args.kind in ("group-load", "next-day")
        and not args.lookup
    ):
        parser.error(f"--kind {args.kind} needs --lookup")
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    out = Outputs(build_session(), args.output)
    with temporary_scratch():
        args.job(args, out)
