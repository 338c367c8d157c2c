"""Command line entry points: one subcommand per scheduled job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainspark.functions.clock import Period
from rainspark.models.boosted import PRODUCTION_PARAMS
from rainspark.models.plausibility import CURVE_FEATURE, PlausibilityCurve
from rainspark.operators.asof import DEFAULT_TOLERANCE
from rainspark.operators.clocks import compute_clock_offsets
from rainspark.operators.humidity import coalesce_internal_rh
from rainspark.operators.study import Study
from rainspark.plans import (
    features,
    ingest,
    migration,
    release,
    scoring,
    training,
    validation,
)
from rainspark.queries.alignment import load_feeds
from rainspark.queries.streams import load_table_streams
from rainspark.schemas import REPAIRS_SCHEMA
from rainspark.session import WIDE_ROW_SETTINGS, build_session, scratch_scope
from rainspark.sources.database import Database
from rainspark.sources.delivery import Delivery
from rainspark.sources.store import BatchTable
from rainspark.sources.tables import FORMATS, load_table, read_table, write_table
from rainspark.streaming.aggregates import (
    CleanHistory,
    MissedRainAlerts,
    SensorFailures,
)
from rainspark.streaming.delivery import DeliveryIngest
from rainspark.streaming.events import RainEvents
from rainspark.streaming.feeds import FeedMerge, ReadingUpsert
from rainspark.streaming.job import read_stream
from rainspark.streaming.replay import QuarantineReplay
from rainspark.streaming.trends import RainfallScores, RollingSlopes

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

FEATURE_LISTS = {
    "training": features.TRAINING_FEATURES,
    "scoring": features.SCORING_FEATURES,
}
# Each streaming job with the tables that it reads.
STREAMS = {
    "merge": (FeedMerge, ("calibrated", "dsd_raw", "internal_rh")),
    "readings": (ReadingUpsert, ("calibrated",)),
    "clean": (CleanHistory, ("merged_history",)),
    "slopes": (RollingSlopes, ("calibrated",)),
    "failures": (SensorFailures, ("raw_readings",)),
    "events": (RainEvents, ("dsd_raw",)),
    "missed-rain": (MissedRainAlerts, ("hourly_weather", "gauge_hourly")),
    "score": (RainfallScores, ("merged_history",)),
}


def _load_observations(spark: SparkSession, arguments: Arguments) -> DataFrame:
    stored = BatchTable(spark, arguments.observations, day_of="time")
    if stored.exists():
        rows = stored.read()
    else:
        rows = read_table(spark, arguments.observations, arguments.format)
    return coalesce_internal_rh(rows) if arguments.mixed_fleet else rows


def _load_study(spark: SparkSession, arguments: Arguments) -> Study:
    period = Period.parse(arguments.start, arguments.end)
    if arguments.devices:
        return Study.from_lists(spark, arguments.devices, arguments.exclude, period)
    listed = load_table(spark, arguments.tables, "study_devices")
    return Study(listed, period).excluding(arguments.exclude)


def _make_study_table_loader(
    spark: SparkSession, arguments: Arguments
) -> validation.OpenTable:
    files = partial(load_table, spark, arguments.tables)
    if not arguments.database:
        return files
    period = Period.parse(arguments.start, arguments.end)
    return validation.from_database(
        spark, Database(arguments.database), period, otherwise=files
    )


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Report each delivered chunk's missing columns, unreadable times and period."""
    delivery = Delivery(spark, arguments.folder)
    report = delivery.check_headers().join(delivery.check_times(), ["path", "feed"])
    write_table(report, arguments.output, arguments.format).where(
        "not (ok and accepted)"
    ).show()


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a delivered folder into one batch of CSV, without keeping a history."""
    by = [] if arguments.one_series else ["device"]
    _print_merge_summary(
        ingest.merge_delivery(
            spark, arguments.folder, arguments.output, arguments.keep, by
        )
    )


def _print_merge_summary(merged: ingest.MergedDelivery) -> None:
    print(
        f"merged {merged.batch.count()} readings, quarantined {merged.quarantine.count()} lines"
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a delivered folder, add it to the stored history and preview the clean result."""
    if arguments.start_from:
        earlier = read_table(spark, arguments.start_from, arguments.format).drop(
            "row_id", "day"
        )
        ingest.open_history(spark, arguments.store).start_from(earlier)
    by = [] if arguments.one_series else ["device"]
    result = ingest.ingest_delivery(
        spark, arguments.folder, arguments.store, arguments.keep, by
    )
    if arguments.clean:
        write_table(result.clean, arguments.clean, arguments.format)
    _print_merge_summary(result)
    result.preview.show()


def _migrate(spark: SparkSession, arguments: Arguments) -> None:
    """Add history files that another tool wrote to the stored history, each row once."""
    options = dict(option.split("=", 1) for option in arguments.option)
    files = {
        arguments.format: migration.HistoryFiles(
            arguments.files, arguments.format, options
        )
    }
    print(
        f"the history has {migration.import_history(spark, files, arguments.store).count()} rows"
    )


def _clocks(spark: SparkSession, arguments: Arguments) -> None:
    """Estimate how far the clocks of each device's feeds differ."""
    calibrated, dsd_raw, internal_rh = load_feeds(spark, arguments.tables)
    others = {"dsd_raw": dsd_raw, "internal_rh": internal_rh}
    offsets = compute_clock_offsets(
        calibrated, others, timedelta(seconds=arguments.reach)
    )
    write_table(offsets, arguments.output, arguments.format)


def _features(spark: SparkSession, arguments: Arguments) -> None:
    """Add drop, sound, weather and trend features to every observation."""
    observations = _load_observations(spark, arguments)
    curve = None
    if arguments.plausibility:
        labels = read_table(spark, arguments.plausibility, arguments.format)
        curve = PlausibilityCurve.learn(observations, labels)
        if arguments.curve:
            curve.save(spark, arguments.curve)
    elif arguments.curve:
        curve = PlausibilityCurve.load(spark, arguments.curve)
    switched_on = [*arguments.on, CURVE_FEATURE] if curve else arguments.on
    chosen = features.select_features(switched_on, arguments.off)
    derived = features.add_features(
        observations, chosen, not arguments.one_series, curve=curve
    )
    write_table(derived, arguments.output, arguments.format)


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Fit the rainfall model, store it and report its error."""
    trained = training.train_rain_model(
        _load_observations(spark, arguments),
        read_table(spark, arguments.labels, arguments.format),
        arguments.model,
        FEATURE_LISTS[arguments.features]
        + ((CURVE_FEATURE,) if arguments.plausibility else ()),
        replace(PRODUCTION_PARAMS, trees=arguments.trees, loss=arguments.loss),
    )
    if arguments.predictions:
        write_table(trained.predictions(), arguments.predictions, arguments.format)
    trained.errors().show()


def _promote(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the stored model by a candidate, if that is better on the held-out hours."""
    labels = read_table(spark, arguments.labels, arguments.format)
    paths = (arguments.model, arguments.candidate)
    compared = release.promote_rain_model(
        _load_observations(spark, arguments), labels, *paths
    )
    print(
        "the stored model stays" if compared.where("promoted").isEmpty() else "promoted"
    )


def _drift(spark: SparkSession, arguments: Arguments) -> None:
    """Compare the model inputs from the feeds with those of earlier observations."""
    feeds = load_feeds(spark, arguments.tables)
    drift = scoring.check_input_drift(_load_observations(spark, arguments), feeds)
    written = write_table(drift, arguments.output, arguments.format)
    written.orderBy("distance", ascending=False).show()


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Predict rain with a stored model and show its feature importances."""
    overrides = dict(override.split("=", 1) for override in arguments.override)
    scored = scoring.score_rainfall(
        _load_observations(spark, arguments), arguments.model, overrides
    )
    write_table(scored.predictions, arguments.output, arguments.format)
    scored.importances.show(truncate=False)


def _score_imported(spark: SparkSession, arguments: Arguments) -> None:
    """Predict rain with a JSON, ONNX, joblib or pickle model that was trained elsewhere."""
    observations = _load_observations(spark, arguments)
    names = FEATURE_LISTS[arguments.features]
    predictions = scoring.score_with_imported_model(
        observations, arguments.model, names
    )
    write_table(predictions, arguments.output, arguments.format)


def _hourly_rain(spark: SparkSession, arguments: Arguments) -> None:
    """Run from the raw feeds to each device's hourly rain."""
    gauges = load_table(spark, arguments.tables, "gauge_hourly")
    feeds = load_feeds(spark, arguments.tables)
    scoring.feeds_to_hourly_rain(
        *feeds, gauges, arguments.model, arguments.store
    ).show()


def _health(spark: SparkSession, arguments: Arguments) -> None:
    """Deliver the study's hourly health report from its snapshot."""
    report = validation.health_snapshot(
        _make_study_table_loader(spark, arguments),
        _load_study(spark, arguments),
        arguments.store,
        arguments.refresh,
        match_device=arguments.by_device,
    )
    write_table(report, arguments.output, arguments.format)


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Compare the study's devices with their gauges and deliver the missed-rain diagnostics."""
    tables = _make_study_table_loader(spark, arguments)
    study = _load_study(spark, arguments)
    views = validation.validate_against_gauges(
        tables, study, arguments.store, arguments.refresh
    )
    for name, rows in views.items():
        write_table(rows, f"{arguments.output}/{name}", arguments.format)


def _correlates(spark: SparkSession, arguments: Arguments) -> None:
    """Measure how each figure of the health report goes with the study's rain errors."""
    tables = _make_study_table_loader(spark, arguments)
    study = _load_study(spark, arguments)
    write_table(
        validation.correlate_rain_errors(tables, study),
        arguments.output,
        arguments.format,
    )


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Store the lines of each chunk that lands in a delivery folder, exactly once."""
    repairs = (
        [read_stream(spark, arguments.repairs, REPAIRS_SCHEMA)]
        if arguments.repairs
        else []
    )
    kind = QuarantineReplay if repairs else DeliveryIngest
    job = kind(spark, arguments.store, arguments.folder)
    job.start(job.arrivals(), *repairs, every=arguments.every).awaitTermination()


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a stored table current as files land in the tables' folders."""
    kind, names = STREAMS[arguments.job]
    job = kind(
        spark, arguments.store, *([arguments.model] if kind is RainfallScores else [])
    )
    streams = load_table_streams(spark, arguments.tables, *names)
    job.start(*streams, every=arguments.every).awaitTermination()
    if arguments.compact:
        job.compact()
    if arguments.output:
        write_table(job.result(), arguments.output, arguments.format)


_PATH_ARG_HELP = {
    "folder": "the delivered folder of CSV chunks",
    "store": "the folder in which the job keeps its tables",
    "observations": "merged observations: a file, a folder, or an ingest store's history",
    "labels": "measured rain rates by device and time",
    "files": "a file or folder of observations, with one column per bin",
    "model": "where the model is stored",
    "candidate": "where the retrained model is stored",
    "tables": "the folder of the fleet's Parquet tables",
    "output": "where to write the result, in place of an earlier one",
}
_KEEP_ARG_OPTIONS = {
    "nargs": "+",
    "default": [],
    "metavar": "COLUMN",
    "help": "further columns, kept as text",
}
_ONE_SERIES_ARG_OPTIONS = {
    "action": "store_true",
    "help": "match by time alone, whatever the device",
}
_EVERY_ARG_OPTIONS = {
    "metavar": "INTERVAL",
    "help": "keep running, as in '5 minutes'; otherwise just catch up",
}


def build_parser() -> argparse.ArgumentParser:
    """The subcommands and their arguments."""
    parser = argparse.ArgumentParser(prog="rainspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Job, *paths: str) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for path in paths:
            job.add_argument(path, help=_PATH_ARG_HELP[path])
        job.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of files in and out"
        )
        if "observations" in paths:
            job.add_argument(
                "--mixed-fleet", action="store_true", help="accept both generations"
            )
        return job.add_argument

    command(_check, "folder", "output")

    add = command(_merge, "folder", "output")
    add("--keep", **_KEEP_ARG_OPTIONS)
    add("--one-series", **_ONE_SERIES_ARG_OPTIONS)

    add = command(_ingest, "folder", "store")
    add("--keep", **_KEEP_ARG_OPTIONS)
    add("--one-series", **_ONE_SERIES_ARG_OPTIONS)
    add(
        "--start-from",
        metavar="PATH",
        help="an earlier history with which a new store starts",
    )
    add("--clean", metavar="PATH", help="also write the cleaned history")

    add = command(_migrate, "files", "store")
    add(
        "--option",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="options of Spark's reader",
    )

    add = command(_clocks, "tables", "output")
    add(
        "--reach",
        type=float,
        default=DEFAULT_TOLERANCE.total_seconds(),
        help="in seconds",
    )

    add = command(_features, "observations", "output")
    add(
        "--on",
        nargs="+",
        default=[],
        choices=features.DISABLED_BY_DEFAULT,
        help="further groups",
    )
    add(
        "--off",
        nargs="+",
        default=[],
        choices=features.FEATURE_GROUPS,
        help="groups to skip",
    )
    add("--one-series", action="store_true", help="take slopes across devices")
    add(
        "--plausibility",
        metavar="LABELS",
        help="add the rain that these labels make plausible",
    )
    add(
        "--curve",
        metavar="PATH",
        help="store that curve here, or without labels apply it",
    )

    add = command(_train, "observations", "labels", "model")
    add("--features", choices=FEATURE_LISTS, default="training")
    add("--trees", type=int, default=PRODUCTION_PARAMS.trees)
    add("--loss", choices=("absolute", "squared"), default=PRODUCTION_PARAMS.loss)
    add(
        "--plausibility",
        action="store_true",
        help="also learn from the plausibility curve",
    )
    add("--predictions", metavar="PATH", help="also write every row's prediction")

    command(_promote, "observations", "labels", "model", "candidate")
    command(_drift, "observations", "tables", "output")

    add = command(_score, "observations", "model", "output")
    add(
        "--override",
        nargs="+",
        default=[],
        metavar="FEATURE=SQL",
        help="what-if values",
    )

    add = command(_score_imported, "observations", "model", "output")
    add("--features", choices=FEATURE_LISTS, default="scoring")

    command(_hourly_rain, "tables", "model", "store")

    def study_command(run: Job, *paths: str) -> Callable:
        add = command(run, "tables", *paths)
        add("--start", required=True, help="the first instant of the study, in UTC")
        add("--end", required=True, help="its last instant; a bare date means midnight")
        add("--devices", nargs="+", help="in place of the table study_devices")
        add(
            "--exclude",
            nargs="+",
            default=[],
            help="devices not to compare with gauges",
        )
        if "store" in paths:
            add("--refresh", action="store_true", help="compute the snapshot again")
        add(
            "--database",
            metavar="JDBC_URL",
            help="pull the health report's sources from here",
        )
        return add

    add = study_command(_health, "store", "output")
    add(
        "--by-device", action="store_true", help="show each device's own failure counts"
    )

    study_command(_validate, "store", "output")
    study_command(_correlates, "output")

    add = command(_watch, "folder", "store")
    add(
        "--repairs",
        metavar="PATH",
        help="also replay the repaired lines that land here",
    )
    add("--every", **_EVERY_ARG_OPTIONS)

    add = command(_stream, "tables", "store")
    add("--every", **_EVERY_ARG_OPTIONS)
    add("job", choices=STREAMS)
    add("--model", metavar="PATH", help="the stored model, for the job 'score'")
    add(
        "--compact", action="store_true", help="then fold each table's batches into one"
    )
    add("--output", metavar="PATH", help="then write the current result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.run is _stream and arguments.job == "score" and not arguments.model:
        parser.error("the job 'score' needs --model")
    settings = (
        {} if arguments.run in (_health, _validate, _correlates) else WIDE_ROW_SETTINGS
    )
    spark = SparkSession.getActiveSession() or build_session("rainspark", settings)
    try:
        with scratch_scope(spark):
            arguments.run(spark, arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as refusal:
        parser.exit(1, f"{parser.prog}: {refusal}\n")
