"""Command-line interface: ``python -m daybook <command> --input ... --output ...``."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.dates import ISO
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from daybook.jobs import consolidation, csv_diaries, evaluation, note_log, training
from daybook.jobs.corrections import DateRecoveryStore, FeatureStore, NoteStore
from daybook.jobs.retraining import MonthlyModelStore
from daybook.limits import LIMIT_NAMES, Limits
from daybook.models.contributions import weekly_contributions
from daybook.models.phases import detect_habit_phases
from daybook.operators import daily
from daybook.operators.extractors import EXTRACTOR_KINDS, Extractor
from daybook.operators.insights import REPORT_DAYS
from daybook.operators.terms import load_vocabulary
from daybook.operators.uploads import INFER_DATE_LAYOUT
from daybook.plans import (
    days,
    insights,
    models,
    notes,
    population,
    steps,
    streams,
    uploads,
)
from daybook.runtime import build_session
from daybook.sources import csv_files
from daybook.sources.tables import repartition_small_scan, write_table
from daybook.streaming.diaries import (
    DailyRollupStream,
    LatestFeatureStream,
    WeeklyReportStream,
)
from daybook.streaming.intake import (
    ArrivalMonitor,
    CsvInbox,
    ParsedNoteStream,
    WorkoutHeartRates,
)
from daybook.streaming.job import StreamJob, read_table_stream
from daybook.streaming.notifications import CoffeeAlerts, WarningNotificationStream

QUERIES = {
    name: function
    for module in (uploads, notes, days, insights, population, models, streams, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed CLI options, with helpers to load the configured inputs."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def output(self) -> str:
        return self.options.output

    def table(self, option: str) -> DataFrame:
        return self.spark.read.parquet(getattr(self.options, option))

    def notes(self) -> DataFrame:
        if self.options.format == "csv":
            return csv_files.read_note_csv(self.spark, self.options.input)
        return repartition_small_scan(self.table("input"))

    def files(self) -> DataFrame:
        return csv_files.read_upload_folder(self.spark, self.options.input)

    def limits(self) -> Limits:
        return Limits(**dict(self.options.limit))

    def vocabulary(self) -> Vocabulary:
        return (
            load_vocabulary(self.table("terms"))
            if self.options.terms
            else DEFAULT_VOCABULARY
        )

    def extractor(self, default_layout: str = ISO) -> Extractor:
        return Extractor(
            self.options.extraction,
            self.vocabulary(),
            self.options.dates or default_layout,
        )

    def settings(self) -> dict:
        return {"limits": self.limits(), "extractor": self.extractor()}

    def rated_days(self) -> DataFrame:
        return daily.rated_days(self.notes(), extractor=self.extractor())

    def follow(self, job: StreamJob, *extra_input_dirs: str) -> DataFrame:
        sources = zip((self.options.input, *extra_input_dirs), job.inputs, strict=True)
        input_streams = (
            read_table_stream(self.spark, path, name, self.options.max_files)
            for path, name in sources
        )
        job.start(*input_streams, every=self.options.every).awaitTermination()
        return job.result()


@dataclass(frozen=True)
class Command:
    """A command's handler and the options it accepts in addition to the common ones."""

    action: Callable[[Run], DataFrame]
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: str) -> Callable:
    """Register a function as a command. Its docstring is the help text."""

    def register(action: Callable[[Run], DataFrame]) -> Callable[[Run], DataFrame]:
        COMMANDS[name] = Command(action, options)
        return action

    return register


def _limit(setting: str) -> tuple[str, float]:
    name, _, value = setting.partition("=")
    if name not in LIMIT_NAMES:
        raise argparse.ArgumentTypeError(
            f"unknown limit {name!r}; choose from {', '.join(LIMIT_NAMES)}"
        )
    return name, float(value)


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "a function of daybook.plans",
    },
    "--format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "how the note log is stored",
    },
    "--window-days": {
        "type": int,
        "default": REPORT_DAYS,
        "help": "logged days that a report covers",
    },
    "--limit": {
        "type": _limit,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "change a limit",
    },
    "--terms": {"help": "Parquet table of extra synonyms and units"},
    "--extraction": {
        "choices": EXTRACTOR_KINDS,
        "default": EXTRACTOR_KINDS[0],
        "help": "how amounts are read from the notes",
    },
    "--dates": {
        "metavar": "LAYOUT",
        "help": "iso, day_first, month_first, a Spark format or, per CSV file, guess",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed date"},
    "--readings": {"required": True, "help": "Parquet wearable readings"},
    "--reviews": {"required": True, "help": "Parquet intent labels"},
    "--edits": {"required": True, "help": "folder of Parquet note edits"},
    "--uploads": {"required": True, "help": "Parquet table of uploaded CSV diaries"},
    "--goals": {"required": True, "help": "Parquet personal goals"},
    "--model": {
        "help": "output folder of an earlier train-regression; without it, a model is fitted first"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; without it, stop once caught up"
    },
    "--max-files": {"type": int, "help": "most new files per micro-batch"},
    "--check-through": {
        "type": dt.date.fromisoformat,
        "metavar": "DAY",
        "help": "treat this day as over at the end",
    },
}
_EXTRACTION_OPTIONS = ("--terms", "--extraction", "--dates")
_FEATURE_OPTIONS = ("--limit", *_EXTRACTION_OPTIONS)
_STREAMING_OPTIONS = ("--every", "--max-files", *_FEATURE_OPTIONS)
_RELAY_SECONDS = 60


@command("csv-report", "--window-days", *_FEATURE_OPTIONS)
def _csv_report(run: Run) -> DataFrame:
    """Write features, a preview and a report for every CSV diary in a folder."""
    return csv_diaries.report_files(
        run.files(), run.output, run.options.window_days, **run.settings()
    )


@command("csv-spreadsheets", *_FEATURE_OPTIONS)
def _csv_spreadsheets(run: Run) -> DataFrame:
    """Infer the date format of every CSV diary in a folder and write its report."""
    return csv_diaries.report_spreadsheets(
        run.files(), run.output, run.limits(), run.extractor(INFER_DATE_LAYOUT)
    )


@command("csv-validate", "--dates")
def _csv_validate(run: Run) -> DataFrame:
    """Validate every CSV diary in a folder."""
    return csv_diaries.validate_files(run.files(), run.output, run.options.dates or ISO)


@command("csv-import", "--dates")
def _csv_import(run: Run) -> DataFrame:
    """Import new CSV diaries from a folder into a note table."""
    store = csv_diaries.ImportedNoteStore(
        run.spark, run.output, run.options.dates or ISO
    )
    store.add(run.files())
    return store.read()


@command("csv-upsert", *_EXTRACTION_OPTIONS)
def _csv_upsert(run: Run) -> DataFrame:
    """Upsert CSV diaries from a folder into a daily table."""
    store = csv_diaries.UploadedDayStore(run.spark, run.output, run.extractor())
    store.add(run.files())
    return store.read()


@command("csv-train", *_EXTRACTION_OPTIONS)
def _csv_train(run: Run) -> DataFrame:
    """Fit and evaluate a wellbeing model for every CSV diary in a folder."""
    return training.train_per_file(run.files(), run.output, run.extractor())


@command("validate", "--strict", "--dates")
def _validate(run: Run) -> DataFrame:
    """Validate a note log and quarantine notes with malformed dates."""
    return note_log.validate(
        run.table("input"), run.output, run.options.strict, run.options.dates or ISO
    )


@command("features", "--format", "--strict", *_FEATURE_OPTIONS)
def _features(run: Run) -> DataFrame:
    """Build the daily feature table from a note log."""
    return note_log.build_features(
        run.notes(), run.output, strict=run.options.strict, **run.settings()
    )


@command("export", "--format", *_FEATURE_OPTIONS)
def _export(run: Run) -> DataFrame:
    """Save the daily feature table as CSV."""
    return note_log.export_features(run.notes(), run.output, **run.settings())


@command("report", "--format", "--window-days", "--strict", *_FEATURE_OPTIONS)
def _report(run: Run) -> DataFrame:
    """Write each user's report."""
    options = run.options
    return note_log.build_reports(
        run.notes(),
        run.output,
        options.window_days,
        strict=options.strict,
        **run.settings(),
    )


@command("history", "--format", *_FEATURE_OPTIONS)
def _history(run: Run) -> DataFrame:
    """Write the rule results for every logged day."""
    return note_log.build_history(run.notes(), run.output, **run.settings())


@command("cards", "--format", *_EXTRACTION_OPTIONS)
def _cards(run: Run) -> DataFrame:
    """Write each user's dashboard cards."""
    return note_log.build_cards(run.notes(), run.output, run.extractor())


@command("wearables", "--format", "--readings", *_EXTRACTION_OPTIONS)
def _wearables(run: Run) -> DataFrame:
    """Join logged days with device readings."""
    return note_log.merge_wearables(
        run.notes(), run.table("readings"), run.output, run.extractor()
    )


@command("consolidate", "--edits", "--uploads", "--readings", *_FEATURE_OPTIONS)
def _consolidate(run: Run) -> DataFrame:
    """Combine corrected notes, uploads and device steps into one feature table and a report per user."""
    extra_inputs = map(run.table, ("edits", "uploads", "readings"))
    return consolidation.consolidate(
        repartition_small_scan(run.table("input")),
        *extra_inputs,
        run.output,
        **run.settings(),
    )


@command("phases", "--format", *_EXTRACTION_OPTIONS)
def _phases(run: Run) -> DataFrame:
    """Detect change points in each user's sleep, steps, water or screen time."""
    return write_table(detect_habit_phases(run.rated_days()), run.output, "phases")


@command("load-notes")
def _load_notes(run: Run) -> DataFrame:
    """Load notes into a stored note log."""
    store = NoteStore(run.spark, run.output)
    store.load(run.table("input"))
    return store.read()


@command("edit-notes")
def _edit_notes(run: Run) -> DataFrame:
    """Merge edits into a stored note log."""
    store = NoteStore(run.spark, run.output)
    store.apply(run.table("input"))
    return store.read()


@command("load-features", *_FEATURE_OPTIONS)
def _load_features(run: Run) -> DataFrame:
    """Load notes into a stored feature table."""
    store = FeatureStore(run.spark, run.output, **run.settings())
    store.load(run.table("input"))
    return store.read()


@command("refresh-features", *_FEATURE_OPTIONS)
def _refresh_features(run: Run) -> DataFrame:
    """Apply edits to a stored feature table; use the same settings it was loaded with."""
    store = FeatureStore(run.spark, run.output, **run.settings())
    store.apply(run.table("input"))
    return store.read()


@command("recover", *_FEATURE_OPTIONS)
def _recover(run: Run) -> DataFrame:
    """Load notes into a stored feature table and recover quarantined notes whose dates can be repaired."""
    store = DateRecoveryStore(run.spark, run.output, **run.settings())
    store.load(run.table("input"))
    store.release()
    return store.read()


@command("compare-extractors", "--terms", "--readings")
def _compare_extractors(run: Run) -> DataFrame:
    """Evaluate strict, markless and tolerant extraction using device steps and predicted wellbeing."""
    notes_df = repartition_small_scan(run.table("input"))
    return evaluation.compare_extractors(
        notes_df, run.table("readings"), run.output, run.vocabulary()
    )


@command("train", "--format", *_EXTRACTION_OPTIONS)
def _train(run: Run) -> DataFrame:
    """Select, fit and evaluate the pooled wellbeing models."""
    return training.train_baseline(run.rated_days(), run.output)


@command("train-regression", "--format", *_EXTRACTION_OPTIONS)
def _train_regression(run: Run) -> DataFrame:
    """Fit and save the pooled linear model."""
    return training.train_regression(run.rated_days(), run.output)


@command("train-classifier", "--format", *_EXTRACTION_OPTIONS)
def _train_classifier(run: Run) -> DataFrame:
    """Fit, save and evaluate the pooled logistic model."""
    return training.train_classifier(run.rated_days(), run.output)


@command("train-per-diary", "--format", *_EXTRACTION_OPTIONS)
def _train_per_diary(run: Run) -> DataFrame:
    """Fit and evaluate one model per user."""
    return training.train_per_diary(run.rated_days(), run.output)


@command("train-forecast", "--format", *_EXTRACTION_OPTIONS)
def _train_forecast(run: Run) -> DataFrame:
    """Fit and save the next-day forecast model."""
    return training.train_forecast(run.rated_days(), run.output)


@command("retrain", *_EXTRACTION_OPTIONS)
def _retrain(run: Run) -> DataFrame:
    """Backfill missing monthly versions of the linear model and evaluate each on the month it served."""
    return MonthlyModelStore(run.spark, run.output, run.extractor()).retrain(
        repartition_small_scan(run.table("input"))
    )


@command("explain", "--format", "--window-days", *_EXTRACTION_OPTIONS)
def _explain(run: Run) -> DataFrame:
    """Write each habit's contribution, in points, to each user's predicted wellbeing."""
    return write_table(
        weekly_contributions(run.rated_days(), run.options.window_days),
        run.output,
        "contributions",
    )


@command("segments", "--format", *_EXTRACTION_OPTIONS)
def _segments(run: Run) -> DataFrame:
    """Cluster users into lifestyle segments."""
    return training.segment_people(run.rated_days(), run.output)


@command("score", "--format", "--model", *_EXTRACTION_OPTIONS)
def _score(run: Run) -> DataFrame:
    """Predict wellbeing scores for unrated days."""
    return training.score_unrated_days(run.rated_days(), run.output, run.options.model)


@command("intents", "--reviews")
def _intents(run: Run) -> DataFrame:
    """Classify notes as logs, plans, questions or chatter."""
    return training.classify_intents(
        repartition_small_scan(run.table("input")), run.table("reviews"), run.output
    )


@command("remove-noise", "--reviews", *_EXTRACTION_OPTIONS)
def _remove_noise(run: Run) -> DataFrame:
    """Aggregate daily metrics, excluding plans, questions and chatter."""
    return training.remove_noise(
        repartition_small_scan(run.table("input")),
        run.table("reviews"),
        run.output,
        run.extractor(),
    )


@command("watch-csv", "--every", *_FEATURE_OPTIONS)
def _watch_csv(run: Run) -> DataFrame:
    """Watch a folder and maintain a report for each user's latest CSV diary."""
    source_args = (run.spark, run.options.input, f"{run.output}/relay")
    job = CsvInbox(run.spark, run.output, **run.settings())
    query = job.start(
        csv_files.read_upload_stream(*source_args), every=run.options.every
    )
    while not query.awaitTermination(_RELAY_SECONDS):
        csv_files.stage_skipped_uploads(*source_args)
    return job.result()


@command("watch-notes", *_STREAMING_OPTIONS)
def _watch_notes(run: Run) -> DataFrame:
    """Parse and deduplicate incoming notes into a table."""
    return run.follow(ParsedNoteStream(run.spark, run.output, **run.settings()))


@command("watch-arrivals", *_STREAMING_OPTIONS)
def _watch_arrivals(run: Run) -> DataFrame:
    """Count incoming notes and their data quality issues per hour."""
    return run.follow(ArrivalMonitor(run.spark, run.output, **run.settings()))


@command("watch-days", *_STREAMING_OPTIONS)
def _watch_days(run: Run) -> DataFrame:
    """Update the daily metrics as notes arrive."""
    return run.follow(DailyRollupStream(run.spark, run.output, **run.settings()))


@command("watch-features", *_STREAMING_OPTIONS)
def _watch_features(run: Run) -> DataFrame:
    """Update each user's latest features as notes arrive."""
    return run.follow(LatestFeatureStream(run.spark, run.output, **run.settings()))


@command("watch-reports", "--edits", *_STREAMING_OPTIONS)
def _watch_reports(run: Run) -> DataFrame:
    """Update the reports as notes and edits arrive."""
    return run.follow(
        WeeklyReportStream(run.spark, run.output, **run.settings()), run.options.edits
    )


@command("watch-workouts", "--readings", *_STREAMING_OPTIONS)
def _watch_workouts(run: Run) -> DataFrame:
    """Join workout notes with heart rate readings."""
    return run.follow(
        WorkoutHeartRates(run.spark, run.output, **run.settings()), run.options.readings
    )


@command("watch-coffee", "--goals", *_STREAMING_OPTIONS)
def _watch_coffee(run: Run) -> DataFrame:
    """Alert users who exceed their coffee limit."""
    return run.follow(
        CoffeeAlerts(run.spark, run.output, run.table("goals"), **run.settings())
    )


@command("watch-warnings", "--check-through", *_STREAMING_OPTIONS)
def _watch_warnings(run: Run) -> DataFrame:
    """Notify users of newly triggered warnings."""
    job = WarningNotificationStream(run.spark, run.output, **run.settings())
    run.follow(job)
    if run.options.check_through:
        job.check_through(run.options.check_through)
    return job.result()


@command("query", "name")
def _query(run: Run) -> DataFrame:
    """Run a named query on a folder of input tables and store its result."""
    return write_table(
        QUERIES[run.options.name](run.spark, run.options.input),
        run.output,
        run.options.name,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="daybook", description="Spark analytics for lifestyle diaries."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, cmd in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=cmd.action.__doc__, description=cmd.action.__doc__
        )
        subparser.add_argument("--input", required=True, help="file or folder to read")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder in which the job's tables are written",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the first rows of the result",
        )
        for option in cmd.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(arguments)
    result = COMMANDS[options.command].action(Run(build_session(), options))
    if options.show:
        result.show(options.show, truncate=False, vertical=True)
