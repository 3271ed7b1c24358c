"""Compare extractors on the same notes, using signals that are independent of the note text."""

from pyspark.sql import DataFrame

from daybook.columns import FEATURES, METRICS, USER_DAY_KEYS
from daybook.functions.sql import exprs, explode_records, quote
from daybook.functions.text import THAI_MARKS
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from daybook.jobs.note_log import quarantine
from daybook.models import dataset, linear
from daybook.models.dataset import IN_TEST, IN_TRAINING, SCORE
from daybook.operators import daily, insights, wearables
from daybook.operators.extractors import STRICT, Extractor
from daybook.sources.tables import create_local_df, write_table

_DIARY_KEYS = ("extractor", "user_id")
_COUNT_COLUMNS = (
    "n_days",
    "n_values",
    "n_reports_changed",
    "n_step_days",
    "n_close",
    "n_train",
    "n_test",
)


def compare_extractors(
    notes: DataFrame,
    readings: DataFrame,
    output: str,
    tolerant_vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Write ``quarantine``, each extractor's ``daily_features`` and ``reports``, and their ``comparison``.

    For each extractor, the comparison counts extracted values, reports that differ from the strict baseline,
    and days whose logged steps are within tolerance of the device reading. It also includes the test R-squared
    of the linear wellbeing model, which is null if a scored day has a non-finite feature. Notes are deduplicated.
    The extractor is an extra grouping key, so all three share the same scan, shuffles and least-squares pass.
    """
    markless = Extractor("markless", DEFAULT_VOCABULARY.without_marked_keywords())
    extractors = (STRICT, markless, Extractor("tolerant", tolerant_vocabulary))
    quarantine(notes, output)
    rated_days = daily.rollup_with_ratings(
        _parse_with_extractors(notes, *extractors).distinct(), _DIARY_KEYS
    )
    features = daily.add_features(rated_days, _DIARY_KEYS).selectExpr(
        *_DIARY_KEYS, "date", *FEATURES, SCORE, dataset.split_name()
    )
    days = write_table(features, output, "daily_features")
    reports = write_table(insights.weekly_reports(days, _DIARY_KEYS), output, "reports")

    kinds = [extractor.kind for extractor in extractors]
    counts = {
        row.extractor: row
        for row in _count_by_extractor(days, reports, readings).collect()
    }
    r2 = _compute_test_scores(
        days, [kind for kind, row in counts.items() if not row.overflowed]
    )
    rows = [
        (
            kind,
            *(counts[kind][name] if counts else 0 for name in _COUNT_COLUMNS),
            r2.get(kind),
        )
        for kind in kinds
    ]
    ddl = f"extractor string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, r2 double"
    return write_table(
        create_local_df(notes.sparkSession, rows, ddl), output, "comparison"
    )


def _parse_with_extractors(
    notes: DataFrame, strict: Extractor, markless: Extractor, tolerant: Extractor
) -> DataFrame:
    """Return one row per note and extractor in a single scan.

    For notes without Thai marks, ``markless`` reuses the strict result because the two are identical.
    """
    metric_exprs = {
        extractor.kind: {name: f"{extractor.kind}_{name}" for name in METRICS}
        for extractor in (strict, tolerant)
    }
    for extractor in (tolerant, strict):
        notes = extractor.parse(notes).withColumnsRenamed(metric_exprs[extractor.kind])
    masked_notes = notes.selectExpr(
        "* EXCEPT (note)",
        f"if(note RLIKE {quote(f'[{THAI_MARKS}]')}, note, NULL) AS note",
    )
    metric_exprs[markless.kind] = {
        name: f"if(note IS NULL, {strict_col}, {name})"
        for name, strict_col in metric_exprs[strict.kind].items()
    }
    records = (
        {"extractor": quote(kind), **metrics} for kind, metrics in metric_exprs.items()
    )
    return markless.parse(masked_notes).selectExpr(
        "note_id", *USER_DAY_KEYS, SCORE, explode_records(records)
    )


def _count_by_extractor(
    days: DataFrame, reports: DataFrame, readings: DataFrame
) -> DataFrame:
    strict_reports = reports.filter(f"extractor = {quote(STRICT.kind)}").selectExpr(
        "user_id", "report AS strict_report"
    )
    changed_count_sql = "count_if(report <> strict_report) AS n_reports_changed"
    device_steps = wearables.aggregate_daily_readings(readings).select(
        *USER_DAY_KEYS, "device_steps"
    )
    has_both_step_counts = "steps > 0 AND device_steps > 0"
    has_score = f"{SCORE} IS NOT NULL"
    return (
        days.join(device_steps, list(USER_DAY_KEYS), "left")
        .groupBy("extractor")
        .agg(
            *exprs(
                "count(*) AS n_days",
                f"sum({' + '.join(f'int({metric} > 0)' for metric in METRICS)}) AS n_values",
                f"count_if({has_both_step_counts}) AS n_step_days",
                f"count_if({has_both_step_counts} AND {wearables.steps_within_tolerance_sql('steps')}) AS n_close",
                f"count_if({has_score} AND {IN_TRAINING}) AS n_train",
                f"count_if({has_score} AND {IN_TEST}) AS n_test",
                f"bool_or({has_score} AND {dataset.first_non_finite_sql()} IS NOT NULL) AS overflowed",
            )
        )
        .join(
            reports.join(strict_reports, "user_id")
            .groupBy("extractor")
            .agg(*exprs(changed_count_sql)),
            "extractor",
        )
    )


def _compute_test_scores(days: DataFrame, kinds: list[str]) -> dict[str, float | None]:
    """Return the test R-squared for each extractor in ``kinds`` that has both training and test rows."""
    index_sql = (
        f"array_position(array({', '.join(map(quote, ['', *kinds]))}), extractor) - 2"
    )
    summaries = linear.summarize(
        days.filter(f"{index_sql} >= 0"),
        FEATURES,
        SCORE,
        part=f"2 * ({index_sql}) + int({IN_TEST})",
    )
    return {
        kind: summaries[2 * index + 1].r_squared(*summaries[2 * index].least_squares())
        for index, kind in enumerate(kinds)
        if {2 * index, 2 * index + 1} <= summaries.keys()
    }
