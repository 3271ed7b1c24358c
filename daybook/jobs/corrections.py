"""Stored tables that are updated incrementally as users add, correct and delete notes."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import (
    FEATURES,
    FEATURES_DDL,
    METRICS,
    METRICS_DDL,
    USER_KEYS,
    USER_DAY_KEYS,
)
from daybook.functions.sql import UNBOUNDED_FRAME, CUMULATIVE_FRAME, over
from daybook.jobs.outlines import DiarySummaryStore
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily
from daybook.operators.edits import (
    PRECEDENCE,
    PRECEDENCE_DDL,
    edits_to_versions,
    notes_to_versions,
)
from daybook.operators.extractors import STRICT, Extractor
from daybook.operators.notes import malformed_notes
from daybook.operators.repair import repairs_to_edits, with_repaired_dates
from daybook.runtime import checkpoint
from daybook.sources.stored import UpsertTable
from daybook.sources.tables import NOTE_CONTENT_DDL, SCHEMAS


class NoteStore:
    """The raw note log with edits applied, in ``notes``. Merges are idempotent and independent of order and batching."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ddl = f"note_id bigint, user_id bigint, {NOTE_CONTENT_DDL}, {PRECEDENCE_DDL}"
        self.notes = UpsertTable(spark, f"{folder}/notes", ddl, ["note_id"], PRECEDENCE)

    def load(self, notes: DataFrame) -> None:
        """Load original, unedited notes."""
        self._merge(notes_to_versions(notes))

    def apply(self, edits: DataFrame) -> None:
        """Merge one batch of edits."""
        self._merge(edits_to_versions(edits))

    def read(self) -> DataFrame:
        """Return the current, non-deleted notes. ``edited`` flags rows that came from an edit."""
        return self.notes.read().selectExpr(
            "* EXCEPT (edited_at, edit_id)", "edit_id IS NOT NULL AS edited"
        )

    def _merge(self, versions: DataFrame) -> None:
        self.notes.merge(versions, self.notes.next_batch())
        self.notes.compact_if_due()


class ParsedNoteStore:
    """Per-note metrics, indexed by id and by day, so changed days can be re-aggregated without reparsing text."""

    def __init__(
        self, spark: SparkSession, path: str, extractor: Extractor = STRICT
    ) -> None:
        ddl = f"note_id bigint, user_id bigint, date date, {METRICS_DDL}"
        self.table = UpsertTable(
            spark, f"{path}/by_id", f"{ddl}, {PRECEDENCE_DDL}", ["note_id"], PRECEDENCE
        )
        self.by_day = UpsertTable(
            spark,
            f"{path}/by_day",
            ddl,
            [*USER_DAY_KEYS, "note_id"],
            found_by=USER_DAY_KEYS,
            time="date",
        )
        self._extractor = extractor

    def merge(
        self, versions: DataFrame, batch: int, scope: ExitStack | None = None
    ) -> DataFrame:
        """Parse and store one batch of note versions. A ``scope`` keeps any batch except the first cached."""
        return self.table.merge(
            self._extractor.parse(versions),
            batch,
            scope if self.table.batches() else None,
        )

    def changed_days(self, batch: int, merged: DataFrame | None = None) -> DataFrame:
        """Return the rollup, as of ``batch``, of each day it affects. Days left empty are flagged ``removed``.

        This also updates the ``by_day`` index, so call it for every batch in order. Passing the result
        of ``merge`` as ``merged`` while its scope is open avoids shuffling the notes by id again.
        """
        incoming = self.table.read_batch(batch) if merged is None else merged
        if batch == self.table.batches()[0]:
            indexed_notes = self.by_day.write(
                incoming.filter("date IS NOT NULL AND NOT removed"), batch
            )
            return daily.rollup(indexed_notes).selectExpr("*", "false AS removed")
        previous = checkpoint(self.table.newest_versions(incoming, before=batch))
        # A union preserves partitioning shared by both sides, so only the previous versions need a shuffle.
        n_partitions = int(
            incoming.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        aligned_previous = (
            previous
            if merged is None
            else previous.repartition(n_partitions, "note_id")
        )
        index_changes = self.by_day.write(
            self._moves(incoming, aligned_previous, batch), batch
        )
        # The batch's own notes are already available, so look up only the other notes on the affected days.
        unchanged_notes = self.by_day.lookup(index_changes, before=batch).join(
            previous, self.by_day.keys, "left_anti"
        )
        days = daily.rollup(
            unchanged_notes.unionByName(
                index_changes.filter("NOT removed").select(unchanged_notes.columns)
            )
        )
        affected_days = index_changes.select(*USER_DAY_KEYS).distinct()
        return affected_days.join(days, list(USER_DAY_KEYS), "left").selectExpr(
            "*", "n_notes IS NULL AS removed"
        )

    def compact_if_due(self) -> None:
        """Compact each table if it is due."""
        self.table.compact_if_due()
        self.by_day.compact_if_due()

    @staticmethod
    def _moves(incoming: DataFrame, previous: DataFrame, batch: int) -> DataFrame:
        """Return each note's current version, plus a tombstone for its ``previous`` day if it was moved or deleted."""
        newest_first = over(
            ["note_id"],
            CUMULATIVE_FRAME,
            ", ".join(f"{name} DESC" for name in (*PRECEDENCE, "batch_no")),
        )
        is_same_day = " AND ".join(
            f"first({name}) {newest_first} <=> {name}"
            for name in (*USER_DAY_KEYS, "removed")
        )
        is_latest = f"note_id IS NOT NULL AND row_number() {newest_first} = 1"
        ranked = incoming.unionByName(previous).selectExpr(
            "*", f"{is_latest} AS wins", f"{is_same_day} AS stays"
        )
        changes = ranked.filter(
            f"date IS NOT NULL AND NOT removed AND (wins OR batch_no < {batch:d} AND NOT stays)"
        )
        return changes.withColumn("removed", ~changes.wins)


class FeatureStore:
    """The daily feature table, in ``daily_features``, refreshed only for users affected by edits.

    Each ``parsed_notes`` batch has a matching feature batch with the same number. If a run is
    interrupted between the two writes, the next call finds the pending batch and completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: Limits = DEFAULT_LIMITS,
        extractor: Extractor = STRICT,
    ) -> None:
        ddl = f"user_id bigint, date date, {FEATURES_DDL}"
        self.notes = ParsedNoteStore(spark, f"{folder}/parsed_notes", extractor)
        self.features = UpsertTable(
            spark, f"{folder}/daily_features", ddl, USER_DAY_KEYS, time="date"
        )
        self.outlines = DiarySummaryStore(self.features, f"{folder}/outlines", limits)
        self._limits = limits

    def load(self, notes: DataFrame) -> None:
        """Load original, unedited notes, deduplicated by note id."""
        self._merge(notes_to_versions(notes))

    def apply(self, edits: DataFrame) -> None:
        """Merge one batch of edits."""
        self._merge(edits_to_versions(edits))

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self.features.read()

    def _merge(self, versions: DataFrame) -> None:
        latest_batch = self.notes.table.next_batch()
        self.notes.merge(versions, latest_batch)
        for batch in range(self.outlines.table.next_batch(), latest_batch + 1):
            days = self.notes.changed_days(batch)
            updates = (
                self._revised(checkpoint(days), batch)
                if batch
                else daily.add_features(days, limits=self._limits)
            )
            self.features.write(updates, batch)
            self.outlines.update(batch)
        self.notes.compact_if_due()
        self.features.compact_if_due()

    def _revised(self, days: DataFrame, batch: int) -> DataFrame:
        """Return the feature upserts caused by the changed ``days``, plus tombstones for deleted days.

        A streak can propagate a change arbitrarily far forward, so the affected diaries are recomputed from
        their earliest change onwards, using their stored metrics, and compared with the stored features.
        """
        features_struct = f"struct({', '.join(FEATURES)})"
        stored = self.outlines.reached_by(days, batch).selectExpr(
            *USER_DAY_KEYS, f"{features_struct} AS stored"
        )
        earliest_change = f"min(if(removed IS NULL, NULL, date)) {over(USER_KEYS, UNBOUNDED_FRAME)} AS earliest"
        metrics = (f"coalesce({name}, stored.{name}) AS {name}" for name in METRICS)
        joined = stored.join(days, list(USER_DAY_KEYS), "full")
        diaries = joined.selectExpr(
            *USER_DAY_KEYS, "stored", "removed", earliest_change, *metrics
        )
        features = daily.add_features(
            diaries.filter("removed IS NOT TRUE"), limits=self._limits
        )
        prior_streak = f"first(if(date < earliest, stored.streak_exercise - 1, 0)) {over(USER_KEYS)}"
        changed = daily.continue_streak(features, prior_streak).filter(
            f"date >= earliest AND NOT ({features_struct} <=> stored)"
        )
        upserts = daily.select_feature_columns(changed).selectExpr(
            "*", "false AS removed"
        )
        return upserts.unionByName(
            days.filter("removed").select(*USER_DAY_KEYS, "removed"),
            allowMissingColumns=True,
        )


class DateRecoveryStore:
    """A feature store that holds notes with malformed dates in ``quarantine`` until they are repaired.

    Each repair is stored as a note edit in ``corrections``. Notes are removed from quarantine last,
    and edits are idempotent, so ``release`` can be interrupted at any point and safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: Limits = DEFAULT_LIMITS,
        extractor: Extractor = STRICT,
    ) -> None:
        quarantine_ddl = f"{SCHEMAS['diary_notes']}, reason string"
        corrections_ddl = f"{SCHEMAS['note_edits']}, typed_date string"
        self.store = FeatureStore(spark, folder, limits, extractor)
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", quarantine_ddl, ["note_id"]
        )
        self.corrections = UpsertTable(
            spark, f"{folder}/corrections", corrections_ddl, ["note_id"]
        )
        self._date_layout = extractor.date_layout

    def load(self, notes: DataFrame) -> None:
        """Load original, unedited notes and quarantine those with malformed dates."""
        malformed = malformed_notes(notes, self._date_layout).withColumnRenamed(
            "date_status", "reason"
        )
        self.quarantine.merge(malformed, self.quarantine.next_batch())
        self.store.load(notes)

    def release(self) -> None:
        """Merge repairable notes into the feature store. The rest stay quarantined with the failure reason."""
        repairs = checkpoint(with_repaired_dates(self.quarantine.read()))
        self.store.apply(
            self.corrections.write(
                repairs_to_edits(repairs), self.corrections.next_batch()
            )
        )
        status_changes = repairs.filter("status <> reason").drop("reason")
        self.quarantine.write(
            status_changes.selectExpr(
                "*", "status AS reason", "status = 'repaired' AS removed"
            ),
            self.quarantine.next_batch(),
        )
        self.quarantine.compact_if_due()
        self.corrections.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current feature table, with each day's count of released notes as ``n_recovered``."""
        released = self.corrections.read().selectExpr(
            "user_id", "date(note_date) AS date"
        )
        counts = daily.aggregate_by_day(released, USER_KEYS, "count(*) AS n_recovered")
        return (
            self.store.read()
            .join(counts, list(USER_DAY_KEYS), "left")
            .fillna(0, ["n_recovered"])
        )
