"""Note parsing configuration: extraction mode, vocabulary and date format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.columns import METRICS, SUMMED_IN_NOTE
from daybook.functions import matching
from daybook.functions.dates import ISO
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from daybook.operators.notes import with_date, with_metrics, with_text
from daybook.operators.tolerant import with_tolerant_metrics

EXTRACTOR_KINDS = ("strict", "markless", "tolerant")

# These metrics default to 0 when absent from a note; the others default to null.
_ZERO_DEFAULT_METRICS = (*SUMMED_IN_NOTE, "junk_food")


@dataclass(frozen=True)
class Extractor:
    """Parse dates and metrics from notes. ``strict`` matches patterns literally, ``markless`` first strips Thai
    vowel and tone marks, and ``tolerant`` matches leniently. See ``dates.parse_date`` for the date formats.
    """

    kind: str = "strict"
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    date_layout: str = ISO

    def __post_init__(self) -> None:
        if self.kind not in EXTRACTOR_KINDS:
            raise ValueError(
                f"unknown kind of extraction {self.kind!r}; choose from {', '.join(EXTRACTOR_KINDS)}"
            )

    def with_date(self, notes: DataFrame) -> DataFrame:
        """Add ``date`` and ``date_status`` from each row's ``note_date``."""
        return with_date(notes, self.date_layout)

    def with_metrics(self, notes: DataFrame) -> DataFrame:
        """Add the eight metrics extracted from each row's ``note``, without a shuffle."""
        if self.kind == "tolerant":
            return with_tolerant_metrics(notes, self.vocabulary)
        return with_metrics(
            notes, self.vocabulary, keep_thai_marks=self.kind == "strict"
        )

    def with_outcome(self, notes: DataFrame) -> DataFrame:
        """Add a ``parsed`` flag indicating whether any metric is extracted from each row's ``note``."""
        if self.kind == "tolerant":
            checks = (
                (
                    f"{name} > 0"
                    if name in _ZERO_DEFAULT_METRICS
                    else f"{name} IS NOT NULL"
                )
                for name in METRICS
            )
            return (
                self.with_metrics(notes)
                .selectExpr("*", f"{' OR '.join(checks)} AS parsed")
                .drop(*METRICS)
            )
        texts = with_text(notes, keep_thai_marks=self.kind == "strict")
        return texts.selectExpr(
            "* EXCEPT (text)",
            f"{matching.has_any_metric('text', self.vocabulary)} AS parsed",
        )

    def parse(self, notes: DataFrame) -> DataFrame:
        """Add the date and the metrics to every row of a note log."""
        return self.with_metrics(self.with_date(notes))


STRICT = Extractor()
