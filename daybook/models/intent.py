"""Classify note intent to distinguish reports from plans, questions and chatter."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession

from daybook.functions.splits import assign_split
from daybook.functions.sql import exprs
from daybook.models.dataset import IN_TRAINING
from daybook.models.labels import (
    build_label_index,
    describe_classes,
    with_label_codes,
    with_predicted_labels,
)
from daybook.operators.notes import with_text
from daybook.sources import storage
from daybook.sources.tables import write_table

# The intents of notes that report nothing.
NOISE_INTENTS = ("plan", "question", "chatter")

# Limits memory use: the optimizer keeps about twenty vectors with one value per intent and hash bucket.
MAX_INTENTS = 100

# Thai has no spaces between words, so it is tokenized into approximate syllables: a leading vowel, up to three
# consonants, then vowels and tone marks. Other scripts are tokenized by word, and numbers by their last digit.
_THAI_SYLLABLE = r"[\u0E40-\u0E44]?[\u0E01-\u0E2E]{1,3}[\u0E30-\u0E3A\u0E47-\u0E4E]*"
_TOKEN = rf"[a-z]+|{_THAI_SYLLABLE}|[0-9](?![0-9])|[\p{{L}}&&\P{{IsThai}}]+"

_HASH_BUCKETS = 1 << 14
_REG_PARAM = 0.05
# Safety limit: with regularization the fit converges in a few dozen iterations. Reaching the limit is an error.
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class IntentModel:
    """A fitted MLlib pipeline and the lookup table that maps its label codes to intents."""

    stages: PipelineModel
    codes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IntentModel":
        """Read ``model`` and ``label_codes`` from a folder."""
        return cls(
            PipelineModel.load(f"{folder}/model"),
            spark.read.parquet(f"{folder}/label_codes"),
        )

    def save(self, folder: str) -> None:
        """Write ``model`` and ``label_codes`` into a folder."""
        self.stages.write().overwrite().save(
            storage.reserve_output_path(self.codes.sparkSession, folder, "model")
        )
        write_table(self.codes, folder, "label_codes")


def predict(model: IntentModel | None, notes_df: DataFrame) -> DataFrame:
    """Add each note's ``predicted_intent``, which is null if ``model`` is None."""
    if model is None:
        return notes_df.selectExpr("*", "string(NULL) AS predicted_intent")
    predictions_df = model.stages.transform(with_text(notes_df)).selectExpr(
        *notes_df.columns, "int(prediction) AS label_code"
    )
    return with_predicted_labels(predictions_df, model.codes).selectExpr(
        *notes_df.columns, "predicted_label AS predicted_intent"
    )


def get_latest_intent_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest ``intent`` and the train/test split for each reviewed note."""
    return (
        reviews_df.filter("intent IS NOT NULL")
        .groupBy("note_id")
        .agg(
            *exprs(
                "max_by(intent, review_id) AS intent",
                f"{assign_split('note_id')} AS split_name",
            )
        )
    )


def get_training_notes(notes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ``text`` and ``intent`` of each training note. Only reviewed notes are deduplicated."""
    reviewed_df = notes_df.select("note_id", "note").join(
        labels_df.filter(IN_TRAINING), "note_id"
    )
    return with_text(reviewed_df.distinct()).select("text", "intent")


def fit(train_df: DataFrame) -> IntentModel | None:
    """Fit an ``intent`` classifier on TF-IDF features of the full normalized ``text``. Return None for empty input.

    ``train_df`` is read several times, so it should be cached or materialized.
    """
    labels = [label for label, _ in describe_classes(train_df, "intent", MAX_INTENTS)]
    if not labels:
        return None
    label_index_df = build_label_index(train_df, "intent", labels)
    stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="tokens",
            pattern=_TOKEN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=_HASH_BUCKETS),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(
            labelCol="label_code", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        with_label_codes(train_df, "intent", label_index_df)
    )
    if pipeline_model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the intent model did not converge in {_MAX_ITERATIONS} iterations"
        )
    return IntentModel(pipeline_model, label_index_df)
