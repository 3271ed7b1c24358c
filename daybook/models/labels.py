"""Label encoding and accuracy helpers for classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import exprs
from daybook.sources.tables import create_local_df


def describe_classes(
    train_df: DataFrame, target: str, max_classes: int, *aggregates: str
) -> list[tuple]:
    """Return each label with its row count and extra ``aggregates``, sorted ascending to match the label codes."""
    classes = (
        train_df.groupBy(target)
        .agg(*exprs("count(*)", *aggregates))
        .limit(max_classes + 1)
        .collect()
    )
    if len(classes) > max_classes:
        raise ValueError(
            f"{target} has more than {max_classes} distinct values, too many to be classes"
        )
    return sorted(classes)


def build_label_index(train_df: DataFrame, target: str, labels: Sequence) -> DataFrame:
    """Build a lookup table of labels and their integer codes."""
    ddl = f"label_code int, label {train_df.schema[target].dataType.simpleString()}"
    return create_local_df(train_df.sparkSession, enumerate(labels), ddl)


def with_label_codes(
    train_df: DataFrame, target: str, label_index_df: DataFrame
) -> DataFrame:
    """Add each row's ``label_code``."""
    return train_df.join(
        F.broadcast(label_index_df.withColumnRenamed("label", target)), target
    )


def with_predicted_labels(
    predictions_df: DataFrame, label_index_df: DataFrame
) -> DataFrame:
    """Add ``predicted_label`` by looking up each row's ``label_code``."""
    # An inner join would add a null filter on the join key, which would evaluate the model a second time.
    return predictions_df.join(
        F.broadcast(label_index_df.withColumnRenamed("label", "predicted_label")),
        "label_code",
        "left",
    )


def accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str = "predicted_label"
) -> DataFrame:
    """Return one row with ``n_test`` and the fraction of correct predictions."""
    return predictions_df.agg(
        *exprs(
            "count(*) AS n_test",
            f"avg(double({label_col} = {prediction_col})) AS accuracy",
        )
    )
