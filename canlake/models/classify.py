"""Train a classifier on the labelled rows of a DataFrame and apply it to all rows."""

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.operators.values import collect_distinct_values

MAX_CLASSES = 1000


def classify(
    df: DataFrame, classifier: Classifier, label_col: str, prediction_col: str
) -> DataFrame:
    """Fit `classifier` on `features` and add the predicted string label to every row as `prediction_col`.

    Trains on rows that have a non-null `label_col` and are not `held_out`. If there are none, predictions are null.
    """
    train_df = df.filter(F.col(label_col).isNotNull() & ~F.col("held_out"))
    classes = collect_distinct_values(train_df, label_col, MAX_CLASSES)
    if len(classes) < 2:
        return df.withColumn(
            prediction_col, F.lit(classes[0] if classes else None).cast("string")
        )

    # Providing the number of classes as metadata saves MLlib a pass over the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    label_index = (F.array_position(F.lit(classes), F.col(label_col)) - 1).cast(
        "double"
    )
    model = classifier.fit(
        train_df.select("features", label_index.alias("label", metadata=label_metadata))
    )
    predictions = model.setRawPredictionCol("").setProbabilityCol("").transform(df)
    return predictions.withColumn(
        prediction_col, F.lit(classes)[F.col("prediction").cast("int")]
    ).drop("prediction")
