"""Bus alias inference from the messages observed on each bus."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.models.classify import classify
from canlake.operators.machines import with_listed_alias, with_machine
from canlake.workspace import checkpoint

# Messages are hashed into this many features before aggregation, which bounds the size of each bus's list.
NUM_MESSAGE_FEATURES = 1 << 14

_BUS_KEYS = ["file_name", "net"]


def infer_bus_aliases(
    frames: DataFrame,
    assignments: DataFrame,
    bus_aliases: DataFrame,
    hold_out_every: int = 5,
) -> DataFrame:
    """Return the `predicted_alias` of each bus in each file, using naive Bayes on its messages and senders.

    Trains on buses with exactly one `listed_alias`, excluding those `held_out` based on their log's start time.
    """
    message_hash = F.pmod(F.xxhash64("pgn", "sa"), F.lit(NUM_MESSAGE_FEATURES))
    buses = checkpoint(
        frames.select(*_BUS_KEYS, message_hash.alias("message"))
        .distinct()
        .groupBy(_BUS_KEYS)
        .agg(F.collect_list("message").alias("messages"))
    )
    labels = (
        with_listed_alias(
            with_machine(buses.select(_BUS_KEYS), assignments), bus_aliases
        )
        .groupBy(*_BUS_KEYS, (F.col("log_ts") % hold_out_every == 0).alias("held_out"))
        .agg(
            F.min("listed_alias").alias("listed_alias"),
            F.max("listed_alias").alias("rival"),
        )
        .filter(F.col("listed_alias") == F.col("rival"))
    )
    labelled = checkpoint(buses.join(labels, _BUS_KEYS, "left").fillna(False))
    hashing_tf = HashingTF(
        numFeatures=NUM_MESSAGE_FEATURES,
        binary=True,
        inputCol="messages",
        outputCol="features",
    )
    predictions = classify(
        hashing_tf.transform(labelled),
        NaiveBayes(smoothing=0.01),
        "listed_alias",
        "predicted_alias",
    )
    return predictions.select(*_BUS_KEYS, "listed_alias", "held_out", "predicted_alias")
