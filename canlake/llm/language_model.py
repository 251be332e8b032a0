"""A class-based bigram language model (Brown et al., 1992) for scoring texts by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Every word in the corpus is counted and has its own emission probability. Clustering operates on units: each frequent
word is one unit, and rarer words are hashed by suffix into shared units, which also gives unseen words a class. The
vocabulary grows with the corpus, so only the most frequent words are broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import quoted
from canlake.llm.broadcasts import broadcast_model
from canlake.llm.text import (
    Words,
    to_bytes_and_offsets,
    map_text_chunks,
    offsets_to_parent_indices,
    mix64,
    split_words,
    text_or_empty,
    text_udf,
)
from canlake.llm.word_classes import (
    NEIGHBOURS_SCHEMA,
    BigramCounts,
    count_class_bigrams,
    exchange_classes,
    merge_neighbours,
)
from canlake.operators.joins import salted_join
from canlake.workspace import materialize, scratch

# Unit 0 is the end-of-text token, followed by the suffix buckets for rare words and then the frequent words.
END, ENDINGS, ENDING_BYTES = 0, 2048, 3
FIRST_WORD_UNIT = 1 + ENDINGS
# Additive smoothing for word counts in the unigram baseline, and for unit counts within a class.
BASE_SMOOTHING, UNIT_SMOOTHING = 0.1, 0.1
# Absolute discount subtracted from each rare word's count and reserved for unseen words in its suffix bucket.
DISCOUNT = 0.6
BIGRAMS_PER_FLUSH = 2_000_000


@dataclass(frozen=True)
class ClassSettings:
    """Hyperparameters that control the model size."""

    classes: int = 64
    clustered_words: int = 20_000
    """Number of most frequent words to cluster individually, provided they occur at least `min_count` times."""
    min_count: int = 20
    sweeps: int = 3
    broadcast_words: int = 200_000
    """Number of most frequent words to broadcast for lookup without a join. Does not affect scores."""

    def __post_init__(self):
        if self.classes < 2 or not 0 <= self.clustered_words <= min(
            self.broadcast_words, 2**16 - FIRST_WORD_UNIT
        ):
            raise ValueError(
                "a model needs two classes, and at most 63,487 clustered words that are all broadcast"
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted by descending count. The first `clustered` words each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit and count of each word in `words.vocabulary`. Words outside the lexicon have count 0."""
        indices = words.places_in(self.words, missing=len(self.words))
        units = np.where(
            indices < self.clustered,
            FIRST_WORD_UNIT + indices,
            _hash_endings(words.vocabulary),
        )
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class Parameters:
    """Model parameters whose size is bounded by the settings. Probabilities are stored as log10 values."""

    lexicon: Lexicon
    class_of: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    """P(word | class) for each unit. For a suffix bucket, this is the probability of an unseen word."""
    unseen: np.ndarray
    """The count reserved for unseen words in each suffix bucket."""
    texts: int
    tokens: int
    types: int


@dataclass(frozen=True)
class ClassModel:
    """A trained model: its parameters and the full materialized vocabulary (`word`, `ending`, `count`)."""

    parameters: Parameters
    vocabulary: DataFrame


def train_class_model(
    docs: DataFrame, settings: ClassSettings = ClassSettings(), text_col: str = "text"
) -> ClassModel:
    """Train the model on all rows, including duplicates. With empty input, every word is treated as unseen.

    Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end-of-text token. Null texts are
    treated as empty.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_col).alias("text"))
    counts = map_text_chunks(
        texts, _count_words, "word binary, ending long, count long"
    ).groupBy("word", "ending")
    vocabulary = materialize(counts.agg(F.sum("count").alias("count")), "vocabulary")
    lexicon = _build_lexicon(vocabulary, settings)
    unit_counts, unit_types = _unit_counts(vocabulary, lexicon)
    unit_counts[END] = texts.count()

    # Initialize the classes by assigning units round-robin in descending order of count.
    initial_classes = np.zeros(len(unit_counts), np.int64)
    initial_classes[1 + np.argsort(-unit_counts[1:], kind="stable")] = 1 + np.arange(
        len(initial_classes) - 1
    ) % (settings.classes - 1)
    with scratch(spark):
        neighbours = materialize(
            merge_neighbours(_count_bigrams(texts, lexicon), len(initial_classes)),
            "bigrams",
        )
        neighbours = neighbours.coalesce(spark.sparkContext.defaultParallelism)
        class_of = exchange_classes(
            neighbours, initial_classes, settings.classes, settings.sweeps
        )
        bigram_counts = count_class_bigrams(neighbours, class_of, settings.classes)

    class_counts = np.bincount(class_of, unit_counts + UNIT_SMOOTHING, settings.classes)
    unseen_counts = UNIT_SMOOTHING + DISCOUNT * unit_types
    emission_counts = np.where(
        _is_ending(np.arange(len(unit_counts))),
        unseen_counts,
        unit_counts + UNIT_SMOOTHING,
    )
    parameters = Parameters(
        lexicon,
        class_of,
        transitions=np.log10(
            _witten_bell(
                bigram_counts, np.maximum(class_counts, 1e-9) / class_counts.sum()
            )
        ),
        emissions=np.log10(emission_counts / class_counts[class_of]),
        unseen=unseen_counts,
        texts=int(unit_counts[END]),
        tokens=int(unit_counts.sum()),
        types=int(unit_types.sum()) + bool(unit_counts[END]),
    )
    return ClassModel(parameters, vocabulary)


def score_texts(
    docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of each row.

    `score` is the text's log10 probability under the model, and `base_score` is the same under an additively smoothed
    unigram model. A null or empty text is scored as one end-of-text token. Every row is scored, including duplicates
    and rows with null ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    parameters = model.parameters
    broadcast_parameters = broadcast_model(spark, parameters)
    schema = "n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    score_udf = text_udf(
        lambda texts: _score_frequent_words(texts, broadcast_parameters.value), schema
    )
    scored = docs.select(
        F.col(quoted(id_col)).alias("id"),
        score_udf(text_or_empty(text_col)).alias("scores"),
    )
    # Materialize so that the generated row ids stay stable across task retries.
    scored = materialize(
        scored.select(F.monotonically_increasing_id().alias("row"), "id", "scores.*"),
        "scores",
    )

    # Words outside the lexicon were scored as unseen. Add a correction for those found in the full vocabulary.
    unseen_counts = spark.createDataFrame(
        pa.table(
            {"ending": np.arange(len(parameters.unseen)), "unseen": parameters.unseen}
        )
    )
    count = F.col("count")
    rare_words = model.vocabulary.filter(
        count <= int(parameters.lexicon.counts.min(initial=parameters.tokens))
    )
    rare_words = rare_words.join(F.broadcast(unseen_counts), "ending").select(
        "word",
        F.log10(1 + count / BASE_SMOOTHING).alias("base_score"),
        F.log10((count - DISCOUNT) / F.col("unseen")).alias("score"),
    )
    corrections = salted_join(
        scored.select("row", F.explode("rare").alias("word")), rare_words, ["word"]
    )
    corrections = corrections.withColumn("n_known", F.lit(1)).drop("word")
    partial_scores = scored.drop("rare").unionByName(
        corrections, allowMissingColumns=True
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    ]
    totals = (
        partial_scores.groupBy("row")
        .agg(F.max("id").alias("id"), *sums)
        .drop("row")
        .withColumnRenamed("id", id_col)
    )
    return totals.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _hash_endings(words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words)
    suffixes = np.zeros(len(words), np.uint64)
    for from_end in range(1, ENDING_BYTES + 1):
        suffixes = (
            suffixes << np.uint64(8)
            | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
        )
    return 1 + (mix64(suffixes) % np.uint64(ENDINGS)).astype(np.int64)


def _is_ending(units: np.ndarray) -> np.ndarray:
    return (units > END) & (units < FIRST_WORD_UNIT)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch(
            {
                "word": words.vocabulary,
                "ending": _hash_endings(words.vocabulary),
                "count": counts,
            }
        )


def _build_lexicon(vocabulary: DataFrame, settings: ClassSettings) -> Lexicon:
    # Use a log2 histogram of the counts to filter out words too rare for the lexicon before sorting.
    histogram = (
        vocabulary.groupBy(F.length(F.bin("count")).alias("bits"))
        .agg(F.count("*"))
        .collect()
    )
    threshold, n_words = 0, 0
    for bits, bucket_size in sorted(histogram, reverse=True):
        if n_words < settings.broadcast_words:
            threshold = 1 << bits - 1
            n_words = n_words + bucket_size
    top_words = (
        vocabulary.filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"), "word")
        .limit(settings.broadcast_words)
    )
    top_words = top_words.toArrow()
    counts = top_words["count"].to_numpy()
    n_clustered = int((counts[: settings.clustered_words] >= settings.min_count).sum())
    return Lexicon(top_words["word"].combine_chunks(), counts, n_clustered)


def _unit_counts(
    vocabulary: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and distinct word count of each unit."""
    buckets = vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    tokens, types = np.zeros((2, FIRST_WORD_UNIT + lexicon.clustered), np.int64)
    tokens[buckets[0].to_numpy()], types[buckets[0].to_numpy()] = (
        buckets[1].to_numpy(),
        buckets[2].to_numpy(),
    )
    tokens[FIRST_WORD_UNIT:], types[FIRST_WORD_UNIT:] = (
        lexicon.counts[: lexicon.clustered],
        1,
    )
    for totals in (tokens, types):
        np.subtract.at(
            totals,
            _hash_endings(lexicon.words[: lexicon.clustered]),
            totals[FIRST_WORD_UNIT:].copy(),
        )
    return tokens, types


def _count_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    n_clustered = lexicon.clustered
    broadcast_lexicon = broadcast_model(
        texts.sparkSession,
        Lexicon(lexicon.words[:n_clustered], lexicon.counts[:n_clustered], n_clustered),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigrams = BigramCounts()
        for batch in batches:
            words = split_words(batch["text"])
            units = np.insert(
                broadcast_lexicon.value.look_up(words)[0][words.codes],
                words.bounds,
                END,
            )
            bigrams.add(units[:-1], units[1:])
            if bigrams.size >= BIGRAMS_PER_FLUSH:
                yield from bigrams.flush()
        yield from bigrams.flush()

    return map_text_chunks(texts, count_partition, NEIGHBOURS_SCHEMA)


def _witten_bell(bigram_counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    n_successors = np.maximum((bigram_counts > 0).sum(axis=1, keepdims=True), 1)
    return (bigram_counts + n_successors * backoff) / (
        bigram_counts.sum(axis=1, keepdims=True) + n_successors
    )


def _score_frequent_words(texts: pa.Array, model: Parameters) -> pa.Array:
    """Score each text, treating words outside the lexicon as unseen, and return those words with the scores."""
    words = split_words(texts)
    units, counts = model.lexicon.look_up(words)
    text_indices = offsets_to_parent_indices(words.bounds)
    n_tokens = np.diff(words.bounds) + 1

    def sum_per_text(word_scores: np.ndarray, end_score: float) -> np.ndarray:
        return (
            np.bincount(text_indices, word_scores[words.codes], len(texts)) + end_score
        )

    seen_to_unseen_ratio = np.where(
        _is_ending(units) & (counts > 0), (counts - DISCOUNT) / model.unseen[units], 1
    )
    emissions = sum_per_text(
        model.emissions[units] + np.log10(seen_to_unseen_ratio), model.emissions[END]
    )
    classes = np.insert(
        model.class_of[units][words.codes], words.bounds, model.class_of[END]
    )
    transitions = model.transitions[classes[:-1], classes[1:]]
    base_log_counts = sum_per_text(
        np.log10(counts + BASE_SMOOTHING), math.log10(model.texts + BASE_SMOOTHING)
    )
    rare_positions = np.flatnonzero((counts == 0)[words.codes])
    rare_offsets = np.searchsorted(rare_positions, words.bounds).astype(np.int32)
    columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - np.diff(rare_offsets) - (model.texts == 0),
        "base_score": base_log_counts
        - n_tokens * math.log10(model.tokens + BASE_SMOOTHING * (model.types + 1)),
        "score": emissions
        + np.bincount(
            np.repeat(np.arange(len(texts)), n_tokens), transitions, len(texts)
        ),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, words.vocabulary.take(words.codes[rare_positions])
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
