"""Toxicity scoring for deobfuscated text.

A single insult makes a text toxic regardless of its length, so the score is a noisy-OR (Pearl, 1988) over a learnt
lexicon. Each distinct word and its stems contribute independent probabilities of toxicity, and a small leak
probability covers causes that no term explains. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import quoted
from canlake.llm.broadcasts import broadcast_model
from canlake.llm.deobfuscation import CharacterModel, train_character_model
from canlake.llm.text import (
    alphanumeric,
    map_text_chunks,
    offsets_to_parent_indices,
    split_words,
    text_or_empty,
    text_udf,
)
from canlake.operators.joins import join_lookup
from canlake.workspace import materialize, scratch

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 200_000
MAX_TERMS = 20_000
STEM_BYTES = (4, 6)
# A term is a candidate only if at least this fraction of its occurrences are in toxic texts.
MIN_TERM_PRECISION = 0.5
# Pseudo-counts. Every term gets CLEAN_PRIOR clean texts. A term with independent evidence also gets TOXIC_PRIOR toxic
# texts minus its clean occurrences; any other term is penalised by DISCOUNT. This shrinks to zero the terms that
# merely co-occur with an insult, such as the other words of a heavily duplicated toxic text.
CLEAN_PRIOR, TOXIC_PRIOR, DISCOUNT = 2.0, 2.0, 0.5
# Thresholds for independent evidence, in total and per occurrence. Each distinct toxic text contributes one unit of
# evidence, split equally among its terms.
MIN_OWN_TEXTS, MIN_OWN_SHARE = 1.0, 0.08
EM_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating texts and a lexicon for scoring them."""

    characters: CharacterModel
    terms: pa.Array
    chances: np.ndarray
    """The probability that each term makes a text toxic."""
    leak: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text. The texts must already be deobfuscated."""
        text_indices, term_ids = _find_lexicon_matches(texts, self.terms)
        return 1 - (1 - self.leak) * np.exp(
            np.bincount(text_indices, np.log1p(-self.chances[term_ids]), len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the character model on all texts and the lexicon on those in `labels` (id, `toxic` as 0 or 1).

    At most `max_training_rows` labelled ids are sampled by hash. Null labels and ids are ignored, and an id with
    conflicting labels counts as toxic. If either class has no examples, the lexicon is empty and every text scores
    the leak probability.
    """
    char_model = train_character_model(docs, text_col)
    labels = labels.select(
        F.col(quoted(id_col)).alias("id"), F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    # Downsample first so that the input to the final limit stays small regardless of the number of labels.
    hash_bucket = F.pmod(
        F.xxhash64("id"),
        F.lit(max(labels.select(F.approx_count_distinct("id")).first()[0], 1)),
    )
    labels = (
        labels.filter(hash_bucket < 2 * max_training_rows)
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels = labels.orderBy(hash_bucket, "id").limit(max_training_rows)
    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    with scratch(docs.sparkSession):
        examples = restore_texts(join_lookup(texts, labels, ["id"]), char_model)
        examples = materialize(
            examples.select("toxic", F.col("restored_text").alias("text")), "examples"
        )
        num_rows, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        candidates = _drop_redundant_stems(
            _select_candidate_terms(examples, num_rows, num_toxic)
        )
        terms = candidates["term"].combine_chunks()
        matches = (
            examples.filter("toxic")
            .select(_terms_udf(terms)("text").alias("terms"))
            .toArrow()["terms"]
        )
    probs, leak = _fit_noisy_or(
        matches.combine_chunks(), candidates["uses"].to_numpy(), num_rows
    )
    return ToxicityModel(
        char_model, terms.filter(pa.array(probs > 0)), probs[probs > 0], leak
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and a `predicted` label (1 if the score is at least `threshold`, else 0).

    Null or empty texts score the model's leak probability. Existing columns with these names are overwritten.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    score_udf = text_udf(
        lambda texts: pa.array(
            model_bc.value.score(model_bc.value.characters.restore(texts))
        ),
        "double",
    )
    scored = docs.withColumn("score", score_udf(text_or_empty(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    wrapped = docs.select(
        F.struct("*").alias("row"), F.col(quoted(text_col)).alias("text")
    )
    return (
        score_toxicity(wrapped, model, threshold)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def restore_texts(
    docs: DataFrame, char_model: CharacterModel, text_col: str = "text"
) -> DataFrame:
    """Add `restored_text`, the deobfuscated text used for scoring. Null texts become empty strings."""
    model_bc = broadcast_model(docs.sparkSession, char_model)
    restore_udf = text_udf(lambda texts: model_bc.value.restore(texts), "string")
    return docs.withColumn("restored_text", restore_udf(text_or_empty(text_col)))


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the text index and term id of each occurrence.

    Whole words end in a full stop to distinguish them from stems.
    """
    words = split_words(texts, alphanumeric)
    pairs = np.sort(offsets_to_parent_indices(words.bounds) << 32 | words.codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    terminated = pc.binary_join_element_wise(
        words.vocabulary, pa.scalar(b"."), pa.scalar(b"")
    )
    encoded = pa.concat_arrays(
        [terminated, *(pc.binary_slice(terminated, 0, size) for size in STEM_BYTES)]
    ).dictionary_encode()
    codes = (
        encoded.indices.to_numpy()
        .reshape(1 + len(STEM_BYTES), -1)
        .T[pairs & 0xFFFFFFFF]
    )
    # The stem of a short word duplicates the word itself, so skip it.
    is_distinct = codes != codes[:, :1]
    is_distinct[:, 0] = True
    return (
        encoded.dictionary,
        np.repeat(pairs >> 32, is_distinct.sum(axis=1)),
        codes[is_distinct],
    )


def _find_lexicon_matches(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and lexicon index of every match among each text's distinct words, ordered by text."""
    terms, text_indices, codes = _extract_terms(texts)
    term_ids = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()[codes]
    return text_indices[term_ids >= 0], term_ids[term_ids >= 0]


def _terms_udf(lexicon: pa.Array):
    def list_term_ids(texts: pa.Array) -> pa.Array:
        text_indices, term_ids = _find_lexicon_matches(texts, lexicon)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), term_ids.astype(np.int32)
        )

    return text_udf(list_term_ids, "array<int>")


def _select_candidate_terms(
    examples: DataFrame, num_rows: int, num_toxic: int
) -> pa.Table:
    """Return the terms significantly overrepresented in toxic texts, with their occurrence counts in `uses`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, text_indices, codes = _extract_terms(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            total, toxic = (
                np.bincount(subset, minlength=len(terms))
                for subset in (codes, codes[is_toxic])
            )
            yield pa.record_batch({"term": terms, "uses": total, "toxic": toxic})

    counts = map_text_chunks(
        examples, count_terms, "term binary, uses long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    total = F.col("uses")
    toxic = F.col("toxic")
    base_rate = (num_toxic + 0.5) / (num_rows + 1)
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / total / expected_rate), F.lit(0.0))
        for observed, expected_rate in [
            (toxic, base_rate),
            (total - toxic, 1 - base_rate),
        ]
    )
    # Correct for multiple comparisons: with more texts, more terms look toxic by chance.
    is_candidate = (log_likelihood_ratio >= math.log(100 * num_rows + 1)) & (
        toxic >= max(MIN_TERM_PRECISION, base_rate) * total
    )
    return (
        counts.filter(is_candidate)
        .orderBy(F.desc(log_likelihood_ratio), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems dominated by a single longer term, as they are no evidence about other words with that prefix."""
    term_counts = dict(
        zip(candidates["term"].to_pylist(), candidates["uses"].to_pylist())
    )
    stems = (
        (term[:size], count)
        for term, count in term_counts.items()
        for size in STEM_BYTES
        if size < len(term)
    )
    redundant = {
        stem for stem, count in stems if count >= 0.9 * term_counts.get(stem, 0)
    }
    return candidates.filter(
        pa.array([term not in redundant for term in term_counts], pa.bool_())
    )


def _fit_noisy_or(
    toxic_texts: pa.ListArray, term_counts: np.ndarray, num_rows: int
) -> tuple[np.ndarray, float]:
    """Fit the term and leak probabilities by expectation maximisation.

    Clean texts contribute only through the counts, since they have no toxicity to attribute to a term.
    """
    text_indices = pc.list_parent_indices(toxic_texts).to_numpy()
    term_ids = toxic_texts.flatten().to_numpy()
    evidence = np.zeros(len(term_counts))
    for term_set in {frozenset(text) for text in toxic_texts.to_pylist() if text}:
        evidence[list(term_set)] += 1 / len(term_set)
    clean_counts = term_counts - np.bincount(term_ids, minlength=len(term_counts))
    pseudo_counts = np.maximum(TOXIC_PRIOR - clean_counts, -DISCOUNT)
    prior = np.where(
        evidence > np.maximum(MIN_OWN_TEXTS, MIN_OWN_SHARE * term_counts),
        pseudo_counts,
        -DISCOUNT,
    )
    probs, leak = np.full(len(term_counts), 0.5), 0.01
    for _ in range(EM_ITERATIONS):
        scores = 1 - (1 - leak) * np.exp(
            np.bincount(text_indices, np.log1p(-probs[term_ids]), len(toxic_texts))
        )
        expected_counts = probs * np.bincount(
            term_ids, 1 / scores[text_indices], len(probs)
        )
        probs = np.maximum(expected_counts + prior, 0) / (
            term_counts + prior + CLEAN_PRIOR
        )
        leak = (leak * np.sum(1 / scores) + 0.01) / (num_rows + CLEAN_PRIOR)
    return probs, float(leak)
