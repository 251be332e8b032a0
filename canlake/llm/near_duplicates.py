"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Shared samples cancel when two
sketches are XORed, so the result encodes only the difference: the more similar the documents, the more precise the
estimate. A 128-byte sketch replaces 512 four-byte samples.

Avoiding false negatives requires a margin on the estimate, which admits many pairs just below the threshold. The full
shingle set is therefore sketched too. The Hamming distance between set sketches is a lower bound on the size of the
symmetric difference (Sandes et al., 2020), which safely prunes most of those pairs before any text is fetched.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import quoted
from canlake.functions.numeric import sum_columns
from canlake.llm.linking import Comparison, distinct_rows, find_similar_groups
from canlake.llm.text import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    text_or_empty,
    text_udf,
)
from canlake.operators.joins import join_lookup
from canlake.workspace import checkpoint, materialize, scratch

# Standard deviations between the expected sketch distance of a pair at the threshold and the distance cutoff.
SKETCH_MARGIN = 5.0
# Number of shingles hashed at a time, sized so the working set fits in the CPU cache.
SHINGLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, LSH misses a pair with probability 4e-6 at a similarity of 0.75, and 4e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    """Minimum Jaccard similarity, in percent, for two shingle sets to count as near duplicates."""
    samples: int = 512
    bands: int = 64
    band_samples: int = 6
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "min_percent must lie in 1..100, and shingles and bands must not be empty"
            )
        if (
            self.bands * self.band_samples > self.samples
            or self.sketch_bits % 64
            or self.sketch_bits < 64
        ):
            raise ValueError(
                "the bands must fit into the samples, and the sketch into whole 64-bit words"
            )

    def max_sketch_distance(self) -> int:
        """Return the Hamming distance cutoff, which a true match exceeds with a probability of about 3e-7."""
        similarity = self.min_percent / 100
        bits = self.sketch_bits
        expected_diff = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * expected_diff / bits)
        parity_var = bits / 4 * (1 - parity_bias**2) - expected_diff * parity_bias**2
        sampling_var = 2 * expected_diff * similarity * parity_bias**2
        return math.ceil(
            bits / 2 * (1 - parity_bias)
            + SKETCH_MARGIN * math.sqrt(parity_var + sampling_var)
        )

    def sketch_distance(self, a: Column, b: Column) -> Column:
        """Return the Hamming distance between two sketches."""
        return sum_columns(
            F.bit_count(a[word].bitwiseXOR(b[word]))
            for word in range(self.sketch_bits // 64)
        )

    def may_be_linked(self, a: Column, b: Column) -> Column:
        """Prefilter a candidate pair, given as two structs of `sketch`, `set_sketch` and `n_shingles`."""
        sample_dist, set_dist = (
            self.sketch_distance(a[name], b[name]) for name in ("sketch", "set_sketch")
        )
        scaled_limit = (100 - self.min_percent) * (a["n_shingles"] + b["n_shingles"])
        return (sample_dist <= self.max_sketch_distance()) & (
            (100 + self.min_percent) * set_dist <= scaled_limit
        )

    def estimated_similarity(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two sketches, returning 0 if they appear unrelated."""
        parity_bias = 1 - 2 * self.sketch_distance(a, b) / self.sketch_bits
        return F.greatest(
            1 + self.sketch_bits / (4 * self.samples) * F.log(parity_bias), F.lit(0.0)
        )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept`.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the shingle size yields
    one shingle. A null text or one without words has no shingles and matches nothing. Rows with the same id are
    treated as one document with the matches of all their texts. A row with a null id is kept and has no component.
    Columns other than `id_col` and `text_col` are ignored.
    """
    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    with scratch(docs.sparkSession):
        signatures = materialize(compute_signatures(texts, minhash, "id"), "signatures")
        valid_signatures = signatures.filter(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives, duplicate_edges = _deduplicate_shingle_sets(
            distinct_rows(valid_signatures, "id")
        )
        texts = distinct_rows(texts, "id")
        representatives = representatives.withColumn(
            "sketch", F.struct("sketch", "set_sketch", "n_shingles")
        )
        comparison = Comparison(
            plausible=minhash.may_be_linked,
            contents=lambda candidate_ids: join_lookup(
                texts, candidate_ids.distinct(), ["id"], "semi"
            ),
            similar=text_udf(lambda a, b: _are_similar(a, b, minhash), "boolean"),
        )
        groups = find_similar_groups(representatives, comparison, duplicate_edges).toDF(
            "id", "component"
        )
        component = F.coalesce("component", "id")
        return checkpoint(
            join_lookup(
                signatures.select("id", "n_shingles"), groups, ["id"], "left"
            ).select(
                F.col("id").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                F.col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the minimum id of each group in `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, minhash, id_col, text_col)
    return join_lookup(
        docs,
        groups.filter(~F.col("kept")).select(quoted(id_col)).distinct(),
        [id_col],
        "anti",
    )


def compute_signatures(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `id`, `n_shingles`, 128-bit shingle set digest, LSH band keys, `sketch` and `set_sketch`."""
    schema = (
        "n_shingles long, digest_high long, digest_low long, "
        "buckets array<long>, sketch array<long>, set_sketch array<long>"
    )
    signature_udf = text_udf(
        lambda texts: _compute_batch_signatures(texts, minhash), schema
    )
    df = docs.select(
        F.col(quoted(id_col)).alias("id"),
        signature_udf(text_or_empty(text_col)).alias("signature"),
    )
    return df.select("id", "signature.*")


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct shingle set, and edges (`a`, `b`) from it to its duplicates."""
    digest_cols = ["digest_high", "digest_low"]
    digest_groups = signatures.groupBy(digest_cols).agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    joined = join_lookup(
        signatures,
        digest_groups.filter(F.col("rows") > 1).drop("rows"),
        digest_cols,
        "left",
    )
    is_dup = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    return joined.filter(~is_dup), joined.filter(is_dup).select(
        F.col("first").alias("a"), F.col("id").alias("b")
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle size still fills a window.
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = vocab_hashes[words.codes]
    window_hashes = padded[: padded_offsets[-1]].copy()
    for shift in range(1, shingle_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[shift : padded_offsets[-1] + shift]
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_batch_signatures(texts: pa.Array, minhash: MinHash) -> pa.Array:
    shingles, offsets = shingle_sets(texts, minhash.shingle_words)
    sizes = np.diff(offsets)
    samples = np.zeros((len(texts), minhash.samples), np.uint64)
    samples[sizes > 0] = _compute_minhashes(
        shingles, offsets[:-1][sizes > 0], minhash.samples
    )
    samples = mix64(
        samples | np.arange(minhash.samples, dtype=np.uint64) << np.uint64(32)
    )
    bands = samples[:, : minhash.bands * minhash.band_samples].reshape(
        -1, minhash.bands, minhash.band_samples
    )

    def compute_digests(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values.view(np.int64))[offsets])

    def to_list_array(values: np.ndarray, width: int) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * width, values.view(np.int64)
        )

    def build_odd_sketches(hashes: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        row_offsets = np.repeat(np.arange(len(texts)) * minhash.sketch_bits, counts)
        parities = np.zeros(len(texts) * minhash.sketch_bits, np.uint8)
        np.add.at(
            parities,
            row_offsets + (hashes % np.uint64(minhash.sketch_bits)).astype(np.int64),
            np.uint8(1),
        )
        return to_list_array(np.packbits(parities & 1), minhash.sketch_bits // 64)

    columns = {
        "n_shingles": sizes,
        "digest_high": compute_digests(shingles),
        "digest_low": compute_digests(mix64(shingles)),
        "buckets": to_list_array(bands.sum(axis=2).ravel(), minhash.bands),
        "sketch": build_odd_sketches(samples.ravel(), minhash.samples),
        "set_sketch": build_odd_sketches(shingles, sizes),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return the minimum 32-bit hash under each of `num_samples` permutations for the sets starting at `offsets`."""
    factors = mix64(np.arange(1, num_samples + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    minhashes = np.full((num_samples, len(offsets)), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        values = shingles[start : start + SHINGLES_PER_STEP].astype(
            np.uint32
        ) | np.uint32(1)
        set_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(values)),
        )
        set_starts, permuted = np.maximum(offsets[set_slice] - start, 0), np.empty_like(
            values
        )
        chunk_mins = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), set_starts)
            for factor in factors
        ]
        np.minimum(minhashes[:, set_slice], chunk_mins, out=minhashes[:, set_slice])
    return minhashes.T


def _are_similar(texts_a: pa.Array, texts_b: pa.Array, minhash: MinHash) -> pa.Array:
    encoded = pa.concat_arrays([texts_a, texts_b]).dictionary_encode()
    shingles, offsets = shingle_sets(encoded.dictionary, minhash.shingle_words)
    sets = np.split(shingles, offsets[1:-1])
    results = []
    for a, b in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
        merged = np.sort(np.concatenate([sets[a], sets[b]]), kind="stable")
        num_shared = np.count_nonzero(merged[1:] == merged[:-1])
        results.append(
            bool(
                num_shared
                and 100 * num_shared >= minhash.min_percent * (len(merged) - num_shared)
            )
        )
    return pa.array(results, pa.bool_())
