"""Fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each normalised line gets a 64-bit SimHash (Charikar, 2002), which is split into blocks. Fingerprints within a small
Hamming distance must match on whole blocks, so an equi-join on block combinations finds them (Manku et al., 2007).
Most similar lines exceed that distance. They are found by MinHash LSH banding (Broder, 1997) over character shingles,
and the shortest lines by their deletion neighbourhoods.
Candidates are verified by edit distance, and only the first occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.columns import with_optimizer_barrier, let, quoted, unused_name
from canlake.llm.linking import Comparison, distinct_rows, find_similar_groups
from canlake.operators.joins import broadcast_if_small, join_lookup
from canlake.workspace import checkpoint, freeing_shuffles, materialize, scratch

# Control characters and the punctuation of ASCII, Latin-1 and the General Punctuation block.
PUNCTUATION = "".join(
    rf"\x{code:02X}" for code in range(0xC0) if not chr(code).isalnum() and code != 0x20
)
PUNCTUATION += r"\x{2000}-\x{206F}"
# Matches a punctuation mark or an all-digit word. Starting with a single character class keeps the scan fast.
PUNCTUATION_OR_NUMBER = (
    rf"[0123456789{PUNCTUATION}](?:(?<![0-9])|(?<![\p{{L}}0-9].)[0-9]*+(?!\p{{L}}))"
)
# Composite key that identifies a normalised line's content.
CONTENT = ["simhash", "digest"]
# The lowest bit of each of the four packed vote counters, and the number of full-weight words a counter can hold.
VOTE_LANE_MASK = 0x0001_0001_0001_0001
FULL_WEIGHT_WORDS = 128
# Word bigrams of ANCHOR_BYTES rarely repeat in a line. Differing segments over PIECE_CHARS count as fully rewritten.
ANCHOR_BYTES, PIECE_CHARS = 14, 400
STRETCH_CHARS, MAX_ANCHORED_CHARS = 5_000, 200_000
# Up to this length, the exact edit distance costs little more than the segment-wise upper bound.
DIRECT_CHARS = 1_500
# Unrelated lines rarely share a chunk of this length, and a changed word affects only one or two chunks.
CHUNK_CHARS = 16
# Q-gram lengths for the edit distance lower bound, and the edit limit from which it is faster than the exact distance.
SNIPPET_CHARS = (3, 4, 5, 6, 8, 24)
SNIPPETS_FROM_EDITS = 16
# Lines up to this length have too few shingles, so they are also keyed by deleting one or two characters.
SHORT_CHARS = 14
# Maps the minimum length of a pair's longer line to its shingle width. The width grows because longer unrelated lines
# share more short shingles.
SHINGLE_CHARS = {1: 3, 35: 4, 50: 6, 400: 7, 3_000: 9}
# The MinHash samples form a 4x4x4 cube. Each of its three axes gives 16 LSH bands of four samples.
SAMPLES = 64
AXES = [
    [range(i, i + 4 * step, step) for i in range(SAMPLES) if i // step % 4 == 0]
    for step in (1, 4, 16)
]
# Updating a running minimum costs more than hashing, so shingles are aggregated in batches of this size.
SHINGLES_PER_ROW = 16
# Sample one in this many lines to detect hot keys. A key shared by twenty times as many lines is rarely missed.
LINES_PER_PROBE = 1_000


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two lines as near-duplicates.

    Edit distance alone determines whether a candidate pair matches. Lines are candidates if they share a MinHash band
    or a deletion variant, or if their fingerprints match on `key_blocks` of `blocks` blocks, which is guaranteed within
    a Hamming distance of `blocks - key_blocks`. A block key has 64 * key_blocks / blocks bits, and should not be much
    shorter than log2 of the number of distinct lines: use 3 of 6 blocks beyond a few billion lines, and 4 of 7 beyond
    a hundred billion.
    """

    min_percent: int = 80
    """Minimum edit similarity (1 - Levenshtein distance / length of the longer line), as a percentage."""
    blocks: int = 5
    key_blocks: int = 2
    ignore_numbers: bool = True
    """Drop numeric words, so that lines differing only in dates or counters still match."""

    def __post_init__(self):
        if (
            not 0 < self.key_blocks <= self.blocks <= 64
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "key_blocks must lie in 1..blocks, and min_percent in 1..100"
            )

    def key_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of blocks."""
        bounds = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            (1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])
        ]
        return [
            (sum(masks) + 2**63) % 2**64 - 2**63
            for masks in combinations(block_masks, self.key_blocks)
        ]

    def words(self, line: Column) -> Column:
        """Tokenise a line into lowercase words without punctuation."""
        ignore_pattern = (
            PUNCTUATION_OR_NUMBER if self.ignore_numbers else f"[{PUNCTUATION}]"
        )
        return F.array_remove(
            F.split(F.regexp_replace(F.lower(line), ignore_pattern, " "), " "), ""
        )

    def allowed_edits(self, length: Column) -> Column:
        """Return the maximum edit distance for a match, given the length of the longer line."""
        return F.floor(length.cast("long") * (100 - self.min_percent) / 100).cast("int")

    def within_edits(self, a: Column, b: Column) -> Column:
        """Check whether two normalised lines meet the similarity threshold.

        Editing only the gaps between shared chunks gives a fast upper bound on the edit distance. So does comparing
        long lines word by word, in segments between shared anchors, or in equal-length segments. These bounds can only
        accept a pair early. Counting one line's q-grams that are missing from the other gives a lower bound, which can
        only reject a pair early. All remaining pairs are decided by the exact edit distance, regardless of length.
        """
        length = F.greatest(F.length(a), F.length(b)).cast("long")
        limit = self.allowed_edits(length)
        word_match = _word_edit_cost(a, b) <= limit
        anchor_match = (length <= MAX_ANCHORED_CHARS) & (_edits_by_piece(a, b) <= limit)
        segment_match = (length > STRETCH_CHARS) & (
            _remaining_edit_budget(a, b, limit, F.ceil(length / STRETCH_CHARS)) >= 0
        )
        length_diff = F.abs(F.length(a) - F.length(b))
        bound_match = (length > DIRECT_CHARS) & (
            word_match | anchor_match | segment_match
        )
        accept = (
            (limit >= SNIPPETS_FROM_EDITS)
            & _shares_chunk(a, b)
            & _gaps_within_edit_limit(a, b, limit)
        )
        reject = (limit >= SNIPPETS_FROM_EDITS) & _lacks_snippets(a, b, limit)
        return F.when(
            length_diff <= limit,
            accept | ~reject & (bound_match | _is_within(a, b, length_diff, limit)),
        ).otherwise(False)


def remove_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the `repeated_lines` from each row's text, and add `n_lines` (the original count) and `n_removed`.

    All rows are returned, and the remaining lines keep their exact characters and order. Null text stays null and has
    zero lines; text with every line removed becomes empty. Existing `n_lines` and `n_removed` columns are overwritten.
    """
    text = F.col(quoted(text_col))
    key_col = unused_name("doc", docs)
    dups_col = unused_name("repeats", docs)
    with scratch(docs.sparkSession), freeing_shuffles(docs.sparkSession):
        positions = _find_duplicate_lines(
            _texts(docs, id_col, text_col), similarity
        ).select("id.*")
        # Each set holds the line numbers of a single document, so it is smaller than that document.
        dups_by_doc = positions.groupBy(
            F.struct("doc_id", "version").alias(key_col)
        ).agg(F.collect_set("line_no").alias(dups_col))
        keyed_docs = docs.withColumn(
            key_col, F.struct(*_document_key(id_col, text_col))
        )
        joined = join_lookup(keyed_docs, dups_by_doc, [key_col], "left")
    dup_line_nos = F.col(dups_col)
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    return joined.withColumns(
        {
            text_col: F.when(dup_line_nos.isNull(), text).otherwise(
                _drop_lines(text, dup_line_nos)
            ),
            "n_lines": F.coalesce(n_lines, F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.array_size(dup_line_nos), F.lit(0)).cast("long"),
        }
    ).drop(key_col, dups_col)


def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each duplicate line (id, zero-based `line_no`) and its retained occurrence (`kept_id`, `kept_line_no`).

    Text is split on line feeds. In each connected component of similar lines, the earliest line with the smallest id
    is kept. Lines without words, null texts and null ids are ignored. Rows with the same id and text count as one
    document; different texts with the same id are ordered by their hash.
    """
    with scratch(docs.sparkSession), freeing_shuffles(docs.sparkSession):
        duplicates = _find_duplicate_lines(
            _texts(docs, id_col, text_col), similarity
        ).distinct()
        kept_cols = F.col("kept.doc_id").alias("kept_id"), F.col("kept.line_no").alias(
            "kept_line_no"
        )
        return checkpoint(
            duplicates.select(
                F.col("id.doc_id").alias(id_col), "id.line_no", *kept_cols
            )
        )


def line_fingerprints(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `simhash` of each line (id, `line_no`) that contains at least one word."""
    lines = _fingerprints(_texts(docs, id_col, text_col), similarity)
    return lines.select(F.col("id.doc_id").alias(id_col), "id.line_no", "simhash")


def _document_key(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(quoted(id_col)).alias("doc_id"),
        F.xxhash64(quoted(text_col)).alias("version"),
    ]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        *_document_key(id_col, text_col), F.col(quoted(text_col)).alias("text")
    )
    return distinct_rows(texts, "doc_id").dropna()


def _find_duplicate_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each duplicate's `id` and the occurrence `kept` in its place, both as (doc_id, version, line_no)."""
    lines = materialize(_fingerprints(texts, similarity), "lines")
    counts = lines.groupBy(CONTENT).count()
    exact_dups = join_lookup(
        lines, counts.filter(F.col("count") > 1).select(CONTENT), CONTENT, "semi"
    )
    lines = join_lookup(
        lines,
        exact_dups.groupBy(CONTENT).agg(F.min("id").alias("first")),
        CONTENT,
        "left",
    )
    lines = lines.withColumn("first", F.coalesce("first", "id"))

    signatures = materialize(
        _minhashes(texts, lines.filter(F.col("id") == F.col("first")), similarity),
        "minhashes",
    )
    positions = signatures.filter("is_main").select("id", "place")
    comparison = Comparison(
        plausible=lambda a, b: F.abs(a - b)
        <= similarity.allowed_edits(F.greatest(a, b)),
        contents=lambda ids: _load_normalised_lines(
            texts, join_lookup(positions, ids.distinct(), ["id"], "semi"), similarity
        ),
        similar=similarity.within_edits,
        in_tiles=True,
    )
    groups = _min_position_per_group(
        find_similar_groups(
            _collect_candidate_buckets(signatures, similarity), comparison
        ),
        positions,
    )
    grouped = join_lookup(
        lines.select("id", "first"), groups.toDF("first", "least"), ["first"], "left"
    )
    return grouped.select("id", F.coalesce("least", "first").alias("kept")).filter(
        F.col("id") != F.col("kept")
    )


def _min_position_per_group(groups: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each group member's position (`place`) and the minimum position in its group (`least`)."""
    members = groups.select(
        F.explode(F.array("node", "component")).alias("id"), "component"
    ).distinct()
    members = checkpoint(positions.join(broadcast_if_small(members), "id"))
    min_positions = members.groupBy("component").agg(F.min("place").alias("least"))
    return join_lookup(members, min_positions, ["component"]).select("place", "least")


def _collect_candidate_buckets(
    signed: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the `id`, shared keys (`buckets`) and length (`sketch`) of each line that shares a blocking key."""
    simhash_keys = [
        F.xxhash64(F.lit(mask), F.col("simhash").bitwiseAND(F.lit(mask)))
        for mask in similarity.key_masks()
    ]
    key_batches = [
        F.when(
            F.col("is_main"),
            F.concat(
                F.array(*simhash_keys), _deletion_keys(F.col("short"), similarity)
            ),
        )
    ]
    for bands in AXES:
        band_args = (
            f"{band.start}, {band.step}, " + ", ".join(f"minhash[{i}]" for i in band)
            for band in bands
        )
        key_batches.append(
            F.array(*(F.expr(f"xxhash64(width, {args})") for args in band_args))
        )

    # Most keys are unique to one line. Dropping those batch by batch limits how many keys are on disk at once.
    entries = reduce(
        DataFrame.union,
        (materialize(_find_shared_keys(signed, keys), "keys") for keys in key_batches),
    )
    return materialize(
        entries.groupBy("id", "sketch").agg(F.collect_list("bucket").alias("buckets")),
        "items",
    )


def _find_shared_keys(signed: DataFrame, keys: Column) -> DataFrame:
    """Return (`id`, `sketch`, `bucket`) rows for keys that occur more than once, using a single shuffle.

    Rows are partitioned by key and counted. Hot keys, which repeat even in a small sample, need no counting and are
    salted across all tasks instead. Sampling only mitigates skew and does not affect the result.
    """
    entry_cols = [
        "id",
        F.col("length").cast("long").alias("sketch"),
        F.explode(keys).alias("bucket"),
    ]
    sample_counts = (
        signed.filter(F.xxhash64("id") % LINES_PER_PROBE == 0)
        .select(entry_cols)
        .groupBy("bucket")
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") > 1).select(
        "bucket", F.col("bucket").alias("crowded")
    )
    entries = join_lookup(signed.select(entry_cols), hot_keys, ["bucket"], "left")
    is_hot = F.col("crowded").isNotNull()
    entries = entries.withColumn(
        "bucket", F.when(is_hot, F.xxhash64("bucket", "id")).otherwise(F.col("bucket"))
    )
    counted = entries.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    shared = counted.filter(is_hot | (F.col("count") > 1))
    return shared.select(
        "id", "sketch", F.coalesce("crowded", "bucket").alias("bucket")
    )


def _deletion_keys(line: Column, similarity: LineSimilarity) -> Column:
    """Hash a line's deletion neighbourhood: its variants with up to two characters removed.

    Similar lines within two edits share at least one key. A null line yields an empty array.
    """

    def add_deletions(lines: Column) -> Column:
        def delete_each_char(text: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), F.length(text)),
                lambda pos: F.overlay(text, F.lit(""), pos, 1),
            )

        return F.array_union(lines, F.flatten(F.transform(lines, delete_each_char)))

    edits = similarity.allowed_edits(F.length(line))
    original = F.array(line)
    variants = (
        F.when(edits == 0, original)
        .when(edits == 1, add_deletions(original))
        .when(edits > 1, add_deletions(add_deletions(original)))
    )
    return F.coalesce(
        F.transform(variants, lambda variant: F.xxhash64(variant)), F.array()
    )


def _minhashes(
    texts: DataFrame, selected_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute a `minhash` per selected line and `width`, with its `place`, `simhash`, `length` and, if `short`, text.

    A line is shingled at the width for its own length (flagged `is_main`) and at the width of any longer line that
    could match it, so similar lines always have a width in common. Each line gets a numeric surrogate `id`, in no
    particular order, which takes far less space alongside each of its keys than its position would.
    """
    position_cols = ["doc_id", "version", "line_no"]
    length = F.col("length")
    lines = texts.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    # A line is smaller than its partial MinHash aggregates. Repartitioning the lines first avoids shuffling those.
    lines = lines.repartition(*position_cols).join(
        selected_lines.select("id.*", "simhash").hint("merge"), position_cols
    )
    lines = lines.withColumn(
        "line",
        with_optimizer_barrier(F.concat_ws(" ", similarity.words(F.col("line")))),
    )
    lines = lines.withColumn("id", F.monotonically_increasing_id())
    widths = []
    for (start, width), end in zip(
        SHINGLE_CHARS.items(), [*list(SHINGLE_CHARS)[1:], 2**31]
    ):
        in_range = (length.cast("long") * 100 >= start * similarity.min_percent) & (
            length < end
        )
        widths.append(
            F.when(
                in_range,
                F.struct(
                    F.lit(width).alias("width"), (length >= start).alias("is_main")
                ),
            )
        )
    lines = lines.withColumn("length", with_optimizer_barrier(F.length("line")))
    lines = lines.select("*", F.inline(F.array_compact(F.array(*widths))))
    # With two bytes per character, a shingle can be sliced by offset without scanning the preceding characters.
    padding = F.repeat(F.lit(" "), F.col("width") - 1)
    lines = lines.withColumn(
        "units",
        with_optimizer_barrier(
            F.encode(F.concat(padding, "line", padding), "UTF-16BE")
        ),
    )
    lines = lines.withColumn("short", F.when(length <= SHORT_CHARS, F.col("line")))
    last_start = "length(units) - 2 * width + 1"
    shingles = lines.withColumn(
        "at", F.expr(f"explode(sequence(1, {last_start}, {2 * SHINGLES_PER_ROW}))")
    )
    # Pad a line's last row by repeating its last shingle, which does not affect the minima.
    starts = {
        f"code_{step}": f"least(at + {2 * step}, {last_start})"
        for step in range(SHINGLES_PER_ROW)
    }
    shingle_hashes = {
        name: F.expr(f"hash(substring(units, {start}, 2 * width))")
        for name, start in starts.items()
    }
    sample_hashes = (
        ", ".join(f"hash({name} ^ {sample})" for name in shingle_hashes)
        for sample in range(SAMPLES)
    )
    shingles = shingles.withColumns(shingle_hashes)
    samples = [f"min(least({args})) & {2**15 - 1}" for args in sample_hashes]
    metadata_cols = ["id", "simhash", "length", "short", "width", "is_main"]
    # Casting each sample separately would make the generated method too long for the JVM to compile.
    minhash = F.expr(f"array({', '.join(samples)})").cast("array<smallint>")
    signatures = shingles.groupBy(*position_cols, *metadata_cols).agg(
        minhash.alias("minhash")
    )
    return signatures.select(
        F.struct(*position_cols).alias("place"), *metadata_cols, "minhash"
    )


def _fingerprints(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the `id`, `simhash` and `digest` of each normalised line that contains at least one word.

    Each distinct word votes on every bit, weighted by its squared length, so short, common words count least. Votes
    are summed in an aggregation, which Spark compiles, rather than in a lambda, which it interprets. A line's words
    are aggregated map-side, with the counters for four bits packed into each sum.
    """
    position_cols = ["doc_id", "version", "line_no"]
    lines = texts.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )

    def encode_word(word: Column) -> Column:
        """Hash a word, storing its length in the low bits. Spark deduplicates numbers far faster than strings."""
        return F.shiftleft(F.xxhash64(word), 4).bitwiseOR(
            F.least(F.octet_length(word), F.lit(15))
        )

    codes = F.transform(similarity.words(F.col("line")), encode_word)
    lines = lines.select(*position_cols, codes.alias("codes"))
    lines = lines.select(
        *position_cols,
        F.xxhash64("codes").alias("digest"),
        with_optimizer_barrier(F.array_distinct("codes")).alias("codes"),
    )
    # Scale down a long line's weights, with hash-based stochastic rounding, so that their sum still fits in 15 bits.
    scale = F.floor(
        2**32
        * FULL_WEIGHT_WORDS
        / F.greatest(F.size("codes"), F.lit(FULL_WEIGHT_WORDS))
    )
    words = lines.withColumn("scale", scale).select(
        *position_cols, "digest", "scale", F.explode("codes").alias("code")
    )
    weight = F.expr("((code & 15) * (code & 15) * scale + (code >>> 32)) >>> 32")
    votes = words.withColumns({"hash": F.xxhash64("code"), "weight": weight})
    sums = [
        F.expr(f"sum((hash >>> {bit} & {VOTE_LANE_MASK}) * weight) AS votes_{bit}")
        for bit in range(16)
    ]
    totals = votes.groupBy(*position_cols, "digest").agg(
        (F.shiftright(F.sum("weight"), 1) * VOTE_LANE_MASK).alias("halves"), *sums
    )
    # Subtracting a lane's votes from half the total weight borrows from its top bit if they are the majority.
    guard_bits = VOTE_LANE_MASK << 15 & 2**63 - 1
    majority_bits = [
        f"((((halves | {guard_bits}) - votes_{bit}) ^ {guard_bits}) >>> 15 & {VOTE_LANE_MASK}) << {bit}"
        for bit in range(16)
    ]
    return totals.select(
        F.struct(*position_cols).alias("id"),
        F.expr(" | ".join(majority_bits)).alias("simhash"),
        "digest",
    )


def _load_normalised_lines(
    texts: DataFrame, selected_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Read the selected lines (`id`, `place`) back from their documents and normalise them."""
    line_refs = selected_lines.select("id", "place.*").groupBy("doc_id", "version")
    line_refs = line_refs.agg(
        F.collect_list(F.struct("id", "line_no")).alias("numbers")
    )
    docs = join_lookup(texts, line_refs, ["doc_id", "version"]).withColumn(
        "text", with_optimizer_barrier(F.split("text", "\n"))
    )
    lines = F.transform(
        "numbers", lambda ref: ref.withField("line", F.col("text")[ref["line_no"]])
    )
    normalised = F.concat_ws(" ", similarity.words(F.col("line")))
    return docs.select(F.inline(lines)).select("id", normalised.alias("content"))


def _lacks_snippets(a: Column, b: Column, limit: Column) -> Column:
    """Check whether more than `limit` non-overlapping q-grams of `a` are missing near their position in `b`.

    Each missing q-gram requires its own edit, so the distance then exceeds the limit (Ukkonen, 1992). An unedited
    q-gram has only `limit` + 1 possible positions, as the edits must both shift it there and align the line ends.
    """

    def to_bytes(line: Column) -> Column:
        """Encode one byte per character, to slice by offset. Conflating characters never increases the distance."""
        is_ascii = F.octet_length(line) == F.length(line)
        return (
            F.when(is_ascii, line)
            .otherwise(F.regexp_replace(line, r"[^\x00-\x7F]", "?"))
            .cast("binary")
        )

    def exceeds_limit(pair: Column) -> Column:
        """Scan for missing q-grams. The state packs the edit budget (upper 32 bits) and position (lower 32 bits)."""

        def advance(state: Column, _: Column) -> Column:
            pos = state.bitwiseAND(2**32 - 1).cast("int")
            next_state = F.when((state < 0) | (pos > F.length(pair["a"])), state)
            for width in SNIPPET_CHARS:
                window = F.substring(pair["b"], pos, pair["limit"] + width)
                qgram = F.substring(pair["a"], pos, width)
                is_missing = ~window.cast("string").contains(qgram.cast("string"))
                next_state = next_state.when(is_missing, state + (width - 2**32))
            return next_state.otherwise(state + SNIPPET_CHARS[-1])

        steps = F.sequence(
            F.lit(0), pair["limit"] + F.ceil(F.length(pair["a"]) / SNIPPET_CHARS[-1])
        )
        return (
            F.aggregate(steps, F.shiftleft(pair["limit"].cast("long"), 32) + 1, advance)
            < 0
        )

    padding = F.repeat(
        F.lit("\n"), F.shiftright(limit + F.length(a) - F.length(b), 1)
    ).cast("binary")
    return let(
        F.struct(
            to_bytes(a).alias("a"),
            F.concat(padding, to_bytes(b)).alias("b"),
            limit.alias("limit"),
        ),
        exceeds_limit,
    )


def _shares_chunk(a: Column, b: Column) -> Column:
    """Check whether any of three chunks of `a` occurs in `b`, which holds for almost all near-duplicates."""
    chunks = (
        F.substring(a, F.shiftright(F.length(a), 2) * quarter, CHUNK_CHARS)
        for quarter in (1, 2, 3)
    )
    return reduce(or_, map(b.contains, chunks))


def _gaps_within_edit_limit(a: Column, b: Column, limit: Column) -> Column:
    """Greedily align the chunks of `a` with `b`, and check whether the gaps between them cost at most `limit` edits.

    The state holds the unmatched chunks since the last match (`missed`), the byte position in `b` after that match
    (`at`), and the remaining edit budget or -1 (`left`). A gap over `PIECE_CHARS` aborts, keeping the runtime linear.
    """

    def make_state(unmatched: Column, pos: Column, budget: Column) -> Column:
        return F.struct(
            unmatched.alias("missed"), pos.alias("at"), budget.alias("left")
        )

    def align_chunks(target: Column) -> Column:
        def advance(state: Column, chunk: Column) -> Column:
            unmatched = state["missed"]
            pos = state["at"]
            budget = state["left"]
            chunk_size = F.octet_length(chunk)
            gap_size = F.octet_length(unmatched)
            window = F.substring(
                target, pos, gap_size + chunk_size + F.least(budget, F.lit(PIECE_CHARS))
            ).cast("string")

            def consume_gap(skipped: Column) -> Column:
                edits = F.call_function("levenshtein", unmatched, skipped, budget)
                remaining = let(
                    edits, lambda cost: F.when(cost >= 0, budget - cost).otherwise(-1)
                )
                return make_state(
                    F.lit(""), pos + F.octet_length(skipped) + chunk_size, remaining
                )

            return (
                F.when(
                    (budget < 0) | (gap_size > PIECE_CHARS),
                    make_state(unmatched, pos, F.lit(-1)),
                )
                .when(
                    (gap_size == 0) & window.startswith(chunk),
                    make_state(unmatched, pos + chunk_size, budget),
                )
                .when(
                    window.contains(chunk),
                    let(
                        F.call_function("substring_index", window, chunk, F.lit(1)),
                        consume_gap,
                    ),
                )
                .otherwise(make_state(F.concat(unmatched, chunk), pos, budget))
            )

        def check_suffix(state: Column) -> Column:
            suffix = F.substr(target, state["at"])
            in_bounds = (state["left"] >= 0) & (F.length(suffix) <= PIECE_CHARS)
            return in_bounds & (
                F.call_function(
                    "levenshtein", state["missed"], suffix.cast("string"), state["left"]
                )
                >= 0
            )

        chunks = F.regexp_extract_all(a, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
        return F.aggregate(
            chunks, make_state(F.lit(""), F.lit(1), limit), advance, check_suffix
        )

    return let(b.cast("binary"), align_chunks)


def _word_edit_cost(a: Column, b: Column) -> Column:
    """Return the cost in characters of rewriting every word that differs between two lines, including its space."""

    def edit_cost(word_a: Column, word_b: Column) -> Column:
        return F.when(word_a == word_b, 0).otherwise(
            F.greatest(F.length(word_a), F.length(word_b)) + 1
        )

    return F.aggregate(
        F.zip_with(F.split(a, " "), F.split(b, " "), edit_cost),
        F.lit(0),
        lambda acc, cost: acc + cost,
    )


def _edits_by_piece(a: Column, b: Column) -> Column:
    """Split two lines before each shared anchor (a long word bigram), and sum the edit distances of the segments."""

    def with_anchors(words: Column) -> Column:
        def attach_anchor(word: Column, next_word: Column) -> Column:
            is_long = F.octet_length(word) + F.octet_length(next_word) >= ANCHOR_BYTES
            return F.struct(
                word.alias("text"),
                F.when(is_long, F.xxhash64(word, next_word)).alias("anchor"),
            )

        return F.zip_with(words, F.slice(words, 2, F.size(words)), attach_anchor)

    def split_at_anchors(words: Column, shared_anchors: Column) -> Column:
        def mark_boundary(word: Column) -> Column:
            is_boundary = word["anchor"].isNotNull() & F.array_contains(
                shared_anchors, word["anchor"]
            )
            return F.when(is_boundary, F.concat(F.lit("\n"), word["text"])).otherwise(
                word["text"]
            )

        return F.split(F.concat_ws(" ", F.transform(words, mark_boundary)), "\n")

    def edit_cost(segment_a: Column, segment_b: Column) -> Column:
        max_length = F.greatest(F.length(segment_a), F.length(segment_b))
        is_short = (
            segment_a.isNotNull() & segment_b.isNotNull() & (max_length <= PIECE_CHARS)
        )
        return (
            F.when(segment_a == segment_b, 0)
            .when(is_short, F.levenshtein(segment_a, segment_b))
            .otherwise(max_length)
        )

    def sum_costs(lines: Column) -> Column:
        shared_anchors = F.array_intersect(lines[0]["anchor"], lines[1]["anchor"])
        costs = let(
            shared_anchors,
            lambda anchors: F.zip_with(
                split_at_anchors(lines[0], anchors),
                split_at_anchors(lines[1], anchors),
                edit_cost,
            ),
        )
        return F.aggregate(costs, F.lit(0), lambda acc, cost: acc + cost)

    return let(
        F.transform(F.array(F.split(a, " "), F.split(b, " ")), with_anchors), sum_costs
    )


def _remaining_edit_budget(
    a: Column, b: Column, limit: Column, n_segments: Column
) -> Column:
    """Split each line into equal segments and return `limit` minus their edit distances, or -1 if it is exceeded."""

    def get_segment(line: Column, index: Column) -> Column:
        start, end = (
            F.floor(boundary * F.length(line) / n_segments)
            for boundary in (index - 1, index)
        )
        return F.substr(line, start + 1, end - start)

    def deduct_edits(budget: Column, index: Column) -> Column:
        edits = F.call_function(
            "levenshtein", get_segment(a, index), get_segment(b, index), budget
        )
        return F.when(
            budget >= 0,
            let(edits, lambda cost: F.when(cost >= 0, budget - cost).otherwise(-1)),
        ).otherwise(-1)

    return F.aggregate(F.sequence(F.lit(1), n_segments), limit, deduct_edits)


def _is_within(a: Column, b: Column, lower_bound: Column, limit: Column) -> Column:
    """Check whether the edit distance, known to be at least `lower_bound`, is within `limit`.

    Much lower thresholds are tried first because they are cheap to evaluate.
    """
    trial_limits = (
        lower_bound + F.shiftright(limit - lower_bound, bits) for bits in (6, 3)
    )
    limits = F.array_union(
        F.filter(
            F.array(*trial_limits),
            lambda threshold: threshold <= F.shiftright(limit, 2),
        ),
        F.array(limit),
    )
    return F.exists(
        limits, lambda threshold: F.call_function("levenshtein", a, b, threshold) >= 0
    )


def _drop_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.concat_ws(
            "\n", F.transform(kept_line_nos, lambda line_no: lines[line_no])
        )

    return let(F.split(text, "\n"), join_remaining)
