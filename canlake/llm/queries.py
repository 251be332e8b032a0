"""Queries that run the LLM operators on a directory of `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.llm import (
    decontamination,
    grammar_shards,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    toxicity,
    url_filters,
)
from canlake.llm.text import text_or_empty
from canlake.llm.tokens import tokenizer_path
from canlake.llm.url_filters import UrlRule
from canlake.operators.joins import join_lookup
from canlake.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 1
SHARDS = 40
# Each pair is (number of folds, index of the held-out fold).
SCORING_TEST_FOLD = (10, 0)
TOXICITY_TEST_FOLD = (4, 2)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# A table with fewer bytes per core than this is often a single row group, which would be processed by a single task.
REPARTITION_THRESHOLD_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small file-backed documents table across all cores; return a large one unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        docs.repartition(num_cores, "doc_id")
        if size_bytes < num_cores * REPARTITION_THRESHOLD_BYTES
        else docs
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return line_dedup.remove_similar_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(*SCORING_TEST_FOLD)
    model = language_model.train_class_model(docs.filter(~is_held_out))
    new_cols = {
        "held_out": is_held_out,
        "train_tokens": F.lit(model.parameters.tokens).cast("long"),
    }
    scores = language_model.score_texts(docs, model).withColumns(new_cols)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(
        repartition_if_small(docs),
        tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, documents=docs.count())


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with a count and hash of the matching benchmark item ids."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir).select("doc_id", "text"), items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(_read_documents(spark, data_dir))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and whether it passes the filter."""
    return quality.clean_documents(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text", "clean_text")


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would map to if one more were added."""
    text_bytes = text_or_empty("text").cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, SHARDS).withColumn(
        "grown_shard", sharding.shard_of("doc_id", SHARDS + 1)
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed shards, then read them back and checksum each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    grammar_shards.write_token_shards(
        docs, output_dir, tokenizer_path(SHARD_TOKENIZER), SHARD_END_ID
    )
    return (
        grammar_shards.read_token_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), corpus_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(*TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*TOXICITY_TEST_FOLD)
    )
    return toxicity.train_toxicity_model(_read_documents(spark, data_dir), train_labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to host reputation.

    A trailing number in the URL path is the page's document id. The page is marked `bad` if that document is
    labelled toxic or low quality; `bad` is null if the document has no label.
    """
    doc_id = F.regexp_extract(
        url_filters.extract_path("url"), r"/([0-9]+)(\.html?|/)?$", 1
    ).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    doc_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    classified_pages = url_filters.filter_urls(
        join_lookup(pages, doc_labels, ["doc_id"], "left"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold_index: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)
