"""Queries that run each corpus operator on a full dataset table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
    xxhash64,
    zeroifnull,
)

from waybill import settings
from waybill.llm import (
    decontamination,
    language_id,
    near_duplicates,
    neighbours,
    recipe,
    repeated_passages,
    secret_scan,
    sharding,
    warc,
)
from waybill.llm.columns import text_or_empty
from waybill.llm.recipe import read_table
from waybill.sources.storage import create_scratch_folder, snapshot


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.build_training_samples(documents))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.find_secrets(documents, model, with_names=True).select(
        "doc_id",
        *[
            F.size(filter_by_kind(k)).cast("long").alias(f"n_{k}")
            for k in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and run it on all of them."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    predictions = language_id.identify(
        documents, recipe.train_language_model(documents)
    )
    held_out = recipe.is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "mean_match")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    with settings.overridden(spark, recipe.WIDE_ROW_SETTINGS):
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        return snapshot(warc.read_archives(spark, archive_dir).select(columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the matched item and its overlap."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates adjacent."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        recipe.stored_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        snapshot(metadata),
        col("size"),
        recipe.shard_dimensions(col("size")),
        ["doc_id", "text_hash"],
        shards=recipe.NUM_SHARDS,
        group=col("text_hash"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with shingle Jaccard similarity of at least 0.85 and flag the one to keep."""
    return near_duplicates.find_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = zeroifnull(octet_length("text")).cast("long")
    return repeated_passages.remove_repeats(documents, window=50).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    allotments = recipe.plan_training_mix(
        read_table(spark, data_dir, "documents")
    ).allotments()
    words = (col("size") * col("copies")).alias("taken")
    return allotments.select(
        "doc_id", "size", "source_size", "target", words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.where(col("vec_id") % 50 == 0), k=5
    )
