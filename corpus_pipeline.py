"""From raw documents to training shards: identify, de-duplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT

The dataset directory contains `documents.parquet` and `benchmark.parquet`. Each stage's output is
checkpointed to shared storage, so no stage is recomputed when an executor is lost. See the operator
each stage calls for how it handles nulls, duplicates and empty tables.

Stages are evaluated lazily, so running one on its own leaves the session tuned for wide rows.
`run` restores the original settings.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from waybill import settings
from waybill.llm import decontamination, language_id, near_duplicates, recipe, sharding
from waybill.session import build_session
from waybill.sources.storage import snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels and drop documents with no confident match."""
    recipe.tune_for_wide_rows(spark)
    return language_id.filter_by_language(docs, recipe.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    recipe.tune_for_wide_rows(spark)
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    recipe.tune_for_wide_rows(spark)
    return decontamination.decontaminate(
        docs, recipe.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    recipe.tune_for_wide_rows(spark)
    return recipe.plan_training_mix(docs).rows()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, balancing the shards by size in bytes."""
    recipe.tune_for_wide_rows(spark)
    row_bytes = recipe.stored_bytes()
    return sharding.assign_shards(
        docs,
        row_bytes,
        recipe.shard_dimensions(row_bytes),
        ["doc_id", "text"],
        shards=recipe.NUM_SHARDS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents and return the sharded rows."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    with settings.overridden(spark, recipe.WIDE_ROW_SETTINGS):
        for _, stage in STAGES:
            docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.dataset), args.output)


if __name__ == "__main__":
    main()
