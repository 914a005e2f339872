"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, log2, octet_length

from waybill.llm import language_id, mixing
from waybill.llm.columns import text_or_empty

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

# Spark's defaults suit narrow rows. With full documents, batches grow to tens of megabytes, and
# vectored I/O retains an off-heap buffer per thread as large as a text column chunk.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Apply `WIDE_ROW_SETTINGS` to reduce executor memory usage without affecting results."""
    for key, value in WIDE_ROW_SETTINGS.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_language_model(documents: DataFrame) -> language_id.LanguageModel:
    return language_id.train(documents.where(~is_held_out()))


def plan_training_mix(documents: DataFrame) -> mixing.MixPlan:
    weighting = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weighting, MIX_VOLUME, MAX_EPOCHS)


def stored_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_dimensions(size: Column) -> list[Column]:
    """Return the clustering columns readers use to prune shards: language, source and log2 size."""
    return [col("lang"), col("source"), log2(size)]
