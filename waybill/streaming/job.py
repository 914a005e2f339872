"""Base class for streaming jobs: startup, checkpointing and recovery."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill import settings

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Incrementally updates the tables in `folder` from one or more streams.

    Spark checkpoints to the same directory and, on restart, retries the unfinished batch with the
    same batch ID. Table commits are idempotent per batch ID, which gives exactly-once semantics.
    """

    # Session settings that apply to this job's stream only.
    stream_settings: ClassVar[Mapping[str, object]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream.

        Spark commits its state only when the batch is fully evaluated. Stateful jobs must
        therefore checkpoint the batch first, since tables skip already committed batch IDs.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        with settings.overridden(self.spark, self.stream_settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run."""
        self.start(*streams).awaitTermination()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        log.info("%s finished batch %d", type(self).__name__, batch_id)
