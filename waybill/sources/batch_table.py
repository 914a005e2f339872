"""Parquet tables updated by numbered, atomically committed batches.

Fault-tolerant jobs write each batch to its own directory and then create a commit marker. Readers
see only committed batches. A batch writes only its own rows: rows that update or add to earlier
ones are combined by the table's merge function on read or during compaction (merge-on-read).

A table supports one writer at a time. Data is never deleted; `superseded_folders` lists what a
retention policy may remove.
"""

from collections.abc import Callable, Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from waybill.sources import storage

MergeFn = Callable[[DataFrame], DataFrame]
PartitionFilter = Container[int] | None

_PARTITION_COLUMN = "part"


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010d}-{self.last:010d}"

    @property
    def width(self) -> int:
        return self.last - self.first + 1


class BatchTable:
    """A table of committed batches, which are appended unless `merge_fn` is given.

    `merge_fn` takes the rows of several batches, including `batch_id`, and returns the merged
    rows. It must be associative, and a single batch must not require merging.

    `partition` is an integer expression of bounded cardinality, such as a day number. Compaction
    preserves the partitioning, so reading with `parts` prunes all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: MergeFn | None = None,
        max_folders: int = 32,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, batch_id bigint"
        self._merge = merge_fn
        self._max_folders = max_folders
        self._partition = partition

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def next_batch_id(self) -> int:
        return max((r.last for r in self._committed()), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. Idempotent: committing the same batch ID again is a no-op."""
        if batch_id >= self.next_batch_id():
            self._keep_folders_few()
            self._retire_markers()
            self._write(_BatchRange(batch_id, batch_id), df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch that supersedes all earlier batches."""
        if batch_id >= self.next_batch_id():
            self._retire_markers()
            self._write(_BatchRange(0, batch_id), df)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that `df` would be written to."""
        return set(df.agg(collect_set(self._partition)).first()[0])

    def read(
        self, before: int | None = None, parts: PartitionFilter = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before` if no later batch exists."""
        return self._read(self._live(before), parts)

    def read_unmerged(
        self, before: int | None = None, parts: PartitionFilter = None
    ) -> DataFrame:
        """Read the stored rows with their `batch_id`, skipping the merge and its shuffle."""
        return self._scan(self._live(before), parts)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows committed in a single recent batch."""
        return self._read([_BatchRange(batch_id, batch_id)])

    def compact(self) -> None:
        """Rewrite the merged table into one directory, so that reads are a plain scan."""
        self._rewrite(self._live())

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by a wider batch range."""
        superseded = {*self._committed(), *self._marked("_superseded")} - set(
            self._live()
        )
        return [self._path(r) for r in sorted(superseded)]

    def _keep_folders_few(self) -> None:
        # To limit write amplification, skip old ranges wider than all newer ones combined.
        ranges = self._live()
        if len(ranges) > self._max_folders:
            while len(ranges) > 2 and ranges[0].width > sum(
                r.width for r in ranges[1:]
            ):
                ranges = ranges[1:]
            self._rewrite(ranges)

    def _retire_markers(self) -> None:
        """Archive superseded commit markers to keep file listing cheap for readers."""
        commit_dir = f"{self._folder}/_committed"
        archive_dir = f"{self._folder}/_superseded"
        for r in set(self._committed()) - set(self._live()):
            storage.make_folder(self._spark, archive_dir)
            storage.move(
                self._spark, f"{commit_dir}/{r.name}", f"{archive_dir}/{r.name}"
            )

    def _rewrite(self, ranges: Sequence[_BatchRange]) -> None:
        if len(ranges) > 1:
            self._write(
                _BatchRange(ranges[0].first, ranges[-1].last), self._read(ranges)
            )

    def _write(self, batch_range: _BatchRange, df: DataFrame) -> None:
        output = df.select(
            *self.columns, lit(batch_range.last).cast("long").alias("batch_id")
        )
        writer = output.write
        if self._partition is not None:
            # Rebalance to avoid a small file per task and partition. Large partitions are split.
            rebalanced = output.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = rebalanced.write.partitionBy(_PARTITION_COLUMN)
        writer.parquet(self._path(batch_range), mode="overwrite")
        storage.write_marker(
            self._spark, f"{self._folder}/_committed/{batch_range.name}"
        )

    def _read(
        self, ranges: Sequence[_BatchRange], parts: PartitionFilter = None
    ) -> DataFrame:
        df = self._scan(ranges, parts)
        return (self._merge(df) if self._merge and len(ranges) > 1 else df).select(
            *self.columns
        )

    def _scan(self, ranges: Sequence[_BatchRange], parts: PartitionFilter) -> DataFrame:
        paths = [self._path(r) for r in ranges]
        if parts is not None:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in storage.list_names(self._spark, path)
                if name.startswith(f"{_PARTITION_COLUMN}=")
                and int(name.partition("=")[2]) in parts
            ]
        if not paths:
            fields = StructType.fromDDL(self._stored_schema)
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self._spark.range(1).select(*null_columns).limit(0)
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _committed(self) -> list[_BatchRange]:
        return self._marked("_committed")

    def _marked(self, marker_dir: str) -> list[_BatchRange]:
        names = storage.list_names(self._spark, f"{self._folder}/{marker_dir}")
        return [_BatchRange(*map(int, name.split("-")[1:])) for name in names]

    def _live(self, before: int | None = None) -> list[_BatchRange]:
        committed = self._committed()
        if before is not None and any(r.last > before for r in committed):
            raise ValueError(
                f"Batch {before} of {self._folder} is no longer the latest"
            )
        live: list[_BatchRange] = []
        for r in sorted(committed, key=lambda r: (r.first, -r.last)):
            if (before is None or r.last < before) and (
                not live or r.first > live[-1].last
            ):
                live.append(r)
        return live

    def _path(self, batch_range: _BatchRange) -> str:
        return f"{self._folder}/{batch_range.name}"


class KeyedTable:
    """A table with one row per key, updated by batches of upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        self._keys = list(keys)
        stored_schema = f"{schema}, present boolean"
        self.batches = BatchTable(
            spark, folder, stored_schema, self._latest, partition=partition
        )

    def upsert(
        self, batch_id: int, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Upsert `df`, whose keys must be unique, and remove keys in `delete` that aren't in `df`.

        Tombstones retain their non-key values so that partitioning and filters still apply.
        """
        changes = df.withColumn("present", lit(True))
        if delete is not None:
            combined = changes.unionByName(
                delete.withColumn("present", lit(False)), True
            )
            versioned = combined.select(
                *self.batches.columns, lit(batch_id).alias("batch_id")
            )
            changes = self._latest(versioned)
        self.batches.commit(batch_id, changes)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before` if no later batch exists."""
        return self.batches.read(before).where("present").drop("present")

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key from unmerged changes, excluding tombstones.

        `changes` may be a subset, but must include the latest change for each key it contains.
        """
        return self._latest(changes).where("present").drop("present", "batch_id")

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = struct(*[name for name in changes.columns if name not in self._keys])
        version = col("batch_id") * 2 + col("present").cast("int")
        latest = changes.groupBy(*self._keys).agg(
            max_by(values, version).alias("latest")
        )
        return latest.select(*self._keys, "latest.*")
