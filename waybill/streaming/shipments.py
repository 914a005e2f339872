"""Streaming reporting and billing jobs for shipments and surcharge changes."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, xxhash64

from waybill import schemas
from waybill.billing.invoices import invoice_amount_columns
from waybill.billing.rate_history import get_latest_rate_changes
from waybill.functions.money import to_hundredths
from waybill.functions.shipments import is_delayed
from waybill.operators.joins import lookup_join
from waybill.sources.batch_table import BatchTable, KeyedTable, PartitionFilter
from waybill.sources.storage import checkpoint
from waybill.streaming.event_log import EventLog
from waybill.streaming.job import StreamJob

_DELAY_REPORT_SCHEMA = (
    "origin_city string, volume bigint, avg_cost double, last_shipped_at timestamp_ntz"
)
_INVOICE_SCHEMA = (
    "package_id string, account_id bigint, region string, shipped_at timestamp_ntz, "
    "base_rate double, fuel_surcharge double, total_invoice double"
)
_REGION_PARTITIONS = 32
_SURCHARGE_SCHEMA = "region string, effective_at timestamp_ntz, fuel_surcharge double"
_TOTALS_SCHEMA = f"{_SURCHARGE_SCHEMA}, parcels bigint, invoice_total double"

# Only a few regions have surcharge changes, and each state partition writes files in every batch.
_SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": 2}


class LiveDelayReport(StreamJob):
    """Maintains the delayed-by-origin report. Late rows are never dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.report = KeyedTable(
            spark, f"{folder}/report", _DELAY_REPORT_SCHEMA, ["origin_city"]
        )

    def prepare(self, shipments: DataFrame) -> DataFrame:
        by_origin = shipments.where(is_delayed()).groupBy("origin_city")
        return by_origin.agg(
            count("*").alias("volume"),
            avg("shipping_cost").alias("avg_cost"),
            F.max("shipped_at").alias("last_shipped_at"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_id, checkpoint(batch))

    def read(self) -> DataFrame:
        return self.report.read()


class UnpricedShipments:
    """Stores shipments whose region has no surcharge yet, along with their deferred invoices.

    Each deferred invoice records the ID of the batch that held its shipment, and a region's
    pending shipments are always billed together. The invoices alone therefore determine what is
    still pending, so a restart cannot cause double billing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        region_bucket = pmod(xxhash64("region"), lit(_REGION_PARTITIONS))
        self._held, self._billed = (
            BatchTable(
                spark,
                f"{folder}/{name}",
                f"{schema}, held_in bigint",
                partition=region_bucket,
            )
            for name, schema in (("held", schemas.HISTORY), ("billed", _INVOICE_SCHEMA))
        )

    def hold(self, batch_id: int, shipments: DataFrame) -> None:
        self._held.commit(
            batch_id, shipments.withColumn("held_in", lit(batch_id).cast("long"))
        )

    def bill(self, fuel_index: DataFrame) -> None:
        """Invoice pending shipments whose region is now in the fuel index."""
        pending_shipments = self._waiting(self._held.parts_of(fuel_index))
        invoice_lines = _build_invoice_lines(pending_shipments, fuel_index, "held_in")
        if not invoice_lines.isEmpty():
            self._billed.commit(self._billed.next_batch_id(), invoice_lines)

    def read(self) -> DataFrame:
        """Return the shipments that are still pending."""
        return self._waiting().drop("held_in")

    def invoices(self) -> DataFrame:
        return self._billed.read().drop("held_in")

    def _waiting(self, partitions: PartitionFilter = None) -> DataFrame:
        by_region = self._billed.read(parts=partitions).groupBy("region")
        high_water_marks = by_region.agg(F.max("held_in").alias("up_to"))
        is_billed = col("held_in") <= col("up_to")
        held_shipments = self._held.read(parts=partitions)
        return lookup_join(
            held_shipments,
            high_water_marks,
            ["region"],
            "left_anti",
            condition=is_billed,
        )


class LiveInvoicing(StreamJob):
    """Invoices shipments as they arrive; those without a surcharge row are held in `unpriced`.

    `fuel_index` is called for every batch, so a surcharge change applies from the next batch, and
    pending shipments are billed as soon as their region has a surcharge. Duplicate rows are billed
    only once, no matter how late they arrive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fuel_index: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._fuel_index = fuel_index
        self._shipments = EventLog(
            spark, f"{folder}/shipments", schemas.HISTORY, "shipped_at"
        )
        self.invoices = BatchTable(spark, f"{folder}/invoices", _INVOICE_SCHEMA)
        self.unpriced = UnpricedShipments(spark, f"{folder}/unpriced")

    def prepare(self, shipments: DataFrame) -> DataFrame:
        return shipments.select(*schemas.HISTORY_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        fuel_index = checkpoint(self._fuel_index())
        self.unpriced.bill(fuel_index)
        new_shipments = self._shipments.add(batch_id, batch)
        self.invoices.commit(batch_id, _build_invoice_lines(new_shipments, fuel_index))

        # Use the committed invoices so both outputs agree if the index changes between the writes.
        priced_regions = self.invoices.read_batch(batch_id).select("region").distinct()
        self.unpriced.hold(
            batch_id,
            lookup_join(new_shipments, priced_regions, ["region"], "left_anti"),
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process new input, then bill pending shipments in case only the fuel index changed."""
        super().catch_up(*streams)
        self.unpriced.bill(checkpoint(self._fuel_index()))

    def read(self) -> DataFrame:
        return self.invoices.read().unionByName(self.unpriced.invoices())


class LiveRepricing(StreamJob):
    """Maintains each region's current surcharge and its historical invoice total at that rate.

    A flat surcharge needs only a region's count and base total, so the history is read once.
    """

    stream_settings = _SMALL_STATE_CONFIG

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history
        self.surcharges = KeyedTable(
            spark, f"{folder}/surcharges", _SURCHARGE_SCHEMA, ["region"]
        )
        self.totals = BatchTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def prepare(self, changes: DataFrame) -> DataFrame:
        return get_latest_rate_changes(changes).select("region", "change.*")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.surcharges.upsert(batch_id, checkpoint(batch))
        region_totals = self.surcharges.read().join(self._base_totals, "region", "left")
        total_cents = col("base_cents") + col("parcels") * to_hundredths(
            "fuel_surcharge"
        )
        region_totals = region_totals.fillna(0, ["parcels", "base_cents"])
        self.totals.replace(
            batch_id, region_totals.withColumn("invoice_total", total_cents / 100)
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    @cached_property
    def _base_totals(self) -> DataFrame:
        return checkpoint(
            self._history.groupBy("region").agg(
                count("shipping_cost").alias("parcels"),
                F.sum(to_hundredths("shipping_cost")).alias("base_cents"),
            )
        )


def _build_invoice_lines(
    shipments: DataFrame, fuel_index: DataFrame, *extra_columns: str
) -> DataFrame:
    priced_shipments = lookup_join(shipments, fuel_index, ["region"])
    return priced_shipments.select(
        "package_id",
        "account_id",
        "region",
        "shipped_at",
        *invoice_amount_columns(),
        *extra_columns,
    )
