"""Entry points that run the data quality audits on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from waybill.quality import city_names, reconcile, region_audits, repair, rules
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset


def region_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that belong to both the west and south regions."""
    dataset = Dataset(spark, data_dir)
    return region_audits.find_region_overlaps(dataset.region_members, dataset.history)


def region_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities without a region, and region members missing from the city table."""
    dataset = Dataset(spark, data_dir)
    return region_audits.find_coverage_gaps(
        dataset.cities, dataset.region_members, dataset.history
    )


def shipping_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed shipments and count the violations of each rule."""
    return rules.validate(Dataset(spark, data_dir).history, Lakehouse.scratch(spark))


def city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known city name for each unknown spelling."""
    dataset = Dataset(spark, data_dir)
    return city_names.suggest_city_names(dataset.history, dataset.cities).drop(
        "is_tied"
    )


def shipping_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelt cities, wrong regions and non-standard statuses, and write the history."""
    dataset = Dataset(spark, data_dir)
    repaired = repair.repaired_history(
        dataset.history, dataset.cities, dataset.region_members
    )
    return Lakehouse.scratch(spark).replace("repaired_history", repaired)


def surcharge_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regions that billing would drop, double-bill or leave without an amount."""
    dataset = Dataset(spark, data_dir)
    return reconcile.check_surcharge_coverage(dataset.history, dataset.fuel_index)


def scan_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels whose scans are inconsistent with their history records."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_scan_discrepancies(dataset.history, dataset.scans)
