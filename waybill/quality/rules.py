"""Data quality rules for shipment records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    split,
    when,
)

from waybill import domain, schemas
from waybill.functions import shipments
from waybill.operators.joins import lookup_join
from waybill.sources.catalog import Lakehouse
from waybill.sources.storage import checkpoint

# Tolerance: rounding the cost to the nearest cent shifts the extra charge by up to half a cent.
_HALF_CENT = shipments.EXTRA_CHARGE_SCALE // 200


def find_invalid_rows(history: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the violated rule names in `broken_rules`."""
    duplicate_ids = history.groupBy("package_id").count().where(col("count") > 1)
    duplicate_flags = checkpoint(
        duplicate_ids.select("package_id", lit(True).alias("repeated"))
    )
    conditions = _violation_conditions()
    violated_rules = concat_ws(
        ",", *[when(cond, name) for name, cond in conditions.items()]
    )
    return (
        lookup_join(history, duplicate_flags, ["package_id"], "left")
        .where(reduce(or_, conditions.values()))
        .select(*history.columns, split(violated_rules, ",").alias("broken_rules"))
    )


def validate(
    history: DataFrame, lakehouse: Lakehouse, table: str = "rule_quarantine"
) -> DataFrame:
    """Write invalid rows to a quarantine table and return the `violations` count per rule."""
    quarantined = lakehouse.replace(table, find_invalid_rows(history))
    rule_names = list(_violation_conditions())
    counts = [
        count_if(array_contains("broken_rules", name)).alias(name)
        for name in rule_names
    ]
    return (
        quarantined.agg(*counts)
        .unpivot([], rule_names, "rule_name", "violations")
        .withColumn("checked", lit(history.count()).cast("long"))
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Nulls violate only `missing_value`."""
    max_extra = int(domain.MAX_EXTRA_CHARGE * shipments.EXTRA_CHARGE_SCALE) + _HALF_CENT
    id_pattern = rf"\A{domain.ID_PREFIX}[0-9]{{{domain.ID_DIGITS},}}\z"
    return {
        "id_format": ~col("package_id").rlike(id_pattern),
        "id_repeated": col("repeated"),
        "missing_value": reduce(or_, map(isnull, schemas.SHIPMENT_COLUMNS)),
        "same_city": col("origin_city") == col("destination_city"),
        "unknown_region": ~col("region").isin(*domain.REGIONS),
        "unknown_status": ~shipments.has_known_status(),
        "weight_range": ~shipments.has_plausible_weight(),
        "tariff_band": ~shipments.extra_charge_units().between(-_HALF_CENT, max_extra),
    }
