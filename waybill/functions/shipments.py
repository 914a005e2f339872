"""Column expressions for parcel ids, status predicates and tariff pricing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, concat, greatest, length, lit, lpad

from waybill import domain
from waybill.functions.money import to_hundredths

# Fixed-point scale for extra charges: price per kilogram times weight has four decimal places.
EXTRA_CHARGE_SCALE = 10_000


def package_id(serial_number: Column, digits: int = domain.ID_DIGITS) -> Column:
    """Format a serial number as a parcel id, zero-padded to `digits` and never truncated."""
    text = serial_number.cast("string")
    width = greatest(length(text), lit(digits))
    return concat(lit(domain.ID_PREFIX), lpad(text, width, "0"))


def is_delayed() -> Column:
    return col("status") == domain.DELAYED


def is_delivered() -> Column:
    return col("status") == domain.DELIVERED


def has_known_status() -> Column:
    return col("status").isin(*domain.STATUSES)


def has_plausible_weight() -> Column:
    return col("weight_kg").between(domain.MIN_WEIGHT_KG, domain.MAX_WEIGHT_KG)


def has_plausible_cost() -> Column:
    return col("shipping_cost").between(domain.MIN_COST, domain.MAX_COST)


def billed_weight(grams: Column) -> Column:
    """Convert integer grams to decimal kilograms, rounded half-even to two places."""
    return bround(grams * lit(Decimal("0.001")), 2)


def tariff(weight_kg: Column, extra_cents: Column) -> Column:
    """Compute the exact base rate for a decimal weight, then round half-even to two places."""
    unrounded_rate = (
        lit(domain.BASE_FEE)
        + lit(domain.PRICE_PER_KG) * weight_kg
        + extra_cents * lit(Decimal("0.01"))
    )
    return bround(unrounded_rate, 2)


def extra_charge_units() -> Column:
    """Return the exact cost above the base fee and weight charge, times `EXTRA_CHARGE_SCALE`."""
    return (
        to_hundredths("shipping_cost") * 100
        - int(domain.BASE_FEE * EXTRA_CHARGE_SCALE)
        - to_hundredths("weight_kg") * int(domain.PRICE_PER_KG * 100)
    )
