"""Domain constants: regions, statuses, the tariff and standard surcharges."""

from decimal import Decimal

NORTH = "EU_NORTH"
SOUTH = "EU_SOUTH"
WEST = "EU_WEST"
REGIONS = (NORTH, SOUTH, WEST)

DELIVERED = "Delivered"
IN_TRANSIT = "In-Transit"
DELAYED = "Delayed"
STATUSES = (DELIVERED, IN_TRANSIT, DELAYED)

# Parcel id format: ID_PREFIX followed by a serial number of at least ID_DIGITS digits.
ID_PREFIX = "PKG-"
ID_DIGITS = 6

# The tariff: a base fee, a price per kilogram and an extra charge from zero to a maximum.
BASE_FEE = Decimal("4.50")
PRICE_PER_KG = Decimal("0.85")
MAX_EXTRA_CHARGE = Decimal("120")

# Valid weight range, and the corresponding base rate range under the tariff.
MIN_WEIGHT_KG, MAX_WEIGHT_KG = 0.25, 75.0
MIN_COST, MAX_COST = 4.71, 188.25

# Standard fuel surcharge by region, as a flat amount per parcel.
STANDARD_SURCHARGES = {NORTH: 5.50, SOUTH: 4.20, WEST: 6.10}
