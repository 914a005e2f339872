"""Shipment history, tracking and fuel-surcharge analytics for a parcel carrier, built on Spark."""

__version__ = "0.1.0"
