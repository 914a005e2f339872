"""Parcel, city and lane analytics derived from tracking scans."""
