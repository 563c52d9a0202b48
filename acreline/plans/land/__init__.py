"""Transformations of well, unit and parcel GIS data."""
