"""Readers: stored Parquet tables, folders of JSON-array files, boundary files."""

from hydrolens.sources.tables import read_table
from hydrolens.sources.boundaries import read_geojson_boundaries, read_zone_boundaries

__all__ = [
    "read_table",
    "read_geojson_boundaries", "read_zone_boundaries",
]
