"""District outline files: GeoJSON feature collections and zone templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from hydrolens.functions.text import strip


def _pairs_to_ring(pairs, lon_index: int, lat_index: int):
    return F.transform(
        pairs,
        lambda p: F.struct(F.get(p, lon_index).alias("lon"), F.get(p, lat_index).alias("lat")),
    )


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: ``name`` (trimmed, upper-cased ``properties.name``)
    and ``ring``, the outer ring of the first polygon as named lon, lat.

    GeoJSON points are [lon, lat]. A MultiPolygon contributes its first
    polygon only; holes are ignored.
    """
    doc = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").alias("doc"))
    features = doc.select(F.explode(F.try_variant_get("doc", "$.features", "array<variant>")).alias("f"))
    gtype = F.try_variant_get("f", "$.geometry.type", "string")
    coords = F.when(
        gtype == "MultiPolygon",
        F.try_variant_get("f", "$.geometry.coordinates[0][0]", "array<array<double>>"),
    ).otherwise(F.try_variant_get("f", "$.geometry.coordinates[0]", "array<array<double>>"))
    name = F.upper(strip(F.try_variant_get("f", "$.properties.name", "string")))
    return features.select(name.alias("name"), _pairs_to_ring(coords, 0, 1).alias("ring"))


ZONE_TEMPLATE = StructType([
    StructField("ZONAS", ArrayType(StructType([
        StructField("nombre", StringType()),
        StructField("poligono", ArrayType(ArrayType(DoubleType()))),
    ]))),
])


def read_zone_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Zone template ``{"ZONAS": [{nombre, poligono}]}`` to ``name`` and ``ring``.

    Template points are [lat, lon]; they are turned into named fields so the
    order cannot be confused later.
    """
    doc = spark.read.schema(ZONE_TEMPLATE).json(path, multiLine=True)
    zones = doc.select(F.explode("ZONAS").alias("z"))
    return zones.select(
        F.upper(strip(F.col("z.nombre"))).alias("name"),
        _pairs_to_ring(F.col("z.poligono"), 1, 0).alias("ring"),
    )
