"""Contract locations against district outlines.

Point-in-polygon is a theta join. It is run as an equi-join on a grid: each
outline is listed under every grid cell its bounding box touches, each point
under its own cell, and only (point, outline) pairs sharing a cell get the
exact ring test. Outlines are a fixed, size-checked table and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.geometry import EDGE_TOLERANCE, contains, ring_extent
from hydrolens.functions.text import strip
from hydrolens.operators.dashboard import joined_at, consumption
from hydrolens.operators.lookup_tables import bounded_broadcast

# Grid cell of the containment index, in degrees.
INDEX_CELL = 0.01
# District names that are real districts: 'D' and a number.
DISTRICT_NAME = "^D[0-9]+$"


def district_key(name):
    """Outline names compare stripped and upper-cased."""
    return F.upper(strip(name))


def boundary_extents(boundaries: DataFrame) -> DataFrame:
    """Bounding box of each outline, name as stored."""
    ext = ring_extent(F.col("ring"))
    return boundaries.select("name", *[c.alias(n) for n, c in ext.items()])


def has_location(points: DataFrame) -> DataFrame:
    return points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _cell(v, cell: float):
    return F.floor(v / F.lit(cell)).cast("bigint")


def outlines(boundaries: DataFrame) -> DataFrame:
    """(outline, district, ring): the stored name (unique) as the outline's
    id and the name stripped and upper-cased as its district."""
    return boundaries.select(F.col("name").alias("outline"), district_key(F.col("name")).alias("district"), "ring")


def outline_cells(boundaries: DataFrame, cell: float = INDEX_CELL) -> DataFrame:
    """(outline, district, cell_lat, cell_lon) for every grid cell an
    outline's box touches, padded by the edge tolerance. Rings are not
    repeated per cell."""
    ext = ring_extent(F.col("ring"))
    pad = EDGE_TOLERANCE
    b = outlines(boundaries).select("outline", "district", *[c.alias(n) for n, c in ext.items()])
    return b.select(
        "outline", "district",
        F.explode(F.sequence(_cell(F.col("min_lat") - pad, cell), _cell(F.col("max_lat") + pad, cell))).alias("cell_lat"),
        "min_lon", "max_lon",
    ).select(
        "outline", "district", "cell_lat",
        F.explode(F.sequence(_cell(F.col("min_lon") - pad, cell), _cell(F.col("max_lon") + pad, cell))).alias("cell_lon"),
    )


def containing_pairs(points: DataFrame, boundaries: DataFrame, edges_inside: bool,
                     cell: float = INDEX_CELL) -> DataFrame:
    """(point columns..., district) for every outline containing the point.

    Points meet the narrow cell index first (an equi-join on the cell), and
    only the (point, outline) candidates pick up the ring for the exact test.
    Both lookup sides are broadcast after a row-count check; the ring travels
    once per outline, not once per cell.
    """
    pts = has_location(points).withColumn("cell_lat", _cell(F.col("lat"), cell)).withColumn(
        "cell_lon", _cell(F.col("lon"), cell)
    )
    cells = bounded_broadcast(outline_cells(boundaries, cell))
    rings = bounded_broadcast(outlines(boundaries).select("outline", "ring"))
    cand = pts.join(cells, ["cell_lat", "cell_lon"], "inner").join(rings, "outline", "inner")
    hit = contains(F.col("ring"), F.col("lon"), F.col("lat"), edges_inside)
    return cand.filter(hit).drop("ring", "cell_lat", "cell_lon", "outline")


def assign_district(contracts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per (contract, containing outline) by the half-open test; a
    contract inside none, or without a location, gets one row with NULL."""
    pts = contracts.select("contract_id", "lat", "lon")
    hits = containing_pairs(pts, boundaries, edges_inside=False).select("contract_id", "district")
    # A left join gives each contract its containing outlines, or one NULL row.
    return contracts.select("contract_id").join(hits, "contract_id", "left")


def contracts_in_district(contracts: DataFrame, boundaries: DataFrame, name: str) -> DataFrame:
    """Contracts inside the named outline, edges included; the stored district
    text is not consulted. An unknown name applies no polygon filter."""
    pts = has_location(contracts)
    chosen = boundaries.filter(district_key(F.col("name")) == name.strip().upper())
    if chosen.limit(1).count() == 0:
        return pts
    inside = containing_pairs(pts.select("contract_id", "lat", "lon"), chosen, edges_inside=True)
    return pts.join(inside.select("contract_id").distinct(), "contract_id", "left_semi")


def contracts_in_bbox(contracts: DataFrame, lat_min: float, lat_max: float,
                      lon_min: float, lon_max: float) -> DataFrame:
    """Inclusive box on both axes; contracts without a location are left out."""
    return contracts.filter(
        F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max)
    ).withColumn("meters", F.coalesce("meters", F.array().cast("array<string>")))


def viewport(contracts: DataFrame, boundaries: DataFrame, box: tuple[float, float, float, float],
             district: str | None = None, limit: int = 500) -> DataFrame:
    """Map viewport: box, then the optional outline (edges inside), then the
    ``limit`` smallest contract ids."""
    inbox = contracts_in_bbox(contracts, *box)
    if district is not None:
        inbox = contracts_in_district(inbox, boundaries, district)
    return inbox.select("contract_id", "lat", "lon", "zone").orderBy("contract_id").limit(limit)


def density_grid(contracts: DataFrame, readings: DataFrame, ts: str, cell: float = 0.01) -> DataFrame:
    """Contracts and consumption at ``ts`` per square grid cell of ``cell`` degrees."""
    located = has_location(contracts).select(
        "contract_id", _cell(F.col("lat"), cell).alias("cell_lat"), _cell(F.col("lon"), cell).alias("cell_lon")
    )
    per_contract = joined_at(contracts, readings, ts).groupBy("contract_id").agg(
        F.sum(consumption()).alias("c")
    )
    return (
        located.join(per_contract, "contract_id", "left")
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count("*").alias("contracts"), F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("consumption"))
    )


def consumption_by_district(contracts: DataFrame, readings: DataFrame, boundaries: DataFrame,
                            ts: str) -> DataFrame:
    """Consumption at ``ts`` per containing outline (NULL for none); a contract
    in two overlapping outlines adds to both."""
    per_contract = joined_at(contracts, readings, ts).groupBy("contract_id").agg(
        F.sum(consumption()).alias("c")
    )
    districts = assign_district(contracts, boundaries)
    return (
        districts.join(per_contract, "contract_id", "inner")
        .groupBy("district").agg(F.sum("c").cast("bigint").alias("total"))
    )


def district_mismatch(contracts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Contracts whose stored district matches none of the real district
    outlines containing their location; ``polygon`` is the smallest
    containing name, or NULL."""
    real = boundaries.filter(district_key(F.col("name")).rlike(DISTRICT_NAME))
    pts = has_location(contracts).select("contract_id", "lat", "lon", district_key(F.col("district")).alias("stored"))
    hits = containing_pairs(pts.select("contract_id", "lat", "lon"), real, edges_inside=False).select(
        "contract_id", "district"
    )
    return (
        pts.join(hits, "contract_id", "left")
        .groupBy("contract_id", "stored")
        .agg(
            F.max(F.coalesce(F.col("district") == F.col("stored"), F.lit(False))).alias("match"),
            F.min("district").alias("polygon"),
        )
        .filter(~F.col("match"))
        .select("contract_id", "stored", "polygon")
    )
