"""Map points and spatial density on a regular longitude/latitude grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geo_points(df: DataFrame, lng: str = "Start_Lng", lat: str = "Start_Lat",
               keep: tuple[str, ...] = ("ID", "State")) -> DataFrame:
    """One point per row: x = longitude, y = latitude, in degrees with no projection."""
    return df.select(*keep, F.col(lng).alias("x"), F.col(lat).alias("y"))


def with_grid_cell(df: DataFrame, cell_deg: float, lng: str = "Start_Lng", lat: str = "Start_Lat") -> DataFrame:
    """Add cell_x = floor(lng / cell_deg) and cell_y = floor(lat / cell_deg); rows with a null
    or NaN coordinate are dropped."""
    if not cell_deg > 0:
        raise ValueError("cell_deg must be positive")
    c = F.lit(float(cell_deg))
    ok = F.col(lng).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lng) & ~F.isnan(lat)
    return df.where(ok).withColumn("cell_x", F.floor(F.col(lng) / c).cast("bigint")).withColumn(
        "cell_y", F.floor(F.col(lat) / c).cast("bigint")
    )


def grid_density(df: DataFrame, cell_deg: float, by: tuple[str, ...] = (),
                 lng: str = "Start_Lng", lat: str = "Start_Lat") -> DataFrame:
    """Rows per grid cell (and per ``by`` group); the scalable form of a point map."""
    cells = with_grid_cell(df, cell_deg, lng, lat)
    return cells.groupBy(*by, "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))


def kernel_density(df: DataFrame, cell_deg: float = 0.1, bandwidth_cells: float = 2.0,
                   radius_cells: int = 6, lng: str = "Start_Lng", lat: str = "Start_Lat") -> DataFrame:
    """Gaussian kernel density of points on a grid (binned KDE).

    Points are first counted per cell; each non-empty cell then spreads its count over the
    cells within ``radius_cells`` with Gaussian weights of standard deviation
    ``bandwidth_cells`` and the contributions are summed per cell.  The work grows with the
    number of occupied cells times (2r + 1)^2, not with the number of points.  ``density`` is
    the estimated share of points per square degree, so it integrates to 1.
    """
    counts = grid_density(df, cell_deg, (), lng, lat)
    total = counts.agg(F.sum("n")).first()[0] or 0
    r = int(radius_cells)
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx in range(-r, r + 1) for dy in range(-r, r + 1) if dx * dx + dy * dy <= r * r
    ])
    h = float(bandwidth_cells)
    spread = counts.select("cell_x", "cell_y", "n", F.explode(offsets).alias("o")).select(
        (F.col("cell_x") + F.col("o.dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("o.dy")).alias("cell_y"),
        (F.col("n") * F.exp(-(F.col("o.dx") ** 2 + F.col("o.dy") ** 2) / F.lit(2 * h * h))).alias("w"),
    )
    weights = sum(math.exp(-(dx * dx + dy * dy) / (2 * h * h))
                  for dx in range(-r, r + 1) for dy in range(-r, r + 1) if dx * dx + dy * dy <= r * r)
    norm = 1.0 / weights / max(total, 1) / (cell_deg * cell_deg)
    c = float(cell_deg)
    return spread.groupBy("cell_x", "cell_y").agg(F.sum("w").alias("_w")).select(
        "cell_x", "cell_y",
        ((F.col("cell_x") + 0.5) * F.lit(c)).alias("lng"),
        ((F.col("cell_y") + 0.5) * F.lit(c)).alias("lat"),
        (F.col("_w") * F.lit(norm)).alias("density"),
    )
