"""Map jobs: accident points of the 20% sample, grid-cell densities and a kernel-density map.

Point maps return one row per sampled accident (x = longitude, y = latitude, no projection).
For whole tables the grid counts are the scalable form of a point map: their size grows with
the number of occupied cells, not with the number of accidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.geo import geo_points, grid_density, kernel_density
from crashlens.operators.topk import exclude_top_groups, keep_top_groups
from crashlens.plans.common import records
from crashlens.plans.exploration import EXACT_SAMPLE_CTE, TOP_STATES_CTE, exploration_sample


def _sample(spark, tables_dir, fraction, seed) -> DataFrame:
    return exploration_sample(spark, tables_dir, fraction, seed).select("ID", "State", "Start_Lng", "Start_Lat")


def top_state_accident_points(spark: SparkSession, tables_dir: str, k: int = 3, fraction: float = 0.2,
                              seed: int = 42) -> DataFrame:
    """Points of the sampled accidents in the sample's k most frequent states."""
    sample = _sample(spark, tables_dir, fraction, seed)
    return geo_points(keep_top_groups(sample, "State", k))


def other_state_accident_points(spark: SparkSession, tables_dir: str, k: int = 3, fraction: float = 0.2,
                                seed: int = 42) -> DataFrame:
    """Points of the sampled accidents outside those states, including those with no state."""
    sample = _sample(spark, tables_dir, fraction, seed)
    return geo_points(exclude_top_groups(sample, "State", k))


def all_state_accident_points(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Points of every sampled accident."""
    return geo_points(_sample(spark, tables_dir, fraction, seed))


_SAMPLE_TOP_CTE = EXACT_SAMPLE_CTE + """
, st AS (
  SELECT State FROM sample WHERE State IS NOT NULL GROUP BY State ORDER BY count(*) DESC, State ASC LIMIT 3
)
"""

TOP_STATE_ACCIDENT_POINTS_SQL = _SAMPLE_TOP_CTE + """
SELECT ID, State, Start_Lng AS x, Start_Lat AS y FROM sample WHERE State IN (SELECT State FROM st)
"""

OTHER_STATE_ACCIDENT_POINTS_SQL = _SAMPLE_TOP_CTE + """
SELECT ID, State, Start_Lng AS x, Start_Lat AS y FROM sample s
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.State = s.State)
"""

ALL_STATE_ACCIDENT_POINTS_SQL = EXACT_SAMPLE_CTE + """
SELECT ID, State, Start_Lng AS x, Start_Lat AS y FROM sample
"""


def accident_grid_density(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1) -> DataFrame:
    """Accidents per square cell of ``cell_deg`` degrees."""
    return grid_density(records(spark, tables_dir), cell_deg)


_CELLS = """CAST(floor(Start_Lng / CAST(0.1 AS DOUBLE)) AS BIGINT) AS cell_x,
  CAST(floor(Start_Lat / CAST(0.1 AS DOUBLE)) AS BIGINT) AS cell_y"""
_COORDS_OK = "Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL AND NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)"

ACCIDENT_GRID_DENSITY_SQL = f"""
SELECT {_CELLS}, count(*) AS n FROM accident_records WHERE {_COORDS_OK} GROUP BY 1, 2
"""


def grid_density_top_states(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1, k: int = 3) -> DataFrame:
    """Accidents per cell within each of the k most frequent states."""
    return grid_density(keep_top_groups(records(spark, tables_dir), "State", k), cell_deg, by=("State",))


GRID_DENSITY_TOP_STATES_SQL = TOP_STATES_CTE + f"""
SELECT State, {_CELLS}, count(*) AS n FROM accident_records
WHERE State IN (SELECT State FROM top) AND {_COORDS_OK} GROUP BY 1, 2, 3
"""


def accident_density_kde(spark: SparkSession, tables_dir: str, cell_deg: float = 0.1,
                         bandwidth_cells: float = 2.0, radius_cells: int = 6) -> DataFrame:
    """Smoothed Gaussian kernel density of accident locations on a grid (a heat map)."""
    return kernel_density(records(spark, tables_dir), cell_deg, bandwidth_cells, radius_cells)
