"""Connected components and shortest paths in the station proximity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from brisa.operators.graphs import label_components, shortest_hops_from_seeds
from brisa.operators.joins import lookup_join
from brisa.operators.proximity import merge_colocated_stations
from brisa.operators.stations import get_geolocated_stations
from brisa.schemas import REFERENCE_GRADE
from brisa.sources.inputs import Inputs

SITE_RADIUS_KM = 1.0
COMPARISON_RADIUS_KM = 3.0


def cluster_into_sites(stations: DataFrame, km: float = SITE_RADIUS_KM) -> DataFrame:
    """Cluster geolocated stations into sites: connected components whose edges are at most ``km`` long."""
    points, station_points = merge_colocated_stations(get_geolocated_stations(stations))
    site_labels = label_components(points, km).toDF("point", "site_id")
    site_sizes = (
        points.join(site_labels, "point")
        .groupBy("site_id")
        .agg(F.sum("stations").alias("site_size"))
    )
    labelled_stations = lookup_join(station_points, site_labels, ["point"])
    return lookup_join(labelled_stations, site_sizes, ["site_id"]).select(
        "location_id", "site_id", "site_size"
    )


def compute_hops_to_reference(
    stations: DataFrame, km: float = COMPARISON_RADIUS_KM
) -> DataFrame:
    """Return each geolocated station's closest reference monitor by hops of at most ``km``, and the hop count."""
    is_reference = col("sensor_type").eqNullSafe(REFERENCE_GRADE)
    points, station_points = merge_colocated_stations(
        get_geolocated_stations(stations).withColumn("is_anchor", is_reference),
        "is_anchor",
    )
    shortest_hops = shortest_hops_from_seeds(
        points.withColumnRenamed("is_anchor", "is_seed"), km
    )
    reference_id = when(col("is_anchor"), col("location_id")).otherwise(col("label"))
    station_hops = lookup_join(station_points, shortest_hops, ["point"], "left")
    return station_hops.select(
        "location_id", col("cost").alias("hops"), reference_id.alias("anchor_id")
    )


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively neighbouring stations into sites, one per map marker."""
    return cluster_into_sites(Inputs(spark, data_dir).stations())


def calibration_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbour-to-neighbour hops from each station to a reference monitor."""
    return compute_hops_to_reference(Inputs(spark, data_dir).stations())
