"""State outlines: one row per GeoJSON feature, keyed by state code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.labels import feature_key
from dispatchlens.sources.schemas import STATE_SHAPES


def explode_features(shapes: DataFrame) -> DataFrame:
    """One row per feature of every collection: key, feature_id, geometry.

    The geometry stays GeoJSON text; nothing here parses it.
    """
    return (
        shapes.select(F.explode("features").alias("f"))
        .where("f is not null")
        .select(
            feature_key(F.col("f.properties")).alias("state_key"),
            F.col("f.id").alias("feature_id"),
            F.col("f.geometry").alias("geometry"),
        )
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON feature-collection files into the ``state_shapes`` layout.

    Each file holds one collection; ``geometry`` is kept as JSON text.
    """
    raw = spark.read.option("multiLine", True).json(
        path,
        schema="name string, type string, features array<struct<type string, id string, "
        "properties map<string,string>, geometry string>>",
    )
    return raw.select(
        F.col("name").alias("collection_name"),
        "type",
        F.col("features").cast(STATE_SHAPES["features"].dataType).alias("features"),
    )


# An innermost array of a geometry's coordinates: one position.
POSITION_PATTERN = r"\[([^\[\]]+)\]"


def outline_extents(features: DataFrame) -> DataFrame:
    """Add each outline's geometry type, number of positions and bounding box.

    ``features`` is the result of :func:`explode_features`.  Positions are
    found as the innermost arrays of the coordinates, whatever the geometry's
    depth; without any, the box is null.
    """
    coordinates = F.get_json_object("geometry", "$.coordinates")
    positions = F.regexp_extract_all(coordinates, F.lit(POSITION_PATTERN), F.lit(1))

    def axis(k: int) -> Column:
        return F.transform("positions", lambda p: F.get(F.split(p, ","), k).try_cast("double"))

    located = features.withColumn("positions", F.coalesce(positions, F.array().cast("array<string>")))
    return located.withColumns({"longitudes": axis(0), "latitudes": axis(1)}).select(
        "feature_id",
        "state_key",
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        "geometry",
        F.size("positions").cast("bigint").alias("n_positions"),
        F.array_min("longitudes").alias("west"),
        F.array_min("latitudes").alias("south"),
        F.array_max("longitudes").alias("east"),
        F.array_max("latitudes").alias("north"),
    )
