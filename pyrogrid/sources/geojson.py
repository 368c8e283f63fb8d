"""GeoJSON map features: a distributed writer and a reader for both file forms.

One FeatureCollection is a single unsplittable JSON document, so the writer
emits one Feature per line (splittable, written in parallel). Collections are
still readable: a line may hold a whole FeatureCollection, and files ending in
``.geojson`` are read as one multi-line document each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOMETRY_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])


def feature_column(df: DataFrame, geometry: str = "geometry") -> F.Column:
    """A GeoJSON Feature struct: the geometry plus every other column as a property."""
    props = [c for c in df.columns if c != geometry]
    return F.struct(F.lit("Feature").alias("type"), F.col(geometry).alias("geometry"),
                    F.struct(*props).alias("properties"))


def write_features(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Overwrite ``path`` with one GeoJSON Feature per line; NULL properties are kept."""
    line = F.to_json(feature_column(df, geometry), {"ignoreNullFields": "false"})
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_feature_collections(df: DataFrame, path: str, max_features: int = 10000,
                              geometry: str = "geometry") -> None:
    """Overwrite ``path`` with FeatureCollections, one per line, of at most ``max_features`` each.

    Collections are cut from runs of consecutive rows within a partition, so each
    document is bounded and built where its rows already are.
    """
    feat = F.to_json(feature_column(df, geometry), {"ignoreNullFields": "false"})
    run = F.floor(F.monotonically_increasing_id() / F.lit(max_features))
    keyed = df.select(feat.alias("f"), run.alias("shard"))
    docs = keyed.groupBy("shard").agg(F.concat_ws(",", F.collect_list("f")).alias("fs"))
    text = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.col("fs"), F.lit("]}"))
    docs.select(text.alias("value")).write.mode("overwrite").text(path)


def _document_schema(properties: T.StructType) -> T.StructType:
    feature = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometry", GEOMETRY_SCHEMA),
        T.StructField("properties", properties),
    ])
    return T.StructType(feature.fields + [T.StructField("features", T.ArrayType(feature))])


def read_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """One row per feature (type, geometry, properties) from line-delimited or collection files."""
    schema = _document_schema(properties)
    lines = spark.read.option("pathGlobFilter", "*.{txt,json,geojsonl,ndjson}").text(path)
    whole = spark.read.option("pathGlobFilter", "*.geojson").option("recursiveFileLookup", "true").text(path, wholetext=True)
    docs = lines.unionByName(whole).select(F.from_json("value", schema).alias("d"))
    # One generator for both forms, so that every document is parsed once.
    kind, single = F.col("d.type"), F.struct("d.type", "d.geometry", "d.properties")
    return docs.select(F.inline(F.when(kind == "Feature", F.array(single)).when(kind == "FeatureCollection", F.col("d.features"))))
