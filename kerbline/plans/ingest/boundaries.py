"""Select borough polygons from the source boundary layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.boxes import Box
from kerbline.functions.sql import strings
from kerbline.functions.text import title_case
from kerbline.operators.columns import union_all
from kerbline.operators.materialize import materialize
from kerbline.operators.shapes import polygon_intersects, parse_polygons
from kerbline.region import REGION_BOX
from kerbline.sources.tables import read_table, repartition_small_input, table_path

# Layers that may contain boroughs, in priority order.
COUNTY_LAYER = "boundary_line_ceremonial_counties"
DISTRICT_LAYERS = ("district_borough_unitary", "district_borough_unitary_region")
BOROUGH_LAYERS = (COUNTY_LAYER, *DISTRICT_LAYERS)

WARD_LAYER = "ward"

BOROUGH_LABELS = ("boundary_id", "borough")
WARD_LABELS = ("boundary_id", "ward")


class NoBoroughsError(RuntimeError):
    """Raised when no boundary layer contains a borough."""


def select_boroughs(
    layers: Mapping[str, DataFrame], borough_lookup: DataFrame, box: Box
) -> DataFrame:
    """Return matching polygons from the first layer with any, with `boundary_id`, `layer` and title-cased `borough`.

    Counties match if they intersect the box; districts if their name is a `borough` in `borough_lookup`, ignoring case.
    Missing layers are skipped, and layers are never mixed.
    """
    names = borough_lookup.select(title_case("borough").alias("borough"))
    if candidates := [
        _borough_candidates(layers[layer], layer, names)
        for layer in BOROUGH_LAYERS
        if layer in layers
    ]:
        polygons = parse_polygons(repartition_small_input(union_all(candidates)))
        matched = materialize(
            polygons.filter(
                f"layer != '{COUNTY_LAYER}' OR {polygon_intersects(box)}"
            ).drop("geometry", "srid", "kind"),
            first=f"min_by(layer, array_position(array{strings(BOROUGH_LAYERS)}, layer))",
        )
        if matched.count > 0:
            return matched.rows.filter(F.col("layer") == matched.metrics["first"])
    raise NoBoroughsError(
        f"no polygon of {COUNTY_LAYER} meets {box}, and none of {DISTRICT_LAYERS} has a listed name"
    )


def _borough_candidates(df: DataFrame, layer: str, names: DataFrame) -> DataFrame:
    """Return a layer's candidate boroughs, falling back to the first column if there is no `name` column."""
    name_col = next(
        (column for column in df.columns if column.lower() == "name"), df.columns[0]
    )
    named = df.selectExpr(
        "boundary_id",
        f"'{layer}' AS layer",
        f"string(`{name_col}`) AS borough",
        "geometry",
        "srid",
    )
    normalized = named.withColumn("borough", title_case("borough"))
    return (
        normalized
        if layer == COUNTY_LAYER
        else normalized.join(names, "borough", "left_semi")
    )


def read_boroughs(
    spark: SparkSession, data_dir: str, box: Box = REGION_BOX
) -> DataFrame:
    """Read the borough polygons from `data_dir`. Boundaries are read with their source schema."""
    boundaries = spark.read.parquet(table_path(data_dir, "boundaries"))
    layers = {
        name: boundaries.filter(F.col("layer") == name) for name in BOROUGH_LAYERS
    }
    return select_boroughs(layers, read_table(spark, data_dir, "borough_areas"), box)


def read_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable ward polygons from `data_dir`, renaming `name` to `ward`."""
    wards = read_table(spark, data_dir, "boundaries").filter(
        F.col("layer") == WARD_LAYER
    )
    return parse_polygons(
        repartition_small_input(wards.withColumnRenamed("name", "ward"))
    )
