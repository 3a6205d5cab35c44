"""Schemas of the input and raw tables, as mappings of column name to SQL type in column order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

HGV_AXLE_COLUMNS = (
    "hgvs_2_rigid_axle",
    "hgvs_3_rigid_axle",
    "hgvs_4_or_more_rigid_axle",
    "hgvs_3_or_4_articulated_axle",
    "hgvs_5_articulated_axle",
    "hgvs_6_articulated_axle",
)

# Average daily flows. The last two are totals reported by the feed; all_motor_vehicles excludes cycles.
VEHICLE_COLUMNS = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    *HGV_AXLE_COLUMNS,
    "all_hgvs",
    "all_motor_vehicles",
)

FEED_RECORD: Schema = {
    "count_point_id": "bigint",
    "year": "bigint",
    "region_id": "bigint",
    "region_name": "string",
    "local_authority_id": "bigint",
    "local_authority_name": "string",
    "road_name": "string",
    "road_category": "string",
    "road_type": "string",
    "start_junction_road_name": "string",
    "end_junction_road_name": "string",
    "easting": "double",
    "northing": "double",
    "latitude": "double",
    "longitude": "double",
    "link_length_km": "double",
    "estimation_method": "string",
    "estimation_method_detailed": "string",
    **dict.fromkeys(VEHICLE_COLUMNS, "bigint"),
}

RAW_COUNTS: Schema = {**FEED_RECORD, "geometry": "string", "loaded_at": "timestamp"}

RAW_ROADS: Schema = {
    "road_id": "string",
    "road_name": "string",
    "road_type": "string",
    "borough": "string",
    "length_m": "double",
    "geometry": "string",
    "crs_source": "string",
    "loaded_at": "timestamp",
}

FEED_PAGES: Schema = {
    "pull_id": "bigint",
    "year": "bigint",
    "page": "int",
    "status": "int",
    "attempts": "int",
    "fetched_at": "timestamp",
    "body": "string",
}

ROAD_LAYER: Schema = {
    "id": "string",
    "name_1": "string",
    "road_classification": "string",
    "length": "double",
    "geometry": "string",
    "srid": "int",
}

BOUNDARIES: Schema = {
    "boundary_id": "bigint",
    "layer": "string",
    "name": "string",
    "srid": "int",
    "geometry": "string",
}

TABLES: Mapping[str, Schema] = {
    "traffic_pages": FEED_PAGES,
    "road_link": ROAD_LAYER,
    "boundaries": BOUNDARIES,
    "traffic_counts_clean": RAW_COUNTS,
    "roads_clean": RAW_ROADS,
    "borough_areas": {"borough": "string", "area_km2": "double"},
    "borough_centroids": {
        "borough": "string",
        "latitude": "double",
        "longitude": "double",
    },
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
