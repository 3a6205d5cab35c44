"""End-to-end pipeline from landed feed pages and map layers to the marts."""

from datetime import datetime

from pyspark.sql import DataFrame

from kerbline.functions.boxes import Box
from kerbline.plans.ingest.boundaries import read_boroughs
from kerbline.plans.ingest.roads import load_roads, read_extract
from kerbline.plans.ingest.traffic import load_traffic_counts
from kerbline.plans.warehouse import models
from kerbline.plans.warehouse.tasks import raise_failures, run_concurrently
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table

ATTEMPTS = 2


def refresh(
    data_dir: str,
    target: Target,
    year: int,
    region: str,
    box: Box,
    loaded_at: datetime,
    edition: str = "",
) -> dict[str, DataFrame]:
    """Run both ingest tasks concurrently, build the models if both succeed, and return all relations by name.

    Failed tasks are retried once. Each table's label identifies the parameters of the run that wrote it
    and the previous completed run. Repeating a call after an interruption therefore runs only the
    pending work, while repeating it after a completed run reloads everything.
    """
    spark = target.spark
    completed_runs = target.table("finished_refreshes")
    last_completed = version.name if (version := completed_runs.current()) else "none"
    label = f"{loaded_at.isoformat()} {year} {region} {box.label} {edition} after {last_completed}"
    raw_tables = {
        name: target.table(name) for name in ("traffic_counts_clean", "roads_clean")
    }

    def ingest_counts() -> None:
        pages = read_table(spark, data_dir, "traffic_pages")
        load_traffic_counts(
            pages, raw_tables["traffic_counts_clean"], year, region, loaded_at, label
        )

    def ingest_roads() -> None:
        boroughs = read_boroughs(spark, data_dir, box)
        load_roads(
            read_extract(data_dir, target, box, edition),
            boroughs,
            raw_tables["roads_clean"],
            loaded_at,
            label,
        )

    def read_source(name: str) -> DataFrame:
        return (
            raw_tables[name].read()
            if name in raw_tables
            else read_table(spark, data_dir, name)
        )

    ingest_tasks = {"traffic_counts_clean": ingest_counts, "roads_clean": ingest_roads}
    pending_tasks = {
        name: task
        for name, task in ingest_tasks.items()
        if not raw_tables[name].holds(label)
    }
    _, failures = run_concurrently(spark, pending_tasks, ATTEMPTS)
    raise_failures(failures)
    # Label marts with their source table versions, so reloading a raw table triggers a rebuild.
    source_versions = " ".join(
        f"{name}/{table.current().name}" for name, table in raw_tables.items()
    )
    built_models = models.build(read_source, target, source_versions, ATTEMPTS)
    completed_runs.clear()
    return {name: read_source(name) for name in raw_tables} | built_models
