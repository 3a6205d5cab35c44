"""Keyed tables that support batch upserts, and their incrementally maintained summaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import fits_broadcast, join_lookup
from kerbline.operators.layers import LAYER_COLUMN, LayeredTable
from kerbline.operators.materialize import materialize
from kerbline.sources.store import Table, Target, Version


@dataclass(frozen=True)
class Summary:
    """A stored aggregate of a keyed table. `summarise` returns at most one row per value of `groups`."""

    table: Table
    groups: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]

    def refresh(self, df: DataFrame, affected: DataFrame) -> None:
        """Recompute the affected groups from `df`, inserting, updating and deleting as needed."""
        affected_groups = materialize(affected.select(*self.groups).distinct())
        unchanged = join_lookup(
            self.table.read(), affected_groups, self.groups, "left_anti"
        )
        recomputed = self.summarise(
            join_lookup(df, affected_groups, self.groups, "left_semi")
        )
        self.table.replace(unchanged.unionByName(recomputed))


class KeyedTable:
    """A merge-on-read table with one row per key. A merge writes only its batch; reads deduplicate by key.

    `resolve` reduces its input to one row per key. If it is insensitive to order and duplicates, as keeping
    the latest row is, then so is merging, and an interrupted merge is safe to retry. Batches are stored
    in a `LayeredTable`, whose compaction ensures there are fewer superseded rows than current ones.
    """

    def __init__(
        self,
        target: Target,
        name: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._layers = LayeredTable(target, name, resolve)
        self._keys = keys
        self._resolve = resolve

    def exists(self) -> bool:
        """Return whether the table has been created by `fill` or `merge`."""
        return self._layers.exists()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by the next merge."""
        return self._resolved(self._layers.table.current())

    def look_up(self, batch: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a batch."""
        return self._resolve(self._stored_for(batch))

    def fill(self, df: DataFrame, summary: Summary | None = None) -> None:
        """Overwrite the table with `df` and rebuild its summary."""
        draft = self._layers.draft(df, layer=0)
        if summary:
            summary.table.replace(summary.summarise(self._resolved(draft)))
        self._layers.publish(draft)

    def merge(self, batch: DataFrame, summary: Summary | None = None) -> None:
        """Upsert a batch, evaluating it once. Without a summary, writing the batch reads no stored rows.

        The summary is refreshed for the groups that the batch's keys enter or leave. It is published before
        the rows, so that a retry can still see which groups those keys previously belonged to.
        """
        next_layer = len(self._layers.sizes())
        if next_layer == 0:
            self.fill(batch, summary)
            return
        draft = self._layers.draft(batch, next_layer)
        if summary:
            staged_batch = (
                self._layers.table.read(draft)
                .filter(F.col(LAYER_COLUMN) == next_layer)
                .drop(LAYER_COLUMN)
            )
            summary.refresh(
                self._resolved(draft),
                affected=self._stored_for(staged_batch).unionByName(staged_batch),
            )
        self._layers.publish(draft)

    def _stored_for(self, batch: DataFrame) -> DataFrame:
        keys = materialize(batch.select(*self._keys).distinct())
        return join_lookup(self._layers.read(), keys, self._keys, "left_semi")

    def _resolved(self, version: Version | None) -> DataFrame:
        """Read a version, deduplicated by key. Unchanged base rows skip the shuffle if delta keys can be broadcast."""
        df = self._layers.table.read(version)
        if len(version.folders) <= 1:
            return df.drop(LAYER_COLUMN)
        base, deltas = (
            df.filter(condition).drop(LAYER_COLUMN)
            for condition in (f"{LAYER_COLUMN} = 0", f"{LAYER_COLUMN} > 0")
        )
        keys = materialize(deltas.select(*self._keys).distinct())
        if not fits_broadcast(keys):
            return self._resolve(df.drop(LAYER_COLUMN))
        matched, unchanged = (
            join_lookup(base, keys, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged.unionByName(self._resolve(matched.unionByName(deltas)))
