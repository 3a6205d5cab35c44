"""An LSM-style table that appends and compacts batches, avoiding both a rewrite per batch and fragmentation."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import Materialized
from kerbline.sources.store import Target, Version

LAYER_COLUMN = "layer"


class LayeredTable:
    """A table that writes each batch as a new `layer` partition on top of the others; layer 0 is the base.

    A layer is compacted with those above it once their combined row count reaches its own. So n rows span at
    most log2(n) layers, and each row is rewritten about that many times. `reduce_fn` is applied to each new
    or compacted layer, and may drop superseded rows.
    """

    def __init__(
        self,
        target: Target,
        name: str,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = target.table(name, partition_by=LAYER_COLUMN)
        self._reduce = reduce_fn

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty batch."""
        return self.table.current() is not None

    def read(self) -> DataFrame:
        """Read the rows of all layers."""
        return self.table.read().drop(LAYER_COLUMN)

    def sizes(self) -> list[int]:
        """Return the row count of each layer, starting with the base."""
        return self._state()["sizes"]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if this or a later batch ID has already been written."""
        if not self.exists() or batch_id > self._state()["batch"]:
            self.publish(self.draft(df, len(self.sizes()), batch_id))

    def draft(self, df: DataFrame, layer: int, batch_id: int = -1) -> Version:
        """Stage `df` to replace `layer` and all layers above it. The draft is invisible to readers until published."""
        current_sizes = self.sizes()
        layer_df = self._reduce(df).withColumn(LAYER_COLUMN, F.lit(layer))
        draft = self.table.draft(
            layer_df, partitions=range(layer, len(current_sizes) + 1)
        )
        row_count = self.table.read(draft).filter(F.col(LAYER_COLUMN) == layer).count()
        new_sizes = (
            [*current_sizes[:layer], row_count] if row_count else current_sizes[:layer]
        )
        return replace(draft, label=json.dumps({"sizes": new_sizes, "batch": batch_id}))

    def publish(self, draft: Version) -> None:
        """Publish a draft as the current version, then compact layers if needed."""
        self.table.publish(draft)
        sizes = self.sizes()
        if layers_to_compact := [
            layer
            for layer in range(len(sizes) - 1)
            if sizes[layer] <= sum(sizes[layer + 1 :])
        ]:
            compaction_df = (
                self.table.read()
                .filter(F.col(LAYER_COLUMN) >= layers_to_compact[0])
                .drop(LAYER_COLUMN)
            )
            self.table.publish(
                self.draft(compaction_df, layers_to_compact[0], self._state()["batch"])
            )

    def remove(self, deletes: Materialized, keys: Sequence[str]) -> None:
        """Delete the rows whose keys are in `deletes`, rewriting only the affected layers."""
        df, state = self.table.read(), self._state()
        delete_counts = dict(
            join_lookup(df, deletes, keys, "left_semi")
            .groupBy(LAYER_COLUMN)
            .count()
            .collect()
        )
        if delete_counts:
            state["sizes"] = [
                size - delete_counts.get(layer, 0)
                for layer, size in enumerate(state["sizes"])
            ]
            while state["sizes"][-1:] == [0]:
                state["sizes"].pop()
            remaining_df = join_lookup(
                df.filter(F.col(LAYER_COLUMN).isin(*delete_counts)),
                deletes,
                keys,
                "left_anti",
            )
            self.table.replace(
                remaining_df, partitions=delete_counts, label=json.dumps(state)
            )

    def _state(self) -> dict:
        version = self.table.current()
        return json.loads(version.label) if version else {"sizes": [], "batch": -1}
