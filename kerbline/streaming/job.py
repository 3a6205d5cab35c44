"""A wrapper for a streaming job and its output table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.sources.store import Target

# For jobs that keep state for every key seen, which would outgrow Spark's default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming sink and a function that reads its output so far.

    `settings` apply to this job only and do not override values already set on the session.
    """

    name: str
    target: Target
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, or resume from the target's checkpoint, with `DataStreamWriter.trigger` options."""
        checkpoint_path = f"{self.target.path}/progress/{self.name}"
        conf = self.target.spark.conf
        # A streaming query copies the session config at startup, so the settings can be unset afterwards.
        missing_keys = [key for key in self.settings if conf.get(key, None) is None]
        try:
            for key in missing_keys:
                conf.set(key, self.settings[key])
            return (
                self.writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in missing_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
