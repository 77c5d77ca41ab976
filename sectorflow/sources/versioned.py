"""A versioned Parquet table that commits named batches atomically."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from sectorflow.errors import ConcurrentCommit, RefusedInput
from sectorflow.functions.numbers import sum_columns
from sectorflow.sources import files
from sectorflow.sources.tables import create_empty_df

# Takes the existing rows and a batch of changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# Maps each layer ID (one per write, oldest first) to the layer's active partitions.
Layers = dict[str, list[str]]

DEFAULT_PARTITION = "part=all"
MAX_LAYERS = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot: its batch ID, active layers and ingestion metadata (``taken``)."""

    number: int = 0
    batch: str | None = None
    layers: Layers = field(default_factory=dict)
    taken: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """Plain Parquet directories plus a small JSON manifest per version listing the active ones.

    Each commit writes to a new directory and then publishes the next manifest. Readers see the
    previous version until the manifest appears, so an interrupted commit can be retried safely.
    Each named batch is committed only once.

    An instance deletes the directories it wrote once none of the last ``kept_versions`` versions
    references them. Directories from earlier runs are only reported, by ``superseded_folders``.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: str | None = None
    kept_versions: int = 12
    _last_use: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def latest(self) -> Version:
        """Find the current version by binary search, since streams create too many to list."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return self._load(bisect_left(range(1, upper_bound), True, key=self._is_free))

    def read(self, partition_values: Iterable[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given ``partition_by`` values."""
        partitions = (
            None
            if partition_values is None
            else {f"part={value}" for value in partition_values}
        )
        return self._scan(self.latest().layers, partitions)

    def find(self, batch_id: str) -> Version | None:
        """Return the version committed by a batch, if any.

        Each commit attempt writes a claim marker for its version number, so only those are checked.
        """
        claimed = map(int, files.list_names(self.spark, self._claims_folder(batch_id)))
        versions = (
            self._load(number) for number in claimed if not self._is_free(number)
        )
        return next(
            (version for version in versions if version.batch == batch_id), None
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self.find(batch_id) is not None

    def read_before(self, batch_id: str) -> DataFrame:
        """Read the table as of the version just before a recent batch."""
        return self._scan(self._load(self._require(batch_id).number - 1).layers)

    def read_touched(self, batch_id: str) -> DataFrame:
        """Read the rows written by a recent batch."""
        version = self._require(batch_id)
        previous_layers = self._load(version.number - 1).layers
        return self._scan(
            {
                layer_id: version.layers[layer_id]
                for layer_id in version.layers.keys() - previous_layers
            }
        )

    def superseded_folders(self) -> list[str]:
        """List data directories the current version does not use, for cleanup between merges."""
        active_layers = self.latest().layers
        layer_ids = files.list_names(self.spark, f"{self.folder}/data")
        return [
            self._data_folder(layer_id)
            for layer_id in layer_ids
            if layer_id not in active_layers
        ]

    def merge(
        self,
        batch_id: str | None,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        metadata: Mapping | None = None,
    ) -> bool:
        """Merge a batch by rewriting the affected partitions. Return False if already committed."""
        base_version = self.latest()
        if batch_id is not None and self.has_batch(batch_id):
            return False
        with files.draft_folder(self.spark, f"{self.folder}/versions") as staging_dir:
            affected_partitions = [DEFAULT_PARTITION]
            if self.partition_by and base_version.layers:
                affected_partitions = self._write(changes_df, f"{staging_dir}/changes")
                reader = self.spark.read.schema(changes_df.schema)
                changes_df = reader.parquet(f"{staging_dir}/changes").drop("part")
            merged_df = merge_fn(
                self._scan(base_version.layers, affected_partitions), changes_df
            )
            retained_layers = {
                layer_id: sorted({*names} - {*affected_partitions})
                for layer_id, names in base_version.layers.items()
            }
            self._commit(base_version, batch_id, retained_layers, merged_df, metadata)
        return True

    def append(
        self,
        batch_id: str | None,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        metadata: Mapping | None = None,
    ) -> bool:
        """Append a batch as a layer for readers to merge. Return False if already committed.

        At ``MAX_LAYERS`` layers, the newest are compacted with the batch. An older layer is only
        included if it is not much larger, so each row is rewritten a logarithmic number of times.
        """
        base_version = self.latest()
        if batch_id is not None and self.has_batch(batch_id):
            return False
        retained_layers = dict(base_version.layers)
        layers_to_compact = {}
        total_bytes = 0
        if len(retained_layers) >= MAX_LAYERS:
            for layer_id in reversed(base_version.layers):
                layer_bytes = files.get_folder_size(
                    self.spark, self._data_folder(layer_id)
                )
                if layers_to_compact and layer_bytes > 2 * total_bytes:
                    break
                layers_to_compact[layer_id], total_bytes = (
                    retained_layers.pop(layer_id),
                    total_bytes + layer_bytes,
                )
            changes_df = merge_fn(self._scan(layers_to_compact), changes_df)
        self._commit(base_version, batch_id, retained_layers, changes_df, metadata)
        return True

    def _commit(
        self,
        base_version: Version,
        batch_id: str | None,
        retained_layers: Layers,
        df: DataFrame,
        metadata: Mapping | None,
    ) -> None:
        new_layer_id = uuid.uuid4().hex
        layers = retained_layers | {
            new_layer_id: self._write(df, self._data_folder(new_layer_id))
        }
        active_layers = {
            layer_id: partitions
            for layer_id, partitions in layers.items()
            if partitions
        }
        version = Version(
            base_version.number + 1,
            batch_id,
            active_layers,
            {**base_version.taken, **(metadata or {})},
        )
        self._publish(version)
        self._last_use[new_layer_id] = version.number
        for layer_id, last_used_version in list(self._last_use.items()):
            if layer_id in active_layers:
                self._last_use[layer_id] = version.number
            elif last_used_version <= version.number - self.kept_versions:
                files.delete_folder(self.spark, self._data_folder(layer_id))
                del self._last_use[layer_id]

    def _scan(
        self, layers: Layers, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._data_folder(layer_id)}/{name}"
            for layer_id, names in layers.items()
            for name in names
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, path: str) -> list[str]:
        if self.partition_by:
            partitioned_df = df.withColumn("part", col(self.partition_by))
            partitioned_df.write.partitionBy("part").parquet(path)
        else:
            df.write.parquet(f"{path}/{DEFAULT_PARTITION}")
        return files.list_names(self.spark, path)

    def _data_folder(self, layer_id: str) -> str:
        return f"{self.folder}/data/{layer_id}"

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"

    def _claims_folder(self, batch_id: str) -> str:
        return f"{self.folder}/claims/batch-{quote(batch_id, safe='')}"

    def _is_free(self, number: int) -> bool:
        return not files.exists(self.spark, self._version_file(number))

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _require(self, batch_id: str) -> Version:
        version = self.find(batch_id)
        if version is None:
            raise RefusedInput(f"{self.folder} has no batch {batch_id!r}.")
        return version

    def _publish(self, version: Version) -> None:
        if version.batch is not None:
            claim_path = f"{self._claims_folder(version.batch)}/{version.number}"
            if not files.exists(self.spark, claim_path):
                files.write_text(self.spark, claim_path, "")
        with files.draft_folder(self.spark, f"{self.folder}/versions") as staging_dir:
            files.write_text(
                self.spark, f"{staging_dir}/version.json", json.dumps(asdict(version))
            )
            if not self._is_free(version.number):
                raise ConcurrentCommit(
                    f"{self.folder} changed during this merge; offer it again."
                )
            files.rename(
                self.spark,
                f"{staging_dir}/version.json",
                self._version_file(version.number),
            )


def sum_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by the key columns and sum all other columns."""
    return df.groupBy(*key_cols).agg(
        *sum_columns(*(name for name in df.columns if name not in key_cols))
    )


def get_latest_records(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the record with the highest ``step`` for each key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), "step").alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*")


def merge_by_sum(*key_cols: str) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""
    return lambda existing_df, changes_df: sum_by_key(
        existing_df.unionByName(changes_df), *key_cols
    )


def merge_by_latest(*key_cols: str) -> MergeFunction:
    """Return a merge function that keeps the record with the highest ``step`` per key."""
    return lambda existing_df, changes_df: get_latest_records(
        existing_df.unionByName(changes_df), *key_cols
    )


def merge_by_upsert(*key_cols: str) -> MergeFunction:
    """Return a merge function that upserts a batch, replacing all existing rows with its keys."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(*key_cols).distinct()
        return existing_df.join(
            changed_keys_df, list(key_cols), "left_anti"
        ).unionByName(changes_df)

    return upsert
