"""A Parquet table with atomic upserts, for clusters without a table format that supports MERGE."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.functions.sql import to_ddl, quote, quote_all
from holdfast.operators.frames import union_by_name, derive, summarize
from holdfast.sources.tables import COMPRESSION

_MANIFESTS = "manifests"
_LAYER_PREFIX = "rows-"


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:09d}.json"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base layer and a few delta layers.

    Each write creates a new layer directory and is committed by the next versioned manifest, which lists
    the active layers. Nothing is overwritten, so an interrupted write leaves either the old or the new
    version. An upsert writes only its own rows. Above ``max_layers`` layers, the deltas are compacted into
    one. They are merged into the base only once they reach half its size, so small updates never rewrite a
    large table. ``notes`` is metadata replaced with each commit, which lets a job record what it has applied.

    Concurrent writers are not supported. A writer deletes only stale files that it wrote itself, and
    retains them for one extra commit so that in-flight readers can finish.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], max_layers: int = 8
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_layers = max_layers
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._version() > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._manifest()["notes"]

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._resolve(manifest["layers"], manifest["schema"])

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(
            self._layers(), [self._write(rows)], to_ddl(dict(rows.dtypes)), notes
        )

    def upsert(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them as read back from storage."""
        schema = to_ddl(dict(rows.dtypes))
        existing_layers = self._layers()
        delta_layer = self._write(rows)
        layers = [*existing_layers, delta_layer]
        if len(layers) > self.max_layers:
            layers = self._compact(layers, schema)
        self._commit([*existing_layers, delta_layer], layers, schema, notes)
        return self._resolve([delta_layer], schema)

    def outdated_folders(self) -> list[str]:
        """List unreferenced layer directories left by earlier runs. They are safe to delete while no job uses the table."""
        unreferenced = set(files.list_child_names(self.spark, self.folder)).difference(
            self._layers()
        )
        return [
            files.join(self.folder, name)
            for name in sorted(unreferenced)
            if name.startswith(_LAYER_PREFIX)
        ]

    def _version(self) -> int:
        names = files.list_child_names(self.spark, files.join(self.folder, _MANIFESTS))
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def _manifest(self) -> dict[str, Any]:
        if not (version := self._version()):
            raise FileNotFoundError(f"No rows have been stored in {self.folder} yet")
        return files.read_json(
            self.spark, files.join(self.folder, _manifest_name(version))
        )

    def _layers(self) -> list[str]:
        return self._manifest()["layers"] if self.exists() else []

    def _write(self, rows: DataFrame) -> str:
        layer = f"{_LAYER_PREFIX}{uuid.uuid4().hex}"
        rows.write.parquet(files.join(self.folder, layer), compression=COMPRESSION)
        self._written.add(layer)
        return layer

    def _compact(self, layers: list[str], schema: str) -> list[str]:
        base_size, *delta_sizes = (
            files.get_total_size(self.spark, files.join(self.folder, name))
            for name in layers
        )
        unchanged_layers = layers[:1] if 2 * sum(delta_sizes) < base_size else []
        return [
            *unchanged_layers,
            self._write(self._resolve(layers[len(unchanged_layers) :], schema)),
        ]

    def _commit(
        self,
        retained_layers: list[str],
        layers: list[str],
        schema: str,
        notes: dict[str, Any],
    ) -> None:
        version = self._version()
        previous_manifest = _manifest_name(version)
        new_manifest = _manifest_name(version + 1)
        content = {"schema": schema, "layers": layers, "notes": notes}
        files.write_document(self.spark, files.join(self.folder, new_manifest), content)
        self._written.add(new_manifest)
        for stale_path in self._written - {
            previous_manifest,
            new_manifest,
            *retained_layers,
            *layers,
        }:
            files.remove(self.spark, files.join(self.folder, stale_path))
            self._written.remove(stale_path)

    def _resolve(self, layers: list[str], schema: str) -> DataFrame:
        base_df, *deltas = (
            self.spark.read.schema(schema).parquet(files.join(self.folder, name))
            for name in layers
        )
        if not deltas:
            return base_df
        latest_df = deltas[0]
        if len(deltas) > 1:
            versioned_df = union_by_name(
                derive(delta, _layer=str(i)) for i, delta in enumerate(deltas)
            )
            latest_row = f"max_by(struct({quote_all(base_df.columns)}), _layer)"
            latest_df = summarize(versioned_df, self.keys, _row=latest_row).select(
                "_row.*"
            )
        join_condition = " AND ".join(
            f"old.{quote(key)} <=> new.{quote(key)}" for key in self.keys
        )
        return (
            base_df.alias("old")
            .join(latest_df.alias("new"), F.expr(join_condition), "anti")
            .unionByName(latest_df)
        )
