"""Versioned tables that support overwrites and upserts with concurrent readers.

Each write goes to a new ``version=N`` directory and becomes visible only once marked complete, so an
interrupted write has no effect and is safe to retry. A table supports one writer at a time. The
writer deletes only the superseded versions it wrote itself, never pre-existing data.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.session import listing_defaults, settings, get_shuffle_partitions
from shelfpulse.storage.files import Location
from shelfpulse.storage.parquet import (
    SUCCESS_MARKER,
    create_local_df,
    write_with_success_marker,
)

MANIFEST = "_manifest.json"
HASH_BUCKETS = 8
# A version qualifies for compaction once newer changes total at least this fraction of its size.
COMPACTION_RATIO = 1 / 4
BYTES_PER_TASK = 64 * 2**20

VersionChain = list[tuple[int, int]]
"""The ``(version, size_bytes)`` pairs holding a partition's current rows, oldest first."""


def _numbers(path: str) -> list[int]:
    return [int(part.split("=")[1]) for part in path.split("/") if "=" in part]


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._own_versions: list[int] = []
        self._last_version: int | None = None

    def _folder(self, version: int) -> Location:
        return self._root / f"version={version}"

    def _newest_first(self) -> list[int]:
        return sorted(
            (_numbers(path)[0] for path in self._root.glob("version=*")), reverse=True
        )

    def _complete_versions(self) -> Iterator[int]:
        """Iterate over committed versions, newest first, checking success markers lazily."""
        return (
            version
            for version in self._newest_first()
            if (self._folder(version) / SUCCESS_MARKER).exists()
        )

    def _write_version(self, df: DataFrame, *partition_columns: str) -> int:
        if self._last_version is None:
            self._last_version = max(self._newest_first(), default=0)
        self._last_version += 1
        write_with_success_marker(
            df, self._folder(self._last_version).path, *partition_columns
        )
        self._own_versions.append(self._last_version)
        return self._last_version


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on each write, such as a list served to a dashboard."""

    KEPT_VERSIONS = 3

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write_version(df)
        while len(self._own_versions) > self.KEPT_VERSIONS:
            self._folder(self._own_versions.pop(0)).discard()

    def clear(self) -> None:
        """Truncate the table by writing an empty snapshot."""
        self.replace(create_local_df(self._spark, [], self._schema))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        version = next(self._complete_versions(), None)
        if version is None:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder(version).path)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key.

    An upsert writes only its input rows, and reads deduplicate by key. Rows are partitioned into slices
    by ``slice_by``, an integer expression that must depend only on the key, or by default by key hash.
    Each version stores a manifest of the live versions, so no batch has to list the table's history.

    A partition's newer versions are compacted once it has ``fold_after`` versions, or has been idle for
    that many table versions. How many versions are compacted depends on the size of the changes.

    For duplicate keys, the row with the smallest ``precedence`` value is kept. By default that is
    the most recently upserted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        slice_by: Column | None = None,
        precedence: Column | None = None,
        fold_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._is_hashed = slice_by is None
        self._slice_by = (
            F.pmod(F.xxhash64(*keys), F.lit(HASH_BUCKETS))
            if self._is_hashed
            else slice_by
        )
        self._precedence = precedence
        self._fold_after = fold_after
        self._written_manifest: dict[int, VersionChain] | None = None

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones according to precedence. Keys must be unique in ``df``."""
        # Repartition hash-bucketed tables; otherwise every task would write a file to every bucket.
        self._commit(
            df,
            (
                ceil(get_shuffle_partitions(self._spark) / HASH_BUCKETS)
                if self._is_hashed
                else None
            ),
            {},
        )
        manifest = self._manifest()
        if to_compact := self._due_folds(manifest):
            max_partition_bytes = max(
                sum(size for _, size in chain) for chain in to_compact.values()
            )
            self._commit(
                self._winners(to_compact),
                ceil(max_partition_bytes / BYTES_PER_TASK),
                to_compact,
            )
            # Retain the versions just superseded until the next compaction, for in-flight readers.
            retained = {
                self._last_version,
                *(version for chain in manifest.values() for version, _ in chain),
            }
            for version in set(self._own_versions) - retained:
                self._folder(version).discard()
                self._own_versions.remove(version)

    def read(self, last_slices: int | None = None) -> DataFrame:
        """Read the current rows from all partitions, or only the ``last_slices`` highest-numbered ones."""
        return self._winners(
            dict(sorted(self._manifest().items(), reverse=True)[:last_slices])
        )

    def _commit(
        self,
        df: DataFrame,
        tasks_per_partition: int | None,
        replaced: dict[int, VersionChain],
    ) -> None:
        """Commit ``df`` as a new version that supersedes the ``replaced`` versions."""
        retained = {
            key: chain[: len(chain) - len(replaced.get(key, []))]
            for key, chain in self._manifest().items()
        }
        df = df.withColumn("slice", self._slice_by)
        if tasks_per_partition:
            df = df.repartition(
                "slice", F.pmod(F.hash(*self._keys), F.lit(tasks_per_partition))
            )
        version = self._write_version(df, "slice")
        manifest = self._with_version(retained, version)
        (self._folder(version) / MANIFEST).remember(lambda: list(manifest.items()))
        self._written_manifest = manifest

    def _manifest(self) -> dict[int, VersionChain]:
        """Return each partition's version chain, recovering committed versions that a crash left without a manifest."""
        if self._written_manifest is not None:
            return self._written_manifest
        manifest, untracked_versions = {}, []
        for version in self._complete_versions():
            if (manifest_file := self._folder(version) / MANIFEST).exists():
                manifest = dict(json.loads(manifest_file.read()))
                break
            untracked_versions.append(version)
        return reduce(self._with_version, reversed(untracked_versions), manifest)

    def _with_version(
        self, manifest: dict[int, VersionChain], version: int
    ) -> dict[int, VersionChain]:
        sizes = Counter()
        for path, size in self._folder(version).sizes("slice=*/*.parquet").items():
            sizes[_numbers(path)[0]] += size
        return manifest | {
            key: [*manifest.get(key, []), (version, size)]
            for key, size in sizes.items()
        }

    def _due_folds(self, manifest: dict[int, VersionChain]) -> dict[int, VersionChain]:
        """Select the chain suffixes to compact now. Eligible partitions are staggered, longest chain first."""
        candidates = {}
        for key, chain in sorted(manifest.items(), key=lambda entry: -len(entry[1])):
            sizes, at_version_limit = [size for _, size in chain], len(
                chain
            ) >= self._fold_after
            start_indices = [
                i
                for i in range(len(chain) - 1)
                if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * sizes[i]
            ]
            if at_version_limit or (
                start_indices and self._last_version - chain[-1][0] >= self._fold_after
            ):
                candidates[key] = chain[min(start_indices, default=-2) :]
        return dict(list(candidates.items())[: ceil(len(candidates) / 4)])

    def _winners(self, manifest: dict[int, VersionChain]) -> DataFrame:
        """Deduplicate by key according to precedence. Single-version partitions are unique and skip the shuffle."""
        dfs = []
        if single_version := {
            key: chain for key, chain in manifest.items() if len(chain) == 1
        }:
            dfs.append(self._stored(single_version).drop("version"))
        if multi_version := {
            key: chain for key, chain in manifest.items() if len(chain) > 1
        }:
            df = self._stored(multi_version)
            columns = df.drop("version").columns
            precedence = (
                -F.col("version") if self._precedence is None else self._precedence
            )
            agg_exprs = [
                F.min_by(name, precedence).alias(name)
                for name in columns
                if name not in self._keys
            ]
            dfs.append(df.groupBy(*self._keys).agg(*agg_exprs).select(*columns))
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_local_df(self._spark, [], self._schema)
        )

    def _stored(self, manifest: dict[int, VersionChain]) -> DataFrame:
        """Read all rows of the given partitions and versions, including the ``version`` column."""
        paths = [
            f"{self._root.path}/version={version}/slice={key}"
            for key, chain in manifest.items()
            for version, _ in chain
        ]
        reader = self._spark.read.schema(
            f"{self._schema}, version bigint, slice bigint"
        )
        with settings(self._spark, listing_defaults(self._spark)):
            return (
                reader.option("basePath", self._root.path).parquet(*paths).drop("slice")
            )
