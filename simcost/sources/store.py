"""Versioned tables with atomic partition overwrites.

Each write goes to a new folder, then commits a small manifest that maps each partition to the
folder containing its current rows::

    <root>/version=2/attempt=<id>/supplier=WL/month=2014-03-01/part-...
    <root>/_manifests/000000002.json

A failed write leaves the table unchanged, and a committed partition can be empty. Nothing is ever
deleted: earlier versions remain as an audit trail until a retention policy removes them. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from simcost.files import Folder
from simcost.sources.formats import READ_OPTIONS, WRITE_OPTIONS

# The values of a table's partition columns, such as ("WL", date(2014, 3, 1)).
Partition = tuple


class ManifestLog:
    """A log of versioned table manifests. The highest version is the current one."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def latest(self) -> dict:
        """Return the current manifest, with `version` 0 if nothing has been committed."""
        file_name = self._folder.last("_manifests/[0-9]*.json")
        return (
            json.loads(self._folder.read_text(f"_manifests/{file_name}"))
            if file_name
            else {"version": 0}
        )

    def commit(self, manifest: dict) -> None:
        path = f"_manifests/{manifest['version']:09d}.json"
        self._folder.create_text(path, json.dumps(manifest, indent=1))

    def attempts_without(self, folders: Iterable[str]) -> list[str]:
        """Return the paths of write attempts that contain none of `folders`."""
        referenced = {"/".join(folder.split("/")[:2]) for folder in folders}
        attempts = self._folder.glob("version=*/attempt=*")
        return [
            f"{self._folder.path}/{attempt}"
            for attempt in attempts
            if attempt not in referenced
        ]

    @staticmethod
    def new_attempt(version: int) -> str:
        """Generate a unique path that avoids collisions with failed attempts at this version."""
        return f"version={version}/attempt={uuid4().hex[:12]}"


class SavedTable:
    """A versioned table under `root`. Without `partition_cols`, each write is a full overwrite.

    `compression` sets the codec for new files. Existing files are readable regardless of codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_cols: Sequence[str] = (),
        fmt: str = "parquet",
        compression: str | None = None,
    ) -> None:
        if fmt not in WRITE_OPTIONS:
            raise ValueError(
                f"Unknown format {fmt!r}. Choose from {', '.join(WRITE_OPTIONS)}."
            )
        self._spark = spark
        self._folder = Folder(spark, root)
        self._manifests = ManifestLog(self._folder)
        self._keys = list(partition_cols)
        self._format = fmt
        self._options = {"compression": compression} if compression else {}

    def version(self) -> int:
        """Return the current table version, which is the number of commits so far."""
        return self._manifests.latest()["version"]

    def exists(self) -> bool:
        return self.version() > 0

    def schema(self) -> StructType:
        return StructType.fromJson(self._manifests.latest()["schema"])

    def partitions(self) -> dict[Partition, str | None]:
        """Map each committed partition to its folder, or to None if it has no files."""
        manifest = self._manifests.latest()
        return {
            partition: self._path(entry) for partition, entry in self._entries(manifest)
        }

    def versions(self) -> dict[Partition, int]:
        """Map each committed partition to the table version that last overwrote it."""
        manifest = self._manifests.latest()
        return {
            partition: entry["version"] for partition, entry in self._entries(manifest)
        }

    def notes(self) -> dict[Partition, dict]:
        """Map each committed partition to the metadata recorded by its latest write."""
        manifest = self._manifests.latest()
        return {
            partition: entry.get("note", {})
            for partition, entry in self._entries(manifest)
        }

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        partition_metadata: Mapping[Partition, dict] | None = None,
    ) -> SavedTable:
        """Overwrite the partitions present in `df`, and commit any other `partitions` as empty.

        `df` is written as is; repartition or sort it first to control file count and row order.
        `partition_metadata` is committed atomically with the partitions it describes.
        """
        manifest = self._manifests.latest()
        version = manifest["version"] + 1
        attempt = ManifestLog.new_attempt(version)
        writer = df.write.format(self._format).options(**WRITE_OPTIONS[self._format])
        writer.partitionBy(*self._keys).save(
            f"{self._folder.path}/{attempt}", **self._options
        )

        written_paths = self._folder.glob(
            attempt + "".join(f"/{key}=*" for key in self._keys)
        )
        folders = {path.removeprefix(attempt): path for path in written_paths}
        for empty_subfolder in {self._subfolder(p) for p in partitions} - set(folders):
            folders[empty_subfolder] = self._write_empty(
                attempt + empty_subfolder, df.columns
            )
        new_entries = {
            name: {"version": version, "folder": path} for name, path in folders.items()
        }
        for partition, metadata in (partition_metadata or {}).items():
            new_entries[self._subfolder(partition)]["note"] = metadata
        self._manifests.commit(
            {
                "version": version,
                "schema": df.schema.toNullable().jsonValue(),
                "partitions": {**manifest.get("partitions", {}), **new_entries},
            }
        )
        return self

    def withdraw(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the manifest without deleting their files."""
        manifest = self._manifests.latest()
        dropped_subfolders = {self._subfolder(p) for p in partitions} & set(
            manifest.get("partitions", {})
        )
        if dropped_subfolders:
            remaining_entries = {
                k: v
                for k, v in manifest["partitions"].items()
                if k not in dropped_subfolders
            }
            self._manifests.commit(
                {
                    **manifest,
                    "version": manifest["version"] + 1,
                    "partitions": remaining_entries,
                }
            )

    def read(
        self,
        version_column: str | None = None,
        file_column: str | None = None,
        only: Iterable[Partition] | None = None,
        as_text: bool = False,
    ) -> DataFrame:
        """Read the current table version, optionally restricted to the partitions in `only`.

        Later writes do not affect the returned DataFrame. `version_column` and `file_column` name
        optional columns for each row's write version and source file. With `as_text`, the
        non-partition columns of a CSV table are read as raw strings.
        """
        manifest = self._manifests.latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"Nothing has been saved in {self._folder.path}")
        schema = StructType.fromJson(manifest["schema"])
        if as_text:
            schema = StructType(
                [
                    f if f.name in self._keys else StructField(f.name, StringType())
                    for f in schema
                ]
            )
        columns = [f"`{name}`" for name in schema.names]
        if version_column:
            columns.append(f"version AS {version_column}")
        schema = schema.add("version", "integer").add("attempt", "string")

        entries = manifest["partitions"]
        subfolders = entries if only is None else map(self._subfolder, only)
        folders = [
            self._path(entries[name]) for name in subfolders if entries[name]["folder"]
        ]
        if file_column:
            file_name = "_metadata.file_name" if folders else "string(NULL)"
            columns.append(f"{file_name} AS {file_column}")
        if folders:
            reader = self._spark.read.format(self._format).options(
                **READ_OPTIONS[self._format]
            )
            df = (
                reader.schema(schema)
                .option("basePath", self._folder.path)
                .load(folders)
            )
        else:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            df = self._spark.range(0).select(*null_cols)
        return df.selectExpr(*columns)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write folders, safe to delete while no job uses the table."""
        entries = self._manifests.latest().get("partitions", {}).values()
        return self._manifests.attempts_without(
            e["folder"] for e in entries if e["folder"]
        )

    def _write_empty(self, folder: str, columns: list[str]) -> str | None:
        """Write a header-only file for an empty CSV partition, since users open these directly."""
        if self._format != "csv":
            return None
        header = ",".join(column for column in columns if column not in self._keys)
        self._folder.create_text(f"{folder}/part-00000.csv", header + "\n")
        return folder

    def _subfolder(self, partition: Partition) -> str:
        return "".join(f"/{k}={v}" for k, v in zip(self._keys, partition, strict=True))

    def _path(self, entry: dict) -> str | None:
        return entry["folder"] and f"{self._folder.path}/{entry['folder']}"

    def _entries(self, manifest: dict) -> Iterator[tuple[Partition, dict]]:
        if not manifest["version"]:
            return
        schema = StructType.fromJson(manifest["schema"])

        def parse_partition_value(segment: str) -> str | date:
            key, _, text = segment.partition("=")
            return (
                date.fromisoformat(text)
                if schema[key].dataType == DateType()
                else unquote(text)
            )

        for subfolder, entry in manifest["partitions"].items():
            yield tuple(map(parse_partition_value, subfolder.split("/")[1:])), entry
