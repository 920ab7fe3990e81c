"""File-based tables with atomic commits.

A load writes its rows to a new ``_load=ID`` directory, validates them, and then commits a small
manifest of the directories that make up the table. Readers use the latest manifest, so they never see
a partial load, and a job can read the table it is overwriting. Each load directory uses Spark's
standard layout. Committed files are immutable, and a table supports one writer at a time.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from quayline.operators.conform import conform_to_schema, quoted, to_storage_schema
from quayline.sources.folders import Folder, new_work_folder

logger = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    schema: dict | None
    partition_by: str | None
    number: int = 0
    folders: dict[str, str | None] = field(default_factory=dict)
    unique_by: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A Parquet table at ``path``. A missing table reads as empty and its first load creates it.

    ``partition_by`` is a low-cardinality column or SQL expression, such as a date. Loads rewrite
    only the affected partitions, and filters on a partition column benefit from partition pruning.
    Once the table exists, its stored schema and partitioning take precedence over these arguments.

    Every load accepts ``notes``: small JSON metadata values committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ):
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.spark = spark
        self._folder = Folder(spark, path)
        self._declared = self._known = _Manifest(
            schema and schema.jsonValue(), partition_by
        )
        self._is_pinned = False

    def pinned(self) -> Self:
        """Return a snapshot of the current version for a single read-modify-write load.

        Reads ignore later commits, and the load fails if another was committed after the snapshot.
        """
        return self._as_of(self._listing())

    def unpinned(self) -> Self:
        """Return a handle to the same table that tracks the latest version."""
        table = copy.copy(self)
        table._is_pinned = False
        return table

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def schema(self) -> StructType:
        """The declared schema, including column length limits and defaults."""
        if (schema := self._listing().schema) is None:
            raise FileNotFoundError(
                f"no table at {self.path}, and no schema to create one with"
            )
        return StructType.fromJson(schema)

    @property
    def partition_by(self) -> str | None:
        return self._listing().partition_by

    @property
    def folders(self) -> dict[str, str | None]:
        """A mapping from each data directory to its partition value, or None if it is unpartitioned."""
        return self._listing().folders

    @property
    def unique_by(self) -> list[str]:
        return self._listing().unique_by

    @property
    def notes(self) -> dict:
        return self._listing().notes

    def exists(self) -> bool:
        return self._listing().number > 0

    def is_partitioned(self) -> bool:
        """Return whether all data is partitioned. Files added by ``adopt`` are not, until rewritten."""
        return bool(self.partition_by) and None not in self.folders.values()

    def is_unique_by(self, keys: Sequence[str]) -> bool:
        """Return whether the table is known to contain at most one row per key."""
        return not self.folders or self.unique_by == list(keys)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later loads don't affect it."""
        snapshot = self.pinned()
        return snapshot._read_folders(snapshot._folders_of(partitions))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            partition for (partition,) in df.select(self._label()).distinct().collect()
        ]

    def create_if_missing(self) -> Self:
        if not self.exists():
            self._publish(self._declared)
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Create the table from existing Parquet data without copying or ever modifying it."""
        self._publish(
            replace(
                self._declared, folders={Folder(self.spark, parquet_path).path: None}
            )
        )
        return self

    def append(self, df: DataFrame, *, notes: Mapping | None = None) -> None:
        """Append ``df`` to the table. If it is empty, only ``notes`` is committed."""
        self.pinned()._load(df, notes=notes)

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        checks: Sequence[Check] = (),
        unique_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table, or only ``partitions``, with ``df``, keeping the table definition.

        Each check receives the written rows and can abort the load by raising. By passing ``unique_by``,
        the caller guarantees that the whole table has one row per key after the load.
        """
        snapshot = self.pinned()
        replaced_dirs = snapshot._folders_of(partitions)
        retained_dirs = {
            path: partition
            for path, partition in snapshot.folders.items()
            if path not in replaced_dirs
        }
        self._as_of(replace(snapshot._known, folders=retained_dirs))._load(
            df, checks, unique_by, notes
        )

    def recreate(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        partition_by: str | None = None,
        *,
        notes: Mapping | None = None,
    ) -> None:
        """Replace both the table definition and its data. The schema defaults to that of ``df``."""
        manifest = _Manifest(
            (schema or df.schema).jsonValue(), partition_by, self._listing().number
        )
        self._as_of(manifest)._load(df, notes=notes)

    def _as_of(self, manifest: _Manifest) -> Self:
        snapshot = copy.copy(self)
        snapshot._known, snapshot._is_pinned = manifest, True
        return snapshot

    def _listing(self) -> _Manifest:
        """Return the latest manifest, or the pinned one for a snapshot.

        The directory is listed only if no version is cached or the cached version no longer exists.
        """
        if self._is_pinned:
            return self._known
        version = self._known.number
        if not (version and self._folder.has(_manifest_name(version))):
            version = int(
                (self._folder.last_name("_published/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        while self._folder.has(_manifest_name(version + 1)):
            version += 1
        if version != self._known.number:
            manifest_json = version and self._folder.read_text(_manifest_name(version))
            self._known = (
                _Manifest(**json.loads(manifest_json))
                if manifest_json
                else self._declared
            )
        return self._known

    def _publish(self, manifest: _Manifest) -> None:
        """Commit ``manifest`` as the next version. Fails if another writer committed since it was read."""
        manifest = replace(
            manifest,
            schema=self._as_of(manifest).schema.jsonValue(),
            number=manifest.number + 1,
        )
        self._folder.create_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        logger.info("published load %d of %s", manifest.number, self.path)

    def _load(
        self,
        df: DataFrame,
        checks: Sequence[Check] = (),
        unique_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> str:
        """Write, validate and commit ``df`` on top of a snapshot; return the new directory's name."""
        load_dir = f"_load={uuid.uuid4().hex}"
        try:
            written_dirs = self._write_folders(
                conform_to_schema(df, self.schema), load_dir
            )
            for check in checks:
                check(self._read_folders(written_dirs))
        except Exception:
            self._folder.remove(load_dir)
            raise
        if not written_dirs:
            self._folder.remove(load_dir)
        notes = {**self.notes, **(notes or {})}
        self._publish(
            replace(
                self._known,
                folders=self.folders | written_dirs,
                unique_by=[*unique_by],
                notes=notes,
            )
        )
        return load_dir

    def _folders_of(self, partitions: Collection[str] | None) -> dict[str, str | None]:
        if partitions is None:
            return self.folders
        if None in self.folders.values():
            raise ValueError(f"{self.path} is not divided into partitions")
        selected_partitions = set(partitions)
        return {
            path: partition
            for path, partition in self.folders.items()
            if partition in selected_partitions
        }

    def _label(self) -> Column:
        return expr(
            f"coalesce(nullif(CAST({self.partition_by} AS STRING), ''), '{NULL_PARTITION}')"
        )

    def _partition_column(self) -> str:
        """Return the partition column name. Partitioning by an expression uses a hidden column."""
        return (
            self.partition_by
            if self.partition_by in self.schema.names
            else "_partition"
        )

    def _file_schema(self, is_partitioned: bool) -> StructType:
        schema = to_storage_schema(self.schema)
        for name in ("_load", self._partition_column()) if is_partitioned else ():
            schema = schema if name in schema.names else schema.add(name, "string")
        return schema

    def _write_folders(self, df: DataFrame, load_dir: str) -> dict[str, str | None]:
        path = f"{self.path}/{load_dir}"
        column = self._partition_column()
        if self.partition_by is None:
            self._save(df.write, path)
            return (
                {}
                if self.folders and self._read_folders({path: None}).isEmpty()
                else {path: None}
            )
        # Reject empty-string partition values, which Spark would read back as null.
        non_empty_expr = f"IF(CAST({column} AS STRING) = '', raise_error('{column} must not be empty'), {column})"
        output_df = df.withColumn(
            column,
            expr(non_empty_expr) if column == self.partition_by else self._label(),
        )
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        self._save(output_df.hint("rebalance", column).write.partitionBy(column), path)
        return {
            directory: unquote(directory.rpartition("=")[2])
            for directory in self._folder.find(f"{load_dir}/*=*")
        }

    def _read_folders(self, data_dirs: Mapping[str, str | None]) -> DataFrame:
        schema = to_storage_schema(self.schema)
        scans = []
        if unpartitioned_paths := [
            path for path, partition in data_dirs.items() if partition is None
        ]:
            scans.append(
                self._scan(self.spark.read.schema(schema), unpartitioned_paths)
            )
        if partitioned_paths := [
            path for path, partition in data_dirs.items() if partition is not None
        ]:
            reader = self.spark.read.schema(self._file_schema(True)).option(
                "basePath", self.path
            )
            scans.append(
                self._scan(reader, partitioned_paths).selectExpr(
                    *map(quoted, schema.names)
                )
            )
        if not scans:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return scans[0].union(scans[1]) if len(scans) > 1 else scans[0]

    def _save(self, writer, path: str) -> None:
        writer.parquet(path)

    def _scan(self, reader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


def create_work_table(spark: SparkSession, prefix: str) -> Table:
    """Return a new table in the shared work directory. Call ``recreate`` to define its schema."""
    return Table(spark, new_work_folder(spark, prefix))


def _manifest_name(version: int) -> str:
    return f"_published/{version:010}.json"
