"""Tables that can be queried by name in SQL, such as ``mart.nps``."""

import hashlib
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayline.operators.conform import quoted
from quayline.operators.user_code import snapshot_query
from quayline.sources.folders import Folder
from quayline.sources.tables import NULL_PARTITION, Table

_TABLE_NAME_PATTERN = re.compile(r"([a-z]\w*\.)?[a-z]\w*", re.ASCII)


class Warehouse:
    """A directory that stores table ``schema.name`` at ``schema/name`` and unqualified ``name`` at ``name``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ) -> "NamedTable":
        name = name.lower()
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not of the form name or schema.name")
        return NamedTable(
            name,
            self.spark,
            f"{self._folder.path}/{name.replace('.', '/')}",
            schema,
            partition_by,
        )

    def names(self) -> list[str]:
        manifest_dirs = self._folder.find("*/_published") + self._folder.find(
            "[a-z]*/[a-z]*/_published"
        )
        paths = (
            path.removeprefix(f"{self._folder.path}/").removesuffix("/_published")
            for path in manifest_dirs
        )
        return sorted(
            filter(
                _TABLE_NAME_PATTERN.fullmatch,
                (path.replace("/", ".") for path in paths if "." not in path),
            )
        )

    def announce(self, query: str) -> None:
        """Refresh the views ``query`` may reference, since another process may have updated their tables."""
        tokens = set(re.findall(r"\w+", query.lower()))
        for name in self.names():
            if tokens.issuperset(name.split(".")):
                self.table(name).announce()

    def store_query(
        self, query: str, name: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Atomically replace the table ``name`` with the query result and return the committed rows."""
        parameters = parameters or {}
        self.announce(" ".join([query, *map(str, parameters.values())]))
        return snapshot_query(query, parameters, self.table(name))


class NamedTable(Table):
    """A table that refreshes its view in the Spark catalog on every commit.

    With a metastore, the view persists across sessions. An unqualified name creates a temporary view.
    """

    def __init__(self, name: str, *table_args):
        super().__init__(*table_args)
        self.name = name

    def announce(self) -> None:
        snapshot = self.pinned()
        schema, _, table_name = self.name.rpartition(".")
        if not schema:
            snapshot.read().createOrReplaceTempView(quoted(self.name))
            return
        sql = self.spark.sql
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_quote_sql_literal(self.path.rpartition('/')[0])}"
        )
        existing_tables = sql(
            f"SHOW TABLES IN {quoted(schema)} LIKE '_{table_name}__files_*'"
        ).collect()
        selects = dict(snapshot._scans(f"{quoted(schema)}._{table_name}__files_"))
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in snapshot._read_folders({}).dtypes
        ]
        view_query = (
            " UNION ALL ".join(selects.values())
            or f"SELECT {', '.join(null_columns)} WHERE false"
        )
        sql(
            f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(table_name)} AS {view_query}"
        )
        for name in {
            f"{quoted(schema)}.{row.tableName}" for row in existing_tables
        } - selects.keys():
            sql(f"DROP TABLE {name}")

    def _publish(self, manifest) -> None:
        super()._publish(manifest)
        self._as_of(manifest).announce()

    def _scans(self, prefix: str) -> list[tuple[str, str]]:
        """Register external tables over the data directories and return ``(name, query)`` pairs.

        Each query selects only committed rows. The external tables just provide the schema for the
        view, so dropping one does not delete any files.
        """
        columns = ", ".join(map(quoted, self.schema.names))

        def register_external_table(
            path: str, is_partitioned: bool, condition: str = "true"
        ) -> tuple[str, str]:
            name = prefix + hashlib.sha256(path.encode()).hexdigest()[:16]
            options = {"basePath": self.path} if is_partitioned else {}
            if not self.spark.catalog.tableExists(name):
                self.spark.catalog.createTable(
                    name, path, "parquet", self._file_schema(is_partitioned), **options
                )
            return name, f"SELECT {columns} FROM {name} WHERE {condition}"

        scans = [
            register_external_table(path, False)
            for path, partition in self.folders.items()
            if partition is None
        ]
        load_partitions = [
            (path.split("/")[-2], partition)
            for path, partition in self.folders.items()
            if partition is not None
        ]
        if load_partitions:
            load_dirs = ",".join(sorted({load_dir for load_dir, _ in load_partitions}))
            key_expr = f"concat('_load=', _load, coalesce(string({self._partition_column()}), '{NULL_PARTITION}'))"
            committed_keys = ", ".join(
                _quote_sql_literal(load_dir + partition)
                for load_dir, partition in load_partitions
            )
            scans.append(
                register_external_table(
                    f"{self.path}/{{{load_dirs}}}",
                    True,
                    f"{key_expr} IN ({committed_keys})",
                )
            )
        return scans


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
