"""A landing zone that stores each raw payload unmodified, in a file named after its id."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from quayline.sources.folders import Folder


class LandingFolder:
    """Files of one type, sharded by id across ``shards`` subdirectories to keep listings short."""

    def __init__(self, spark: SparkSession, path: str, suffix: str, shards: int = 16):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._suffix = suffix
        self._shards = shards

    def land(self, payloads_df: DataFrame, id_column: str) -> None:
        """Write each non-null ``body`` to its own file from the executors, encoding text as UTF-8.

        Spark's text writer would append a newline and generate its own file names. Each file is written
        to a temporary path and then renamed, so task retries don't produce partial or duplicate files.
        """
        base_url = self._url()

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = open_storage(base_url)
            for batch in batches:
                names = batch["name"].to_pylist()
                for shard in {name.partition("/")[0] for name in names}:
                    filesystem.create_dir(f"{base_path}/{shard}")
                for name, content in zip(names, batch["content"]):
                    temp_path = f"{base_path}/{name}.{uuid.uuid4().hex}.draft"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(content.as_buffer())
                    filesystem.move(temp_path, f"{base_path}/{name}")
                yield batch.select(["name"])

        files_df = payloads_df.filter("body IS NOT NULL").select(
            self._name(id_column).alias("name"),
            col("body").cast("binary").alias("content"),
        )
        files_df.mapInArrow(write_batches, "name STRING").write.format("noop").mode(
            "append"
        ).save()

    def read(self, id_column: str) -> DataFrame:
        """Return one ``(id_column, body)`` row per file. Spark skips empty files."""
        if self._folder.last_name("*") is None:
            return self.spark.range(0).selectExpr(f"id AS {id_column}", "'' AS body")
        files_df = self.spark.read.load(
            self._folder.path,
            format="binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{self._suffix}",
        )
        file_id = substring_index(substring_index("path", "/", -1), ".", 1).cast(
            "bigint"
        )
        return files_df.select(
            file_id.alias(id_column), col("content").cast("string").alias("body")
        )

    def address(self, id_column: str) -> Column:
        """Return the file URL for each id, whether or not the file exists."""
        return concat(lit(f"{self._url()}/"), self._name(id_column))

    def _name(self, id_column: str) -> Column:
        shard = pmod(xxhash64(id_column), lit(self._shards))
        return concat(format_string("%d/%d", shard, id_column), lit(self._suffix))

    def _url(self) -> str:
        return quote(self._folder.path, safe=":/@")


def open_storage(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to a filesystem and path on a Python worker. Arrow uses ``s3`` for Hadoop's ``s3a``."""
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
