"""Download the URLs in a DataFrame in parallel on the executors."""

import codecs
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from email.utils import collapse_rfc2231_value
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayline.sources.landing import open_storage

_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings. At most ``tasks * threads`` requests run at once.

    ``tasks`` defaults to the cluster's parallelism. Only timeouts, connection errors and the HTTP
    statuses 429 and 5xx are retried.
    """

    timeout_seconds: float = 30
    retries: int = 1
    retry_delay_seconds: float = 1
    tasks: int | None = None
    threads: int = 4


class _FetchResult(NamedTuple):
    body: str | None = None
    error: str | None = None
    charset: str | None = None
    byte_count: int | None = None


class Stalled(Exception):
    """A download hung and could not be cancelled. Not retried, to avoid accumulating blocked threads."""


def fetch_documents(
    requests_df: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch each URL, replacing ``url`` with ``body``, ``error``, ``charset`` and ``byte_count``.

    Content is decoded with the charset declared by the server, falling back to the request's
    ``charset`` column, and each invalid byte is replaced with U+FFFD. If neither is set, the content
    must be valid UTF-8. Byte order marks and line endings are preserved.

    Supports HTTP, HTTPS and shared storage URLs. Errors report only the failure type, since a URL may
    contain an API key. Every action on the result repeats the downloads, so save it before use.
    """
    if "charset" not in requests_df.columns:
        requests_df = requests_df.withColumn("charset", lit(None).cast("string"))
    result_fields = [
        StructField(name, LongType() if name == "byte_count" else StringType())
        for name in _FetchResult._fields
    ]
    arrow_fields = list(to_arrow_schema(StructType(result_fields)))

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                # Yield results in small chunks: a whole batch of downloads may not fit in memory.
                for start in range(0, len(batch), 16 * policy.threads):
                    chunk = batch.slice(start, 16 * policy.threads)
                    urls, charsets = (
                        chunk["url"].to_pylist(),
                        chunk["charset"].to_pylist(),
                    )
                    results = pool.map(
                        lambda url, charset: _fetch(url, policy, charset),
                        urls,
                        charsets,
                    )
                    chunk = chunk.drop_columns(["url", "charset"])
                    for field, values in zip(arrow_fields, zip(*results)):
                        chunk = chunk.append_column(field, pa.array(values, field.type))
                    yield chunk

    schema = StructType([*requests_df.drop("url", "charset").schema, *result_fields])
    num_tasks = policy.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(num_tasks).mapInArrow(fetch_batches, schema)


def fetch_text(
    requests_df: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Like ``fetch_documents``, but without the ``charset`` and ``byte_count`` columns."""
    return fetch_documents(requests_df, policy).drop("charset", "byte_count")


def _fetch(
    url: str | None, policy: FetchPolicy, charset: str | None = None
) -> _FetchResult:
    if url is None:
        return _FetchResult(error="no address")
    for retries_left in range(policy.retries, -1, -1):
        try:
            content, server_charset = _download_with_timeout(
                url, policy.timeout_seconds
            )
            return _FetchResult(
                _decode_content(content, server_charset or charset),
                None,
                server_charset or charset,
                len(content),
            )
        except urllib.error.HTTPError as exc:
            error, is_retryable = f"HTTP {exc.code}", exc.code == 429 or exc.code >= 500
            exc.close()
        except Exception as exc:
            error = type(exc).__name__
            is_retryable = isinstance(
                exc, (TimeoutError, ConnectionError, urllib.error.URLError)
            )
        if not (is_retryable and retries_left):
            break
        time.sleep(policy.retry_delay_seconds)
    return _FetchResult(error=error)


def _download_with_timeout(
    url: str, timeout_seconds: float
) -> tuple[bytes, str | None]:
    """Download in a separate thread, since socket timeouts don't cover DNS lookups or hung storage.

    A download normally stops within one socket timeout of its deadline, so wait up to twice the
    timeout before raising ``Stalled``.
    """
    future: Future[tuple[bytes, str | None]] = Future()

    def download() -> None:
        try:
            future.set_result(_download(url, timeout_seconds))
        except Exception as exc:
            future.set_exception(exc)

    threading.Thread(target=download, daemon=True).start()
    if not wait([future], 2 * timeout_seconds).done:
        raise Stalled
    return future.result()


def _download(url: str, timeout_seconds: float) -> tuple[bytes, str | None]:
    """Return the content and its declared charset. Close the stream if ``timeout_seconds`` is exceeded."""
    deadline = time.monotonic() + timeout_seconds
    chunks = []
    if url.lower().startswith(("http://", "https://")):
        stream = urllib.request.urlopen(url, timeout=timeout_seconds)
        read = stream.read1
        charset = collapse_rfc2231_value(stream.headers.get_param("charset", ""))
    else:
        filesystem, path = open_storage(url)
        stream = filesystem.open_input_stream(path, compression=None)
        read, charset = stream.read, None
    with stream:
        while chunk := read(_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError
            chunks.append(chunk)
        # Reading in chunks doesn't raise when a response is shorter than its Content-Length.
        if getattr(stream, "length", None):
            raise ConnectionResetError
    return b"".join(chunks), charset or None


def _decode_content(content: bytes, charset: str | None) -> str:
    if not charset:
        return content.decode()
    codecs.register_error(
        "replace_each", lambda exc: ("�" * (exc.end - exc.start), exc.end)
    )
    # Some codecs produce lone surrogates. Re-encode here so they fail this row, not the whole batch.
    return content.decode(charset, "replace_each").encode().decode()
