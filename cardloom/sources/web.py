"""Fetch a column of URLs over HTTP on the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

HTTP_OK = 200
TIMEOUT_SECONDS = 10
MAX_CONCURRENT_REQUESTS_PER_TASK = 4
RESPONSES_PER_BATCH = 64

# Maps a URL to (HTTP status, body). The status is None if no response was received.
UrlFetcher = Callable[[str], tuple[int | None, bytes | None]]


def http_get(url: str) -> tuple[int | None, bytes | None]:
    """Send a GET request and return (status, body) without raising on failure.

    The body is None unless the status is 200. URLs come from the input data, so only HTTP(S) is
    allowed; other schemes could expose an executor's local files.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        with request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, (
                response.read() if response.status == HTTP_OK else None
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def fetch_urls(df: DataFrame, get: UrlFetcher = http_get) -> DataFrame:
    """Fetch each row's ``url`` and add ``status`` and ``content`` columns.

    Every action on the result repeats the requests, so write or checkpoint it before reuse.
    """
    schema = (
        StructType(list(df.schema)).add("status", "integer").add("content", "binary")
    )
    return df.mapInArrow(partial(_fetch_batches, get), schema)


def _fetch_batches(
    get: UrlFetcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                chunk = batch.slice(start, RESPONSES_PER_BATCH)
                statuses, contents = zip(*pool.map(get, chunk["url"].to_pylist()))
                chunk = chunk.append_column("status", pa.array(statuses, pa.int32()))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
