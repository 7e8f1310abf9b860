"""Transports that fetch responses to feed requests.

A transport is any callable that maps requests to responses. A request has ``ds``, ``run_at``,
``feed``, ``url``, ``indicators``, ``city_name``, ``latitude`` and ``longitude``. Each request
yields one row matching ``RESPONSES_SCHEMA``; its ``response_id`` is null if there is no response.
"""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from aerostrata.sources.tables import RESPONSES_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[DataFrame], DataFrame]
HttpResponse = tuple[int | None, str | None]


def http_get(url: str, timeout: float) -> HttpResponse:
    """Return the status and body of a GET; both are None on timeout, network or decoding errors."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode()
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, at most ``tasks * connections`` concurrently.

    Timeouts, throttling and server errors are retried with exponential backoff.
    """

    tasks: int = 8
    connections: int = 4
    timeout_seconds: float = 30.0
    attempts: int = 3
    pause_seconds: float = 1.0
    get: Callable[[str, float], HttpResponse] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = f"{requests.schema.toDDL()}, status int, body string, received_at timestamp_ntz"
        repartitioned = requests.repartition(self.tasks, "run_at", "feed", "city_name")
        response_id = xxhash64("run_at", "feed", "city_name", "received_at")
        responses = repartitioned.mapInArrow(self._answer_all, schema)
        return responses.withColumn("response_id", response_id).select(
            RESPONSES_SCHEMA.names
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                status, body, received_at = zip(
                    *pool.map(self._answer, batch.to_pylist())
                )
                yield (
                    batch.append_column("status", pa.array(status, pa.int32()))
                    .append_column("body", pa.array(body, pa.string()))
                    .append_column(
                        "received_at", pa.array(received_at, pa.timestamp("us"))
                    )
                )

    def _answer(self, request: dict) -> tuple[int | None, str | None, datetime]:
        params = [(axis, request[axis]) for axis in ("latitude", "longitude")]
        params += [("hourly", indicator) for indicator in request["indicators"]]
        url = (
            request["url"] + ("&" if "?" in request["url"] else "?") + urlencode(params)
        )
        status, body = self.get(url, self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.pause_seconds * 2**retry)
            status, body = self.get(url, self.timeout_seconds)
        return status, body, datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest recorded response for each request's date, feed and city."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        join_keys = ["ds", "feed", "city_name"]
        response = struct("received_at", "response_id", "status", "body")
        latest = self.responses.groupBy(join_keys).agg(F.max(response).alias("answer"))
        return requests.join(
            latest.select(*join_keys, "answer.*"), join_keys, "left"
        ).select(RESPONSES_SCHEMA.names)
