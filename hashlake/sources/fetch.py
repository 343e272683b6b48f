"""Fetching API payloads on the executors.

Requests are a DataFrame (one row per endpoint, key and fetch date), so the
request list can come from a table and is spread over tasks by
``repartition``; each task fetches its own share.  Only the HTTP call itself
runs in Python.  Secrets are added to the URL at call time and never stored
in a column or an error text.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The fetch runs in Python workers; shipping this module's functions by value
# lets them run where hashlake itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = (
    "endpoint STRING, key STRING, fetch_date DATE, fetched_at TIMESTAMP, status INT, body STRING"
)


def with_secrets(url: str, secrets: Mapping[str, str]) -> str:
    return url + ("&" if "?" in url else "?") + urllib.parse.urlencode(secrets) if secrets else url


def _fetch_one(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        return int(err.code), body
    except (http.client.HTTPException, OSError, ValueError):
        return None, None


def fetch_payloads(
    requests: DataFrame,
    url_template: str | None = None,
    partitions: int | None = None,
    timeout: float = 30.0,
    secret_params: Mapping[str, str] | None = None,
) -> DataFrame:
    """One response row per request row: endpoint, key, fetch_date,
    fetched_at (UTC), status (NULL when nothing answered) and body.

    ``url_template`` is formatted with the row's ``endpoint``, ``key`` and
    ``fetch_date`` (``yyyy-MM-dd``).  Without it, requests have a ``url`` column;
    a request whose URL is NULL gets no answer.
    ``secret_params`` are appended as query parameters at call time only.
    """
    secrets = dict(secret_params or {})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for endpoint, key, fetch_date, url in zip(pdf["endpoint"], pdf["key"], pdf["fetch_date"], pdf["url"]):
                if url_template is not None:
                    url = url_template.format(endpoint=endpoint, key=key, fetch_date=str(fetch_date))
                status, body = _fetch_one(with_secrets(url, secrets), timeout) if url else (None, None)
                rows.append((endpoint, key, fetch_date, _dt.datetime.now(_dt.timezone.utc), status, body))
            yield pd.DataFrame(rows, columns=["endpoint", "key", "fetch_date", "fetched_at", "status", "body"])

    url = F.lit(None).cast("string") if url_template is not None else F.col("url")
    spread = requests.select("endpoint", "key", "fetch_date", url.alias("url"))
    if partitions:
        spread = spread.repartition(partitions, "endpoint", "key")
    return spread.mapInPandas(fetch, RESPONSE_SCHEMA)


class Share(InputPartition):
    """The requests of one task: endpoint, key and URL of each."""

    def __init__(self, requests: list[tuple[str, str, str]]) -> None:
        self.requests = requests


class KeyedFetch(DataSource):
    """Remote payloads as a table: ``endpoint``, ``key``, ``status`` and ``body``, one row for each key.

    ::

        spark.dataSource.register(KeyedFetch)
        spark.read.format("keyed_fetch").option("endpoint", "income-statement").option("keys", "MARA,RIOT") \\
            .option("url", "https://host/{endpoint}/{key}").option("secret_params", '{"apikey": "..."}').load()

    Options:

    - ``url`` with ``endpoint`` and ``keys`` (comma-separated), or ``requests``: a JSON array of [endpoint, key, URL]
      for keys with addresses of their own;
    - ``secret_params``: a JSON object of query parameters, added to each URL when it is called;
    - ``partitions`` (8): how many tasks share the keys;
    - ``timeout`` (30): seconds to wait for an answer.

    A URL that can't be read gives a row without status and body, and the others go on.  URLs are in no column and no
    error text.  For requests that come from a large table, use :func:`fetch_payloads`.
    """

    @classmethod
    def name(cls) -> str:
        return "keyed_fetch"

    def schema(self) -> str:
        return "endpoint STRING, key STRING, status INT, body STRING"

    def reader(self, schema) -> DataSourceReader:
        return KeyedFetchReader(self.options)


class KeyedFetchReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.shares, self.timeout = int(options.get("partitions", 8)), float(options.get("timeout", 30))
        self.secrets = json.loads(options.get("secret_params", "{}"))
        if "requests" in options:
            self.requests = [tuple(r) for r in json.loads(options["requests"])]
        elif {"url", "endpoint", "keys"} <= {o.lower() for o in options}:
            endpoint, keys = options["endpoint"], [k.strip() for k in options["keys"].split(",") if k.strip()]
            quoted = [urllib.parse.quote(k, safe="") for k in keys]
            self.requests = [(endpoint, k, options["url"].format(endpoint=endpoint, key=q)) for k, q in zip(keys, quoted)]
        else:
            raise ValueError("keyed_fetch needs the option requests, or url, endpoint and keys")

    def partitions(self) -> list[Share]:
        shares = [Share(self.requests[i :: self.shares]) for i in range(min(self.shares, len(self.requests)))]
        return shares or [Share([])]

    def read(self, share: Share) -> Iterator[tuple[str, str, int | None, str | None]]:
        for endpoint, key, url in share.requests:
            yield endpoint, key, *_fetch_one(with_secrets(url, self.secrets), self.timeout)
