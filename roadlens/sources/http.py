"""Fetching feed records from the feed service over HTTP.

One GET per row of a request table. The requests run on the executors
(``mapInPandas``), so a large request table is spread over the cluster; the
replies come back as JSON text and are typed by the JVM with the feed's
declared schema. Each reply is a new record, so callers should land the
result before reusing it: running the same plan twice fetches twice.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ship_package
from roadlens.sources.csv_archive import FLAT_WIRE_DDL

Transport = Callable[[str, dict], tuple[int, str]]

REPLY_SCHEMA = "request_id string, url string, status int, body string"


def http_get(url: str, row: dict, timeout: float = 10.0) -> tuple[int, str]:
    """Plain HTTP GET; returns (status, body text). ``row`` is the request row, unused here."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(resp.status), resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return int(e.code), ""
    except OSError:
        return 0, ""


def request_url(base_url: str, feed: str, params: dict | None) -> str:
    """``<base_url>/<feed>_data`` with the row's query parameters."""
    url = f"{base_url.rstrip('/')}/{feed}_data"
    clean = {k: v for k, v in (params or {}).items() if v is not None}
    return f"{url}?{urllib.parse.urlencode(sorted(clean.items()))}" if clean else url


def _fetcher(base_url: str, feed: str, transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                params = row.get("params")
                if params is not None and not isinstance(params, dict):
                    params = dict(params)
                url = request_url(base_url, feed, params)
                status, body = transport(url, row)
                out.append((str(row["request_id"]), url, int(status), body))
            yield pd.DataFrame(out, columns=["request_id", "url", "status", "body"])

    return fetch


def fetch_replies(requests: DataFrame, feed: str, base_url: str, transport: Transport = http_get) -> DataFrame:
    """Raw replies, one per request row: (request_id, url, status, body)."""
    return requests.mapInPandas(_fetcher(base_url, feed, transport), REPLY_SCHEMA)


def fetch_feed(requests: DataFrame, feed: str, base_url: str, transport: Transport = http_get) -> DataFrame:
    """One GET per request row, replies stacked as a typed flat feed (duplicates kept).

    ``requests`` needs ``request_id`` and may carry ``params`` (a map of query
    parameters, e.g. a vehicle id). Failed requests and non-object replies
    keep their request id with null fields and ``status`` telling why.
    """
    ship_package(requests.sparkSession)
    replies = fetch_replies(requests, feed, base_url, transport)
    ok = (F.col("status") == 200) & F.col("body").rlike(r"(?s)^\s*\{.*\}\s*$")
    rec = F.when(ok, F.from_json("body", FLAT_WIRE_DDL[feed]))
    return replies.select("request_id", "status", rec.alias("r")).select("request_id", "status", "r.*")

