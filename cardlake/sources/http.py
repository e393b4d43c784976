"""Fetching service endpoints on the cluster.

A table of URLs is fetched by the executors (``mapInPandas``), each task
handling its share of the URLs, so no response body passes through the driver.
The fetch function is a parameter: the default uses HTTP GET with a timeout;
tests and replays inject their own. Only status 200 counts as success.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, body string, error string"

# A fetch function maps a URL to (status, body, error); status None when no response came back.
Fetcher = Callable[[str], tuple]


def http_get(url: str, timeout: float = 10.0) -> tuple:
    """GET ``url``: (status, body text, error)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body, str(err)
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def _fetch_batches(fetch: Fetcher) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [fetch(u) for u in batch["url"]]
            yield pd.DataFrame({
                "url": batch["url"],
                "status": pd.array([r[0] for r in results], dtype="Int32"),
                "body": [r[1] for r in results],
                "error": [r[2] for r in results],
            })
    return run


def fetch_endpoints(endpoints: DataFrame, fetch: Fetcher = http_get, parallelism: int | None = None) -> DataFrame:
    """Fetch every distinct URL of ``endpoints``: url, status, body, error, ok (status 200).

    The URLs are dealt to ``parallelism`` tasks, by default as many as the cluster runs at once.
    """
    tasks = parallelism or endpoints.sparkSession.sparkContext.defaultParallelism
    # A stated number of partitions stays: waiting for answers takes long however few bytes the URLs have.
    urls = endpoints.select("url").filter(F.col("url").isNotNull()).repartition(tasks, "url").distinct()
    fetched = urls.mapInPandas(_fetch_batches(fetch), FETCH_SCHEMA)
    return fetched.withColumn("ok", F.coalesce(F.col("status") == 200, F.lit(False)))
