"""Fetching request rows into stored pages with a caller-supplied fetcher.

The library does not talk to any website itself.  A fetcher is a function
``fetch(url) -> (status, body)``; it runs inside Python workers, one request
row at a time, spread over ``partitions`` tasks.  Failures become an
``error`` column instead of failing the job, so one bad page never stops the
others.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quantpanel.session import ship_package


def fetch_pages(requests: DataFrame, fetcher, url_col: str = "url", partitions: int | None = None) -> DataFrame:
    """Adds ``fetched_at``, ``status``, ``body`` and ``error`` to every request row."""
    ship_package(requests.sparkSession)
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    cols = requests.columns
    schema = T.StructType(requests.schema.fields + [
        T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])

    def run(batches):
        for pdf in batches:
            statuses, bodies, errors, stamps = [], [], [], []
            for url in pdf[url_col]:
                stamps.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
                try:
                    status, body = fetcher(url)
                    statuses.append(int(status))
                    bodies.append(body)
                    errors.append(None)
                except Exception as exc:  # recorded per request, never fatal
                    statuses.append(None)
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[cols].copy()
            out["fetched_at"] = stamps
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            yield out

    return requests.repartition(n).mapInPandas(run, schema)
