"""The helpdesk feed: a paginated JSON API read in parallel and landed once.

The feed answers ``{"total_itens": n, "data": [...]}`` for ``?page=k``, 50
items a page. The reader fetches page 1 on the driver to learn the total,
then splits pages ``1..ceil(total / page_size)`` into partitions that Spark
fetches in parallel on the executors. Each landed row is
``(page, dt_fetch, body)``: the raw body is kept, and parsing happens later
against a declared schema, so a malformed page is quarantined instead of
failing the fetch.

A retried task fetches its pages again; landing goes through Spark's commit
protocol, so each page is landed once per run.

How a page is fetched is a function ``page number -> body``: ``http_pages``
makes the usual one; another can add credentials or retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = "page int, dt_fetch timestamp_ntz, body string"
DEFAULT_PAGE_SIZE = 50
DEFAULT_PAGES_PER_PARTITION = 8


def page_count(total: int | None, page_size: int = DEFAULT_PAGE_SIZE) -> int:
    """Pages needed for ``total`` items (0 items need no page)."""
    if not total or total <= 0:
        return 0
    return math.ceil(total / page_size)


def http_pages(url: str, timeout: float = 60) -> Callable[[int], str]:
    """Fetches one page of the feed at ``url``."""
    def fetch(page: int) -> str:
        import urllib.request
        sep = "&" if "?" in url else "?"
        with urllib.request.urlopen(f"{url}{sep}page={page}", timeout=timeout) as r:
            return r.read().decode("utf-8")
    return fetch


def _source_class(fetch: Callable[[int], str]):
    """The data source, built inside a function so that its classes travel to
    the Python workers by value."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class PageRange(InputPartition):
        def __init__(self, first: int, last: int):
            super().__init__((first, last))
            self.first, self.last = first, last

    class FeedReader(DataSourceReader):
        def __init__(self, options, schema):
            self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
            self.per_part = int(options.get("pages_per_partition", DEFAULT_PAGES_PER_PARTITION))

        def partitions(self):
            import json
            import math
            first = json.loads(fetch(1))
            total = first.get("total_itens") if isinstance(first, dict) else None
            n = math.ceil(int(total) / self.page_size) if total and int(total) > 0 else 0
            return [PageRange(p, min(n, p + self.per_part - 1))
                    for p in range(1, n + 1, self.per_part)]

        def read(self, partition):
            import datetime as dt
            if partition is None:  # an empty feed still gets one (empty) task
                return
            for page in range(partition.first, partition.last + 1):
                body = fetch(page)
                yield page, dt.datetime.now(), body

    class HelpdeskFeed(DataSource):
        @classmethod
        def name(cls):
            return "helpdesk_feed"

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options, schema)

    return HelpdeskFeed


def read_feed(spark: SparkSession, fetch: Callable[[int], str], page_size: int = DEFAULT_PAGE_SIZE,
              pages_per_partition: int = DEFAULT_PAGES_PER_PARTITION) -> DataFrame:
    """Every page of the feed as ``(page, dt_fetch, body)``, fetched in parallel."""
    spark.dataSource.register(_source_class(fetch))
    return (spark.read.format("helpdesk_feed").option("page_size", str(page_size))
            .option("pages_per_partition", str(pages_per_partition)).load())


def land_feed(spark: SparkSession, fetch: Callable[[int], str], landing_dir: str,
              page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Fetch every page once and append it to the landing folder; returns all
    pages landed there so far."""
    pages = read_feed(spark, fetch, page_size)
    pages.write.mode("append").parquet(landing_dir)
    return spark.read.schema(PAGE_SCHEMA).parquet(landing_dir)
