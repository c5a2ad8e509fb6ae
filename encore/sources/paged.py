"""A paged record API read as a Spark data source, one input partition per page.

The pager the project uses asks for ``_start`` / ``_limit`` pages of ``page_size`` until
an empty or short page and keeps the first ``max_records`` records. Here every page
that can matter (ceil(max_records / page_size) of them) is fetched in parallel by the
executors through a pluggable fetcher ``module:function`` taking (start, limit) and
returning the response body. Each fetch is tried 1 + ``max_retries`` times with
exponential backoff. A failure is carried as a row and raises only if the serial pager
would have reached that page.
"""

from __future__ import annotations

import importlib
import json
import math
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = "page_start int, pos int, record string, page_size int, error string"


class PageFetchError(RuntimeError):
    """A page the scan needed could not be fetched."""


def _load(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetched(fetcher: str, start: int, size: int, max_retries: int, backoff: float) -> tuple[list, str | None]:
    """The records of a page, or none and the last error when every attempt failed."""
    fetch, error = _load(fetcher), None
    for attempt in range(1 + max_retries):
        try:
            items = json.loads(fetch(start, size))
            if not isinstance(items, list):
                raise ValueError("page body is not a JSON array")
            return items, None
        except Exception as exc:  # any failure of the remote call is retried
            error = f"{type(exc).__name__}: {exc}"
            if attempt < max_retries:
                time.sleep(backoff * (2 ** attempt))
    return [], error


def _text(item) -> str | None:
    return None if item is None else json.dumps(item, ensure_ascii=False)


class _Page(InputPartition):
    def __init__(self, start: int):
        super().__init__(start)
        self.start = start


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.fetcher = options["fetcher"]
        self.page_size = int(options.get("page_size", 10))
        self.max_records = int(options.get("max_records", 100))
        self.max_retries = int(options.get("max_retries", 3))
        self.backoff = float(options.get("backoff_seconds", 2.0))

    def partitions(self):
        pages = max(1, math.ceil(self.max_records / self.page_size))
        return [_Page(i * self.page_size) for i in range(pages)]

    def read(self, partition):
        items, error = fetched(self.fetcher, partition.start, self.page_size, self.max_retries, self.backoff)
        if not items:
            yield (partition.start, None, None, None if error else 0, error)
        for pos, item in enumerate(items, 1):
            yield (partition.start, pos, _text(item), len(items), None)


class _Span(InputPartition):
    def __init__(self, start: int, size: int):
        super().__init__(start)
        self.start, self.size = start, size


class PagedApiStream(DataSourceStreamReader):
    """New records of an API that only grows. The offset is the number of records read."""

    def __init__(self, options: dict):
        self.fetcher = options["fetcher"]
        self.page_size = int(options.get("page_size", 10))
        self.retry = int(options.get("max_retries", 3)), float(options.get("backoff_seconds", 2.0))
        self.known = 0

    def _page(self, start: int) -> list:
        items, error = fetched(self.fetcher, start, self.page_size, *self.retry)
        if error:
            raise PageFetchError(f"page at offset {start} failed: {error}")
        return items

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        """Find the end with few requests: step on by twice as many pages each time, then halve the gap."""
        pages, step = self.known // self.page_size, 1
        while len(self._page((pages + step) * self.page_size)):
            pages, step = pages + step, 2 * step
        while step > 1:
            step //= 2
            pages += step * bool(self._page((pages + step) * self.page_size))
        self.known = pages * self.page_size + min(self.page_size, len(self._page(pages * self.page_size)))
        return {"records": self.known}

    def partitions(self, start: dict, end: dict) -> list:
        first, last = start["records"], end["records"]
        return [_Span(k, min(self.page_size, last - k)) for k in range(first, last, self.page_size)]

    def read(self, partition):
        items = self._page(partition.start)
        if len(items) < partition.size:
            raise PageFetchError(f"records from offset {partition.start} are gone")
        for pos, item in enumerate(items[:partition.size], partition.start + 1):
            yield (None, pos, _text(item), None, None)


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api").option("fetcher", "pkg.mod:fn")``."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)

    def streamReader(self, schema):
        return PagedApiStream(self.options)


def read_pages(spark: SparkSession, fetcher: str, page_size: int = 10, max_records: int = 100,
               max_retries: int = 3, backoff_seconds: float = 2.0) -> DataFrame:
    spark.dataSource.register(PagedApiSource)
    return (spark.read.format("paged_api").option("fetcher", fetcher).option("page_size", page_size)
                 .option("max_records", max_records).option("max_retries", max_retries)
                 .option("backoff_seconds", backoff_seconds).load())


def paged_scan(spark: SparkSession, fetcher: str, page_size: int = 10, max_records: int = 100,
               max_retries: int = 3, backoff_seconds: float = 2.0) -> DataFrame:
    """(pos, page_start, record) exactly as the serial pager would return them."""
    rows = read_pages(spark, fetcher, page_size, max_records, max_retries, backoff_seconds).checkpoint()
    pages = rows.groupBy("page_start").agg(F.max("page_size").alias("n"), F.max("error").alias("error"))
    upto = Window.orderBy("page_start").rowsBetween(Window.unboundedPreceding, -1)
    scan = (pages.withColumn("stop_before", F.coalesce(F.max(F.when((F.col("n") == 0) | (F.col("n") < page_size)
                                                                    | F.col("error").isNotNull(), 1)).over(upto),
                                                       F.lit(0)))
                 .filter(F.col("stop_before") == 0))
    failed = scan.filter(F.col("error").isNotNull()).select("page_start", "error").collect()
    if failed:
        raise PageFetchError(f"page at offset {failed[0]['page_start']} failed: {failed[0]['error']}")
    kept = scan.filter(F.col("n") > 0).withColumn("offset", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    recs = rows.filter(F.col("pos").isNotNull()).join(kept.select("page_start", "offset"), "page_start")
    out = recs.select((F.col("offset") + F.col("pos")).cast("int").alias("pos"), "page_start", "record")
    return out.filter(F.col("pos") <= max_records)


def follow_pages(spark: SparkSession, fetcher: str, page_size: int = 10, max_retries: int = 3, backoff_seconds: float = 2.0) -> DataFrame:
    """(pos, record) of an API that only grows, as a stream: each micro-batch holds the records added since the last.

    Its checkpoint keeps how far it has read, so a restart neither loses nor repeats records.
    """
    spark.dataSource.register(PagedApiSource)
    return (spark.readStream.format("paged_api").option("fetcher", fetcher).option("page_size", page_size)
                 .option("max_retries", max_retries).option("backoff_seconds", backoff_seconds).load().select("pos", "record"))
