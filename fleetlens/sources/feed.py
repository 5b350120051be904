"""The paged JSON trip API: fetch pages on executors, then type the records.

``read_paged_json`` is a Spark data source with one input partition per page
(``$limit`` / ``$offset``), so pages are fetched in parallel by tasks and each
page exactly once per successful task; a lost task simply fetches its page
again. The driver only plans offsets.

``parse_feed_records`` turns record bodies into typed trip columns. Each body
is parsed once into a VARIANT; fields are matched by key name, quoted and
bare numbers both convert, absent keys and values that do not convert become
null, unknown keys are ignored. Bodies that are not a JSON object (cut-off
text, syntax errors, arrays, scalars) are set apart for quarantine.
"""

from __future__ import annotations

import sys

import json
import os
import urllib.parse
import urllib.request

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from fleetlens.functions.timestamps import parse_trip_time
from fleetlens.schema import API_TRIP_COLUMNS, RAW_SCHEMA, TIME_COLUMNS

# Columns of a typed API record, after the feed's own sequence columns.
TYPED_COLUMNS = ("feed_seq", "fetched_at", *API_TRIP_COLUMNS)


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to read JSON objects in which a key is repeated; the last value counts.

    Such objects are valid JSON. Without the setting, Spark's variants reject them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _elements(body: Column) -> Column:
    """The text as the elements of a JSON array, so that anything after the first value shows."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def _is_object(body: Column, elements: Column) -> Column:
    """The text is one JSON object, with white space around it at most."""
    alone = F.try_variant_get(elements, "$[1]", "variant").isNull()
    return F.coalesce(body.rlike(r"^\s*\{") & elements.isNotNull() & alone, F.lit(False))


def _field(name: str, dtype: T.DataType, record: str = "_v", at: str = "$[0]") -> Column:
    if name in TIME_COLUMNS:
        return parse_trip_time(F.try_variant_get(F.col(record), f"{at}.{name}", "string"))
    return F.try_variant_get(F.col(record), f"{at}.{name}", dtype.simpleString())


# Typed trip fields an API record carries, by key name.
API_RECORD_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType) for f in RAW_SCHEMA.fields if f.name in API_TRIP_COLUMNS]
)


def parse_json_records(df: DataFrame, col: str = "body", schema: T.StructType = API_RECORD_SCHEMA, keep=()) -> DataFrame:
    """Typed columns from JSON object text in ``col``, fields matched by key name.

    Rows whose text is not a JSON object are left out (see ``feed_rejects``).
    Absent keys and values that do not convert give null; quoted and bare
    numbers both convert; unknown keys are ignored; trip-time fields are
    parsed as wall-clock time. ``keep`` lists input columns to carry along.
    """
    parsed = allow_repeated_keys(df).withColumn("_v", _elements(F.col(col)))
    parsed = parsed.filter(_is_object(F.col(col), F.col("_v")))
    return parsed.select(*keep, *[_field(f.name, f.dataType).alias(f.name) for f in schema.fields])


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Typed trip rows for every feed record whose body is a JSON object.

    Keeps ``feed_seq`` and ``fetched_at``; repeated deliveries stay separate rows.
    """
    typed = parse_json_records(
        feed.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")), "body", API_RECORD_SCHEMA,
        keep=("feed_seq", "fetched_at"),
    )
    return typed.select("feed_seq", "fetched_at", *API_TRIP_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed records whose body is not a JSON object, with the raw text unchanged."""
    return (
        allow_repeated_keys(feed).withColumn("_v", _elements(F.col("body")))
        .filter(~_is_object(F.col("body"), F.col("_v")))
        .select("feed_seq", "page_offset", "body")
    )


def typed_or_rejected(feed: DataFrame) -> DataFrame:
    """Every feed record once: typed, or with its raw text where ``rejected`` is true."""
    parsed = allow_repeated_keys(feed).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).withColumn("_v", _elements(F.col("body")))
    parsed = parsed.withColumn("rejected", ~_is_object(F.col("body"), F.col("_v")))
    typed = [F.when(~F.col("rejected"), _field(f.name, f.dataType)).alias(f.name) for f in API_RECORD_SCHEMA.fields]
    body = F.when(F.col("rejected"), F.col("body")).alias("body")
    return parsed.select("feed_seq", "fetched_at", *typed, "page_offset", body, "rejected")


def page_records(response: Column) -> Column:
    """The records of a response that is one JSON array of objects alone; null for any other text."""
    elements = _elements(response)
    records = F.try_variant_get(elements, "$[0]", "array<variant>")
    alone = F.try_variant_get(elements, "$[1]", "variant").isNull()
    objects = F.forall(records, lambda r: F.coalesce(F.schema_of_variant(r).startswith("OBJECT"), F.lit(False)))
    return F.when(response.rlike(r"^\s*\[") & alone & objects, records)


def typed_fields(record: str) -> list[Column]:
    """The typed trip columns of one record held in a VARIANT column."""
    return [_field(f.name, f.dataType, record, "$").alias(f.name) for f in API_RECORD_SCHEMA.fields]


def latest_versions(records: DataFrame, key: str = "trip_id") -> DataFrame:
    """The latest record per trip (greatest fetched_at, then greatest feed_seq) and its version count.

    A grouped ``max_by`` keeps one candidate per trip per task before the
    shuffle, so a trip re-sent many times costs one row per task.
    """
    cols = [c for c in records.columns if c != key]
    order = F.struct("fetched_at", "feed_seq")
    latest = records.groupBy(key).agg(
        F.max_by(F.struct(*cols), order).alias("_r"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select(key, "_r.*", "versions")


# --- paged HTTP source ------------------------------------------------------


class PageFetcher:
    """Fetch one page of records as a list of JSON-serialisable objects."""

    def fetch(self, limit: int, offset: int, where: str | None = None) -> list:
        raise NotImplementedError

    def count(self, where: str | None = None) -> int:
        """How many records there are at present."""
        raise NotImplementedError


class HttpPageFetcher(PageFetcher):
    """Pages from an endpoint that takes ``$limit``, ``$offset``, ``$order`` and ``$where``."""

    def __init__(self, url: str, order: str = ":id", timeout: float = 300.0):
        self.url, self.order, self.timeout = url, order, timeout

    def _get(self, params: dict, where: str | None) -> list:
        if where:
            params["$where"] = where
        with urllib.request.urlopen(f"{self.url}?{urllib.parse.urlencode(params)}", timeout=self.timeout) as resp:
            if resp.status != 200:
                raise IOError(f"{self.url} with {params}: HTTP {resp.status}")
            return json.loads(resp.read().decode("utf-8"))

    def fetch(self, limit, offset, where=None):
        return self._get({"$limit": limit, "$offset": offset, "$order": self.order}, where)

    def count(self, where=None):
        return int(next(iter(self._get({"$select": "count(*)"}, where)[0].values())))


class FilePageFetcher(PageFetcher):
    """Pages stored as ``page-<offset>.json`` files (a recorded API, for replay and tests)."""

    def __init__(self, folder: str):
        self.folder = folder

    def _page(self, offset: int) -> list:
        with open(os.path.join(self.folder, f"page-{offset}.json"), encoding="utf-8") as fh:
            return json.load(fh)

    def _offsets(self) -> list[int]:
        return sorted(int(n[5:-5]) for n in os.listdir(self.folder) if n.startswith("page-") and n.endswith(".json"))

    def fetch(self, limit, offset, where=None):
        end, found = offset + limit, []
        starts = self._offsets()
        for start, following in zip(starts, [*starts[1:], end]):
            if start < end and following > offset:
                found += self._page(start)[max(offset - start, 0) : end - start]
        return found

    def count(self, where=None):
        last = self._offsets()[-1:]
        return last[0] + len(self._page(last[0])) if last else 0


def make_fetcher(options: dict) -> PageFetcher:
    if options.get("pages_folder"):
        return FilePageFetcher(options["pages_folder"])
    return HttpPageFetcher(options["url"], options.get("order", ":id"))


PAGE_SCHEMA = "page_offset bigint, record_index int, body string"


class _Page(InputPartition):
    def __init__(self, offset: int, limit: int):
        self.offset, self.limit = offset, limit


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.limit = int(options["limit"])
        self.start = int(options.get("offset", 0))
        self.page_size = int(options.get("page_size", 50_000))

    def partitions(self):
        return _pages(self.start, self.start + self.limit, self.page_size)

    def read(self, partition):
        return _read_page(self.options, partition)


class _PagedStreamReader(DataSourceStreamReader):
    """Follows an API to which records are added at the end; an offset is a number of records."""

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self):
        return {"offset": int(self.options.get("offset", 0))}

    def latestOffset(self):
        return {"offset": make_fetcher(self.options).count(self.options.get("where"))}

    def partitions(self, start, end):
        return _pages(start["offset"], end["offset"], int(self.options.get("page_size", 50_000)))

    def read(self, partition):
        return _read_page(self.options, partition)


def _pages(start: int, end: int, page_size: int) -> list[_Page]:
    return [_Page(at, min(page_size, end - at)) for at in range(start, end, page_size)]


def _read_page(options: dict, page: _Page):
    records = make_fetcher(options).fetch(page.limit, page.offset, options.get("where"))
    for i, record in enumerate(records[: page.limit]):
        yield (page.offset, i, record if isinstance(record, str) else json.dumps(record))


class PagedJsonDataSource(DataSource):
    """Format ``paged_json``, to read or stream: options url | pages_folder, limit, offset, page_size, where, order."""

    @classmethod
    def name(cls):
        return "paged_json"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return _PagedReader(dict(self.options))

    def streamReader(self, schema):
        return _PagedStreamReader(dict(self.options))


def read_paged_json(
    spark,
    url: str | None = None,
    limit: int = 0,
    offset: int = 0,
    page_size: int = 50_000,
    where: str | None = None,
    pages_folder: str | None = None,
) -> DataFrame:
    """Read ``limit`` records from ``offset`` as one row per record: (page_offset, record_index, body).

    A short last page (fewer records than asked) is accepted. Paging relies on
    a stable server-side order (``$order``), so concurrent page reads do not
    skip or repeat records.
    """
    spark.dataSource.register(PagedJsonDataSource)
    reader = spark.read.format("paged_json").option("limit", limit).option("offset", offset)
    reader = reader.option("page_size", page_size)
    if url:
        reader = reader.option("url", url)
    if pages_folder:
        reader = reader.option("pages_folder", pages_folder)
    if where:
        reader = reader.option("where", where)
    return reader.load()


def stream_paged_json(spark, url: str | None = None, page_size: int = 50_000, where: str | None = None, pages_folder: str | None = None) -> DataFrame:
    """Stream all records of a paged API, then those that are added to it, in rows like those of ``read_paged_json``.

    Each batch fetches what came since the last one, one task per page. The stream's
    checkpoint holds how many records were read, so a restart reads none twice.
    """
    spark.dataSource.register(PagedJsonDataSource)
    options = {"url": url, "where": where, "pages_folder": pages_folder, "page_size": page_size}
    return spark.readStream.format("paged_json").options(**{k: v for k, v in options.items() if v is not None}).load()


def _ship_with_job() -> None:
    """Pickle this module's task-side functions by value.

    Tasks then run them without the package installed on the executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_job()
