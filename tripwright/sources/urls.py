"""Files fetched by URL on the executors: monthly Parquet files, and text files as lines.

Python data sources for ``http(s)://`` and ``file://``.  A Parquet file has one input partition per
row group, and its task fetches only the bytes of that group.  A text file has one partition, whose
task streams its numbered lines (gzip when the name ends in ``.gz``).  No rows pass through the
driver, and any failed or truncated fetch fails the whole read.
"""

from __future__ import annotations

import io
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripwright.datasets import MONTH_COLUMN

SOURCE_NAME = "trip_files_by_url"
LINES_SOURCE_NAME = "text_lines_by_url"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


class UrlPartition(InputPartition):
    def __init__(self, url: str, month: str, row_group: int = 0):
        super().__init__(url)
        self.url = url
        self.month = month
        self.row_group = row_group


class TripFilesByUrl(DataSource):
    """Options: ``urls`` - JSON object ``{"YYYY-MM": url}``; ``timeout`` - seconds."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("give the file schema with .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _UrlReader(self.options, schema)


class _UrlReader(DataSourceReader):
    def __init__(self, options, schema: T.StructType):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "600"))
        self.schema = schema

    def partitions(self):
        """One partition per row group; of each file only the footer is read here."""
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow.parquet as pq

        def row_groups(item: tuple[str, str]) -> list[UrlPartition]:
            month, url = item
            with open_url(url, self.timeout) as file:
                parquet = pq.ParquetFile(file)
                if extra := set(parquet.schema_arrow.names) - {f.name for f in self.schema.fields if f.name != MONTH_COLUMN}:
                    raise ValueError(f"{url}: no place for column {sorted(extra)}")
                return [UrlPartition(url, month, n) for n in range(parquet.num_row_groups)]

        with ThreadPoolExecutor(16) as pool:
            return [part for parts in pool.map(row_groups, sorted(self.urls.items())) for part in parts]

    def read(self, partition: UrlPartition):
        import pyarrow as pa
        import pyarrow.parquet as pq

        target = _arrow_schema(self.schema)
        with open_url(partition.url, self.timeout) as file:
            parquet = pq.ParquetFile(file, pre_buffer=True)
            for batch in parquet.iter_batches(batch_size=65_536, row_groups=[partition.row_group]):
                arrays = []
                for field in target:
                    idx = batch.schema.get_field_index(field.name)
                    if field.name == MONTH_COLUMN:
                        arrays.append(pa.array([partition.month] * batch.num_rows, type=pa.string()))
                    elif idx < 0:
                        arrays.append(pa.nulls(batch.num_rows, type=field.type))
                    else:
                        arrays.append(batch.column(idx).cast(field.type))
                yield pa.RecordBatch.from_arrays(arrays, schema=target)


def open_url(url: str, timeout: float):
    """A seekable file behind a URL, of which only the parts that are read are fetched."""
    from urllib.parse import urlsplit
    from urllib.request import url2pathname

    if url.startswith("file:"):
        return open(url2pathname(urlsplit(url).path), "rb")
    return io.BufferedReader(UrlFile(url, timeout), 1 << 20)


class UrlFile(io.RawIOBase):
    """An HTTP resource read by ranges.  A server that doesn't offer them is an error."""

    def __init__(self, url: str, timeout: float):
        self.url, self.timeout, self.position, self.size = url, timeout, 0, None
        self._fetch(0, 1)

    def _fetch(self, start: int, length: int) -> bytes:
        """Bytes from ``start`` on; an HTTP error, a short answer or a file that changed raises."""
        from urllib.request import Request, urlopen

        request = Request(self.url, headers={"Range": f"bytes={start}-{start + length - 1}"})
        with urlopen(request, timeout=self.timeout) as response:
            if response.status != 206:
                raise OSError(f"{self.url}: the server sends no ranges (HTTP {response.status})")
            size = int(response.headers["Content-Range"].rsplit("/", 1)[1])
            body = response.read()
        if self.size not in (None, size) or len(body) != min(length, size - start):
            raise OSError(f"{self.url}: changed or truncated, {len(body)} of {length} bytes from {start}")
        self.size = size
        return body

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.position = offset + (0 if whence == io.SEEK_SET else self.position if whence == io.SEEK_CUR else self.size)
        return self.position

    def readinto(self, buffer) -> int:
        length = min(len(buffer), self.size - self.position)
        if length <= 0:
            return 0
        buffer[:length] = self._fetch(self.position, length)
        self.position += length
        return length


class TextLinesByUrl(DataSource):
    """Options: ``urls`` - JSON list of URLs; ``timeout`` - seconds; ``lines`` - read only so many
    from each file.  Rows are ``(file_name, line_no, line)``, the first line having number 0."""

    @classmethod
    def name(cls) -> str:
        return LINES_SOURCE_NAME

    def schema(self):
        return LINES_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _LinesReader(self.options)


class _LinesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "600"))
        self.lines = int(options.get("lines", "0"))

    def partitions(self):
        return [UrlPartition(url, "") for url in self.urls]

    def read(self, partition: UrlPartition):
        import gzip
        import io
        import urllib.request

        import pyarrow as pa

        name = partition.url.rstrip("/").rsplit("/", 1)[-1]
        step = 65_536

        def batch(start, chunk):
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * len(chunk), type=pa.string()),
                    pa.array(range(start, start + len(chunk)), type=pa.int64()),
                    pa.array(chunk, type=pa.string()),
                ],
                names=["file_name", "line_no", "line"],
            )

        with urllib.request.urlopen(partition.url, timeout=self.timeout) as response:
            status = getattr(response, "status", 200) or 200
            if status >= 400:
                raise OSError(f"{partition.url}: HTTP {status}")
            declared = response.headers.get("Content-Length")
            counted = _CountingStream(response)
            raw = io.BufferedReader(counted)
            if name.endswith(".gz"):
                raw = gzip.GzipFile(fileobj=raw)
            # Split on LF only and drop a CR before it, so CRLF and LF files read alike.
            text = io.TextIOWrapper(raw, encoding="utf-8", newline="\n")
            chunk, start = [], 0
            for line in text:
                if line.endswith("\n"):
                    line = line[:-1]
                if line.endswith("\r"):
                    line = line[:-1]
                chunk.append(line)
                if self.lines and start + len(chunk) == self.lines:
                    yield batch(start, chunk)
                    return
                if len(chunk) == step:
                    yield batch(start, chunk)
                    start += len(chunk)
                    chunk = []
            if chunk:
                yield batch(start, chunk)
        if declared is not None and counted.seen != int(declared):
            raise OSError(f"{partition.url}: truncated, {counted.seen} of {declared} bytes")


class _CountingStream(io.RawIOBase):
    """A raw stream over a response that counts the bytes read."""

    def __init__(self, response):
        self.response = response
        self.seen = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        n = self.response.readinto(buffer)
        self.seen += n or 0
        return n


def _arrow_schema(schema: T.StructType):
    import pyarrow as pa

    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
        T.TimestampNTZType: pa.timestamp("us"),
        T.BooleanType: pa.bool_(),
    }
    fields = []
    for f in schema.fields:
        arrow_type = next((v for k, v in mapping.items() if isinstance(f.dataType, k)), None)
        if arrow_type is None:
            raise TypeError(f"unsupported column type {f.dataType.simpleString()} for {f.name}")
        fields.append(pa.field(f.name, arrow_type, nullable=True))
    return pa.schema(fields)


def read_monthly_urls(
    spark: SparkSession, urls: dict[str, str], schema: T.StructType, timeout: float = 600
) -> DataFrame:
    """Rows of every monthly file, tagged with the month each URL was listed under.

    ``schema`` lists the file columns and may end with ``source_month``.
    """
    # Ship the source's code with the job, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TripFilesByUrl)
    return (
        spark.read.format(SOURCE_NAME)
        .schema(schema)
        .option("urls", json.dumps(urls))
        .option("timeout", str(timeout))
        .load()
    )


def read_lines_by_url(spark: SparkSession, urls: list[str], timeout: float = 600, lines: int = 0) -> DataFrame:
    """Every line of every text file listed by URL, or the first ``lines``: ``(file_name, line_no, line)``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TextLinesByUrl)
    return (
        spark.read.format(LINES_SOURCE_NAME)
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("lines", str(lines))
        .load()
    )


def is_web_url(location: str) -> bool:
    """True for ``http://`` and ``https://`` locations, which Spark's file readers cannot open."""
    return location.lower().startswith(("http://", "https://"))
