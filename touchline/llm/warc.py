"""Write web pages as WARC archives, make the archives seekable, and read them through an index.

An archive stored as a single gzip stream can only be read sequentially, by one task. ``normalise_archives``
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in a sidecar file.
This allows random access to records and lets many tasks read one archive in parallel.

Tasks stream files through ``pyarrow.fs``, so folders must be on a file system that it supports. A file is renamed to
its final name only once it is complete, and a retried task writes to the same name.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.filesystem import to_full_uri
from touchline.llm.columns import encode_utf8
from touchline.llm.warc_format import (
    GZIP_WBITS,
    iter_gzip_members,
    format_record,
    parse_record,
    payload_digest,
)
from touchline.operators.joins import lookup
from touchline.session import get_shuffle_partitions
from touchline.workspace import stage

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
INDEX_SUFFIX = ".index.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ("record_type", "record_id", "refers_to_id", "url", "payload_digest"),
        pa.string(),
    )
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_READ_SPLIT_BYTES = 4 * 2**20
_BATCH_BYTES = 4 * 2**20


def build_page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Build one record per (page_id, url, html) row. Other columns are ignored.

    The payload is the UTF-8 encoded html, or empty if it is null. Among duplicate payloads of at least
    ``min_revisit_bytes``, every row with the smallest id (nulls last) is a response. The rest are revisits that
    reference it in ``original``. Pages are never split across records, and empty input produces empty output.
    """
    rows = pages.select(
        "page_id", "url", encode_utf8("html").alias("payload")
    ).withColumn("key", F.sha2("payload", 256))
    page = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")
    by_payload = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    originals = by_payload.agg(
        F.min(page).alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = lookup(rows, stage(originals.select("key", "original")), ["key"], "left")
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def write_archives(
    records: DataFrame, folder: str, date: str = UNKNOWN_DATE, level: int = 1
) -> DataFrame:
    """Write each partition of ``build_page_records`` output as one gzip stream and return the ``archive`` URIs."""
    folder = to_full_uri(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            path = f"{folder}/pages-{TaskContext.get().partitionId():05}.warc.gz"
            with _open_atomic_output(path) as file, gzip.GzipFile(
                "", "wb", level, file, mtime=0
            ) as gzip_file:
                for row in chain([first_row], rows):
                    gzip_file.write(_format_page_record(**row, date=date))
            yield pa.record_batch({"archive": [path]})

    return stage(records.mapInArrow(write_partition, "archive string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each ``archive`` URI into ``folder`` with one gzip member per record and a JSON Lines sidecar index.

    A source may be one gzip stream, several, or uncompressed. Only one compressed record is held in memory at a time.
    Returns (source, archive, records, error). If a source is corrupt or missing, any complete records read so far are
    kept and the failure is reported in ``error``. Null paths are skipped and repeated paths are deduplicated.
    """
    folder = to_full_uri(archives.sparkSession, folder)
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    sources = archives.select("archive").dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_file(source, folder, level)
                for source in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _NORMALISE_RESULT_SCHEMA)

    return stage(
        sources.repartition(max(1, sources.count())).mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives: each record's location, type, id and url."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{to_full_uri(spark, folder)}/"), "file")
    ).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and decompress only the records referenced by the given index rows.

    ``payload_digest`` is computed from the stored ``payload``, which is empty for a revisit.
    """
    locations = index.select("archive", "offset", "length")
    split_id = F.floor(F.col("offset") / _READ_SPLIT_BYTES)
    # The index is much smaller than the records it references, so Spark must not coalesce its partitions by size.
    splits = locations.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", split_id
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` from each response to its revisits, and add the response's page id as ``refers_to``.

    These columns are null if the response is not in ``records``.
    """
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_id")
    )
    originals = responses.agg(
        F.min("page_id").alias("refers_to"),
        *[F.first(name).alias(name) for name in inherited_cols],
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup(
        records.where(is_revisit).drop(*inherited_cols),
        originals,
        ["refers_to_id"],
        "left",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's file system and path. Hadoop's ``s3a`` and ``s3n`` become ``s3``, the scheme PyArrow supports."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _open_input(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = _resolve_filesystem(path)
    parent, name = posixpath.split(fs_path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = payload_digest(payload)
    record_id_for = partial(_make_record_id, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id_for(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id_for(original["page_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _make_record_id(digest: str, page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _normalise_file(source: str, folder: str, level: int) -> dict:
    stem = re.sub(
        "[^A-Za-z0-9]+",
        "-",
        posixpath.basename(source).removesuffix(".gz").removesuffix(".warc"),
    )
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    result = {
        "source": source,
        "archive": f"{folder}/{filename}",
        "records": 0,
        "error": None,
    }
    offset = 0

    def iter_members() -> Iterator[tuple[dict[str, str], bytes]]:
        try:
            with _open_input(source) as file:
                is_gzipped = file.read_at(2, 0) == b"\x1f\x8b"
                file.seek(0)
                yield from iter_gzip_members(
                    (
                        gzip.GzipFile(fileobj=file)
                        if is_gzipped
                        else io.BufferedReader(file)
                    ),
                    level,
                )
        except (
            EOFError,
            ValueError,
            FileNotFoundError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            result["error"] = f"{type(error).__name__}: {error}"

    with _open_atomic_output(
        result["archive"] + INDEX_SUFFIX
    ) as index, _open_atomic_output(result["archive"]) as archive:
        for fields, member in iter_members():
            entry = {
                "file": filename,
                "offset": offset,
                "length": len(member),
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(json.dumps(entry).encode() + b"\n")
            offset += len(member)
            result["records"] += 1
    return result


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    locations = (location for batch in batches for location in batch.to_pylist())
    for archive, members in groupby(
        locations, key=lambda location: location["archive"]
    ):
        with _open_input(archive) as file:
            for member in members:
                compressed = file.read_at(member["length"], member["offset"])
                fields, payload = parse_record(zlib.decompress(compressed, GZIP_WBITS))
                rows.append(
                    {
                        "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"),
                        "refers_to_id": fields.get("warc-refers-to"),
                        "url": fields.get("warc-target-uri"),
                        "payload_digest": payload_digest(payload),
                        "page_id": (
                            int(fields["page-id"]) if "page-id" in fields else None
                        ),
                        "payload": payload,
                    }
                )
                if (
                    batch_bytes := batch_bytes + len(payload) + len(compressed)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
