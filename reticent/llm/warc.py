"""Write indexed WARC archives and read them with byte-range requests.

An archive is a directory containing `records/*.warc.gz` and the Parquet table `index`. Each task
attempt writes uniquely named files, and Spark commits the index rows of only one attempt, so
orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reticent.llm.batches import iter_chunks, text_bytes
from reticent.llm.sieve import bloom_filtered_join
from reticent.llm.warc_records import format_record, parse_record
from reticent.operators.execution import checkpoint, spread
from reticent.sources.folders import qualify_path

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})

# File split size. Selected records that start in the same section are read by one task.
_SECTION_BYTES = 4 * 2**20


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, which must be sorted by offset, into range requests."""
    request: list[dict] = []
    for entry in entries:
        if request:
            gap = entry["offset"] - request[-1]["offset"] - request[-1]["length"]
            size = entry["offset"] + entry["length"] - request[0]["offset"]
            if gap > max_gap or size > max_bytes:
                yield request
                request = []
        request.append(entry)
    if request:
        yield request


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    chunks = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in iter_chunks(batch["payload"])
    )
    for first_chunk in chunks:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        fs.create_dir(root)
        with fs.open_output_stream(
            posixpath.join(root, filename), None, 2**20
        ) as stream:
            for pages in chain([first_chunk], chunks):
                for page in pages:
                    length = stream.write(format_record(page, date))
                    page.update(file=filename, offset=offset, length=length)
                    offset += length
                yield pa.RecordBatch.from_pylist(pages, _INDEX_SCHEMA)
                if offset >= file_bytes:
                    break


def _read_records(folder: str, max_gap: int, entries: Iterable[dict]) -> Iterator[dict]:
    fs, root = _resolve_filesystem(folder)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(posixpath.join(root, filename)) as stream:
            for request in coalesce_ranges(file_entries, max_gap, _SECTION_BYTES):
                start, end = (
                    request[0]["offset"],
                    request[-1]["offset"] + request[-1]["length"],
                )
                data = stream.read_at(end - start, start)
                for entry in request:
                    offset = entry["offset"] - start
                    record = parse_record(data[offset : offset + entry["length"]])
                    if record["payload_digest"] != entry["payload_digest"]:
                        raise ValueError(
                            f"{filename} differs from the index at byte {entry['offset']}"
                        )
                    yield record


def _read_batches(
    folder: str, max_gap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, batch_bytes = [], 0
    for record in _read_records(folder, max_gap, entries):
        records.append(record)
        batch_bytes += len(record["payload"] or b"") + 512
        if batch_bytes >= _SECTION_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


@dataclass(frozen=True)
class Archive:
    """A WARC archive in `folder`, on a file system accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """Index table with each record's page id, URL, digest, type, `file`, `offset` and `length`."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, entries: DataFrame, max_gap: int = 64 * 2**10) -> DataFrame:
        """Read the records for the given index entries. `payload` is null for revisit records.

        Entries are sorted by offset, and those at most `max_gap` bytes apart are fetched in one
        request. The job fails if a record does not match its digest or its index entry.
        """
        sections_df = entries.selectExpr(
            "file",
            "offset",
            "length",
            "payload_digest",
            f"offset div {_SECTION_BYTES} AS section",
        )
        read_partition = partial(
            _read_batches, qualify_path(self.spark, f"{self.folder}/records"), max_gap
        )
        return (
            spread(sections_df, "file", "section")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        )

    def pages(self, condition: Column | str = "true") -> DataFrame:
        """Return `page_id`, `url` and `html` for pages whose index row matches `condition`.

        Revisit records resolve to the payload of the response they reference. That response is
        read once and does not need to match `condition`.
        """
        response_key = F.expr(
            "struct(coalesce(refers_to, page_id) AS page_id, payload_digest)"
        )
        index_df = self.index.withColumn("holder", response_key)
        selected_df = index_df.where(condition).select("page_id", "url", "holder")
        responses_df = index_df.where("record_type = 'response'").join(
            selected_df, "holder", "left_semi"
        )
        payloads_df = self.read(responses_df.dropDuplicates(["holder"])).select(
            response_key.alias("holder"), F.col("payload").cast("string").alias("html")
        )
        return selected_df.join(payloads_df, "holder").drop("holder")


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`. Duplicates are grouped by digest, so no payloads are shuffled by content."""
    keyed_df = pages.withColumn(
        "key", F.expr("struct(page_id, unhex(sha2(payload, 256)) AS content)")
    )
    candidates_df = checkpoint(
        keyed_df.where(F.col("payload_bytes") >= min_bytes).select("key.*")
    )
    responses_df = (
        candidates_df.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits_df = (
        candidates_df.join(responses_df, "content")
        .where("NOT page_id <=> refers_to")
        .selectExpr("struct(page_id, content) AS key", "refers_to")
        .distinct()
    )
    return bloom_filtered_join(keyed_df, revisits_df, "left", "key").drop("key")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> Archive:
    """Write a WARC record and an index row per (`page_id`, `url`, `html`) row to a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. Each task rolls over to
    a new file after `file_bytes`.

    Null `html` is written as an empty payload and a null or empty `url` as `about:blank`; the
    index keeps the original URL. Pages with a null id are written but never referenced. Duplicate
    rows each get a record. Other columns are ignored. Empty input gives an empty index.
    """
    spark = pages.sparkSession
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("payload_bytes", F.length("payload").cast("long"))
    records_df = _with_revisits(payloads_df, min_revisit_bytes).withColumns(
        {
            "payload_digest": F.sha1("payload"),
            "record_type": F.expr("if(refers_to IS NULL, 'response', 'revisit')"),
            "payload": F.expr("if(refers_to IS NULL, payload, X'')"),
        }
    )
    records_dir = qualify_path(spark, f"{folder}/records")
    date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_files, records_dir, date, file_bytes)
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return Archive(spark, folder)
