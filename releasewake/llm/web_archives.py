"""Read and write web pages as dictionary-compressed WARC files.

Records are compressed individually to allow random access. A dictionary trained on a sample of
records recovers the compression ratio lost by not compressing them together.
"""

import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from releasewake.llm import warc_format
from releasewake.llm.corpus import Corpus
from releasewake.llm.dictionaries import build_dictionary, create_compressor
from releasewake.llm.expressions import null_to_empty
from releasewake.llm.sampling import sample_condition
from releasewake.operators.joins import lookup
from releasewake.sources.files import Folder
from releasewake.sources.scratch import (
    Checkpoint,
    materialize,
    checkpoint_and_clean_up,
    create_scratch_dir,
)

TRAINING_BYTES = 8 * 1024**2
FILE_BYTES = 32 * 1024**2
COMPRESSION_LEVEL = 3

RECORD_SCHEMA = (
    "file string, offset bigint, stored_bytes bigint, record_id string, record_type string, "
    "refers_to_record string, page_id bigint, url string, payload_digest string, payload binary"
)

_SHA1_BYTES = 20
_CHUNKS_PER_FILE = 32
_BATCH_BYTES = 4 * 1024**2
# Conservative estimate of a record's header size, excluding the URL.
_HEADER_BYTES = 640
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    training_bytes: int = TRAINING_BYTES,
    file_bytes: int = FILE_BYTES,
    rename: bool = True,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. All other
    pages are responses. A null html becomes an empty payload, a null id sorts lowest and a null url
    becomes ``about:blank``. Rows that match on all three columns produce duplicate records.

    Output goes through Spark's built-in writer, so any file system it supports can be used and
    files become visible only after their task succeeds.

    Args:
        fetched_at: Timestamp for all records. Defaults to the current time.
        training_bytes: Size of the record sample used to train the dictionary. If there are too
            few pages to train one, the files are written without a dictionary.
        file_bytes: Size at which a task rolls over to a new file.
        rename: Whether to change the ``.txt`` extension to ``.warc.zst`` after writing. Disable
            this on object stores, where a rename is a copy.
    """
    fetched_at_utc = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = fetched_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        # Record headers use SHA-1, but collisions can be crafted, so the key also includes SHA-256.
        F.unhex(F.concat(F.sha1(payload), F.sha2(payload, 256))).alias("key"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    page_index = Checkpoint(keyed_pages.drop("payload"))
    page_ref = F.struct("page_id", "url")
    originals = Checkpoint(
        page_index.rows.where(F.col("size") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max(page_ref).alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    is_revisit = F.col("original") != page_ref
    records = lookup(
        keyed_pages, originals.rows, "key", "left", skewed_like=page_index.rows
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )

    record_size = F.col("size") + 3 * F.octet_length("url") + _HEADER_BYTES
    sample = keyed_pages.where(
        sample_condition(page_index.rows, page_ref, record_size, training_bytes)
    ).collect()
    dictionary = build_dictionary(_build_record(date, **row.asDict()) for row in sample)
    chunks = records.drop("n_pages").mapInArrow(
        lambda batches: _compress_record_chunks(
            batches, date, dictionary, file_bytes // _CHUNKS_PER_FILE
        ),
        "run binary",
    )
    writer = chunks.select(F.col("run").cast("string")).write
    writer.option("maxRecordsPerFile", _CHUNKS_PER_FILE).text(
        path, compression="none", lineSep="\n"
    )
    page_index.discard()
    originals.discard()
    folder = Folder(pages.sparkSession, path)
    for name in folder.entries() if rename else []:
        if name.endswith(".txt"):
            folder.publish(name, name.removesuffix(".txt") + ".warc.zst")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``.warc.zst`` files into one `RECORD_SCHEMA` row per record.

    A response's digest is computed from its payload and validated against its header. A revisit
    keeps its declared digest and has an empty payload. Tasks load entire files into memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                archive = memoryview(content.as_buffer()).cast("B")
                for offset, size, record in warc_format.read_records(archive):
                    rows.append((file_path, offset, size, *_fields(record)))
                    n_bytes += len(record)
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_files, RECORD_SCHEMA)


def list_archive_records(records: DataFrame) -> DataFrame:
    """List each record's ``page_id``, full payload size, digest, type and ``refers_to`` page.

    The size and reference are null for a revisit with no matching response in ``records``.
    """
    size = F.length("payload").cast("bigint").alias("size")
    metadata_columns = ["page_id", "payload_digest", "record_type", "refers_to_record"]
    metadata = materialize(records.select("record_id", *metadata_columns, size))
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        metadata.where(~is_revisit).select("record_id", "page_id", "size").distinct()
    )
    targets = responses.toDF("refers_to_record", "refers_to", "full_size")
    return lookup(
        metadata.drop("record_id"), targets, "refers_to_record", "left"
    ).select(
        "page_id",
        F.when(is_revisit, F.col("full_size"))
        .otherwise(F.col("size"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def run_web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``output_dir`` or a scratch directory, and list the written records."""

    def write_and_list_records() -> DataFrame:
        path = output_dir or f"{create_scratch_dir(spark)}/archive"
        write_warc(Corpus(spark, data_dir).pages, path)
        return list_archive_records(read_warc(spark, path))

    return checkpoint_and_clean_up(spark, write_and_list_records).rows


def _record_id(key: bytes, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {key.hex()}').urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    key: bytes,
    size: int,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(key, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{b32encode(key[:_SHA1_BYTES]).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(key, **original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return warc_format.serialize_record(
        headers, f"{http_headers}\r\n\r\n".encode() + payload
    )


def _compress_record_chunks(
    batches: Iterator[pa.RecordBatch], date: str, dictionary: bytes, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress a task's records into chunks for the text writer, `_CHUNKS_PER_FILE` per file.

    The writer appends a newline to each chunk, so a chunk ends with a padding frame that this byte
    completes. The first chunk of each file starts with the dictionary.
    """
    compressor = create_compressor(dictionary, COMPRESSION_LEVEL, write_checksum=True)
    dictionary_frame = dictionary and warc_format.build_skippable_frame(
        warc_format.DICTIONARY_MAGIC, dictionary
    )
    padding_header = warc_format.build_skippable_frame(
        warc_format.PADDING_MAGIC, b"\n"
    )[:-1]
    rows = (row for batch in batches for row in batch.to_pylist())
    frames = (compressor.compress(_build_record(date, **row)) for row in rows)
    for chunk_index, first_frame in enumerate(frames):
        chunk = bytearray(first_frame)
        while len(chunk) < chunk_bytes and (frame := next(frames, None)):
            chunk += frame
        line = b"".join(
            [
                dictionary_frame if chunk_index % _CHUNKS_PER_FILE == 0 else b"",
                chunk,
                padding_header,
            ]
        )
        yield pa.record_batch({"run": [line]})


def _fields(record: bytes) -> tuple:
    """Parse a record into the `RECORD_SCHEMA` fields from ``record_id`` onward."""
    headers, block = warc_format.parse_record(record)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = warc_format.split_message(block)[1] if is_http else block
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] != "revisit":
        expected_digest = digest
        digest = warc_format.payload_digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(f"The payload of {headers['warc-record-id']} is damaged.")
    page_id = headers.get("warc-page-id", "")
    return (
        headers["warc-record-id"],
        headers["warc-type"],
        headers.get("warc-refers-to"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        headers.get("warc-target-uri"),
        digest,
        payload,
    )
