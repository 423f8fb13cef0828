"""Read and write web archives (WARC 1.1, ISO 28500) on any file system that Spark supports."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fnmatch import fnmatch
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.parallel import run_concurrently
from rooftally.sources.files import list_child_names, create_text, rename

_CRLF = "\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20

# The part file pattern of Spark's text writer, and its staging directory for uncommitted output.
_PART_FILE_GLOB = "part-*-c[0-9][0-9][0-9].txt"
_TEMPORARY_DIR = "_temporary"

_CHUNKED_ENCODING_RE = re.compile(rb"\n(?i:transfer-encoding:[^\n]*chunked)")
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "content_type": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "is_complete": pa.bool_(),
    }
)

# Maps output columns to single-valued WARC headers.
_WARC_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}


def format_headers(headers: dict[str, Column | str]) -> Column:
    """Format headers as ``Name: value`` lines, skipping null values. A ``str`` is treated as a literal."""
    values = {name: F.lit(value).cast("string") for name, value in headers.items()}
    return F.concat_ws(
        "",
        *[
            F.concat(F.lit(f"{name}: "), text, F.lit(_CRLF))
            for name, text in values.items()
        ],
    )


def build_message(
    start_line: Column | str, headers: dict[str, Column | str], body: Column
) -> Column:
    """Concatenate a start line, headers, a blank line and a body, as in HTTP messages and WARC records."""
    head = F.concat(
        F.lit(start_line), F.lit(_CRLF), format_headers(headers), F.lit(_CRLF)
    )
    return F.concat(head.cast("binary"), body.cast("binary"))


def record(headers: dict[str, Column | str], block: Column) -> Column:
    """Serialize one WARC record to bytes."""
    return F.concat(
        build_message(
            "WARC/1.1", headers | {"Content-Length": F.octet_length(block)}, block
        ),
        F.lit(_HEADER_TERMINATOR),
    )


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 of a payload in upper-case base32, the conventional WARC digest encoding."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_records(
    df: DataFrame, records: Column, folder: str, compression_level: int = 1
) -> None:
    """Write each row's array of records to a new folder, as one ``.warc.gz`` file per task.

    Each record is a separate gzip member, so an index can reference it by offset. The bytes go through
    Spark's text writer, whose commit protocol keeps retried tasks from leaving partial files. The
    ``_SUCCESS`` marker is only written by :func:`finish_archives`, once every part file has been renamed.
    """

    @F.arrow_udf("binary")
    def compress(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_records(row.as_py(), compression_level) for row in rows],
            pa.binary(),
        )

    writer = df.select(compress(records).cast("string")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(
        folder, lineSep="\0"
    )
    finish_archives(df.sparkSession, folder)


def finish_archives(spark: SparkSession, folder: str) -> None:
    """Rename the committed part files to ``.warc.gz``, then write ``_SUCCESS``. Rerun it if interrupted."""
    names = _list_committed_files(spark, folder)
    part_files = [
        f"{folder}/{name}" for name in names if fnmatch(name, _PART_FILE_GLOB)
    ]
    run_concurrently(
        spark,
        *[
            partial(rename, spark, path, f"{path.removesuffix('.txt')}.warc.gz")
            for path in part_files
        ],
    )
    create_text(spark, f"{folder}/_SUCCESS", "")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files at a path into one row per record.

    Each file is streamed through a single task, which buffers a few megabytes or one record at a time.
    HTTP headers are split from the payload, and chunked transfer encoding is decoded. A record that is
    cut off, is marked as truncated or has no valid length has ``is_complete`` set to false, and reading
    continues with the next one. A corrupt gzip stream fails the job unless
    ``spark.sql.files.ignoreCorruptFiles`` is set. Raises ``OSError`` if :func:`write_records` left the
    folder unfinished.
    """
    _list_committed_files(spark, path)
    if spark.read.text(path, pathGlobFilter=_PART_FILE_GLOB).inputFiles():
        raise OSError(f"some archives in {path} have no name yet; call finish_archives")
    fragments_df = spark.read.text(path, lineSep="\nWARC/", pathGlobFilter="*.warc.gz")
    fragments_df = fragments_df.select(
        F.col("_metadata.file_path"), F.col("value").cast("binary")
    )
    records_df = fragments_df.mapInArrow(
        _read_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("date", F.try_to_timestamp("date"))


def _list_committed_files(spark: SparkSession, folder: str) -> list[str]:
    names = list_child_names(spark, folder)
    if _TEMPORARY_DIR in names:
        raise OSError(f"the write to {folder} was broken off or is still going on")
    return names


def _compress_records(records: list[bytes], level: int) -> bytes:
    """Gzip each record and drop the final zero byte, which the writer restores as the line separator.

    A gzip member ends with its uncompressed size, whose high byte is zero below 16 MB. If the last
    member is larger, an empty member is appended.
    """
    members = [_gzip_compress(content, level) for content in records]
    if not members or members[-1][-1]:
        members.append(_gzip_compress(b"", level))
    return b"".join(members)[:-1]


def _gzip_compress(content: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (file.as_py(), fragment.as_py())
        for batch in batches
        for file, fragment in zip(*batch.columns)
    )
    buffer, buffered_bytes = [], 0
    for archive, archive_rows in groupby(rows, itemgetter(0)):
        fragments = (
            b"WARC/" + fragment if index else fragment
            for index, (_, fragment) in enumerate(archive_rows)
        )
        for index, fragment in enumerate(fragments):
            buffer.append(
                {
                    "archive": archive,
                    "record_number": index,
                    **_parse_record(fragment, fragments),
                }
            )
            buffered_bytes += len(fragment) + len(buffer[-1]["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_record(fragment: bytes, remaining_fragments: Iterator[bytes]) -> dict:
    """Parse the record starting at a fragment. Content-Length decides whether a later "WARC/" is payload."""
    if _HEADER_TERMINATOR not in fragment and fragment.endswith(
        _HEADER_TERMINATOR[:-1]
    ):
        fragment += b"\n" + next(remaining_fragments, b"")
    head, _, rest = fragment.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(head)
    raw_length = next(iter(headers["content-length"]), "")
    has_length = (
        head.startswith(b"WARC/")
        and raw_length.isascii()
        and raw_length.isdigit()
        and len(raw_length) < 19
    )
    length = int(raw_length) if has_length else len(rest)

    block = bytearray(rest)
    while (
        len(block) < length
        and (next_fragment := next(remaining_fragments, None)) is not None
    ):
        block += b"\n" + next_fragment
    payload, http_head = bytes(block[:length]), None

    row = {
        column: next(iter(headers[name]), None)
        for column, name in _WARC_HEADERS.items()
    }
    if (row["content_type"] or "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_HEADER_TERMINATOR)
        if _CHUNKED_ENCODING_RE.search(http_head):
            payload = _decode_chunked_body(payload)
        http_head = http_head.decode(errors="replace")
    return row | {
        "concurrent_to": headers["warc-concurrent-to"],
        "http_head": http_head,
        "payload": payload,
        "is_complete": has_length
        and len(block) >= length
        and "warc-truncated" not in headers,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if it is truncated or the crawler already decoded it."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_RE.match(body, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        offset = start + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[start : start + size])
    return body


def _parse_headers(head: bytes) -> dict[str, list[str]]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    headers = defaultdict(list)
    for line in unfolded.split(_CRLF)[1:]:
        name, _, value = line.partition(":")
        headers[name.lower()].append(value.strip(" \t"))
    return headers
