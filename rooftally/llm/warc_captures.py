"""Write pages as WARC request, response and metadata records, and reassemble those records into captures."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.columns import text_of
from rooftally.llm.components import connected_components
from rooftally.llm.rows import ADDRESS_COLUMNS, with_row_address, stored
from rooftally.llm.warc_files import (
    format_headers,
    build_message,
    record,
    sha1_base32,
    write_records,
)
from rooftally.operators.joins import lookup_join, salted_join

RECORDS_PER_ROW = 256

_RESPONSE_TYPES = ["response", "revisit", "resource"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a request, a response and a metadata record for each page to a new directory of WARC files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored in full and the others are written as revisits of it. The metadata record holds the page ID.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, null IDs sort first, and a missing
    timestamp defaults to 1970-01-01. Spaces and control characters in URLs are percent-encoded. Record IDs
    are derived from a page's content and its position in the input, so a rerun on the same files writes the
    same records. Duplicate rows each get their own records, and exactly one of any tied rows is stored in full.
    """
    row = F.col("row")
    payload = text_of(row[html]).cast("binary")
    timestamp = F.coalesce(
        row[fetched_at] if fetched_at else F.lit(None), F.timestamp_seconds(F.lit(0))
    )
    captures = with_row_address(pages).select(
        *ADDRESS_COLUMNS,
        row[page_id].alias("page_id"),
        _escape_header_value(
            F.coalesce(row[url].cast("string"), F.lit("about:blank"))
        ).alias("uri"),
        _format_utc_timestamp(timestamp).alias("date"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    capture_hash = F.md5(
        F.to_json(F.struct("page_id", "uri", "date", "content", *ADDRESS_COLUMNS))
    )
    captures = captures.withColumn("identity", capture_hash).drop(*ADDRESS_COLUMNS)

    originals = (
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "identity", "uri", "date")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    captures_with_original = lookup_join(
        captures, originals, ["content"], "left"
    ).withColumns(
        {
            "original": F.expr("if(original.identity != identity, original, NULL)"),
            "sha1": sha1_base32("payload"),
        }
    )
    blocks = captures_with_original.withColumns(
        {
            "request": _build_http_request(F.col("uri")),
            "response": _build_http_response(),
            "metadata": format_headers(
                {"page-id": _escape_header_value(F.col("page_id").cast("string"))}
            ),
        }
    )
    write_records(blocks, _build_warc_records(), output_dir)


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records into one nested row per capture: ``(capture_id, part, response, requests, metadata)``.

    A capture is a response, revisit or resource record plus the request and metadata records linked to it
    by ``concurrent_to``, in either direction, directly or transitively. The records may be in different
    files. The structs contain all columns of ``records``, which must include ``record_id``, ``record_type``
    and ``concurrent_to``. Drop or hash unneeded payloads first to avoid shuffling them.

    Each such record appears exactly once. A record linked directly to responses is assigned to the one with
    the smallest ID. The rest are grouped into connected components, each assigned to the linked capture
    with the smallest ID. A component with no linked capture becomes a capture with a null ``response``. Its
    ID is the smallest missing ID that it references or, failing that, its own smallest record ID.

    Records are deduplicated by ID, or by content if they have no ID. Other record types are ignored. A
    capture with more than ``records_per_row`` request and metadata records is split across multiple rows,
    numbered by ``part``, and only the first row holds the response.
    """
    is_response = F.col("record_type").isin(_RESPONSE_TYPES)
    records = stored(
        records.filter(
            is_response | F.col("record_type").isin("request", "metadata")
        ).select(
            F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256)).alias("id"),
            is_response.alias("is_response"),
            F.lit(0).cast("long").alias("part"),
            F.struct("*").alias("record"),
        )
    )
    # Deduplicate by ID with map-side partial aggregation, reusing the shuffles that the joins already need.
    canonical_record = F.min("record")
    responses = records.filter("is_response").withColumnRenamed("id", "capture_id")
    assignments = _assign_records_to_captures(
        records, responses.select("capture_id"), records_per_row
    )
    related_records = (
        records.filter("NOT is_response")
        .groupBy("id")
        .agg(canonical_record.alias("record"))
        .join(assignments, "id")
    )

    def collect_by_type(record_type: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("record.record_type") == record_type, F.struct("id", "record"))
        )
        return F.sort_array(collected)["record"]

    key_cols = ["capture_id", "part"]
    grouped = related_records.groupBy(key_cols).agg(
        collect_by_type("request").alias("requests"),
        collect_by_type("metadata").alias("metadata"),
    )
    captures = (
        responses.groupBy(key_cols)
        .agg(canonical_record.alias("response"))
        .join(grouped, key_cols, "full")
    )
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the ``capture_id``, ``response`` and ``n_metadata`` of a revisit's target.

    The struct is null for non-revisits and for revisits whose original is not in ``captures``. Its
    ``metadata`` field is either complete or null, never partial. If the original spans multiple rows, its
    metadata is not copied to each revisit; use :func:`get_revisited_captures` to retrieve it.
    """
    captures = stored(captures.drop("original"))
    originals = captures.groupBy("capture_id").agg(
        F.expr("any_value(response, true) AS response"),
        F.expr("sum(size(metadata)) AS n_metadata"),
        F.expr(
            "if(max(part) = 0, any_value(if(part = 0, metadata, NULL), true), NULL) AS metadata"
        ),
    )
    revisited = originals.join(_get_revisited_ids(captures), "capture_id", "semi")
    revisited = revisited.selectExpr(
        "capture_id AS original_id", "struct(*) AS original"
    )
    keyed_captures = captures.withColumn("original_id", F.col("response.refers_to"))
    return lookup_join(keyed_captures, revisited, ["original_id"], "left").drop(
        "original_id"
    )


def get_revisited_captures(captures: DataFrame) -> DataFrame:
    """Return every row of each capture referenced by a revisit, once regardless of the number of revisits."""
    captures = stored(captures)
    return lookup_join(captures, _get_revisited_ids(captures), ["capture_id"], "semi")


def extract_metadata_field(payload: Column, name: str) -> Column:
    """Extract a field's value from a metadata record payload, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(payload.cast("string"), rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1),
        F.lit(""),
    )


def _get_revisited_ids(captures: DataFrame) -> DataFrame:
    return captures.selectExpr("response.refers_to AS capture_id").dropna().distinct()


def _assign_records_to_captures(
    records: DataFrame, responses: DataFrame, records_per_row: int
) -> DataFrame:
    """Return ``(id, capture_id, part)`` for each request and metadata record. Only IDs pass through the joins."""
    all_edges = records.select(
        "id", "is_response", F.explode_outer("record.concurrent_to").alias("other")
    )
    edges = all_edges.filter("NOT is_response").select("id", "other")
    edges_with_capture = salted_join(
        edges,
        responses.distinct().withColumn("other", F.col("capture_id")),
        ["other"],
        "left",
    )
    candidates = edges_with_capture.selectExpr("id", "capture_id", "true AS is_record")
    candidates = candidates.union(
        all_edges.filter("is_response AND other IS NOT NULL").selectExpr(
            "other", "id", "false"
        )
    )
    direct_assignments = candidates.groupBy("id").agg(
        F.min("capture_id").alias("capture_id"),
        F.bool_or("is_record").alias("is_record"),
    )
    assignments = stored(direct_assignments.filter("is_record").drop("is_record"))
    if not assignments.filter("capture_id IS NULL").isEmpty():
        assignments = assignments.dropna().union(
            stored(_resolve_chained_records(assignments, edges.dropna()))
        )

    part_counts = assignments.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("part")
    return lookup_join(
        assignments, part_counts.filter("parts > 1"), ["capture_id"], "left"
    ).select("id", "capture_id", part)


def _resolve_chained_records(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, capture_id)`` for records with no direct link to a response.

    Records are grouped into connected components, so the number of iterations is logarithmic in the chain
    length. A dangling reference, such as the ID of a missing response, also connects the records that share it.
    """
    edges = salted_join(edges.distinct(), assignments, ["id"])
    target_assignments = assignments.selectExpr(
        "id AS other", "capture_id AS other_capture", "true AS is_record"
    )
    edges = stored(salted_join(edges, target_assignments, ["other"], "left"))
    unassigned_edges = edges.filter("capture_id IS NULL AND other_capture IS NULL")

    # Each component takes the smallest candidate ID of the highest-priority kind:
    # 0 = linked capture, 1 = dangling reference, 2 = own record ID.
    candidates = [
        edges.filter("capture_id IS NULL AND other_capture IS NOT NULL").selectExpr(
            "id", "0", "other_capture"
        ),
        edges.filter(
            "capture_id IS NOT NULL AND other_capture IS NULL AND is_record"
        ).selectExpr("other", "0", "capture_id"),
        unassigned_edges.filter("is_record IS NULL").selectExpr("id", "1", "other"),
        assignments.filter("capture_id IS NULL").selectExpr("id", "2", "id"),
    ]
    candidates = reduce(
        DataFrame.union, [df.toDF("node", "kind", "capture_id") for df in candidates]
    )
    components = connected_components(
        unassigned_edges.selectExpr("id AS node", "other")
    )
    candidates = stored(
        lookup_join(candidates, components, ["node"], "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_captures = candidates.groupBy("component").agg(
        F.expr("min((kind, capture_id)).capture_id AS capture_id")
    )
    members = candidates.filter("kind = 2").selectExpr("node AS id", "component")
    return lookup_join(members, component_captures, ["component"]).select(
        "id", "capture_id"
    )


def _escape_header_value(value: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(fragment: Column) -> Column:
        return F.when(
            fragment.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(fragment))
        ).otherwise(fragment)

    fragments = F.split(value, f"(?={unsafe_pattern})|(?<={unsafe_pattern})")
    return F.when(
        value.rlike(unsafe_pattern),
        F.array_join(F.transform(fragments, percent_encode), ""),
    ).otherwise(value)


def _format_utc_timestamp(timestamp: Column) -> Column:
    return F.to_csv(
        F.struct(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )


def _build_record_id(capture_hash: Column | str, record_type: str) -> Column:
    """Build a deterministic, name-based UUID from a capture hash and a record type."""
    digest = F.md5(F.concat(capture_hash, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_http_request(uri: Column) -> Column:
    uri_pattern = "^[^:/?#]+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)"
    host, path = (F.regexp_extract(uri, uri_pattern, group) for group in (1, 2))
    return build_message(
        F.concat(F.lit("GET /"), path, F.lit(" HTTP/1.1")), {"Host": host}, F.lit("")
    )


def _build_http_response() -> Column:
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    return build_message(
        "HTTP/1.1 200 OK",
        headers,
        F.when(F.isnull("original"), F.col("payload")).otherwise(F.lit(b"")),
    )


def _build_warc_records() -> Column:
    def build_record(
        record_type: str, content_type: str, extra_headers: dict[str, Column]
    ) -> Column:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _build_record_id("identity", record_type),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.col("uri"),
        }
        return record(
            common_headers | extra_headers | {"Content-Type": content_type},
            F.col(record_type),
        )

    is_revisit = F.isnotnull("original")
    concurrent_to_header = {
        "WARC-Concurrent-To": _build_record_id("identity", "response")
    }
    response_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id("original.identity", "response"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("original.date"),
    }
    return F.array(
        build_record(
            "request", "application/http; msgtype=request", concurrent_to_header
        ),
        build_record(
            "response", "application/http; msgtype=response", response_headers
        ),
        build_record("metadata", "application/warc-fields", concurrent_to_header),
    )
