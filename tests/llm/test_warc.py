import base64
import gzip
import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rooftally.llm import warc_files
from rooftally.llm.queries import archived_pages
from rooftally.llm.warc_captures import (
    archive_pages,
    assemble_captures,
    get_revisited_captures,
    with_originals,
)
from rooftally.llm.warc_files import (
    finish_archives,
    read_records,
    record,
    write_records,
)
from tests.llm.corpus import read_rows, collect_sorted_tuples

RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def resolve_record_captures(rows) -> dict[str, str]:
    """Map each request and metadata record to its capture ID by traversing the ``concurrent_to`` links."""
    record_types = {record_id: record_type for record_id, record_type, _ in rows}
    neighbors = defaultdict(set)
    for record_id, _, linked_ids in rows:
        for other_id in linked_ids:
            neighbors[record_id].add(other_id)
            neighbors[other_id].add(record_id)
    non_response_ids = {
        record_id
        for record_id, record_type in record_types.items()
        if record_type != "response"
    }
    linked_responses = {
        record_id: [
            other_id
            for other_id in neighbors[record_id]
            if record_types.get(other_id) == "response"
        ]
        for record_id in non_response_ids
    }
    direct = {
        record_id: min(response_ids)
        for record_id, response_ids in linked_responses.items()
        if response_ids
    }
    transitive = {}
    for record_id in non_response_ids - direct.keys():
        component, discovered = set(), {record_id}
        while frontier := {
            other_id
            for other_id in discovered - component - direct.keys()
            if record_types.get(other_id) != "response"
        }:
            component |= frontier
            discovered |= {
                other_id for node in frontier for other_id in neighbors[node]
            }
        capture_ids = [
            direct[other_id]
            for node in component & non_response_ids
            for other_id in neighbors[node] & direct.keys()
        ]
        transitive[record_id] = min(
            capture_ids or component - non_response_ids or component
        )
    return direct | transitive


def members(path):
    """Yield the headers and block of each WARC record, one per gzip member, without using the reader under test."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert decompressor.eof and version == "WARC/1.1" and len(headers) == len(lines)
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        yield headers, block[:-4]
        remaining = decompressor.unused_data


def test_pages_round_trip_through_valid_archives(spark, corpus_dir, tmp_path):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_rows(corpus_dir, "pages")
    }
    original_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if original_id_by_payload[payload] == page_id
            else ("revisit", original_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert (
        collect_sorted_tuples(
            archived_pages(spark, corpus_dir, str(tmp_path / "out")).drop("target_uri")
        )
        == expected
    )

    records = [
        entry
        for path in (tmp_path / "out").glob("*.warc.gz")
        for entry in members(path)
    ]
    assert (
        len({headers["WARC-Record-ID"] for headers, _ in records})
        == len(records)
        == 3 * len(payloads)
    )
    bodies = [
        block.partition(b"\r\n\r\n")[2]
        for headers, block in records
        if headers["WARC-Type"] == "response"
    ]
    assert sorted(bodies) == sorted(original_id_by_payload)
    digests = [
        headers["WARC-Payload-Digest"]
        for headers, _ in records
        if "WARC-Payload-Digest" in headers
    ]
    assert sorted(digests) == sorted(f"sha1:{row[2]}" for row in expected)


def test_handles_small_payloads_null_ids_duplicate_rows_and_column_name_collisions(
    spark, tmp_path, without_broadcasts
):
    rows = [
        (1, "u:1", "tiny"),
        (2, "u:2", "tiny"),
        (None, "u:a b", "larger"),
        *[(4, "u:4", "larger")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr(
        "*", "1 AS payload", "2 AS original", "timestamp_seconds(86401) AS date"
    )
    archive_pages(
        pages_df, str(tmp_path / "out"), fetched_at="date", min_revisit_bytes=5
    )
    captures_df = with_originals(
        assemble_captures(read_records(spark, str(tmp_path / "out")))
    )
    result_df = captures_df.selectExpr(
        "requests[0].target_uri",
        "response.record_type",
        "string(coalesce(original.response, response).payload)",
        "unix_seconds(metadata[0].date)",
        "size(requests) + size(metadata)",
    )
    assert collect_sorted_tuples(result_df) == [
        ("u:1", "response", "tiny", 86401, 2),
        ("u:2", "response", "tiny", 86401, 2),
        ("u:4", "response", "larger", 86401, 2),
        ("u:4", "revisit", "larger", 86401, 2),
        ("u:a%20b", "revisit", "larger", 86401, 2),
    ]
    record_ids = [
        headers["WARC-Record-ID"]
        for path in (tmp_path / "out").glob("*.warc.gz")
        for headers, _ in members(path)
    ]
    assert len(set(record_ids)) == len(record_ids) == 3 * len(rows)


def test_handles_links_in_either_direction_chains_orphans_and_skewed_capture(spark):
    rows = [
        ("a", "response", ["a-ask"]),
        ("a-ask", "request", []),
        ("a-note", "metadata", ["a-ask"]),
        ("b", "revisit", None),
        ("b-ask", "request", ["b", "c"]),
        ("c", "resource", []),
        ("lost-ask", "request", ["lost"]),
        ("lost-note", "metadata", ["lost"]),
        ("info", "warcinfo", []),
        ("hot", "response", []),
        *[(f"hot-{i}", "metadata", ["hot"]) for i in range(200)],
    ]
    records_df = spark.createDataFrame(rows, RECORDS_SCHEMA)
    captures_df = assemble_captures(
        records_df.withColumn("id", F.lit(1)), records_per_row=20
    )
    actual = collect_sorted_tuples(
        captures_df.select(
            "capture_id",
            "response.record_id",
            "requests.record_id",
            "metadata.record_id",
        )
    )
    assert [row for row in actual if row[0] != "hot"] == [
        ("a", "a", ["a-ask"], ["a-note"]),
        ("b", "b", ["b-ask"], []),
        ("c", "c", [], []),
        ("lost", None, ["lost-ask"], ["lost-note"]),
    ]
    hot_key_rows = [row for row in actual if row[0] == "hot"]
    assert [row[1] for row in hot_key_rows if row[1]] == ["hot"]
    assert (
        sum(len(row[3]) for row in hot_key_rows) == 200
        and max(len(row[3]) for row in hot_key_rows) < 40
    )


def test_long_chain_and_random_links_match_reference_traversal(spark):
    rng = random.Random(0)
    record_ids = [f"r{i:03}" for i in range(330)]
    record_types = rng.choices(["response", "request", "metadata"], [1, 2, 4], k=300)
    rows = [
        (record_id, record_type, rng.sample(record_ids, rng.choice([0, 0, 1, 1, 2])))
        for record_id, record_type in zip(record_ids, record_types)
    ]
    chain = [f"hop-{i}" for i in range(40)]
    rows += [
        (chain[0], "response", []),
        *[
            (record_id, "metadata", [previous_id])
            for previous_id, record_id in zip(chain, chain[1:])
        ],
    ]
    captures_df = assemble_captures(
        spark.createDataFrame(rows + rows[:20], RECORDS_SCHEMA)
    )
    actual = collect_sorted_tuples(
        captures_df.selectExpr(
            "explode(requests.record_id || metadata.record_id)", "capture_id"
        )
    )
    assert actual == sorted(resolve_record_captures(rows).items())
    assert {capture_id for record_id, capture_id in actual if record_id in chain} == {
        chain[0]
    }


def test_revisit_joins_to_all_metadata_of_skewed_original(spark):
    rows = [
        ("busy", "response", [], None),
        ("again", "revisit", [], "busy"),
        ("lone", "response", [], None),
    ]
    rows += [(f"note-{i}", "metadata", ["busy"], None) for i in range(300)]
    captures_df = with_originals(
        assemble_captures(
            spark.createDataFrame(rows, f"{RECORDS_SCHEMA}, refers_to string")
        )
    )
    originals_df = captures_df.filter("original IS NOT NULL").select("original.*")
    assert collect_sorted_tuples(
        originals_df.select("response.record_id", "n_metadata", "metadata")
    ) == [("busy", 300, None)]
    joined_df = originals_df.select("capture_id").join(
        get_revisited_captures(captures_df), "capture_id", "full"
    )
    assert collect_sorted_tuples(
        joined_df.selectExpr("explode_outer(metadata.record_id)")
    ) == sorted(row[:1] for row in rows[3:])


def test_read_rejects_directory_until_all_archives_are_renamed(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    original_rename = warc_files.rename

    def failing_rename(session, path, new_path):
        if "part-00001" in path:
            raise InterruptedError
        original_rename(session, path, new_path)

    records_col = F.array(record({"WARC-Type": "resource"}, F.col("id").cast("string")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warc_files, "rename", failing_rename)
        write_records(spark.range(0, 6, numPartitions=3), records_col, str(output_dir))
    assert (
        len(list(output_dir.glob("*.warc.gz"))) == 2
        and not (output_dir / "_SUCCESS").exists()
    )
    with pytest.raises(OSError, match="finish_archives"):
        read_records(spark, str(output_dir))

    finish_archives(spark, str(output_dir))
    assert (output_dir / "_SUCCESS").exists() and read_records(
        spark, str(output_dir)
    ).count() == 6
    (output_dir / "_temporary").mkdir()
    with pytest.raises(OSError, match="broken off"):
        read_records(spark, str(output_dir))


def test_read_continues_after_corrupt_record(spark, tmp_path):
    # Synthetic archive: folded and lowercase headers, a record with an invalid length, and a truncated record.
    content = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: 13\r\n\r\nWARC/\xff\nWARC/\x00\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: many\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Date: never\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\ncut"
    )
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    records = read_records(spark, str(tmp_path)).orderBy("record_number").collect()
    assert [row["record_type"] for row in records] == [
        "resource",
        "request",
        "metadata",
        "response",
    ]
    assert [row["is_complete"] for row in records] == [True, False, True, False]
    assert [records[i]["payload"] for i in (0, 2, 3)] == [
        b"WARC/\xff\nWARC/\x00",
        b"",
        b"cut",
    ]


def test_reads_chunked_and_truncated_responses(spark, tmp_path):
    # Synthetic responses: chunked, de-chunked by the crawler, truncated by the crawler, and one that only looks chunked.
    chunked_body = b"2\r\n<p\r\nA;note=1\r\n>one\r\ntwo.\r\n0\r\n\r\n"
    chunked_header = b"\r\nTransfer-Encoding: Chunked"
    responses = [
        (b"", chunked_header, chunked_body),
        (b"", chunked_header, b"face\r\nit"),
    ]
    responses += [
        (b"WARC-Truncated: time\r\n", chunked_header, chunked_body[:20]),
        (b"", b"", chunked_body),
    ]
    with gzip.open(tmp_path / "crawl.warc.gz", "wb") as archive:
        for truncated_header, encoding_header, body in responses:
            block = b"HTTP/1.1 200 OK%s\r\n\r\n%s" % (encoding_header, body)
            warc_header = (
                b"WARC/1.0\r\n%sContent-Type: application/http\r\nContent-Length: %d"
                % (truncated_header, len(block))
            )
            archive.write(b"%s\r\n\r\n%s\r\n\r\n" % (warc_header, block))
    records = read_records(spark, str(tmp_path)).orderBy("record_number").collect()
    assert [row["payload"] for row in records] == [
        b"<p>one\r\ntwo.",
        b"face\r\nit",
        chunked_body[:20],
        chunked_body,
    ]
    assert [row["is_complete"] for row in records] == [True, True, False, True]


def test_round_trips_records_larger_than_16_mb(spark, tmp_path):
    blocks_df = spark.range(0, 2, numPartitions=1).selectExpr(
        "repeat('ab', int(9000000 - id)) AS block"
    )
    write_records(
        blocks_df,
        F.array(record({"WARC-Type": "resource"}, F.col("block"))),
        str(tmp_path / "out"),
    )
    records_df = read_records(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        records_df.select(F.octet_length("payload"), "is_complete")
    ) == [(17_999_998, True), (18_000_000, True)]
    assert (
        gzip.decompress(next((tmp_path / "out").glob("*.warc.gz")).read_bytes()).count(
            b"WARC/1.1"
        )
        == 2
    )
