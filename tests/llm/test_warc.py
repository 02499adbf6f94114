"""Archives that are written here, built by hand, or deliberately corrupted for the tests."""

import io
import struct
from collections import Counter

import pytest
import zstandard

from pennyloom.llm import queries, warc
from pennyloom.llm.warc_format import (
    Record,
    compress_archive,
    format_record,
    labelled_digest,
    read_archive,
)
from pennyloom.plain_sql import statement
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tests.samples import NOW, make_df

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
BLOCKS = [b"<html>page %d of a made-up site</html>\r\n\r\n" % i * 9 for i in range(60)]
RECORDS = [
    format_record(HEADERS | {"WARC-Block-Digest": labelled_digest(block)}, block)
    for block in BLOCKS
]


def parse_outcomes(*frames, limit=1 << 20):
    entries = read_archive(io.BytesIO(b"".join(frames)), limit)
    return [
        outcome.payload if isinstance(outcome, Record) else str(outcome)
        for _, outcome in entries
    ]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def test_archived_pages_match_reference_sql(spark, corpus, corpus_sql):
    assert_matches_sql(
        queries.archived_pages(spark, corpus), corpus_sql, statement("archived_pages")
    )


def test_archive_has_dictionary_frame_then_one_frame_per_record():
    dictionary_frame, *frames = compress_archive(RECORDS)
    assert dictionary_frame[:8] == b"\x5d\x2a\x4d\x18" + struct.pack(
        "<I", len(dictionary_frame) - 8
    )
    dictionary = zstandard.decompress(dictionary_frame[8:])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert list(map(decompressor.decompress, frames)) == RECORDS

    uncompressed_dictionary_frame = (
        dictionary_frame[:4] + struct.pack("<I", len(dictionary)) + dictionary
    )
    assert (
        parse_outcomes(dictionary_frame, *frames)
        == parse_outcomes(uncompressed_dictionary_frame, *frames)
        == BLOCKS
    )
    assert "Dictionary mismatch" in parse_outcomes(frames[0])[0]
    assert (
        "does not lead"
        in parse_outcomes(dictionary_frame, frames[0], dictionary_frame)[-1]
    )


def test_reads_archives_from_other_writers():
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    folded_header_record = RECORDS[0].replace(
        b"WARC/1.1\r\nWARC-Type: ", b"WARC/1.0\r\nwarc-type:\r\n\t"
    )
    frame_without_size = zstandard.ZstdCompressor(write_content_size=False).compress(
        format_record(HEADERS, bytes(400_000))
    )
    assert parse_outcomes(
        zstandard.compress(folded_header_record), extension_frame, frame_without_size
    ) == [BLOCKS[0], bytes(400_000)]
    assert (
        parse_outcomes(*compress_archive([format_record(HEADERS, b"")])) == [b""]
        and parse_outcomes() == []
    )


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9"), "unknown version"),
        (RECORDS[0].replace(b"WARC-Date", b"Date"), "missing header warc-date"),
        (RECORDS[0].replace(b"WARC-Date", b"WARC-Type"), "repeated header"),
        (RECORDS[0].replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (RECORDS[0].replace(b"2025-01", b"2025-13"), "malformed date"),
        (
            RECORDS[0].replace(b"Content-Length: ", b"Content-Length: 1"),
            "Content-Length",
        ),
        (RECORDS[0][:-1], "Content-Length"),
        (RECORDS[0] + RECORDS[1], "Content-Length"),
        (RECORDS[0].replace(b"page", b"gape"), "does not match"),
        (format_record(HEADERS, bytes(2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, complaint):
    error, next_payload = parse_outcomes(
        zstandard.compress(record), zstandard.compress(RECORDS[1])
    )
    assert complaint in error and next_payload == BLOCKS[1]


def test_corrupted_frame_never_yields_wrong_payload():
    dictionary_frame, first_frame, second_frame, *_ = compress_archive(RECORDS)
    for offset in range(1, len(second_frame)):
        bit_flipped_frame = (
            second_frame[:offset]
            + bytes([second_frame[offset] ^ 1])
            + second_frame[offset + 1 :]
        )
        for corrupted_frame in (second_frame[:offset], bit_flipped_frame):
            first_payload, second_outcome, *_ = parse_outcomes(
                dictionary_frame, first_frame, corrupted_frame
            )
            assert first_payload == BLOCKS[0] and (
                isinstance(second_outcome, str) or second_outcome == BLOCKS[1]
            )


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    duplicate_html = "x" * 1000
    large_html = "<p>é\r\n\r\n" * 400_000
    output_dir = tmp_path / "a folder"
    rows = [
        (page_id, "http://a.example", duplicate_html)
        for page_id in (*range(300), 0, None)
    ] + [(-1, "", large_html), (-2, None, None)]
    warc.write_archives(
        make_pages_df(spark, rows), str(output_dir), NOW, archive_bytes=50_000
    )
    records = collect_rows(warc.read_archives(spark, str(output_dir)))
    record_counts = Counter(
        (record["record_type"], record["payload"].decode()) for record in records
    )
    assert record_counts == {
        ("revisit", ""): 301,
        ("response", duplicate_html): 1,
        ("response", large_html): 1,
        ("response", ""): 1,
    }
    assert len(list(output_dir.glob("*.warc.zst"))) > 2
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, rows), str(output_dir), NOW)


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path), NOW)
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_truncated_archive_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(compress_archive(RECORDS))[:-2])
    errors = Counter(
        row["error"]
        for row in collect_rows(warc.read_archives(spark, str(tmp_path), strict=False))
    )
    assert errors == {None: 59, "the archive ends inside a frame": 1}
    with pytest.raises(Exception, match="cut.warc.zst, at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
