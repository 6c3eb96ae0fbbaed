"""Test WARC round trips and reading of third-party and deliberately corrupted archives."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from cohortmill.llm import warc, warc_format
from cohortmill.llm.warc_format import InvalidRecord, read_records, serialize
from cohortmill.runtime import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2030-01-01T00:00:00Z",
}
RECORD = serialize(HEADERS, b"payload")


def make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def compress_zstd_frame(content, dictionary=None):
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        content
    )


def outcomes(archive):
    records = [record for _, record in read_records(io.BytesIO(archive))]
    return [
        str(record) if isinstance(record, InvalidRecord) else record.payload
        for record in records
    ]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, without_broadcasts
):
    html_100_bytes = "é" * 50
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        html_100_bytes,
        html_100_bytes,
        warc_like_html,
        generate_text(1, 200_000),
    ]
    rows = [
        (i - 4, f"https://example.org/{i}", html) for i, html in enumerate(payloads)
    ]
    rows += [
        (9, None, html_100_bytes),
        (9, None, html_100_bytes),
        (None, "a b\r\nWARC-Type: forged", html_100_bytes),
    ]
    output_dir = str(tmp_path / "odd archives")
    warc.write_archives(
        with_conflicting_columns(
            make_pages_df(spark, rows), "payload", "digest", "first"
        ),
        output_dir,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_revisit = html == html_100_bytes and page_id != 0
        target_uri = (
            (url or "about:blank").replace(" ", "%20").replace("\r\n", "%0D%0A")
        )
        record_type, refers_to, stored_payload = (
            ("revisit", 0, None) if is_revisit else ("response", None, payload)
        )
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected.append(
            (
                record_type,
                target_uri,
                page_id,
                refers_to,
                len(payload),
                digest,
                stored_payload,
            )
        )
    records = warc.read_archives(spark, output_dir).collect()
    assert_same_rows([record[2:9] for record in records], expected)
    referenced_ids = {
        record.headers["warc-refers-to"]
        for record in records
        if record.record_type == "revisit"
    }
    assert referenced_ids == {
        record.headers["warc-record-id"] for record in records if record.page_id == 0
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, rows), output_dir)


def test_each_record_is_one_zstd_frame_requiring_the_archive_dictionary(
    spark, tmp_path
):
    rows = [
        (i, "https://example.org/", f"<html><body>{generate_text(i, 80)}</body></html>")
        for i in range(300)
    ]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path / "out"))
    record = (
        warc.read_archives(spark, str(tmp_path / "out")).filter("page_id = 150").first()
    )
    archive = (tmp_path / "out" / record.archive.rpartition("/")[2]).read_bytes()

    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    content = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(archive[record.offset :])
    )
    assert magic == 0x184D2A5D
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        rows[150][2].encode() + b"\r\n\r\n"
    )
    assert all("damaged frame" in outcome for outcome in outcomes(archive[8 + size :]))


def test_reads_third_party_archives():
    dictionary = zstandard.train_dictionary(
        2000, [serialize(HEADERS, generate_text(n, 30).encode()) for n in range(100)]
    )
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    third_party_record = serialize(
        {**HEADERS, "warc-payload-digest": f"sha1:{digest}", "Note": "folded\r\n line"},
        b"body",
    )
    uncompressed_dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"any"
    frames = (
        compress_zstd_frame(
            third_party_record.replace(b"WARC/1.1", b"WARC/1.0"), dictionary
        )
        + extension_frame
        + compress_zstd_frame(RECORD, dictionary)
    )
    assert outcomes(uncompressed_dictionary_frame + frames) == [b"body", b"payload"]
    assert outcomes(b"") == []


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (compress_zstd_frame(RECORD.replace(b"WARC/1.1", b"HTTP/1.1")), "version"),
        (
            compress_zstd_frame(RECORD.replace(b"WARC-Date", b"Date")),
            "missing headers: warc-date",
        ),
        (compress_zstd_frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "no colon"),
        (
            compress_zstd_frame(RECORD.replace(b"Length: 7", b"Length: 6")),
            "Content-Length",
        ),
        (compress_zstd_frame(RECORD + RECORD), "Content-Length"),
        (compress_zstd_frame(RECORD[:-2]), "two line breaks"),
        (
            compress_zstd_frame(RECORD.replace(b"payload", b"PAYLOAD")),
            "warc-block-digest",
        ),
        (
            compress_zstd_frame(
                serialize({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"")
            ),
            "warc-payload-digest",
        ),
        (compress_zstd_frame(RECORD)[:-4] + b"\0\0\0\0", "damaged frame"),
        (b"junk" * 5000, "damaged frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_is_reported_and_adjacent_records_are_read(damaged, complaint):
    before, error, after = outcomes(
        compress_zstd_frame(RECORD) + damaged + compress_zstd_frame(RECORD)
    )
    assert before == after == b"payload" and complaint in error


def test_invalid_dictionary_is_reported():
    assert (
        "no dictionary"
        in outcomes(
            warc_format.dictionary_frame(b"not one") + compress_zstd_frame(RECORD)
        )[0]
    )
    assert "ends inside" in outcomes(warc_format.dictionary_frame(b"cut off")[:-3])[0]


def test_truncated_archive_raises_in_strict_mode_and_returns_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes((compress_zstd_frame(RECORD) * 2)[:-9])
    rows = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .select("offset", "payload", "error")
        .collect()
    )
    assert rows == [
        (0, b"payload", None),
        (
            len(compress_zstd_frame(RECORD)),
            None,
            "damaged frame: the archive ends inside a frame",
        ),
    ]
    with pytest.raises(Exception, match="cut.warc.zst, offset"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).collect() == []
