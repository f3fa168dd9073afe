import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import prose, collect_records
from tests.support import create_df, collect_sorted
from wattspan.llm import warc
from wattspan.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
# Synthetic pages. One payload mimics a WARC record header, and one URL attempts header injection.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f\x8b"
PAGES = [
    (7, "http://a.example/7", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (None, "http://a.example/", "é" * 50),
    (4, None, "x" * 99),
    (5, "", "x" * 99),
    (8, "http://b.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (9, "http://b.example/9", None),
    (10, "http://b.example/10", ""),
    (11, "http://b.example/11", prose(11, 200_000)),
]


def test_round_trip_preserves_pages(spark, tmp_path):
    output_dir = str(tmp_path / "crawl 1")
    pages = create_df(spark, [(*page, "extra") for page in PAGES], SCHEMA).repartition(
        2
    )
    manifest = collect_records(write_archives(pages, output_dir, archive_bytes=1000))
    assert len(manifest) > 2 and sum(row["n_records"] for row in manifest) == len(PAGES)

    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if page_id in (7, None)
            else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields
        ] += 1
    records = read_archives(spark, output_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(collect_sorted(records, *columns)) == expected
    urls = dict(collect_sorted(records, "page_id", "url"))
    assert (urls[4], urls[5], urls[8]) == (
        None,
        "",
        "http://b.example/%0D%0AWARC-Type:%20revisit",
    )

    for archive_path, offset in collect_sorted(records, "archive", "offset"):
        archive = (tmp_path / "crawl 1" / archive_path.rpartition("/")[2]).read_bytes()
        assert gzip.decompress(archive[offset:]).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def make_external_record(block=b"hello", stated_length=5, digest_input=b"hello"):
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha1:{digest}\r\n"
    )
    header += f"Content-Length: {stated_length}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_reports_corrupt_records_and_continues_unless_strict(spark, tmp_path):
    # These records are intentionally corrupted.
    members = [
        make_external_record(stated_length=4),
        make_external_record(block=b"jello"),
        gzip.compress(b"no record"),
        make_external_record(),
        make_external_record()[:-9],
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    records = collect_sorted(
        read_archives(spark, str(tmp_path), strict=False), "offset", "fault", "payload"
    )
    assert [row[1:] for row in records] == [
        ("Content-Length doesn't frame the block", None),
        ("warc-block-digest doesn't match", None),
        ("no WARC version line", None),
        (None, b"hello"),
        ("broken gzip member: the archive ends within it", None),
    ]
    with pytest.raises(PythonException, match="byte 0: Content-Length"):
        read_archives(spark, str(tmp_path)).collect()


def test_converts_s3a_uri_scheme_to_s3():
    # The bucket name is fictitious.
    assert warc._to_arrow_uri("s3a://crawl/a.warc.gz") == "s3://crawl/a.warc.gz"
    assert warc._to_arrow_uri("hdfs:///s3a://a") == "hdfs:///s3a://a"


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(
        create_df(spark, [], SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()
