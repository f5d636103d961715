"""Tests for WARC round trips and for assembling captures from third-party archives."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from rollcall.llm import warc, warc_format
from rollcall.llm.jobs import archived_pages, read_corpus_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import records, to_sorted_tuples

DATE = "2024-07-29T12:00:00Z"

# Synthetic test data: pages with URLs and content designed to break WARC record syntax.
PAGES = [
    (1, "https://a.example/x?y=1#top", "<p>same</p>"),
    (7, "https://b.example/é z", "<p>same</p>"),
    (7, "https://b.example/é z", "<p>same</p>"),
    (None, "https://c.example", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://d.example/\r\nWARC-Type: evil",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (5, "http://e.example/", "梦 long " * 400_000),
]


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_record_summary(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, len(payload), digest, record_type, refers_to


def test_archives_are_standard_gzip_and_payloads_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    warc.write_archives(
        pages(spark, PAGES), output_dir, DATE, min_revisit_bytes=1, pages_per_file=2
    )
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert all(content.startswith(b"WARC/1.1\r\n") for content in contents if content)
    ids = [
        r.field("warc-record-id") for c in contents for r in warc_format.read_records(c)
    ]
    assert len(set(ids)) == len(ids) == 3 * len(PAGES)

    actual = Counter()
    for capture in records(
        warc.assemble_captures(warc.read_records(spark, output_dir))
    ):
        _, response, (request,), (metadata,) = capture.values()
        assert request["start_line"].startswith("GET /") and response["date"] == DATE
        assert request["target_uri"] == response["target_uri"]
        page_id = dict(metadata["fields"]).get("page-id")
        actual[page_id, response["record_type"], response["payload"]] += 1
    originals = [PAGES[1], *PAGES[4:]]
    responses = [
        (str(i), "response", (html or "").encode()) for i, _, html in originals
    ]
    assert actual == Counter(
        [*responses, *((i, "revisit", b"") for i in ("1", "7", None))]
    )


def test_job_links_each_revisit_to_its_original_response(spark, tmp_path):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        expected_record_summary(i, "<p>same</p>", "revisit", 7) for i in (1, 7, None)
    ]
    expected += [expected_record_summary(2, "", "revisit", 3)]
    expected += [
        expected_record_summary(i, html) for i, _, html in [PAGES[1], *PAGES[5:]]
    ]
    assert Counter(
        to_sorted_tuples(archived_pages(spark, str(tmp_path)).drop("url"))
    ) == Counter(expected)


def build_raw_record(record_type, record_id, *concurrent_to):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n  {record_id}",
    ]
    lines += [f"WARC-Concurrent-To: {related_id}" for related_id in concurrent_to]
    return "\r\n".join([*lines, "Content-Length: 2", "", "ok", "", ""]).encode()


def test_links_resolve_bidirectionally_across_files_and_through_requests(
    spark, tmp_path
):
    first = [("warcinfo", "i"), ("response", "r1", "q1"), ("metadata", "m2", "q2")]
    second = [
        ("request", "q1"),
        ("metadata", "m1", "q1"),
        ("metadata", "m1b", "a", "r1"),
    ]
    second += [("resource", "r3"), *[("revisit", "r2"), ("request", "q2", "r2")] * 2]
    second += [("request", "q4", "lost"), ("metadata", "m4", "lost"), ("request", "q5")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(build_raw_record(*record) for record in first)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(build_raw_record(*r) for r in second))
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path))
    ).selectExpr(
        "capture_id",
        "response.record_id",
        "requests.record_id AS q",
        "metadata.record_id AS m",
    )
    assert to_sorted_tuples(captures) == [
        ("lost", None, ["q4"], ["m4"]),
        ("q5", None, ["q5"], []),
        ("r1", "r1", ["q1"], ["m1", "m1b"]),
        ("r2", "r2", ["q2"], ["m2"]),
        ("r3", "r3", [], []),
    ]


# Synthetic test data: deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        build_raw_record("response", "r")[:-6],
        gzip.compress(build_raw_record("response", "r"))[:-3],
        b"\x1f\x8b not gzip at all",
        b"HTTP/1.1 200 OK\r\n\r\n",
    ],
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError):
        list(warc_format.read_records(content))


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_job_round_trips_stored_pages(spark, small_data):
    stored_pages = read_corpus_table(spark, small_data, "pages").collect()
    expected = sorted(
        expected_record_summary(page.page_id, page.html) for page in stored_pages
    )
    assert to_sorted_tuples(archived_pages(spark, small_data).drop("url")) == expected
