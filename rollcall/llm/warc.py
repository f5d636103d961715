"""Write web pages to WARC archives, read them back, and group their records into captures.

A crawler stores one fetch as several records: the request, the response (or a revisit of an
earlier one), and metadata. These records are not always adjacent or in the same file, and are
linked by their ``WARC-Concurrent-To`` fields.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm import warc_format
from rollcall.llm.arrays import CHUNK_BYTES
from rollcall.llm.buckets import Batches
from rollcall.llm.frames import stage, text_bytes, with_computed_columns
from rollcall.operators.joins import spread_join
from rollcall.stores.folders import Folder
from rollcall.stores.scratch import release

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, target_uri string, "
    "date string, refers_to string, payload_digest string, start_line string, "
    "fields map<string, string>, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 10_000,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each row produces a request, a response or revisit, and a metadata record, all dated ``date``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: one row with the largest
    ID is written as the response and the rest as revisits. Null IDs sort lowest, null HTML is
    written as empty, and a null URL becomes ``about:blank``. Other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long"), text_bytes("url"), text_bytes("html")
    )
    df = df.withColumn(
        "digest", F.when(F.length("html") >= min_revisit_bytes, F.sha1("html"))
    )
    page_key = F.struct("page_id", "url")
    by_digest = df.where("digest IS NOT NULL").groupBy("digest")
    duplicates = stage(
        by_digest.agg(
            F.max(page_key).alias("original"), F.count("*").alias("rows")
        ).where("rows > 1")
    )
    if duplicates.isEmpty():
        null_original = F.lit(None).cast(duplicates.schema["original"].dataType)
        captures = df.withColumns({"original": null_original, "revisit": F.lit(False)})
    else:
        # Only rows that match the original in every field need a window to break the tie.
        joined = spread_join(df, duplicates, ["digest"], "left")
        is_original = page_key.eqNullSafe(F.col("original"))
        is_duplicate = (
            F.row_number().over(Window.partitionBy("digest").orderBy("page_id")) > 1
        )
        captures = (
            joined.where(is_original)
            .withColumn("revisit", is_duplicate)
            .unionByName(
                joined.where(~is_original).withColumn(
                    "revisit", F.isnotnull("original")
                )
            )
        )

    inputs = {
        name: F.col(name) for name in ("html", "page_id", "url", "original", "revisit")
    }
    inputs["number"] = F.monotonically_increasing_id()
    encode = partial(_encode_captures, run=uuid.uuid4(), date=date)
    gzip_members = with_computed_columns(captures, inputs, encode, "value binary")
    # The text writer copies bytes verbatim, and lineSep restores each row's trailing zero byte.
    writer = gzip_members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", pages_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    release(duplicates)
    archive_dir = Folder(pages.sparkSession, output_dir)
    for name in archive_dir.names():
        if name.endswith(".txt"):
            archive_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    For HTTP blocks, ``start_line`` and ``fields`` hold the header and ``payload`` holds the body.
    Metadata blocks populate only ``fields``, and other blocks only ``payload``. Each task holds one
    compressed file in memory at a time. A corrupt file raises an error that includes its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(file_batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for record in _iter_file_records(file_batches):
            rows.append(_record_to_row(record))
            batch_bytes += len(record.block) + 200
            if batch_bytes >= 4 * CHUNK_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(input_dir, "binaryFile", **options)
    return files.select("path", "content").mapInArrow(parse_files, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per ``capture_id``.

    The ``response`` struct and the ``requests`` and ``metadata`` arrays hold complete rows of
    ``records``, which should be materialized. ``response`` may also be a revisit or a resource.
    Links are followed in both directions, and metadata may link to the request instead. A record
    linked to several responses is assigned to the one with the lowest ID. Records whose response
    is missing form a capture with a null ``response``. Records are deduplicated by ID, and those
    with a null ID or any other type are dropped.
    """
    valid = records.where("record_id IS NOT NULL")
    record = F.struct("*").alias("record")
    primary = valid.where(F.col("record_type").isin("response", "revisit", "resource"))
    auxiliary = valid.where(F.col("record_type").isin("request", "metadata"))

    assigned = auxiliary.select("record_id", "record_type", record).join(
        _assign_capture_ids(primary, auxiliary), "record_id"
    )
    agg_exprs = [
        F.collect_list(
            F.when(F.col("record_type") == record_type, F.col("record"))
        ).alias(name)
        for record_type, name in [("request", "requests"), ("metadata", "metadata")]
    ]
    grouped = (
        assigned.dropDuplicates(["record_id"]).groupBy("capture_id").agg(*agg_exprs)
    )
    responses = primary.select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    captures = responses.dropDuplicates(["capture_id"]).join(
        grouped, "capture_id", "full"
    )
    by_id = (
        "(a, b) -> if(a.record_id < b.record_id, -1, int(a.record_id > b.record_id))"
    )
    return captures.selectExpr(
        "capture_id",
        "response",
        *(
            f"array_sort(nvl({name}, array()), {by_id}) AS {name}"
            for name in grouped.columns[1:]
        ),
    )


def _assign_capture_ids(primary: DataFrame, auxiliary: DataFrame) -> DataFrame:
    """Assign a ``capture_id`` to each request and metadata record.

    A record's candidate is the lowest linked response ID, falling back to the lowest ID it
    references and then to its own ID. A candidate that is itself a request or metadata record
    resolves to that record's candidate.
    """
    target = F.explode_outer("concurrent_to").alias("target")
    primary_ids = primary.select(
        F.col("record_id").alias("target"), F.lit(False).alias("indirect")
    )
    outgoing = auxiliary.select("record_id", target).withColumn(
        "target", F.nvl("target", "record_id")
    )
    incoming = primary.select(F.explode("concurrent_to"), "record_id", F.lit(False))
    links = outgoing.join(primary_ids, "target", "left").select(
        "record_id", "target", F.nvl("indirect", F.lit(True)).alias("indirect")
    )
    best_link = F.min(F.struct("indirect", "target")).alias("best")
    selected_links = links.union(incoming).groupBy("record_id").agg(best_link)
    candidates = stage(selected_links.select("record_id", "best.*"))
    next_hops = candidates.selectExpr("record_id AS target", "target AS final")
    resolved = candidates.where("indirect").join(next_hops, "target", "left")
    return (
        candidates.where("NOT indirect")
        .selectExpr("record_id", "target AS capture_id")
        .union(resolved.select("record_id", F.nvl("final", "target")))
    )


def _iter_file_records(file_batches: Batches) -> Iterator[warc_format.Record]:
    for batch in file_batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield from warc_format.read_records(content.as_buffer())
            except ValueError as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _record_to_row(record: warc_format.Record) -> tuple:
    content_type, start_line, lines, payload = (
        record.field("content-type") or "",
        None,
        b"",
        record.block,
    )
    if content_type.startswith("application/http"):
        header, _, payload = record.block.partition(b"\r\n\r\n")
        first_line, _, lines = header.partition(b"\r\n")
        start_line = first_line.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        lines, payload = record.block, b""
    return (
        record.field("warc-record-id"),
        record.field("warc-type"),
        record.fields.get("warc-concurrent-to", []),
        record.field("warc-target-uri"),
        record.field("warc-date"),
        record.field("warc-refers-to"),
        record.field("warc-payload-digest"),
        start_line,
        [
            (name, ", ".join(values))
            for name, values in warc_format.parse_fields(lines).items()
        ],
        payload,
    )


def _encode_captures(
    chunk: pa.RecordBatch, run: uuid.UUID, date: str
) -> list[list[bytes]]:
    """Encode each row as gzipped WARC records, omitting the final byte.

    That byte is the high byte of the gzip trailer's length field. It is always 0 because the last
    record is small.
    """
    return [
        [
            b"".join(_build_capture_records(page, run, date))[:-1]
            for page in chunk.to_pylist()
        ]
    ]


def _build_capture_records(page: dict, run: uuid.UUID, date: str) -> Iterator[bytes]:
    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(run, name).urn}>"

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: dict
    ) -> bytes:
        defaults = {"WARC-Type": record_type, "WARC-Date": date, "WARC-Target-URI": uri}
        return warc_format.gzip_record(
            {**defaults, **fields, "Content-Type": content_type}, block
        )

    def build_link_fields(record_type: str) -> dict:
        return {
            "WARC-Record-ID": make_record_id(f"{record_type} {row_id}"),
            "WARC-Concurrent-To": primary_id,
        }

    uri = _encode_uri(page["url"])
    payload = page["html"]
    row_id = page["number"]
    digest = warc_format.digest(payload)
    is_revisit_target = page["original"] is not None and not page["revisit"]
    primary_id = make_record_id(digest if is_revisit_target else f"main {row_id}")

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request",
        "application/http;msgtype=request",
        request,
        build_link_fields("request"),
    )

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header = b"HTTP/1.1 200 OK\r\n" + warc_format.format_fields(http_fields) + b"\r\n"
    fields = {"WARC-Record-ID": primary_id, "WARC-Payload-Digest": digest}
    if page["revisit"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(page["original"]["url"])
        fields["WARC-Refers-To-Date"] = date
    record_type, block = (
        ("revisit", header) if page["revisit"] else ("response", header + payload)
    )
    yield build_record(record_type, "application/http;msgtype=response", block, fields)

    metadata = warc_format.format_fields({"page-id": page["page_id"]})
    fields = {**build_link_fields("metadata"), "WARC-Target-URI": None}
    yield build_record("metadata", "application/warc-fields", metadata, fields)


def _encode_uri(url: bytes) -> str:
    return quote(url, _URI_CHARACTERS) if url else "about:blank"
