"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic input columns whose names collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = [
    *[
        "key",
        "bucket",
        "checksum",
        "start",
        "length",
        "offset",
        "row",
        "note",
        "node",
        "count",
    ],
    *[
        "rank",
        "score",
        "line",
        "role",
        "digest",
        "fingerprint",
        "n_removed",
        "ids",
        "a.b",
    ],
]

EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\x0b\x0c\r "),
    (9_004, "Ünïcödé WORDS 梦 \U0001f600 and a \x00 byte\n\n\nÜNÏCÖDÉ words"),
    (9_005, "the same row twice, word for word"),
    (9_005, "the same row twice, word for word"),
    (9_006, "one id with two texts"),
    (9_006, "one id with two texts, and more"),
    (None, "a row that has no id"),
    (None, "another row that has no id"),
    (-5, "a negative id"),
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def read_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dict(docs.select("doc_id", "text").collect())


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def deduplicate_and_sort(rows: list[tuple]) -> list[tuple]:
    """Return the distinct rows with a non-null id, sorted by id and then by CRC32 of the text."""
    distinct_rows = {row for row in rows if row[0] is not None}
    return sorted(
        distinct_rows, key=lambda row: (row[0], zlib.crc32((row[1] or "").encode()))
    )


def connected_component_labels(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
