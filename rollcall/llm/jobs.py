"""Jobs that run each operator on a full table with its production settings.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as a file
or directory named ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import kd_search, packing, sentence_pieces, warc
from rollcall.llm.frames import stage
from rollcall.llm.language_model import score_documents
from rollcall.llm.line_dedup import remove_similar_lines
from rollcall.llm.pivot_dedup import find_near_duplicate_vectors
from rollcall.llm.repeats import remove_repeats
from rollcall.llm.simhash import cluster_near_duplicates
from rollcall.llm.toxicity import ToxicityModel
from rollcall.operators.joins import spread_join
from rollcall.session import add_package_to_worker_path
from rollcall.stores.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2_048
MIN_REPEAT_BYTES = 100
MIN_LINE_JACCARD = 0.8
SHINGLE_WORDS, FINGERPRINT_DISTANCE = 4, 4
TOXICITY_THRESHOLD = 0.3

# The pages table has no fetch timestamp.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables."""
    add_package_to_worker_path(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. The result is never null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels table, holding out a quarter of it for testing."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~in_fold(2, 4)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte spans that duplicate an earlier passage of at least 100 bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "kept_sha256",
        "removed_spans",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, BYTE_TOKENIZER, SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each assembled capture."""
    archive_dir = out_dir or new_scratch_path(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, _UNKNOWN_DATE
    )
    records = warc.read_records(spark, archive_dir).selectExpr(
        *["record_id", "record_type", "concurrent_to", "refers_to", "payload_digest"],
        "bigint(fields['page-id']) AS page_id",
        "if(record_type = 'request', target_uri, NULL) AS url",
        "if(record_type = 'revisit', bigint(fields['content-length']), length(payload)) AS bytes",
    )
    captures = stage(
        warc.assemble_captures(stage(records)).selectExpr(
            "capture_id",
            "get(metadata, 0).page_id AS page_id",
            "response.bytes AS payload_bytes",
            "substring_index(response.payload_digest, ':', -1) AS payload_digest",
            "response.record_type",
            "nvl(response.refers_to, capture_id) AS holder",
            "get(requests, 0).url AS url",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    page_id_lookup = captures.selectExpr("capture_id AS holder", "page_id AS refers_to")
    revisits = spread_join(
        captures.filter(is_revisit), page_id_lookup, ["holder"], "left"
    )
    return revisits.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_toxicity(spark, docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            in_fold(2, 4).alias("held_out"),
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether the text round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = sentence_pieces.round_trip(docs, PIECE_MODEL)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_ids", "ids", "round_trip"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(docs, training=~in_fold(1, 5), order=2).scores
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(
            F.abs(scaled) < 2**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    neighbours = kd_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs, MIN_LINE_JACCARD).selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "removed_lines", "text"
    )
