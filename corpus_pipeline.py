"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import jobs, packing
from rollcall.llm.frames import stage, unique_column_name
from rollcall.llm.line_dedup import remove_similar_lines
from rollcall.llm.repeats import remove_repeats
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.session import add_package_to_worker_path
from rollcall.stores.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    add_package_to_worker_path(spark)
    score_col = unique_column_name()
    scored_df = jobs.fit_toxicity(spark, docs, sf_dir).score(docs, score_col)
    return scored_df.filter(F.col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def cut_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank."""
    add_package_to_worker_path(spark)
    cleaned_df = remove_similar_lines(_wrap_in_struct(docs), jobs.MIN_LINE_JACCARD)
    return _unwrap_cleaned_docs(cleaned_df, changed=F.size("removed_lines") > 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    add_package_to_worker_path(spark)
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier passages and drop documents that become blank."""
    add_package_to_worker_path(spark)
    cleaned_df = remove_repeats(_wrap_in_struct(docs), jobs.MIN_REPEAT_BYTES)
    return _unwrap_cleaned_docs(cleaned_df, changed=F.col("n_removed") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    add_package_to_worker_path(spark)
    chunks_df = packing.tokenize_and_split(
        docs, jobs.BYTE_TOKENIZER, jobs.SEQUENCE_TOKENS
    )
    return packing.pack(chunks_df, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_similar_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        result_df = stage(apply_stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", metadata.alias("row"))


def _unwrap_cleaned_docs(cleaned_df: DataFrame, changed: Column) -> DataFrame:
    """Unnest rows with their cleaned text, update ``n_chars`` and drop newly blank documents."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in cleaned_df.schema["row"].dataType.names:
        length = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    filtered_df = cleaned_df.filter(~changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")
