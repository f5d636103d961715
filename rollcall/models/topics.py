"""Topic-based group clustering and topic suggestions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.models.holdout import DAY_MICROS, get_archive_time_range, archived_before
from rollcall.models.logistic import MAX_ITERATIONS
from rollcall.operators.archive import get_earliest_documents, get_group_topic_sets
from rollcall.operators.joins import spread_join
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize

_MAX_TOPICS = 2**31 - 1

# Added to every tokenized name, so the most common topics are always candidates.
_WILDCARD_TOKEN = ""

# Pseudo-count added to each word's group frequency to down-weight rare words.
_SMOOTHING = 2


def group_segments(
    spark: SparkSession, data_dir: str, segments: int = 16, seed: int = 1
) -> DataFrame:
    """Cluster groups into interest segments using k-means on L2-normalized topic vectors.

    Each topic has its own dimension, and training runs until the centroids converge.
    ``squared_distance`` to the segment's centroid measures how typical a group is.
    """
    groups = materialize(
        get_group_topic_sets(read_table(spark, data_dir, "rsvp_archive"))
    )
    assigned = materialize(_assign_segments(groups, segments, seed))
    entries = assigned.selectExpr(
        "group_id", "segment", "size(topics) AS topic_count", "explode(topics) AS topic"
    ).withColumn("value", 1 / F.sqrt("topic_count"))

    topic_sums = materialize(
        entries.groupBy("segment", "topic").agg(F.sum("value").alias("total"))
    )
    squared_norms = topic_sums.groupBy("segment").agg(
        F.sum(F.col("total") ** 2).alias("square")
    )
    segment_stats = F.broadcast(
        squared_norms.join(assigned.groupBy("segment").count(), "segment")
    )
    distance = (
        1
        - 2 * F.col("product") / F.col("count")
        + F.col("square") / F.col("count") ** 2
    )
    return (
        spread_join(entries, topic_sums, ["segment", "topic"])
        .groupBy("group_id", "topic_count", "segment")
        .agg(F.sum(F.col("value") * F.col("total")).alias("product"))
        .join(segment_stats, "segment")
        .withColumn("squared_distance", F.greatest(distance, F.lit(0.0)))
        .select("group_id", "topic_count", "segment", "squared_distance")
    )


def _assign_segments(groups: DataFrame, segments: int, seed: int) -> DataFrame:
    if groups.isEmpty():
        return groups.withColumn("segment", F.lit(0))
    vectorizer = CountVectorizer(
        inputCol="topics", outputCol="held", vocabSize=_MAX_TOPICS
    )
    count_vectors = vectorizer.fit(groups).transform(groups)
    vectors = Normalizer(inputCol="held", outputCol="features").transform(count_vectors)
    # The default solver fails if there are fewer distinct vectors than segments.
    kmeans = KMeans(k=segments, seed=seed, solver="row", predictionCol="segment")
    kmeans.setParams(initMode="k-means||", maxIter=MAX_ITERATIONS)
    return kmeans.fit(vectors).transform(vectors).select(*groups.columns, "segment")


def topic_suggestions(
    spark: SparkSession, data_dir: str, k: int = 3, train_days: int = 28
) -> DataFrame:
    """Suggest ``k`` topics for each new group from its name, and flag those it actually has.

    Word-topic associations are learned from groups seen in the archive's first ``train_days`` days.
    A topic's score is its maximum over the words in the name, so only the top ``k`` topics per word
    are needed.
    """
    archive = read_table(spark, data_dir, "rsvp_archive")
    is_train = archived_before(
        get_archive_time_range(archive)[0] + train_days * DAY_MICROS
    )
    groups = get_earliest_documents(archive, ["group_id"], "group_name", "topics")
    words = materialize(groups).withColumn(
        "word", F.explode(_tokenize_name("group_name"))
    )
    scores = (
        spread_join(
            words.filter(~is_train),
            _get_top_topics_per_word(words.filter(is_train), k),
            ["word"],
        )
        .groupBy(
            "group_id",
            "urlkey",
            F.array_contains("topics", F.col("urlkey")).alias("is_hit"),
        )
        .agg(F.max("score").alias("score"))
    )
    top_topics = top_k_per_key(
        scores, ["group_id"], ranking_order("score", ["urlkey"]), k
    )
    return top_topics.select("group_id", "rank_no", "urlkey", "is_hit")


def _get_top_topics_per_word(words: DataFrame, k: int) -> DataFrame:
    word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
    cooccurrences = (
        words.withColumn("urlkey", F.explode("topics"))
        .groupBy("word", "urlkey")
        .count()
    )
    top_topics = top_k_per_key(
        cooccurrences, ["word"], ranking_order("count", ["urlkey"]), k
    )
    score = F.col("count") / (F.col("uses") + _SMOOTHING)
    return materialize(
        top_topics.join(word_counts, "word").select(
            "word", "urlkey", score.alias("score")
        )
    )


def _tokenize_name(name_col: str) -> Column:
    # Case folding needs both conversions, as some letters have two lowercase or uppercase forms.
    case_folded = F.upper(F.lower(F.coalesce(name_col, F.lit(""))))
    words = F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_union(words, F.array(F.lit(_WILDCARD_TOKEN)))
