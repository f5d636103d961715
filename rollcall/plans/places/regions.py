"""Response and member counts by city, state and country."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import DAY_MS, period_index, utc_week
from rollcall.functions.values import yes_no_counts
from rollcall.schema import CITY_COLUMNS
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import new_scratch_path, write_table

# A sketch has 2 ** 14 registers: at most 16 KB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up response counts to city, state, country and world level, for drill-down."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    count_cols = ("documents", "yes_count", "no_count")
    group_counts = archive.groupBy(*CITY_COLUMNS, "group_id").agg(
        F.count("*").alias("documents"), *yes_no_counts()
    )
    # A row of zeros guarantees a grand total ("world") row, even if the archive is empty.
    zero_row = spark.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    level = (
        F.when(F.grouping("group_country") == 1, "world")
        .when(F.grouping("group_state") == 1, "country")
        .when(F.grouping("group_city") == 1, "state")
        .otherwise("city")
    )
    totals = (
        group_counts.unionByName(zero_row, allowMissingColumns=True)
        .withColumns({name: F.nullif(F.trim(name), F.lit("")) for name in CITY_COLUMNS})
        .withColumn("group_country", F.lower("group_country"))
        .rollup(*CITY_COLUMNS)
        .agg(
            level.alias("geo_level"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("group_id").alias("group_count"),
        )
        .filter("documents > 0 OR geo_level = 'world'")
    )
    yes_share = F.try_divide("yes_count", F.col("yes_count") + F.col("no_count"))
    return totals.select(
        "geo_level",
        *CITY_COLUMNS,
        *count_cols,
        "group_count",
        yes_share.alias("yes_share"),
    )


def approx_members_by_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members per country and week, per country and globally.

    One HyperLogLog sketch is stored per country and week. Coarser grains merge these sketches,
    so they count each member once without rescanning the archive.
    """
    documents = read_table(spark, data_dir, "rsvp_archive").filter(
        "member_id IS NOT NULL"
    )
    weekly = documents.groupBy(
        "group_country", utc_week("archived_at").alias("week_start")
    )
    sketches = write_table(
        weekly.agg(_member_sketch()), out_dir or new_scratch_path(spark, "sketches")
    )
    grain = (
        F.when(F.grouping("group_country") == 1, "world")
        .when(F.grouping("week_start") == 1, "country")
        .otherwise("week")
    )
    rollup = sketches.rollup("group_country", "week_start")
    merged = rollup.agg(grain.alias("grain"), _merged_estimate())
    return merged.select("grain", "group_country", "week_start", "member_estimate")


def approx_rolling_active_members(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate distinct active members per city and day over a rolling window of ``days`` days.

    Daily sketches, rather than individual documents, are exploded into the windows they belong to.
    """
    archive = read_table(spark, data_dir, "rsvp_archive")
    with_day = archive.withColumn(
        "day", period_index("archived_at", DAY_MS).cast("int")
    )
    daily_sketches = (
        with_day.filter("member_id IS NOT NULL")
        .groupBy(*CITY_COLUMNS, "day")
        .agg(_member_sketch())
    )
    last_as_of_day = F.least(
        F.col("day") + days - 1, with_day.agg(F.max("day")).scalar()
    )
    return (
        daily_sketches.withColumn("counts_until", last_as_of_day)
        .withColumn("as_of", F.explode(F.sequence("day", "counts_until")))
        .groupBy(*CITY_COLUMNS, F.date_from_unix_date("as_of").alias("as_of_date"))
        .agg(_merged_estimate())
    )


def _member_sketch() -> Column:
    # Hash ids first: HLL sketches ignore empty strings, but an empty id still counts as a member.
    return F.hll_sketch_agg(F.xxhash64("member_id"), _HLL_LG_CONFIG_K).alias("members")


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("members")).alias("member_estimate")
