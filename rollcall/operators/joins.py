"""Null-safe and skew-aware joins.

Salts are derived from a row hash rather than a random number, so task retries are deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.stores.scratch import cached, materialize

HOT_KEY_THRESHOLD = 0.001
MAX_BROADCAST_HASHES = 1_000_000

# Each salt covers about this fraction of an average shuffle partition, to even out hash imbalance.
_PARTITION_SHARE_PER_SALT = 1 / 16

_SALT_COLUMN = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], share: float = HOT_KEY_THRESHOLD
) -> dict[int, float]:
    """Return the hash and row share of each key found in more than ``share`` of the rows.

    There are at most ``1 / share`` such keys. A bounded frequent-items sketch finds the candidates,
    and a second pass over the key columns counts them exactly.
    """
    hashes = rows.select(F.xxhash64(*keys).alias("key_hash"))
    candidates = hashes.freqItems(["key_hash"], share).first()[0]
    in_list = ", ".join(f"{key_hash}L" for key_hash in candidates) or "NULL"
    candidate_hash = F.expr(f"CASE WHEN key_hash IN ({in_list}) THEN key_hash END")
    counts = dict(hashes.groupBy(candidate_hash.alias("key_hash")).count().collect())
    total = sum(counts.values())
    counts.pop(None, None)
    return {
        key_hash: count / total
        for key_hash, count in counts.items()
        if count > share * total
    }


class SpreadJoiner:
    """Joins one large table to lookup tables, salting its hot keys to mitigate skew.

    Each row with a hot key gets one of several salts, and the matching lookup rows are replicated
    once per salt. All other keys join as usual. Hot key detection runs at most once, and is skipped
    when either side is small enough for Spark to broadcast.

    If ``rows`` is expensive to compute, pass the materialized table it derives from as ``base``.
    Size estimation and hot key detection then use that table instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        base: DataFrame | None = None,
    ):
        self.rows = rows
        self.keys = list(keys)
        self.null_safe = null_safe
        self.base = rows if base is None else base

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key (inner, left, left_semi or left_anti)."""
        if _fits_broadcast(self.base) or _fits_broadcast(lookup):
            return self._join(self.rows, lookup, self.keys, how)
        if self._salt_counts:
            lookup = lookup.withColumn(
                _SALT_COLUMN, _explode_salts(self._salts_of_key())
            )
        return self._join(self._salted_rows, lookup, self._salted_keys, how).drop(
            _SALT_COLUMN
        )

    @contextmanager
    def pinned(self) -> Iterator["SpreadJoiner"]:
        """Cache a large table partitioned and sorted so repeated joins shuffle only the lookups."""
        if _fits_broadcast(self.base):
            yield self
            return
        partitioned = self._salted_rows.repartition(
            _get_shuffle_partitions(self.rows), *self._salted_keys
        )
        self._salted_rows = partitioned.sortWithinPartitions(self._salted_keys)
        with cached(self._salted_rows):
            yield self

    @cached_property
    def _salted_rows(self) -> DataFrame:
        if not self._salt_counts:
            return self.rows
        return self.rows.withColumn(
            _SALT_COLUMN, _hash_salt(self.rows, self._salts_of_key())
        )

    @property
    def _salted_keys(self) -> list[str]:
        return [*self.keys, _SALT_COLUMN] if self._salt_counts else self.keys

    @cached_property
    def _salt_counts(self) -> dict[int, int]:
        share_per_salt = _PARTITION_SHARE_PER_SALT / _get_shuffle_partitions(self.rows)
        hot_keys = find_hot_keys(
            self.base, self.keys, max(HOT_KEY_THRESHOLD, share_per_salt)
        )
        return {
            key_hash: math.ceil(share / share_per_salt)
            for key_hash, share in hot_keys.items()
        }

    def _salts_of_key(self) -> Column:
        """Return the salt count for a row's key. Keys are cast so both sides hash identically."""
        dtypes = dict(self.base.dtypes)
        key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in self.keys))
        entries = ", ".join(
            f"{hashed}L, {count}" for hashed, count in self._salt_counts.items()
        )
        return F.coalesce(
            F.try_element_at(F.expr(f"map({entries})"), key_hash), F.lit(1)
        )

    def _join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self.null_safe:
            return join_null_safe(left, right, keys, how)
        return left.join(right, keys, how)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting skewed keys as needed."""
    return SpreadJoiner(rows, keys, null_safe, base).join(lookup, how)


def semi_join(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe left semi join on all columns of ``filter_keys``.

    If ``filter_keys`` is too large to broadcast but its 8-byte hashes are not, the hashes prefilter
    ``rows`` during the scan so that only matching rows are shuffled.
    """
    keys = filter_keys.columns
    dtypes = dict(rows.dtypes)
    if _fits_broadcast(filter_keys) or filter_keys.count() > MAX_BROADCAST_HASHES:
        return spread_join(
            rows, filter_keys.distinct(), keys, "left_semi", null_safe=True
        )
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    hashes = F.broadcast(filter_keys.select(key_hash.alias("_key_hash")))
    prefiltered = rows.join(hashes, key_hash == F.col("_key_hash"), "left_semi")
    return spread_join(
        prefiltered, filter_keys.distinct(), keys, "left_semi", null_safe=True
    )


def pair_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], block_rows: int = 2_000
) -> DataFrame:
    """Run a many-to-many inner join, distributing each key's row pairs across tasks.

    If ``partners`` is small, it is broadcast and ``rows`` is repartitioned evenly. Otherwise both
    sides of a large key are split into blocks of about ``block_rows`` rows, and each pair of blocks
    is joined independently.
    """
    if _fits_broadcast(partners):
        repartitioned = rows.repartition(_get_shuffle_partitions(rows), *rows.columns)
        return repartitioned.join(F.broadcast(partners), list(keys))

    left_block_counts, right_block_counts = (
        df.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
        for df, name in [(rows, "_left"), (partners, "_right")]
    )
    large_keys = materialize(
        left_block_counts.join(right_block_counts, list(keys)).filter(
            "_left + _right > 2"
        )
    )

    def salt_and_replicate(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        with_block_counts = spread_join(df, large_keys, keys, "left").fillna(
            1, [block_col, other_block_col]
        )
        salted = with_block_counts.withColumn(
            block_col, _hash_salt(df, F.col(block_col))
        )
        return salted.withColumn(
            other_block_col, _explode_salts(F.col(other_block_col))
        )

    left = salt_and_replicate(rows, "_left", "_right")
    right = salt_and_replicate(partners, "_right", "_left")
    # Force a sort-merge join: Spark underestimates the replicated size and might broadcast a side.
    return left.join(right.hint("merge"), [*keys, "_left", "_right"]).drop(
        "_left", "_right"
    )


def _hash_salt(rows: DataFrame, num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    execution = rows._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold
