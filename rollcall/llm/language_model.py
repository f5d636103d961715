"""Score documents with an n-gram language model using Jelinek-Mercer (deleted interpolation) smoothing.

Each order's maximum-likelihood estimate is interpolated with the next lower-order model, down to a
uniform distribution over the vocabulary plus one unknown word. The interpolation weight depends on
the context frequency. Weights are fitted by expectation-maximisation on a held-out ("deleted")
split of the training documents, which is excluded from the counts; final scores use all counts.

The model is never collected or broadcast. Documents are hash-partitioned into blocks, each block's
distinct n-grams are shuffled to buckets for aggregation, and the totals are returned in request
order. Even a frequent n-gram is therefore sent only once per block. N-grams are identified by
64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from rollcall.llm.arrays import (
    Strings,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from rollcall.llm.buckets import RecordLayout
from rollcall.llm.frames import (
    compute_bucket_count,
    get_shuffle_partitions,
    stage,
    text_bytes,
)
from rollcall.llm.words import Words

_SCORED_ONLY, _RETAINED, _DELETED = range(3)
_BLOCK_KEY_COLUMNS = ["role", "block"]

_END_TOKEN = np.uint64(0x5DEECE66D5DEECE6)
_REQUEST_LAYOUT = RecordLayout(key=np.uint64, counts=np.uint32)

# Log-scale bins: 2 per power of two for context counts, and 32 for likelihood ratios.
_CONTEXT_BUCKETS = 128
_RATIO_STEPS = 32


class CorpusStats(NamedTuple):
    """The number of ``documents``, ``tokens`` and distinct ``words`` in a corpus or split."""

    documents: int
    tokens: int
    words: int


class ScoringResult(NamedTuple):
    """Document ``scores`` and the fitted ``weights[order - 1][context_bucket(count)]``."""

    scores: DataFrame
    weights: list[np.ndarray]


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 2,
    deleted_one_in: int = 10,
    block_bytes: int = 12 << 20,
) -> ScoringResult:
    """Train on the rows where ``training`` is true, then score all rows.

    Each text is tokenized into words plus an end token, so a null or empty text has one token. A
    training text is held out if its CRC-32 is divisible by ``deleted_one_in``, which keeps
    duplicates in the same split. Rows with null or duplicate ids are still counted and scored.

    ``scores`` contains ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens) and two log10 probabilities: ``score`` under
    the model, and ``base_score`` under a unigram baseline with add-0.5 smoothing. Both are 0 if
    there are no training rows.
    """
    in_held_out_split = F.crc32(text_bytes()) % deleted_one_in == 0
    role = F.when(
        training, F.when(in_held_out_split, _DELETED).otherwise(_RETAINED)
    ).otherwise(_SCORED_ONLY)
    labeled_docs = docs.select(
        F.col("doc_id").cast("long"), role.alias("role"), text_bytes()
    )
    doc_counts, byte_sizes = [0] * 3, [0] * 3
    agg_exprs = F.count("*"), F.sum(F.length("text") + 16)
    for role_id, doc_count, size in (
        labeled_docs.groupBy("role").agg(*agg_exprs).collect()
    ):
        doc_counts[role_id], byte_sizes[role_id] = doc_count, size

    bytes_per_block = max(
        1, min(block_bytes, sum(byte_sizes) // get_shuffle_partitions(docs))
    )
    block_counts = F.array(
        *(F.lit(max(1, math.ceil(size / bytes_per_block))) for size in byte_sizes)
    )
    blocks = labeled_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), block_counts[F.col("role")])
    )
    num_buckets = compute_bucket_count(docs, sum(byte_sizes), block_bytes // 3)
    requests = blocks.groupBy(*_BLOCK_KEY_COLUMNS).applyInArrow(
        lambda block: _build_ngram_requests(block, order, num_buckets),
        f"role int, block long, level int, {_REQUEST_LAYOUT.schema}",
    )
    answers = stage(
        requests.groupBy("level", "bucket").applyInArrow(
            _aggregate_ngram_counts,
            "role int, block long, level int, bucket int, counts binary, retained_counts binary, "
            "tokens long, words long, retained_tokens long, retained_words long",
        )
    )
    stat_columns = ["tokens", "words", "retained_tokens", "retained_words"]
    unigram_totals = (
        answers.where("level = 0")
        .agg(*(F.zeroifnull(F.sum(name)) for name in stat_columns))
        .first()
    )
    training_stats = CorpusStats(
        doc_counts[_RETAINED] + doc_counts[_DELETED], *unigram_totals[:2]
    )
    retained_stats = CorpusStats(doc_counts[_RETAINED], *unigram_totals[2:])

    weights: list[np.ndarray] = []
    is_held_out = F.col("role") == _DELETED
    held_out = _cogroup_with_counts(
        blocks.where(is_held_out), answers.where(is_held_out), "retained_counts"
    )
    while len(weights) < order:
        weights.append(_learn_weights(held_out, retained_stats, weights))
    scores = _cogroup_with_counts(blocks, answers, "counts").applyInArrow(
        partial(_score_block, training_stats, weights),
        "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return ScoringResult(scores, weights)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Map context counts to log-scale buckets. Bucket 0 (unseen contexts) always has weight 0."""
    return np.ceil(2 * np.log2(counts + 1.0)).astype(np.intp)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weight by running expectation-maximisation to convergence.

    Entry ``i`` represents ``counts[i]`` held-out tokens whose estimate is ``ratios[i]`` times the
    lower-order estimate. A pseudocount of 0.5 per component keeps the weights of sparse buckets
    away from 0 and 1.
    """
    weights = np.full(_CONTEXT_BUCKETS, 0.5)
    token_counts = np.bincount(buckets, counts, _CONTEXT_BUCKETS)
    while True:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        new_weights = (
            np.bincount(buckets, expected_counts, _CONTEXT_BUCKETS) + 0.5
        ) / (token_counts + 1)
        if np.abs(new_weights - weights).max() < 1e-7:
            return np.concatenate([[0], new_weights[1:]])
        weights = new_weights


class _TokenBlock:
    """Token hashes for a block of documents. Document ``i`` begins at offset ``starts[i]``."""

    def __init__(self, docs: pa.Table):
        tokens, lengths = [], []
        for chunk in iter_chunks(docs.to_batches()):
            words = Words.of(chunk["text"])
            tokens.append(np.insert(words.hashes(), words.offsets[1:], _END_TOKEN))
            lengths.append(np.diff(words.offsets) + 1)
        self.tokens = np.concatenate(tokens)
        self.lengths = np.concatenate(lengths)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For each order, yield the hash of the n-gram ending at each token."""
        keys = self.tokens
        yield keys
        for _ in range(1, order):
            keys = mix64(self._previous(keys, _END_TOKEN))
            keys += self.tokens
            yield keys

    def estimates(
        self, answers: pa.Table, totals: CorpusStats, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the n-gram count and context count of each token."""
        context_counts = np.array([totals.tokens])
        for level, keys in enumerate(self.ngrams(order)):
            packed_counts = answers.filter(pc.field("level") == level).sort_by(
                "bucket"
            )["counts"]
            sort_indices = np.argsort(keys)
            counts = np.empty(len(keys), np.int64)
            _, occurrences = find_runs(keys[sort_indices])
            counts[sort_indices] = np.repeat(
                Strings.of(packed_counts).data.view(np.int64), occurrences
            )
            yield counts, context_counts
            context_counts = self._previous(counts, totals.documents)

    def _previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[self.starts] = fill_value
        return previous


def _build_ngram_requests(docs: pa.Table, order: int, num_buckets: int) -> pa.Table:
    """Count a block's n-grams and range-partition them into buckets to preserve key order."""
    requests = []
    for level, keys in enumerate(_TokenBlock(docs).ngrams(order)):
        keys, counts = np.unique(keys, return_counts=True)
        packed = _REQUEST_LAYOUT.pack(
            (keys >> 32) * num_buckets >> 32, {"key": keys, "counts": counts}
        )
        request_key = {
            **{name: docs[name][0] for name in _BLOCK_KEY_COLUMNS},
            "level": pa.scalar(level, pa.int32()),
        }
        key_columns = {
            name: pa.repeat(value, len(packed["key"]))
            for name, value in request_key.items()
        }
        requests.append(pa.table({**key_columns, **packed}))
    return pa.concat_tables(requests)


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Sum a bucket's n-gram counts. Only held-out blocks also receive retained-split counts."""
    records = _REQUEST_LAYOUT.unpack(requests)
    offsets = Strings.of(requests["key"]).offsets // 8
    roles = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
    ngram_ids = np.unique(records["key"], return_inverse=True)[1]
    columns = {
        name: requests[name] for name in (*_BLOCK_KEY_COLUMNS, "level", "bucket")
    }
    is_first_row = np.arange(len(requests)) == 0
    for prefix, count_mask, output_mask in [
        ("", roles != _SCORED_ONLY, np.ones(len(roles), bool)),
        ("retained_", roles == _RETAINED, roles == _DELETED),
    ]:
        totals = np.bincount(ngram_ids, records["counts"] * count_mask).astype(np.int64)
        columns[f"{prefix}counts"] = to_binary_array(
            totals[ngram_ids[output_mask]], lengths_to_offsets(output_mask)[offsets]
        )
        columns[f"{prefix}tokens"] = is_first_row * totals.sum()
        columns[f"{prefix}words"] = is_first_row * np.count_nonzero(totals)
    return pa.table(columns)


def _cogroup_with_counts(
    blocks: DataFrame, answers: DataFrame, counts_column: str
) -> PandasCogroupedOps:
    ngram_counts = answers.select(
        *_BLOCK_KEY_COLUMNS, "level", "bucket", F.col(counts_column).alias("counts")
    )
    return blocks.groupBy(*_BLOCK_KEY_COLUMNS).cogroup(
        ngram_counts.groupBy(*_BLOCK_KEY_COLUMNS)
    )


def _interpolate(
    lower_probs: np.ndarray | float,
    counts: np.ndarray,
    context_counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Interpolate one order's maximum-likelihood estimates with the lower-order probabilities."""
    probs = counts / np.maximum(context_counts, 1)
    probs -= lower_probs
    probs *= weights[context_bucket(context_counts)]
    probs += lower_probs
    return probs


def _learn_weights(
    held_out: PandasCogroupedOps,
    retained_stats: CorpusStats,
    lower_weights: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit the next order's interpolation weights from a histogram of all held-out tokens.

    Tokens are binned by context bucket and likelihood ratio, so the histogram size is bounded.
    """

    def build_histogram(docs: pa.Table, answers: pa.Table) -> pa.Table:
        estimates = _TokenBlock(docs).estimates(
            answers, retained_stats, len(lower_weights) + 1
        )
        lower_probs = 1 / (retained_stats.words + 1)
        for weights in lower_weights:
            lower_probs = _interpolate(lower_probs, *next(estimates), weights)
        counts, context_counts = next(estimates)
        ratios = counts / np.maximum(context_counts, 1) / lower_probs
        ratio_bins = (_RATIO_STEPS * np.log2(1 + ratios * 2**16)).astype(np.intp)
        cells = ratio_bins * _CONTEXT_BUCKETS + context_bucket(context_counts)
        token_counts = np.bincount(cells)
        ratio_sums = np.bincount(cells, ratios)
        nonempty = np.flatnonzero(token_counts)
        return pa.table(
            {
                "cell": nonempty,
                "tokens": token_counts[nonempty],
                "ratios": ratio_sums[nonempty],
            }
        )

    block_histograms = held_out.applyInArrow(
        build_histogram, "cell long, tokens long, ratios double"
    )
    histogram = (
        block_histograms.groupBy("cell")
        .sum("tokens", "ratios")
        .toArrow()
        .sort_by("cell")
    )
    cells, token_counts, ratio_sums = (
        column.to_numpy() for column in histogram.columns
    )
    return fit_weights(
        cells % _CONTEXT_BUCKETS, ratio_sums / token_counts, token_counts
    )


def _score_block(
    totals: CorpusStats,
    weights: Sequence[np.ndarray],
    docs: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = _TokenBlock(docs)
    columns = {
        "doc_id": docs["doc_id"],
        "trained": pc.not_equal(docs["role"], _SCORED_ONLY),
        "n_tokens": block.lengths,
        "train_tokens": np.full(len(docs), totals.tokens),
    }
    probs = 1 / (totals.words + 1)
    for level, (counts, context_counts) in enumerate(
        block.estimates(answers, totals, len(weights))
    ):
        if level == 0:
            smoothed_total = totals.tokens + 0.5 * (totals.words + 1)
            columns["n_known"] = np.add.reduceat(
                counts > 0, block.starts, dtype=np.int64
            )
            columns["base_score"] = np.add.reduceat(
                np.log10((counts + 0.5) / smoothed_total), block.starts
            )
        probs = _interpolate(probs, counts, context_counts, weights[level])
    return pa.table(
        {**columns, "score": np.add.reduceat(np.log10(probs), block.starts)}
    )
