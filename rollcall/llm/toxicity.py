"""Toxicity scoring for deobfuscated text.

The deobfuscated text is scored by a noisy-OR model: each occurrence of a term independently makes a
document toxic with that term's probability. A single abusive word is therefore enough regardless of
document length, and benign words do not affect the score. Terms are whole words and their prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    changes,
    sliding_uint64,
    iter_chunks,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from rollcall.llm.buckets import (
    RECORDS_PER_BUCKET,
    HASH_CELLS,
    Batches,
    RecordLayout,
    Records,
    hash_to_cell,
)
from rollcall.llm.deobfuscation import CodePointBuffer, Deobfuscator
from rollcall.llm.frames import (
    compute_bucket_count,
    stage,
    sanitize_text,
    with_computed_columns,
)
from rollcall.llm.words import hash_spans
from rollcall.stores.scratch import release

_STEM_LENGTHS = range(3, 9)
_TERM_COUNTS_LAYOUT = RecordLayout(
    key=np.uint64, toxic=np.uint32, seen=np.uint32, uses=np.uint32
)
_BYTES_PER_TERM = 8

# Smoothing: a pseudo-count of clean documents added to every term to suppress chance correlations.
_CLEAN_PRIOR = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``terms`` holds the sorted term hashes, ``strengths`` their toxicity probabilities, and ``leak``
    the baseline probability when no term matches.
    """

    deobfuscator: Deobfuscator
    terms: np.ndarray
    strengths: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_terms: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the model on ``labels``, which maps a subset of ``doc_id`` to ``toxic`` (0 or 1).

        The character model is fitted on all of ``docs``. The classifier is fitted on a hash-based
        sample of at most ``max_examples`` labelled ids, using the ``max_terms`` most predictive
        terms. Null labels are ignored. If any label for an id is toxic, all rows with that id are
        treated as toxic. With no toxic examples, every text scores 0.
        """
        deobfuscator = Deobfuscator.fit(docs)
        labels_by_doc = labels.filter(
            "doc_id IS NOT NULL AND toxic IS NOT NULL"
        ).groupBy("doc_id")
        sample = labels_by_doc.agg(
            F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
        )
        sample = sample.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = stage(
            deobfuscator.restore(labelled_df, "text").select("toxic", "text")
        )

        aggregations = F.count("*"), F.count_if("toxic"), F.sum(F.octet_length("text"))
        num_examples, num_toxic, total_bytes = examples.agg(*aggregations).first()
        term_stats = _select_predictive_terms(
            examples, total_bytes, num_toxic / max(num_examples, 1), max_terms
        )
        terms = term_stats["key"]
        term_bags = _count_term_bags(examples.filter("toxic"), terms)
        release(examples)
        return cls(
            deobfuscator,
            terms,
            *_fit_noisy_or(term_bags, term_stats["uses"], num_examples),
        )

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add or replace the ``output`` column with each text's probability of being toxic.

        The score depends only on the text. Null or empty texts get the minimum score, ``leak``.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            {"text": sanitize_text()},
            lambda chunk: [broadcast_model.value.score_texts(chunk["text"])],
            f"`{output}` double",
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score a chunk of texts."""
        row_indices, term_indices = _match_terms(
            self.deobfuscator.restore_texts(texts), self.terms
        )
        log_prob_clean = np.bincount(
            row_indices, np.log1p(-self.strengths[term_indices]), len(texts)
        )
        return 1 - (1 - self.leak) * np.exp(log_prob_clean)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words (runs of letters) and their prefixes, with row indices."""
    characters = CodePointBuffer(texts)
    starts, ends = (
        np.flatnonzero(np.diff(characters.letters(), prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, characters.offsets))
    )
    # One byte per character is enough to distinguish words within a language.
    char_bytes = (characters.points + 37 * (characters.points >> 8)).astype(np.uint8)
    features = [(hash_spans(char_bytes, starts, ends), row_indices)]
    prefixes = sliding_uint64(char_bytes)[starts]
    word_lengths = ends - starts
    for prefix_len in _STEM_LENGTHS:
        word_indices = np.flatnonzero(word_lengths >= prefix_len)
        features.append(
            (
                mix64(prefixes[word_indices] << 64 - 8 * prefix_len),
                row_indices[word_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*features)))


def _match_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of every occurrence of ``terms`` in ``texts``."""
    hashes, row_indices = _extract_terms(texts)
    prefilter = np.zeros(HASH_CELLS, bool)
    prefilter[hash_to_cell(terms)] = True
    candidates = np.flatnonzero(prefilter[hash_to_cell(hashes)])
    term_indices = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
    return np.divmod(
        np.sort(
            (row_indices[candidates] << 32 | term_indices)[
                terms[term_indices] == hashes[candidates]
            ]
        ),
        2**32,
    )


def _select_predictive_terms(
    examples: DataFrame, total_bytes: int | None, base_rate: float, max_terms: int
) -> Records:
    """Select the terms with the strongest evidence of a toxic document rate above ``base_rate``."""

    def count_terms(batches: Batches) -> Iterator[Records]:
        for chunk in iter_chunks(batches, max_bytes=1 << 20):
            hashes, row_indices = _extract_terms(chunk["text"])
            row_bits = len(chunk).bit_length()
            order = np.argsort(
                hashes >> row_bits << row_bits | row_indices.astype(np.uint64)
            )
            hashes = hashes[order]
            row_indices = row_indices[order]
            (starts, term_freq), is_first_in_doc = find_runs(hashes), changes(
                hashes, row_indices
            )
            is_first_in_toxic = (
                is_first_in_doc
                & chunk["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            )
            toxic_doc_freq, doc_freq = (
                np.add.reduceat(mask, starts, dtype=int)
                for mask in (is_first_in_toxic, is_first_in_doc)
            )
            yield {
                "key": hashes[starts],
                "toxic": toxic_doc_freq,
                "seen": doc_freq,
                "uses": term_freq,
            }

    def score_terms(bucket: pa.Table) -> pa.Table:
        records = _TERM_COUNTS_LAYOUT.unpack(bucket)
        keys, term_indices = np.unique(records.pop("key"), return_inverse=True)
        toxic_doc_freq, doc_freq, term_freq = (
            np.bincount(term_indices, counts) for counts in records.values()
        )
        toxic_rate = toxic_doc_freq / (doc_freq + _CLEAN_PRIOR)
        scores = toxic_doc_freq * (toxic_rate - base_rate) * toxic_rate**2
        table = pa.table(
            {"key": keys.view(np.int64), "uses": term_freq, "merit": scores}
        )
        return table.filter((toxic_doc_freq > 1) & (toxic_rate > base_rate))

    num_buckets = compute_bucket_count(
        examples, total_bytes, RECORDS_PER_BUCKET * _BYTES_PER_TERM
    )
    by_bucket = _TERM_COUNTS_LAYOUT.deal(examples, count_terms, num_buckets).groupBy(
        "bucket"
    )
    scored_terms = by_bucket.applyInArrow(
        score_terms, "key long, uses double, merit double"
    )
    top_terms = scored_terms.orderBy(F.desc("merit"), "key").limit(max_terms).toArrow()
    keys = top_terms["key"].to_numpy().view(np.uint64)
    return {
        "key": np.sort(keys),
        "uses": top_terms["uses"].to_numpy()[np.argsort(keys)],
    }


def _count_term_bags(toxic_examples: DataFrame, terms: np.ndarray) -> pa.Table:
    """Return each distinct bag of ``terms`` in the toxic examples, with its ``count``."""

    def build_term_bags(chunk: pa.RecordBatch) -> list[pa.Array]:
        row_indices, term_indices = _match_terms(chunk["text"], terms)
        starts, counts = find_runs(row_indices, term_indices)
        offsets = lengths_to_offsets(
            np.bincount(row_indices[starts], minlength=len(chunk))
        )
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (term_indices[starts], counts)
        ]

    output_schema = "terms array<int>, repeats array<int>"
    term_bags = with_computed_columns(
        toxic_examples, {"text": F.col("text")}, build_term_bags, output_schema
    )
    return term_bags.groupBy("terms", "repeats").count().toArrow()


def _fit_noisy_or(
    term_bags: pa.Table, term_freq: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit the term strengths and leak probability by expectation-maximisation.

    Each iteration splits the responsibility for a toxic example among its terms and the leak.
    """
    bag_indices = pc.list_parent_indices(term_bags["terms"]).to_numpy()
    term_indices, counts = (
        pc.list_flatten(term_bags[name]).to_numpy() for name in ("terms", "repeats")
    )
    strengths = np.full(len(term_freq), 0.01)
    leak = 0.01
    while True:
        log_prob_clean = np.bincount(
            bag_indices, counts * np.log1p(-strengths)[term_indices], len(term_bags)
        )
        bag_weights = term_bags["count"].to_numpy() / -np.expm1(
            log_prob_clean + np.log1p(-leak)
        )
        expected_counts = strengths * np.bincount(
            term_indices, counts * bag_weights[bag_indices], len(term_freq)
        )
        prev_strengths = strengths
        strengths = expected_counts / (term_freq + _CLEAN_PRIOR)
        leak = float(leak * bag_weights.sum() / (num_examples + _CLEAN_PRIOR))
        if np.abs(strengths - prev_strengths).max(initial=0) < 1e-4:
            return strengths, leak
