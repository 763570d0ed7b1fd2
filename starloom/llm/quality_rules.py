"""Quality rules that reject documents whose text statistics diverge from every known language.

Each language reference has two histograms: one over character classes and one over the frequency
ranks of the language's most common words. A document's histograms are compared with them by
Jensen-Shannon distance. The first detects all-caps text, symbol-heavy text and tables; the second
detects keyword lists, menus and incoherent text. Two base rules take precedence, rejecting very
short and repetitive texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.columns import (
    MAX_CHUNK_BYTES,
    MAX_CHUNK_ROWS,
    column,
    split_by_size,
    apply_chunked_kernel,
    sanitize_utf8,
    with_struct_fields,
)
from starloom.llm.texts import CASELESS, CHAR_CLASS_NAMES, Spans, TextBuffer
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.ordering import get_top_n_per_group
from starloom.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Inclusive upper rank of each common-word histogram bin; an extra bin holds all other words.
# Pooling the rarer ranks keeps a document's topic and sampling noise from affecting the distance.
RANK_BINS = (1, 2, 4, 8, 16, 32)

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, nearest_language string,
    char_distance double, word_distance double"""

# A text duplicated in more than 1 in this many rows counts only once towards a reference.
_ROWS_PER_HEAVY_TEXT = 10_000


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for typical text in one language.

    ``class_shares`` is aligned with ``CHAR_CLASS_NAMES``. ``common_words`` are lowercase and sorted
    by descending frequency. ``word_shares`` is aligned with ``RANK_BINS``, plus a final entry for
    all other words.
    """

    language: str | None
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. Distances range from 0 (identical histograms) to 1 (disjoint).

    A divergence rule is skipped when its histogram has fewer than ``min_class_chars`` characters or
    ``min_common_words`` words, as the sample is too small. Otherwise its threshold is raised by
    ``noise_allowance`` times the divergence expected from sampling noise at that text length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.22
    min_class_chars: int = 200
    min_common_words: int = 40
    noise_allowance: float = 3.0


def fit_references(
    documents: DataFrame,
    language: str = "lang",
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
    min_words: int = 2_000,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Build one reference per language from all documents that pass the base rules.

    Curated text is the best input, but a mostly clean corpus also works: a text duplicated in more
    than 1 in 10,000 rows is counted once. Null is treated as its own language. Languages with fewer
    than ``min_words`` words get no reference. Ties in word frequency are broken lexicographically.
    Raises ``ValueError`` if there are more than ``max_languages`` references, since every task
    holds all of them in memory.
    """
    texts_df = documents.select(
        column(language).cast("string").alias("language"),
        sanitize_utf8(text).alias("text"),
        xxhash64(column(text)).alias("content"),
    )
    content_counts_df = texts_df.groupBy("content").count()
    heavy_hitters_df = content_counts_df.filter(
        col("count") > max(1, documents.count() // _ROWS_PER_HEAVY_TEXT)
    )
    weighted_df = lookup_join(
        texts_df, broadcast_if_small(heavy_hitters_df), ["content"]
    ).select("text", "language", (1.0 / coalesce("count", lit(1))).alias("weight"))
    partial_counts_df = weighted_df.mapInArrow(
        partial(_aggregate_counts, limits=limits),
        "language string, kind string, item string, amount double",
    )
    totals_df = partial_counts_df.groupBy("language", "kind", "item").agg(
        F.round(F.sum("amount"), 3).alias("amount")
    )
    order = [desc("amount"), "item"]
    top_items_df = materialize(
        get_top_n_per_group(
            totals_df, "rank", ["language", "kind"], order, RANK_BINS[-1]
        )
    )
    word_total = F.sum(when(col("kind") == "total", col("amount")))
    language_rows = (
        top_items_df.groupBy("language")
        .agg(
            word_total.alias("words"),
            sort_array(collect_list(struct("rank", "kind", "item", "amount"))).alias(
                "items"
            ),
        )
        .filter(col("words") >= max(min_words, 1))
        .orderBy(asc_nulls_last("language"))
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"Column {language} names more than {max_languages} languages")
    return [_build_reference(*row) for row in language_rows]


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
    language: str | None = None,
) -> DataFrame:
    """Add each document's quality metrics and filter decision, in one pass without a shuffle.

    ``n_words``, ``word_chars``
        number of words, and number of code points in those words
    ``n_symbols``
        number of characters that are in ``SYMBOLS``
    ``n_dup_lines``
        number of lines that contain a word and duplicate an earlier line
    ``n_repeat_words``
        number of words covered by 5-grams that occur more than once
    ``base_failed``
        whether the text is too short or too repetitive; true for null or empty text
    ``nearest_language``, ``char_distance``, ``word_distance``
        the closest reference relative to the thresholds (the first on a tie), and the distances to
        it; null where a rule is skipped, as both are when there are no references
    ``kept``, ``reason``
        whether the document passes and, if not, the first failed rule out of ``too_short``,
        ``repetitive``, ``character_classes`` and ``common_words``

    Both divergence rules are skipped when a document's ``language`` has no reference (for example,
    due to insufficient text), since differing from other languages does not imply low quality. The
    base rules still apply. The column defaults to ``lang``; if the table has no such column, every
    document is compared.

    Rows are evaluated independently, so duplicate rows get identical results.
    """
    references = tuple(references)
    if language is None and "lang" in documents.columns:
        language = "lang"
    has_reference = (
        lit(True) if language is None else _has_reference(language, references)
    )

    def kernel(texts: pa.Array, is_comparable: pa.Array) -> list:
        return _assess_chunk(
            texts, references, limits, is_comparable.to_numpy(zero_copy_only=False)
        )

    return with_struct_fields(
        documents,
        apply_chunked_kernel(
            kernel, _RESULT_SCHEMA, sanitize_utf8(text), has_reference
        ),
    )


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of ``distributions`` to the reference."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((distributions + reference) / 2)
        - (entropy(distributions) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


class _TextProfile:
    """Statistics for a chunk of texts, shared by reference fitting and quality assessment."""

    def __init__(self, texts: pa.Array, limits: QualityThresholds):
        self.raw = TextBuffer.of_bytes(texts)
        self.words = self.raw.runs(self.raw.in_word())
        self.n_words = self.raw.per_text(self.words.rows)
        self.n_repeat_words = _count_repeated_words(self.raw, self.words)
        self.too_short = self.n_words < limits.min_words
        self.repetitive = (
            100 * self.n_repeat_words > limits.max_repeat_percent * self.n_words
        )

        self.characters = TextBuffer.of_characters(texts)
        classes = self.characters.classes()
        self.class_counts = np.stack(
            [self.count(classes == n) for n in range(len(CHAR_CLASS_NAMES))], 1
        )

        # Terms are runs of letters, so adjacent punctuation doesn't prevent a common-word match.
        terms = self.characters.runs(classes <= CASELESS)
        self.term_rows = terms.rows
        self.term_codes, distinct_terms = self.characters.distinct(terms)
        self.terms = pc.utf8_lower(_decode_utf32(distinct_terms))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` per text, excluding the newline separator."""
        offsets = self.characters.offsets
        return (
            np.add.reduceat(mask, offsets[:-1], dtype=np.int64) - mask[offsets[1:] - 1]
        )


def _decode_utf32(values: pa.Array) -> pa.Array:
    """Decode UTF-32 values to strings. The values must not contain newlines."""
    single_list = pa.LargeListArray.from_arrays([0, len(values)], values)
    joined = pc.binary_join(
        single_list, pa.scalar("\n".encode("utf-32-le"), values.type)
    )[0].as_py()
    return pc.split_pattern(pa.array([joined.decode("utf-32-le")]), "\n").flatten()[
        : len(values)
    ]


def _count_repeated_words(chunk: TextBuffer, words: Spans) -> np.ndarray:
    codes, _ = chunk.distinct(words)
    last_offset = WINDOW_WORDS - 1
    window_starts = np.flatnonzero(
        words.rows[:-last_offset] == words.rows[last_offset:]
    )
    key_parts = [
        words.rows[window_starts],
        *(codes[window_starts + n] for n in range(WINDOW_WORDS)),
    ]

    # Use hashes to find the few candidate duplicate windows, then compare those word by word.
    hashes = np.zeros(len(window_starts), np.uint64)
    for part in key_parts:
        hashes = hashes * np.uint64(1_000_003) + part.view(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(pc.is_in(hashes, duplicate_hashes))
    candidates = candidates[np.lexsort([part[candidates] for part in key_parts])]
    equals_next = np.all([np.diff(part[candidates]) == 0 for part in key_parts], axis=0)
    repeated_starts = window_starts[
        np.concatenate([candidates[:-1][equals_next], candidates[1:][equals_next]])
    ]

    is_repeated = np.zeros(len(words), bool)
    for n in range(WINDOW_WORDS):
        is_repeated[repeated_starts + n] = True
    return chunk.per_text(words.rows[is_repeated])


def _count_duplicate_lines(chunk: TextBuffer, words: Spans) -> np.ndarray:
    lines = chunk.runs(chunk.units != ord("\n"))
    word_start, word_stop = np.searchsorted(words.starts, [lines.starts, lines.ends])
    lines = lines[word_stop > word_start]
    codes, _ = chunk.distinct(lines)
    distinct_line_rows = np.unique(codes * len(chunk) + lines.rows) % len(chunk)
    return chunk.per_text(lines.rows) - chunk.per_text(distinct_line_rows)


def _aggregate_counts(
    batches: Iterator[pa.RecordBatch], limits: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate weighted character class, term and total term counts within each batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, 8 * MAX_CHUNK_BYTES):
            sub_batch = batch[start:stop]
            chunk_ranges = split_by_size(
                sizes[start:stop], MAX_CHUNK_BYTES, MAX_CHUNK_ROWS
            )
            counts = pa.concat_tables(
                _aggregate_chunk_counts(sub_batch[a:b], limits) for a, b in chunk_ranges
            )
            grouped = counts.group_by(["language", "kind", "item"], use_threads=False)
            totals = grouped.aggregate([("amount", "sum")]).rename_columns(
                counts.column_names
            )
            yield from totals.to_batches()


def _aggregate_chunk_counts(
    chunk: pa.RecordBatch, limits: QualityThresholds
) -> pa.Table:
    profile = _TextProfile(chunk["text"], limits)
    weights = chunk["weight"].to_numpy() * ~(profile.too_short | profile.repetitive)
    languages = chunk["language"].dictionary_encode(null_encoding="encode")
    language_codes = languages.indices.to_numpy().astype(np.int64)

    def sum_weighted_counts(
        kind: str, items: pa.Array, codes, rows, counts
    ) -> pa.Table:
        group_keys = pa.array(
            codes * len(chunk) + language_codes[rows]
        ).dictionary_encode()
        item_indices, language_indices = np.divmod(
            group_keys.dictionary.to_numpy(), len(chunk)
        )
        amounts = np.bincount(
            group_keys.indices.to_numpy(), counts * weights[rows]
        ).astype(float)
        key_columns = [
            languages.dictionary.take(language_indices),
            pa.repeat(kind, len(item_indices)),
            items.take(item_indices),
        ]
        table = pa.table(
            [*key_columns, amounts], ["language", "kind", "item", "amount"]
        )
        return table.filter(amounts > 0)

    rows, classes = np.nonzero(profile.class_counts)
    class_counts = profile.class_counts[rows, classes]
    all_rows = np.arange(len(chunk))
    term_counts = profile.characters.per_text(profile.term_rows)
    return pa.concat_tables(
        [
            sum_weighted_counts(
                "class", pa.array(CHAR_CLASS_NAMES), classes, rows, class_counts
            ),
            sum_weighted_counts(
                "word", profile.terms, profile.term_codes, profile.term_rows, 1
            ),
            sum_weighted_counts(
                "total", pa.array([""]), np.zeros_like(all_rows), all_rows, term_counts
            ),
        ]
    )


def _build_reference(
    language: str | None, word_total: float, items: list
) -> LanguageReference:
    class_counts = {item.item: item.amount for item in items if item.kind == "class"}
    word_counts = {item.item: item.amount for item in items if item.kind == "word"}
    bin_counts = np.bincount(
        _assign_rank_bins(len(word_counts)), list(word_counts.values()), len(RANK_BINS)
    )
    return LanguageReference(
        language,
        tuple(
            class_counts.get(name, 0) / sum(class_counts.values())
            for name in CHAR_CLASS_NAMES
        ),
        tuple(word_counts),
        tuple(
            (
                np.append(bin_counts, max(word_total - bin_counts.sum(), 0))
                / word_total
            ).tolist()
        ),
    )


def _assign_rank_bins(count: int) -> np.ndarray:
    return np.searchsorted(RANK_BINS, np.arange(1, count + 1))


def _has_reference(language: str, references: Sequence[LanguageReference]) -> Column:
    language_col = column(language).cast("string")
    known_languages = {reference.language for reference in references}
    return when(language_col.isNull(), None in known_languages).otherwise(
        language_col.isin(sorted(known_languages - {None}))
    )


def _assess_chunk(
    texts: pa.Array,
    references: Sequence[LanguageReference],
    limits: QualityThresholds,
    is_comparable: np.ndarray | bool = True,
) -> list:
    profile = _TextProfile(texts, limits)
    nearest = np.full(len(texts), len(references))
    distances, threshold_ratios = np.full((2, 2, len(texts)), np.nan)
    best_ratio = np.full(len(texts), np.inf)
    for index, reference in enumerate(references):
        distance, ratio = _compute_reference_distances(profile, reference, limits)
        max_ratio = np.fmax(*ratio)
        is_closer = is_comparable & (max_ratio < best_ratio)
        nearest[is_closer], best_ratio[is_closer] = index, max_ratio[is_closer]
        distances[:, is_closer], threshold_ratios[:, is_closer] = (
            distance[:, is_closer],
            ratio[:, is_closer],
        )

    failures = np.stack(
        [profile.too_short, profile.repetitive, *(threshold_ratios > 1)]
    )
    passed = ~failures.any(axis=0)
    reasons = np.array(["too_short", "repetitive", "character_classes", "common_words"])
    languages = pa.array(
        [*(reference.language for reference in references), None], pa.string()
    )
    return [
        profile.n_words,
        profile.count(profile.characters.in_word()),
        profile.count(np.isin(profile.characters.units, list(map(ord, SYMBOLS)))),
        _count_duplicate_lines(profile.raw, profile.words),
        profile.n_repeat_words,
        profile.too_short | profile.repetitive,
        passed,
        pa.array(reasons[failures.argmax(axis=0)], mask=passed),
        languages.take(nearest),
        *(pa.array(distance, from_pandas=True) for distance in distances),
    ]


def _compute_reference_distances(
    profile: _TextProfile, reference: LanguageReference, limits: QualityThresholds
) -> np.ndarray:
    """Return each text's character and word distances, and their ratios to the thresholds.

    NaN means the rule was skipped.
    """
    common_words = pa.array(reference.common_words[: RANK_BINS[-1]], pa.string())
    ranks = (
        pc.index_in(profile.terms, common_words).fill_null(len(common_words)).to_numpy()
    )
    bins = np.append(_assign_rank_bins(len(common_words)), len(RANK_BINS))[ranks][
        profile.term_codes
    ]
    num_bins = len(RANK_BINS) + 1
    bin_counts = np.bincount(
        profile.term_rows * num_bins + bins, minlength=len(profile.raw) * num_bins
    )

    def compare_histograms(
        counts: np.ndarray,
        reference_probs: Sequence[float],
        min_count: int,
        threshold: float,
    ) -> list:
        totals = counts.sum(axis=1)
        sample_sizes = np.maximum(totals, 1)
        distance = jensen_shannon_distance(
            counts / sample_sizes[:, None], np.array(reference_probs)
        )
        distance[totals < max(min_count, 1)] = np.nan
        sampling_noise = (len(reference_probs) - 1) / (8 * np.log(2) * sample_sizes)
        return [
            distance,
            distance / np.sqrt(threshold**2 + limits.noise_allowance * sampling_noise),
        ]

    char_metrics = compare_histograms(
        profile.class_counts,
        reference.class_shares,
        limits.min_class_chars,
        limits.max_char_distance,
    )
    word_metrics = compare_histograms(
        bin_counts.reshape(-1, num_bins),
        reference.word_shares,
        limits.min_common_words,
        limits.max_word_distance,
    )
    return np.stack([char_metrics, word_metrics], axis=1)
