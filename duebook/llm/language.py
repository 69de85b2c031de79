"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(VarDial 2016). An in-vocabulary word is scored by its log frequency in each language, with a fixed
floor for languages that lack it. An out-of-vocabulary (OOV) word gets the mean score of its longest
n-grams found in any language. The predicted language has the highest total score over all words.

Some language always ranks first, even for text in an unsupported language. Each prediction
therefore includes a familiarity score: the fraction of words that the model recognizes, either
directly or through their n-grams.

Feature counts are aggregated in Spark. The resulting model is bounded in size and broadcast, so
scoring takes a single pass with no shuffle.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from duebook.errors import DuebookError
from duebook.llm.arrays import (
    PolynomialHasher,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches,
    find_true_runs,
)
from duebook.llm.frames import checkpoint_and_release, text_or_empty, pack_row_struct

UNDETERMINED = "und"

# Sanity limit: a column with more distinct values is unlikely to hold language labels.
MAX_LANGUAGES = 1000

# Frequency floor for features that are missing from a language.
_MIN_FREQUENCY = 1e-7

# Sentinel order for whole-word features; the order of an n-gram is its length.
_WORD_FEATURE_ORDER = 0

# Familiarity uses the longest n-gram length at which this fraction of a language's sample recurs.
# That length is high for alphabets and low for scripts with thousands of characters.
_RECURRING_SHARE = 0.8

_PREDICTION_FIELDS = ("lang_pred", "score", "familiarity")

# Limits on the bytes of text a task processes at once and the scores it holds in memory.
_SLICE_BYTES = 1024 * 1024
_SLICE_SCORES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one entry per (feature, language) pair.

    ``languages`` is sorted by descending document count, and entries are sorted by feature hash.
    ``owners`` holds each entry's language index and ``gains`` its log frequency above the floor.
    ``familiar_lengths`` holds the n-gram length used to compute familiarity for each language.
    """

    languages: Sequence[str]
    longest_gram: int
    familiar_lengths: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    gains: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 5000,
    max_entries: int = 1_000_000,
    max_ngram_length: int = 5,
) -> LanguageModel:
    """Fit a model on the full ``text`` of documents with a non-null ``lang``.

    Languages with more than ``sample_documents`` documents are downsampled to roughly that many by
    hashing ``doc_id`` and text. The model holds at most ``max_entries`` 16-byte entries, split
    evenly across each language's most frequent words and n-grams. If no documents are labelled,
    the model is empty.
    """
    labelled_df = docs.where("lang IS NOT NULL").select(
        "doc_id", "lang", text_or_empty().alias("text")
    )
    lang_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = lang_counts_df.take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise DuebookError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [language for language, _ in lang_counts]
    lang_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    doc_count = get(
        lit([count for _, count in lang_counts]).cast("array<bigint>"), lang_index
    )
    sample_df = labelled_df.where(
        pmod(xxhash64("doc_id", "text"), doc_count) < sample_documents
    )

    counts_df = _count_features(
        sample_df.select(lang_index.alias("owner"), "text"), max_ngram_length
    )
    top_k = max_entries // (max(len(languages), 1) * (max_ngram_length + 1))
    entries = (
        _select_top_features(checkpoint_and_release(counts_df), top_k)
        .toArrow()
        .sort_by("feature")
    )
    columns = (entries[name].to_numpy() for name in ("feature", "owner", "gain"))
    ngram_lengths = _select_familiarity_ngram_lengths(
        entries, len(languages), max_ngram_length
    )
    return LanguageModel(languages, max_ngram_length, ngram_lengths, *columns)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` columns, based only on the full ``text``.

    The score is the top language's normalized likelihood, using the square root of the word count
    as the softmax temperature. Familiarity is the fraction of known words, where an OOV word
    contributes its fraction of known n-grams. Add-one smoothing is applied because one or two
    words are too little evidence to treat a text as unfamiliar.

    The result is ``und`` with both scores zero if the text is null, has no letters, or the model
    is empty. Ties go to the language with more documents. All rows are preserved, including
    duplicates. Input columns are preserved unless replaced by one of the three output columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    slice_bytes = min(_SLICE_BYTES, _SLICE_SCORES // max(len(model.languages), 1))

    @arrow_udf("lang_pred string, score double, familiarity double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        batches = slice_batches([pa.record_batch({"text": texts})], "text", slice_bytes)
        return pa.concat_arrays(
            [_predict(batch["text"], local_model) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on the prediction.
    prediction = predict.asNondeterministic()(text_or_empty()).alias("verdict")
    predictions_df = docs.select(pack_row_struct(docs, _PREDICTION_FIELDS), prediction)
    return predictions_df.select("row.*", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` and set ``lang`` to the predicted language.

    Drops undetermined documents and, if ``wanted`` is given, documents in other languages. Also
    drops those below ``min_familiarity``, such as random letters or scripts unseen in training.
    """
    predictions_df = identify_languages(
        docs.select(pack_row_struct(docs), "text"), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    is_accepted &= col("familiarity") >= min_familiarity
    if wanted is not None:
        is_accepted &= col("lang_pred").isin(list(wanted))
    relabelled_row = col("row").withField("lang", col("lang_pred")).alias("row")
    return predictions_df.where(is_accepted).select(relabelled_row).select("row.*")


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase words (runs of Unicode letters and marks).

    ``hashes`` holds the hash of each distinct word. For each token, ``numbers`` holds its index
    into ``hashes`` and ``texts`` holds the index of the text it came from.
    """

    def __init__(self, texts: pa.Array):
        lowercased = [
            raw.decode(errors="replace").lower()
            for raw in texts.cast("binary").to_pylist()
        ]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in lowercased]))
        categories = _major_categories(code_points)
        in_word = (categories == ord("L")) | (categories == ord("M"))
        starts, ends = find_true_runs(in_word)

        self._hash = PolynomialHasher(np.where(in_word, code_points, ord(" ")))
        self.has_letter = np.logical_or.reduceat(categories == ord("L"), offsets[:-1])
        self.texts = lengths_to_parent_indices(
            np.diff(np.searchsorted(starts, offsets))
        )
        # Invert word hashes so they do not collide with n-grams of the same characters.
        self.numbers, self.hashes = pd.factorize(
            ~self._hash(starts, ends).view(np.int64)
        )
        token_by_word = np.empty(len(self.hashes), np.int64)
        token_by_word[self.numbers] = np.arange(len(starts))
        self._padded_starts = starts[token_by_word] - 1
        self._padded_lengths = (ends - starts)[token_by_word] + 2

    def grams(self, word_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes of the space-padded words and each one's index into ``word_ids``."""
        counts = np.maximum(self._padded_lengths[word_ids] - length + 1, 0)
        starts = concat_ranges(self._padded_starts[word_ids], counts)
        return self._hash(starts, starts + length).view(
            np.int64
        ), lengths_to_parent_indices(counts)


def _major_categories(code_points: np.ndarray) -> np.ndarray:
    """Return the first letter of each code point's Unicode category, as a byte."""
    lookup = np.zeros(code_points.max() + 1, np.uint8)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
    return lookup[code_points]


def _count_features(sample_df: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count words and n-grams per language, pre-aggregating each batch before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            lang_indices = batch["owner"].to_numpy()
            for lang_index in np.unique(lang_indices):
                tokens = _TokenizedTexts(
                    batch["text"].filter(lang_indices == lang_index)
                )
                word_counts = np.bincount(tokens.numbers)
                yield _aggregate_feature_counts(
                    lang_index, _WORD_FEATURE_ORDER, tokens.hashes, word_counts
                )
                for length in range(1, max_ngram_length + 1):
                    ngrams, word_indices = tokens.grams(
                        np.arange(len(word_counts)), length
                    )
                    yield _aggregate_feature_counts(
                        lang_index, length, ngrams, word_counts[word_indices]
                    )

    return (
        sample_df.sortWithinPartitions("owner")
        .mapInArrow(
            count_partition, "owner int, order int, feature bigint, uses bigint"
        )
        .groupBy("feature", "owner", "order")
        .agg(F.sum("uses").alias("uses"))
    )


def _aggregate_feature_counts(
    lang_index: int, order: int, features: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    codes, unique_features = pd.factorize(features)
    return pa.record_batch(
        {
            "owner": np.full(len(unique_features), lang_index, np.int32),
            "order": np.full(len(unique_features), order, np.int32),
            "feature": unique_features,
            "uses": np.bincount(codes, counts).astype(np.int64),
        }
    )


def _select_top_features(counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return up to ``top_k`` most frequent features per language and order, with their ``gain``.

    ``recurring`` is the feature's relative frequency if it occurs at least twice, otherwise 0.
    The count threshold comes from a histogram of the counts, so no task has to sort a vocabulary.
    """
    window = Window.partitionBy("owner", "order")
    thresholds_df = (
        counts_df.groupBy("owner", "order", "uses")
        .count()
        .withColumn("total", F.sum(col("uses") * col("count")).over(window))
        .withColumn("entries", F.sum("count").over(window.orderBy(desc("uses"))))
        .where(col("entries") <= top_k)
        .groupBy("owner", "order", "total")
        .agg(F.min("uses").alias("least"))
    )
    gain = greatest(log(col("uses") / col("total") / _MIN_FREQUENCY), lit(0.0))
    recurring = expr("IF(uses > 1, uses / total, 0D) AS recurring")
    return (
        counts_df.join(broadcast(thresholds_df), ["owner", "order"])
        .where("uses >= least")
        .select(
            "feature", "owner", "order", gain.cast("float").alias("gain"), recurring
        )
    )


def _select_familiarity_ngram_lengths(
    entries: pa.Table, language_count: int, max_ngram_length: int
) -> np.ndarray:
    """Return each language's longest n-gram length meeting ``_RECURRING_SHARE``, or 1 if none."""
    lang_indices, orders, frequencies = (
        entries[name].to_numpy() for name in ("owner", "order", "recurring")
    )
    recurring = np.zeros((language_count, max_ngram_length + 1))
    np.add.at(recurring, (lang_indices, orders), frequencies)
    return ((recurring >= _RECURRING_SHARE) * np.arange(max_ngram_length + 1)).max(
        axis=1, initial=1
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores, familiarity = np.zeros((2, len(texts)))
    if model.languages:
        tokens = _TokenizedTexts(texts)
        word_gains = _compute_word_gains(tokens, model)
        sums = np.array(
            [
                np.bincount(tokens.texts, gains[tokens.numbers], len(texts))
                for gains in word_gains
            ]
        )
        has_letter = tokens.has_letter
        logits = sums[:, has_letter] / np.sqrt(
            np.bincount(tokens.texts, minlength=len(texts))[has_letter]
        )
        labels[has_letter] = np.array(model.languages, object)[logits.argmax(axis=0)]
        scores[has_letter] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        ngram_lengths = model.familiar_lengths[sums.argmax(axis=0)]
        for length in np.unique(ngram_lengths[has_letter]):
            mask = has_letter & (ngram_lengths == length)
            familiarity[mask] = _compute_familiarity(tokens, model, length)[mask]
    return pa.StructArray.from_arrays([labels, scores, familiarity], _PREDICTION_FIELDS)


def _compute_familiarity(
    tokens: _TokenizedTexts, model: LanguageModel, length: int
) -> np.ndarray:
    """Return each text's familiarity, scoring OOV words by their n-grams of size ``length``."""
    coverage = (_lookup_entries(model, tokens.hashes)[1] > 0).astype(float)
    oov_ids = np.flatnonzero(coverage == 0)
    ngrams, word_indices = tokens.grams(oov_ids, length)
    known_counts = np.bincount(
        word_indices, _lookup_entries(model, ngrams)[1] > 0, len(oov_ids)
    )
    coverage[oov_ids] = known_counts / np.maximum(
        np.bincount(word_indices, minlength=len(oov_ids)), 1
    )
    sums = np.bincount(tokens.texts, coverage[tokens.numbers], len(tokens.has_letter))
    return (sums + 1) / (np.bincount(tokens.texts, minlength=len(sums)) + 1)


def _lookup_entries(
    model: LanguageModel, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and number of model entries for each feature."""
    starts = np.searchsorted(model.features, features)
    return starts, np.searchsorted(model.features, features, side="right") - starts


def _compute_word_gains(tokens: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Return gains by language and distinct word, backing off to the longest known n-grams."""
    word_ids = np.arange(len(tokens.hashes))
    gains, is_known = _compute_mean_gains(model, tokens.hashes, word_ids, len(word_ids))
    oov_ids = word_ids[~is_known]
    for length in range(model.longest_gram, 0, -1):
        gains[:, oov_ids], is_known = _compute_mean_gains(
            model, *tokens.grams(oov_ids, length), len(oov_ids)
        )
        oov_ids = oov_ids[~is_known]
    return gains


def _compute_mean_gains(
    model: LanguageModel,
    features: np.ndarray,
    word_indices: np.ndarray,
    word_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return mean gains of known features by language and word, and a mask of words with any."""
    order = np.argsort(features)
    features = features[order]
    word_indices = word_indices[order]
    starts, match_counts = _lookup_entries(model, features)
    entry_indices = concat_ranges(starts, match_counts)
    flat_indices = model.owners[entry_indices].astype(
        np.int64
    ) * word_count + np.repeat(word_indices, match_counts)
    sums = np.bincount(
        flat_indices, model.gains[entry_indices], len(model.languages) * word_count
    )
    known_counts = np.bincount(word_indices[match_counts > 0], minlength=word_count)
    return (
        sums.reshape(len(model.languages), word_count) / np.maximum(known_counts, 1),
        known_counts > 0,
    )
