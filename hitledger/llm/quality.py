"""Score document quality with gradient-boosted trees trained on text statistics.

The features are language-agnostic. They measure length, character class distribution, and
repetition of words, bigrams and lines within a document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from hitledger.llm.texts import (
    CharacterTable,
    TextBatch,
    lists_to_matrix,
    map_texts,
    matrix_to_lists,
)

_CHARACTER_CLASSES = {
    "capital": str.isupper,
    "letter": str.isalpha,
    "digit": str.isnumeric,
    "line_break": lambda character: character == "\n",
    "space": str.isspace,
    "full_stop": lambda character: character in ".。",
    "exclamation": lambda character: character in "!?！？",
    "punctuation": lambda character: character in ",;:'\"()-’“”，、",
    "symbol": lambda character: True,
}
_CHARACTER_CLASS_TABLE = CharacterTable(
    lambda character: [
        predicate(character) for predicate in _CHARACTER_CLASSES.values()
    ].index(True)
)
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    "characters",
    "words",
    "lines",
    "word_length",
    "line_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_line_share",
    "top_line_share",
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
)


def _flatten_and_encode(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent list index, dictionary-encoded id and length of each non-empty string."""
    encoded = lists.flatten().dictionary_encode()
    value_ids = encoded.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[value_ids]
    non_empty = lengths > 0
    return (
        lists.value_parent_indices().to_numpy()[non_empty],
        value_ids[non_empty],
        lengths[non_empty],
    )


def _compute_repetition_ratios(
    row_indices: np.ndarray, value_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-value ratio and the relative frequency of its most common value."""
    stride = value_ids.max(initial=0) + 1
    keys, counts = np.unique(row_indices * stride + value_ids, return_counts=True)
    max_counts = np.zeros(num_texts, np.int64)
    totals = np.maximum(np.bincount(row_indices, minlength=num_texts), 1)
    np.maximum.at(max_counts, keys // stride, counts)
    return (
        np.bincount(keys // stride, minlength=num_texts) / totals,
        max_counts / totals,
    )


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return a feature matrix with one row of `STATISTICS` per text. Empty texts produce all zeros."""
    num_texts = len(texts)
    class_counts = np.bincount(
        texts.owners * len(_CHARACTER_CLASSES) + _CHARACTER_CLASS_TABLE[texts.codes],
        None,
        num_texts * len(_CHARACTER_CLASSES),
    )
    word_rows, word_ids, word_lengths = _flatten_and_encode(
        pc.ascii_split_whitespace(texts.strings)
    )
    line_rows, line_ids, _ = _flatten_and_encode(pc.split_pattern(texts.strings, "\n"))
    same_text = word_rows[1:] == word_rows[:-1]
    bigram_ids = word_ids[:-1] * len(word_ids) + word_ids[1:]
    char_counts, word_counts, line_counts = np.diff(texts.bounds), *(
        np.bincount(rows, None, num_texts) for rows in (word_rows, line_rows)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, values, num_texts) / np.maximum(word_counts, 1)

    columns = (
        char_counts,
        word_counts,
        line_counts,
        average_over_words(word_lengths),
        char_counts / np.maximum(line_counts, 1),
        average_over_words(word_lengths <= _SHORT_WORD),
        average_over_words(word_lengths >= _LONG_WORD),
        *_compute_repetition_ratios(word_rows, word_ids, num_texts),
        *_compute_repetition_ratios(
            word_rows[1:][same_text], bigram_ids[same_text], num_texts
        ),
        *_compute_repetition_ratios(line_rows, line_ids, num_texts),
        class_counts.reshape(num_texts, -1) / np.maximum(char_counts, 1)[:, None],
    )
    return np.column_stack(columns).astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train on a hash-based sample of at most `max_rows` rows from `labels` (`doc_id`, `quality` 0 or 1).

    Labels with a null field, an invalid value or no matching document are ignored. Duplicate labels
    resolve to the minimum, and duplicate documents count once. With no training data, every score is 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = map_texts(
        examples,
        lambda texts: [matrix_to_lists(compute_text_statistics(texts))],
        "statistics array<float>",
        ["doc_id", "label"],
    )
    sample = (
        features.distinct().orderBy("doc_id", "statistics").limit(max_rows).toArrow()
    )
    return fit_boosted_trees(
        lists_to_matrix(sample["statistics"], len(STATISTICS)),
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return `doc_id` and `score` (the probability of good quality) for each row, without a shuffle.

    The score depends only on the full text, so duplicate or null ids do not affect it. Null text is
    treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs,
        lambda texts: [model.predict(compute_text_statistics(texts))],
        "score double",
    )
