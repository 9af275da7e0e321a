"""Identify a text's language in two stages: first the language family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed character n-grams. Each family's classifier is
trained only on its own languages, so its weights specialize in separating closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.svm import PairwiseSvms
from hitledger.llm.texts import (
    CharacterTable,
    TextBatch,
    chunks,
    lists_to_matrix,
    map_texts,
    sanitized_text,
    matrix_to_lists,
)

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Gives a confidence of 0.998 on the SVM margin and 0.5 on the decision boundary.
_SIGMOID_SCALE = 6.0
_SAMPLE_HASH_RANGE = 1 << 40
_LETTERS = CharacterTable(
    lambda character: (
        ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE_POINT
    ),
    np.int32,
)


def _extract_features(texts: TextBatch) -> np.ndarray:
    """Return L2-normalized square roots of hashed 1- to 3-gram counts per text, or zeros if it has no letters."""
    letters = np.insert(_LETTERS[texts.codes], texts.bounds, _SPACE_CODE_POINT).view(
        np.uint32
    )
    prev_chars = letters[:-2]
    current_chars = letters[1:-1]
    next_chars = letters[2:]
    is_letter = current_chars != _SPACE_CODE_POINT
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS,
        np.diff(texts.bounds) + 1,
    )[:-1]
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    ngram_hash = np.uint32(0)
    for chars in (current_chars, next_chars, prev_chars):
        ngram_hash = (ngram_hash ^ (ngram_hash >> 15) ^ chars) * _HASH_MULTIPLIER
        counts += np.bincount(
            (row_offsets | ngram_hash >> (32 - _FEATURE_BITS))[is_letter],
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SIGMOID_SCALE / 2 * margins)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: PairwiseSvms
    languages: dict[str, PairwiseSvms]

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its score, the product of both stages' confidences."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return predictions, scores
        features = _extract_features(texts)
        has_letter = features.any(axis=1)
        families, family_margins = self.families.decide(features)
        for family, classifier in self.languages.items():
            in_family = has_letter & (families == family)
            predictions[in_family], margins = classifier.decide(features[in_family])
            scores[in_family] = _confidence(family_margins[in_family]) * _confidence(
                margins
            )
        return predictions, scores


def _draw_balanced_sample(docs: DataFrame, max_rows: int) -> pa.Table:
    """Return `lang` and `features` for up to `max_rows` documents, sampled by hash and roughly balanced by language."""
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count().limit(max_rows + 1).toArrow()
    if lang_counts.num_rows > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every language.")
    # The hash-based rank is uniformly distributed between 0 and the language's document count.
    rank = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * F.col("count")
    )
    ranked = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    ).withColumn("place", rank)
    sampled = ranked.filter(F.col("place") * lang_counts.num_rows < max_rows)
    features_df = map_texts(
        sampled,
        lambda texts: [matrix_to_lists(_extract_features(texts))],
        "features array<float>",
        ["lang", "place"],
    )
    return (
        features_df.dropDuplicates(["lang", "place"])
        .orderBy("place", "lang")
        .limit(max_rows)
        .toArrow()
    )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the full `text` and `lang` label of up to `max_rows` documents, using 16 kB of memory each.

    Rows with a null language or no letters are ignored, and duplicate rows count once.
    With no usable training data, the model predicts `UNDETERMINED` for every text.
    """
    sample = _draw_balanced_sample(docs, max_rows)
    features = lists_to_matrix(sample["features"], _NUM_FEATURES)
    valid_rows = np.flatnonzero(features.any(axis=1))
    languages = np.array(sample["lang"].to_pylist(), object)[valid_rows]
    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [language_to_family.get(language, language) for language in languages], object
    )
    classifiers = {
        name: PairwiseSvms.fit(
            features,
            valid_rows[family_labels == name],
            languages[family_labels == name],
        )
        for name in np.unique(family_labels)
    }
    return LanguageModel(
        PairwiseSvms.fit(features, valid_rows, family_labels), classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] for each row, using only its full text and no shuffle.

    Null texts and texts without letters are labelled `und` with a score of 0. Ties are broken
    alphabetically. Duplicate rows and null ids get no special handling, other columns are ignored,
    and empty input returns no rows.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Filter `docs` to rows in a `wanted` language (by default, any identified one) that score at least `min_score`."""

    def compute_keep_mask(texts: TextBatch) -> np.ndarray:
        languages, scores = model.predict(texts)
        return (scores >= min_score) & (
            languages != UNDETERMINED
            if wanted is None
            else np.isin(languages, list(wanted))
        )

    @F.arrow_udf("boolean")
    def matches_language(strings: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(compute_keep_mask, chunks(strings)), pa.bool_()
        ).combine_chunks()

    return docs.filter(matches_language(sanitized_text()))
