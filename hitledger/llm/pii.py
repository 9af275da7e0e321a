"""Detect PII in documents using pattern matching and a conditional random field (CRF) over word shapes.

Patterns detect PII with a fixed format. The CRF adds entities identifiable only by shape and context,
such as names, addresses and secrets. It tags tokens line by line and is trained on a small labelled dataset.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.crf import ChainCrf
from hitledger.llm.pii_patterns import Span, find_pattern_spans
from hitledger.llm.texts import (
    CharacterTable,
    TextBatch,
    chunks,
    map_texts,
    sanitized_text,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_SMALL, _CAPITAL, _DIGIT, _SIGN, _SPACE, _LINE_BREAK = (1 << bit for bit in range(6))
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 9, 16, 24)
_NUM_SHAPES = 16 * 2 * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_MAX_VOCABULARY_SIZE = 2000
_MIN_WORD_FREQUENCY = 3


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    return _DIGIT if character.isnumeric() else _SIGN


_CHARACTER_CLASS_TABLE = CharacterTable(_classify_character)


class _Tokens:
    """A batch of texts tokenized line by line into alphanumeric runs and individual symbols."""

    def __init__(self, texts: TextBatch):
        char_classes = _CHARACTER_CLASS_TABLE[texts.codes]
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] | char_classes[:-1]) >= _SIGN
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(char_classes[boundaries[:-1]] < _SPACE)
        self.starts = boundaries[token_indices]
        self.ends = boundaries[token_indices + 1]
        self.words = pc.ascii_lower(texts.cut(boundaries)).take(token_indices)

        lengths = np.minimum(self.ends - self.starts, _LENGTH_BUCKET_BOUNDS[-1])
        length_buckets = np.searchsorted(
            _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), "right"
        )[lengths]
        class_masks = np.bitwise_or.reduceat(char_classes, self.starts) % _SPACE
        self.shapes = (
            length_buckets * 2 + (char_classes[self.starts] == _CAPITAL)
        ) * 16 + class_masks

        line_bounds = np.searchsorted(
            self.starts,
            np.append(np.flatnonzero(char_classes == _LINE_BREAK), texts.bounds),
        )
        self.line_lengths = np.diff(np.unique(line_bounds))

    def features(self, vocabulary: pa.Array) -> np.ndarray:
        """Build the feature id matrix, with one row per offset in `_CONTEXT_OFFSETS` and one for the token's shape.

        A token is encoded by its word (or its shape, if out of vocabulary) and by whether it follows the previous
        token without whitespace. The shape feature also encodes whether it repeats the previous token.
        """
        word_ids = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        line_ids = np.repeat(np.arange(len(self.line_lengths)), self.line_lengths)
        is_adjacent, is_repeat = np.tile(np.diff(line_ids, prepend=-1) == 0, (2, 1))
        is_adjacent[1:] &= self.starts[1:] == self.ends[:-1]
        is_repeat[1:] &= np.asarray(pc.equal(self.words[1:], self.words[:-1]))
        # Pad each line with id 0, which no real token uses.
        padding = max(map(abs, _CONTEXT_OFFSETS))
        positions = np.arange(len(word_ids)) + (line_ids + 1) * padding
        token_ids = np.zeros(
            len(word_ids) + (len(self.line_lengths) + 1) * padding, np.int64
        )
        token_ids[positions] = (
            np.where(word_ids < 0, self.shapes, _NUM_SHAPES + word_ids) * 2
            + is_adjacent
        )
        features = np.stack(
            [
                *(token_ids[positions + offset] for offset in _CONTEXT_OFFSETS),
                self.shapes * 2 + is_repeat,
            ]
        )
        features += np.arange(len(features))[:, None] * _count_token_features(
            vocabulary
        )
        return features


def _count_token_features(vocabulary: pa.Array) -> int:
    return (_NUM_SHAPES + len(vocabulary)) * 2


@dataclass(frozen=True)
class PiiModel:
    """A CRF tagger where tag 0 marks non-PII text and the remaining tags correspond to `kinds`."""

    kinds: tuple[str, ...]
    vocabulary: pa.Array
    field: ChainCrf

    def tag(self, texts: TextBatch) -> list[list[Span]]:
        """Predict PII spans for each text, merging consecutive tokens with the same tag within a line."""
        tokens = _Tokens(texts)
        tags = self.field.decode(tokens.features(self.vocabulary), tokens.line_lengths)
        boundaries = np.union1d(
            np.flatnonzero(np.diff(tags, prepend=-1)), tokens.line_lengths.cumsum()
        )
        is_pii = tags[boundaries[:-1]] > 0
        spans = [[] for _ in range(len(texts))]
        for first, last in zip(boundaries[:-1][is_pii], boundaries[1:][is_pii] - 1):
            text_index = (
                np.searchsorted(texts.bounds, tokens.starts[first], "right") - 1
            )
            start, end = (
                int(offset - texts.bounds[text_index])
                for offset in (tokens.starts[first], tokens.ends[last])
            )
            spans[text_index].append(Span(self.kinds[tags[first] - 1], start, end))
        return spans


def train_pii_model(examples: DataFrame, max_rows: int = 5000) -> PiiModel:
    """Train on up to `max_rows` short examples sampled by hash, each with a `text` and `spans` of `SPANS_TYPE`.

    Null texts and span lists are treated as empty, and spans with a null field are ignored.
    A model trained on no examples predicts no spans.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    cleaned = examples.select(
        sanitized_text().alias("text"),
        F.coalesce(valid_spans, F.array()).alias("spans"),
    )
    sample = cleaned.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    texts = TextBatch(sample["text"].combine_chunks())
    labels = sample["spans"].to_pylist()

    tokens = _Tokens(texts)
    kinds = tuple(sorted({span["kind"] for spans in labels for span in spans}))
    tags = np.zeros(len(tokens.starts), np.int64)
    for start, end, spans in zip(texts.bounds, texts.bounds[1:], labels):
        for span in spans:
            span_bounds = np.clip(
                [start + span["start"], start + span["end"]], start, end
            )
            first, last = np.searchsorted(tokens.starts, span_bounds)
            tags[first:last] = kinds.index(span["kind"]) + 1

    # Exclude numbers and words inside spans from the vocabulary, so the model uses their shapes and can't memorize them.
    candidate_words = tokens.words.filter(
        (tags == 0) | (tokens.shapes % 16 == _SIGN)
    ).to_pylist()
    word_counts = Counter(word for word in candidate_words if not word.isdigit())
    frequent_words = [
        word
        for word, count in word_counts.most_common(_MAX_VOCABULARY_SIZE)
        if count >= _MIN_WORD_FREQUENCY
    ]
    vocabulary = pa.array(frequent_words, pa.large_string())
    features = tokens.features(vocabulary)
    weights_shape = len(features) * _count_token_features(vocabulary), len(kinds) + 1
    return PiiModel(
        kinds,
        vocabulary,
        ChainCrf.fit(features, tokens.line_lengths, tags, weights_shape),
    )


def _merge_spans(patterned: list[Span], tagged: list[Span]) -> list[Span]:
    """Merge pattern and model spans, dropping model spans that are at least half covered by pattern spans."""
    if patterned and tagged:
        covered = np.zeros(max(span.end for span in patterned + tagged), bool)
        for span in patterned:
            covered[span.start : span.end] = True
        tagged = [
            span for span in tagged if covered[span.start : span.end].mean() < 0.5
        ]
    return sorted(patterned + tagged, key=lambda span: span.start)


def _detect_spans(
    texts: TextBatch, model: PiiModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    pattern_spans = [find_pattern_spans(text) for text in texts.strings.to_pylist()]
    return pattern_spans, list(map(_merge_spans, pattern_spans, model.tag(texts)))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `doc_id`, `pattern_spans` and the merged `spans` (both `SPANS_TYPE`) for each row, without a shuffle.

    Spans use end-exclusive code point offsets and are sorted by start. On ties, pattern spans come
    first, in `PATTERN_KINDS` order. The model never removes a pattern span.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids
    get no special handling, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs,
        lambda texts: _detect_spans(texts, model),
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the first span. Null texts remain null.
    """

    @F.arrow_udf("string")
    def redact(strings: pa.Array) -> pa.Array:
        redacted = (
            map(
                _redact_spans, texts.strings.to_pylist(), _detect_spans(texts, model)[1]
            )
            for texts in chunks(strings)
        )
        return pa.array([text for chunk in redacted for text in chunk], pa.string())

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact(sanitized_text()))
    )
