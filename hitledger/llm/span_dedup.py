"""Deduplicate passages across a corpus at sentence granularity.

A sliding window produces a multi-sentence span starting at each sentence. Spans are hashed and joined
across the corpus, and every sentence in a previously seen span is removed. That join uses only hashes
and offsets; the texts are shuffled once, to join them with the ranges to remove.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.keys import (
    ROW_KEY,
    explode_salts,
    salt,
    salt_bitmap,
    text_hash,
    with_decisions,
)
from hitledger.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    chunk_slices,
    map_texts,
    sanitized_text,
)
from hitledger.sources.scratch import materialize

# Match a newline, a full-width terminator, or another terminator plus any closing quotes or brackets and whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’)\]]*+\s)\s*""")
_SPANS_SCHEMA = (
    "spans array<struct<high: long, low: int, start: int, end: int, seen: boolean>>"
)
_RESULT_SCHEMA = "doc_id long, text string, removed_chars long, removed array<struct<start: int, end: int>>"
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for grouping consecutive sentences into spans.

    A span is the shortest window that reaches both `sentences` and `min_words`, or reaches
    `enough_words` in fewer sentences. `min_words` stops a few stock phrases from counting as a
    passage, while `enough_words` lets very long sentences qualify. Trailing sentences too short
    for their own span are combined with the last span to form an additional one.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25

    def spans(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield the digest, start and end of each span. Whitespace is normalised before hashing."""
        text_start = len(text) - len(text.lstrip())
        boundaries = sorted(
            {
                text_start,
                len(text),
                *(match.end() for match in _SENTENCE_END.finditer(text, text_start)),
            }
        )
        words = [text[start:end].split() for start, end in pairwise(boundaries)]
        sentences = list(map(" ".join, words))
        word_offsets = [0, *accumulate(map(len, words))]
        windows = list(
            takewhile(
                lambda window: window[1] <= len(sentences),
                enumerate(self._ends(word_offsets)),
            )
        )
        if windows and windows[-1][1] < len(sentences):
            windows.append((windows[-1][0], len(sentences)))
        for start, end in windows:
            yield xxhash.xxh3_128_digest(
                " ".join(sentences[start:end]).encode()
            ), boundaries[start], boundaries[end]

    def _ends(self, word_offsets: list[int]) -> Iterator[int]:
        for start, offset in enumerate(word_offsets):
            end = max(
                start + self.sentences,
                bisect_left(word_offsets, offset + self.min_words),
            )
            yield min(end, bisect_left(word_offsets, offset + self.enough_words))


def _hash_spans(texts: TextBatch, rule: SpanRule) -> pa.ListArray:
    """Return each text's spans with 96-bit digests, setting `seen` on those that occur earlier in the same text."""
    spans_per_text = [list(rule.spans(text)) for text in texts.strings.to_pylist()]
    seen = []
    for spans in spans_per_text:
        first_start_by_digest = {}
        seen += [
            first_start_by_digest.setdefault(digest, start) != start
            for digest, start, _ in spans
        ]
    digests, starts, ends = (
        [span[field] for spans in spans_per_text for span in spans]
        for field in range(3)
    )
    digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    columns = {
        "high": pa.array(digest_halves[:, 0]),
        "low": pa.array(digest_halves[:, 1].astype(np.int32)),
        "start": pa.array(starts, pa.int32()),
        "end": pa.array(ends, pa.int32()),
        "seen": pa.array(seen, pa.bool_()),
    }
    offsets = pa.array(
        lengths_to_offsets([len(spans) for spans in spans_per_text]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start` and `end` for every occurrence of a span after the first."""
    hashed = map_texts(
        docs,
        lambda texts: [_hash_spans(texts, rule)],
        _SPANS_SCHEMA,
        ["doc_id", text_hash()],
    )
    spans = materialize(hashed).select(*ROW_KEY, F.inline("spans"))
    first_in_doc = spans.filter("NOT seen").withColumns(
        {"order": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)), "salt": salt(*ROW_KEY)}
    )
    shared_hashes = (
        first_in_doc.groupBy("high", "low")
        .agg(F.min("order").alias("first"), F.max("order").alias("last"), salt_bitmap())
        .filter("first < last")
    )
    cross_doc_duplicates = first_in_doc.join(
        explode_salts(shared_hashes).hint("shuffle_hash"), ["high", "low", "salt"]
    ).filter("order > first")
    columns = [*ROW_KEY, "start", "end"]
    return cross_doc_duplicates.select(columns).union(
        spans.filter("seen").select(columns)
    )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> dict:
    """Remove the sorted `spans` from `text`, merging overlapping or adjacent spans in the reported ranges."""
    removed, kept_parts, position = [], [], 0
    for span in spans:
        if removed and span["start"] <= position:
            removed[-1]["end"] = position = max(position, span["end"])
        else:
            kept_parts.append(text[position : span["start"]])
            removed.append(span)
            position = span["end"]
    remaining_text = "".join(kept_parts) + text[position:]
    return {
        "text": remaining_text,
        "removed_chars": len(text) - len(remaining_text),
        "removed": removed,
    }


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_chars` and the `removed` code point ranges for each row.

    A span's first occurrence is the one with the smallest document id, then the earliest offset.
    Sentences are removed with their trailing whitespace; all other text is unchanged.

    Null text is treated as empty, and long texts are not truncated. Texts shorter than a span are unchanged.
    Rows sharing an id, including duplicate rows, are all returned and are not deduplicated against each
    other. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = batch.schema.insert(2, pa.field("removed_chars", pa.int64()))
            for row_slice in chunk_slices(pc.binary_length(batch["text"])):
                rows = [
                    row | _remove_spans(row["text"], row["removed"] or [])
                    for row in batch[row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    spans_to_remove = (
        find_repeated_spans(docs, rule)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
    )
    joined = with_decisions(docs.select("doc_id", "text"), spans_to_remove)
    columns = (
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        "removed",
    )
    return joined.select(*columns).mapInArrow(apply_removals, _RESULT_SCHEMA)
