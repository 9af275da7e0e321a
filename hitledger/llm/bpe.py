"""Encode and decode a corpus with a byte-level BPE vocabulary.

Spark counts word frequencies across the corpus. The ids of the most frequent words are precomputed and
compiled into a minimal transducer that every executor memory-maps. Only the remaining words need BPE merges
at encoding time. Both paths produce the same ids, which match those of the `tokenizers` library.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.llm.byte_pairs import Vocabulary
from hitledger.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    chunk_slices,
    chunks,
    list_array,
    map_texts,
    sanitized_text,
    expand_ranges,
)
from hitledger.llm.transducer import Transducer, compile_transducer
from hitledger.sources.scratch import materialize, new_folder
from hitledger.sources.storage import StoredPath

_MAX_ENTRY_BYTES = 48
# Below this frequency, compiling a word costs more than merging it on every occurrence.
_MIN_ENTRY_FREQUENCY = 16
_MAX_BUFFERED_COUNTS = 500_000


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids sorted by word index, and each word's offsets into them."""
    return ids[np.argsort(word_indices, kind="stable")].astype(
        np.int32
    ), lengths_to_offsets(np.bincount(word_indices, minlength=n_words))


def compile_lexicon(vocabulary: Vocabulary, words: list[str]) -> bytes:
    """Compile `words` and the special tokens into a serialized transducer, the only source of special token ids."""
    ids, offsets = _group_ids_by_word(
        *vocabulary.merge(
            TextBatch(pa.array(words, pa.string())), np.arange(len(words))
        ),
        len(words),
    )
    entries = dict(
        zip(map(str.encode, words), map(tuple, list_array(ids, offsets).to_pylist()))
    )
    return compile_transducer(
        entries
        | {token.encode(): (id_,) for token, id_ in vocabulary.special_ids.items()}
    )


def encode_texts(
    texts: TextBatch, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Return each text's token ids. Distinct words are looked up once in the lexicon, falling back to BPE merges."""
    words, text_offsets = vocabulary.split(texts)
    dict_encoded = words.dictionary_encode()
    unique_words = TextBatch(dict_encoded.dictionary)
    word_indices = dict_encoded.indices.to_numpy()
    in_lexicon, *lexicon_hits = lexicon.translate(unique_words)
    merged = vocabulary.merge(unique_words, np.flatnonzero(~in_lexicon))
    ids, offsets = _group_ids_by_word(
        *np.concatenate([lexicon_hits, merged], axis=1), len(unique_words)
    )
    lengths = np.diff(offsets).take(word_indices)
    return list_array(
        ids[expand_ranges(offsets.take(word_indices), lengths)],
        lengths_to_offsets(lengths)[text_offsets],
    )


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder, holding a vocabulary and the name of a lexicon file distributed to the executors."""

    vocabulary: Vocabulary
    lexicon_file: str

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.open(SparkFiles.get(self.lexicon_file))

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_texts(texts, self.vocabulary, self._lexicon)


def _count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each `word` in the corpus with its frequency, `uses`. Tasks pre-aggregate counts before the shuffle."""

    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(buffer)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table(
            {"word": totals["values"].cast(pa.string()), "uses": totals["counts_sum"]}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for texts in chunks(batch["text"]):
                buffer.append(
                    pa.RecordBatch.from_struct_array(
                        vocabulary.split(texts)[0].value_counts()
                    )
                )
                if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                    yield from aggregate_counts(buffer)
                    buffer = []
        if buffer:
            yield from aggregate_counts(buffer)

    counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "word string, uses long"
    )
    return counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _get_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> list[str]:
    is_eligible = (
        f"uses >= {_MIN_ENTRY_FREQUENCY} AND octet_length(word) <= {_MAX_ENTRY_BYTES}"
    )
    counts = materialize(_count_words(docs, vocabulary).filter(is_eligible))
    # Find the cutoff frequency first, so that each task does not have to send a full top-k list.
    histogram = (
        counts.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(max_words)
        .toArrow()
    )
    top_frequencies = histogram["uses"].to_numpy()[
        lengths_to_offsets(histogram["count"].to_numpy())[:-1] < max_words
    ]
    if not len(top_frequencies):
        return []
    top_words = (
        counts.filter(F.col("uses") >= int(top_frequencies[-1]))
        .orderBy(F.desc("uses"), "word")
        .limit(max_words)
    )
    return top_words.toArrow()["word"].to_pylist()


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Store a file in the shared folder, from where present and future executors fetch it, and return its name."""
    file = StoredPath(spark, f"{new_folder(spark, 'lexicon')}.bin")
    file.create(content)
    spark.sparkContext.addFile(file.uri())
    return str(file).rpartition("/")[2]


def build_encoder(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 200_000
) -> Encoder:
    """Build an encoder whose lexicon holds the special tokens and up to `lexicon_words` frequent words from `docs`.

    It can encode any corpus within the same Spark application: the lexicon affects only performance.
    """
    lexicon = compile_lexicon(
        vocabulary, _get_frequent_words(docs, vocabulary, lexicon_words)
    )
    return Encoder(vocabulary, _distribute_file(docs.sparkSession, lexicon))


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, without a shuffle. Special tokens are encoded but never added.

    Null and empty texts have no ids, and long texts are not truncated. Duplicate rows and null document ids
    get no special handling, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(docs, lambda texts: [encoder.encode(texts)], "ids array<int>")


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(pc.list_value_length(batch["ids"])):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": vocabulary.spell(batch["ids"][chunk]),
                    }
                )

    sequences = encoded_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return sequences.mapInArrow(decode_batches, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the result of `encode` plus the `decoded` text, computed in a single pass through the Python worker."""

    def round_trip(texts: TextBatch) -> tuple[pa.ListArray, list[str]]:
        ids = encoder.encode(texts)
        return ids, encoder.vocabulary.spell(ids)

    return map_texts(docs, round_trip, "ids array<int>, decoded string")


def encode_and_verify(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the result of `encode` plus `lossless`, which is true if the ids decode to the original text."""

    def verify_round_trip(texts: TextBatch) -> tuple[pa.ListArray, pa.BooleanArray]:
        ids = encoder.encode(texts)
        return ids, pc.equal(
            pa.array(encoder.vocabulary.spell(ids), pa.large_string()), texts.strings
        )

    return map_texts(docs, verify_round_trip, "ids array<int>, lossless boolean")
