"""Predefined queries that run the corpus operators on a directory of Parquet tables.

* `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`.
* `labels`: `quality` (0 or 1) for a subset of documents.
* `benchmark`: the `item_id` and `text` of evaluation items.
* `embeddings`: `vec_id`, `embedding`, `label`.

Reports contain digests instead of texts and ids, so that two runs can be compared cheaply. Queries that can
be expressed in SQL have a DuckDB reference implementation in a `*_SQL` constant, which the tests compare against.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.llm import bpe, chat, language, line_dedup, pii, quality
from hitledger.llm.byte_pairs import Vocabulary
from hitledger.llm.decontamination import find_contamination
from hitledger.llm.embedding_dedup import find_embedding_duplicates
from hitledger.llm.keys import with_decisions
from hitledger.llm.pii_examples import generate_synthetic_examples
from hitledger.llm.pii_patterns import PATTERN_KINDS
from hitledger.llm.simhash import find_near_duplicates
from hitledger.llm.span_dedup import drop_repeated_spans

GOOD_QUALITY_THRESHOLD = 0.3

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_PASSAGES_SQL = "[array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(
        docs, bpe.build_encoder(docs, load_default_vocabulary())
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _digest("decoded").alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine similarity >= 0.98), component id and keep flag."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


EMBEDDING_GROUPS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
    ), reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matching benchmark items for each document."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(
            F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
    windows AS (SELECT item_id, unnest({_PASSAGES_SQL}) AS passage FROM items),
    stretches AS (
        SELECT doc_id, width, unnest({_PASSAGES_SQL}) AS passage, unnest(range(len(words) - width + 1)) AS start
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
        FROM (SELECT *, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (passage))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""


def _digest_examples(examples: DataFrame) -> DataFrame:
    parsed_turns = chat.parse_turns(F.col("text"))
    lines = F.transform(
        parsed_turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_examples = examples.select(
        "conv_id",
        F.struct("n_turns", chat.loss_masked_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("complete"), lines).alias("lines"),
    )
    transcript = F.when(F.col("lines").isNotNull(), F.array_join("lines", ""))
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("lines")).cast("long").alias("n_turns"),
        F.max(_digest(transcript)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        _digest("trained").alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss-masked text, computed only from its training examples."""
    examples = chat.build_training_examples(turns, keep_unanswered=True)
    # Aggregate the two subsets separately to avoid reshuffling examples that are already co-located.
    return _digest_examples(examples.filter("NOT scattered")).union(
        _digest_examples(examples.filter("scattered"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed ranges."""
    deduplicated = drop_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        (F.col("removed_chars") > 0).alias("has_repeats"),
        "removed_chars",
        "removed",
        "text",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per PII pattern, a digest of those matches, and all detected spans."""

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    detections = pii.detect_pii(
        read_table(spark, data_dir, "documents"),
        pii.train_pii_model(generate_synthetic_examples(spark)),
    )
    count_exprs = (
        f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    )
    return detections.select(
        "doc_id",
        *map(F.expr, count_exprs),
        _digest(format_spans("pattern_spans")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by 3+ documents and return per-document line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_text = F.coalesce(
        line_dedup.apply_keep_bitmap(F.col("text"), F.col("keep")), F.lit("")
    )
    docs_with_bitmaps = with_decisions(
        docs, line_dedup.build_keep_bitmaps(docs, min_chars=20, min_docs=3)
    )
    return docs_with_bitmaps.select(
        "doc.doc_id", "n_lines", "n_dropped", _digest(kept_text).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
    ), judged AS (
        SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
        FROM (SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines)
        WINDOW same AS (PARTITION BY key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
        sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its component id at Hamming distance <= 2."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence, holding out a quarter of them for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
