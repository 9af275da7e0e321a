"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`benchmark` tables. Every stage except the last preserves its input columns. See each operator for how
it handles null, empty, very long and duplicate rows. An empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.llm import bpe, decontamination, language, line_dedup, simhash
from hitledger.llm.queries import load_default_vocabulary, read_table
from hitledger.session import build_session
from hitledger.sources.scratch import fingerprint_files, materialize_once, new_folder
from hitledger.sources.storage import StoredPath


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or that a language ID model trained on `documents` cannot classify."""
    return language.filter_by_language(
        docs, language.train_language_model(read_table(spark, sf_dir, "documents"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last, and recompute `n_chars`."""
    deduped_df = line_dedup.drop_repeated_lines(docs, min_chars=20, min_docs=3)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most two."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `ids`, `n_tokens` and `lossless` (whether the ids decode to its text)."""
    encoded_df = bpe.encode_and_verify(
        docs, bpe.build_encoder(docs, load_default_vocabulary())
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Outputs are checkpointed under `progress`, which defaults to a new shared scratch directory. Rerunning
    with the same `progress` resumes after the last completed stage, unless the input files have
    changed. Use a new directory after changing the stages or the vocabulary.
    """
    input_fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    )
    checkpoint_dir = f"{progress or new_folder(spark, 'pipeline')}/{input_fingerprint}"
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize_once(
            spark,
            f"{checkpoint_dir}/{stage_number}-{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder for the token ids, which must not exist yet"
    )
    parser.add_argument(
        "--progress",
        help="a folder for the stages' results; give it again to resume a failed run",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if StoredPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already.")
    run(spark, args.tables, args.progress).write.parquet(args.output)


if __name__ == "__main__":
    main()
