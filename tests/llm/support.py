"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sort_rows

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "12 345", "É ß İ 日本語 😀", "a\x00b\rc d e"]

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = """block component_id context decision doc fingerprint high ids keep key label lang_pred lines
    n_dropped n_lines n_words node place position rank removed salt score shingle slice spans stays text_hash
    width words a.b a`b""".split()


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate the given and edge-case texts, then duplicate the first row and add the second text with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1])]


def collect_documents(df: DataFrame) -> list[tuple]:
    """Collect sorted (doc_id, text) rows, asserting that the extra columns from `make_corpus_df` are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    collected = df.collect()
    assert all(set(row[2:]) == {"extra"} for row in collected)
    return sort_rows(row[:2] for row in collected)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko mi ren sul da fe pon li gu"
) -> str:
    """Generate random pseudo-words in ten-word sentences."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        f"{word}." if index % 10 == 9 else word for index, word in enumerate(words)
    )


def reference_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
