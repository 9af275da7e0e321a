"""Text and row keys, and skew-resistant helpers for joining decisions back to documents."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decisions are keyed by id and text hash to distinguish documents with a null or duplicate id.
ROW_KEY = ("doc_id", "text_hash")

_SALT_BUCKETS = 64
_MAX_BROADCAST_KEYS = 500_000


def text_hash(text_col: str = "text") -> Column:
    """Compute the `text_hash` column of `ROW_KEY`."""
    return F.xxhash64(text_col).alias("text_hash")


def hash128(*cols: Column | str) -> Column:
    """Return a struct of two 64-bit hashes, wide enough to make collisions negligible across trillions of values."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def salt(*cols: Column | str) -> Column:
    """Return a `salt` column that distributes the rows of a key across buckets by hashing `cols`."""
    return F.pmod(F.xxhash64(*cols), F.lit(_SALT_BUCKETS)).cast("int").alias("salt")


def salt_bitmap() -> Column:
    """Aggregate a group's `salt` values into a `salts` bitmap."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group once per `salt` in its `salts` bitmap, for joining back on key and salt.

    This spreads a hot key across many tasks without replicating keys that have a single row.
    """
    used_salts = F.expr(
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    return groups.withColumn("salt", F.explode(used_salts)).drop("salts")


def _join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("decision.doc_id"))
    same_text = text_hash("doc.text") == F.col("decision.text_hash")
    return docs.alias("doc").join(decisions.alias("decision"), same_id & same_text, how)


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join documents (`doc`) to decisions (`decision`) on `ROW_KEY`, using a hash join to avoid sorting texts."""
    return _join_decisions(docs, decisions.hint("shuffle_hash"), "left")


def document_columns(docs: DataFrame, overrides: Mapping[str, Column]) -> list[Column]:
    """Return the columns of `docs` to select from a `with_decisions` result, applying `overrides` by name."""
    return [
        overrides.get(name, F.col(f"doc.`{name.replace('`', '``')}`")).alias(name)
        for name in docs.columns
    ]


def _keys_with_join_hint(keys_df: DataFrame) -> DataFrame:
    keys = keys_df.select(*ROW_KEY)
    return keys.hint(
        "broadcast" if keys.count() <= _MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `docs` on `ROW_KEY` with a materialized `keys_df`, which is counted and broadcast only if small."""
    return _join_decisions(docs, _keys_with_join_hint(keys_df), "anti")


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is in `keys_df`. This is the complement of `without`."""
    return _join_decisions(docs, _keys_with_join_hint(keys_df), "semi")
