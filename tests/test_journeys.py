"""Test frequent journey mining against an in-memory PrefixSpan reference implementation."""

import random
from collections import defaultdict
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from hitledger.operators.sequences import find_frequent_subsequences
from hitledger.plans import pages
from hitledger.plans.sql_terms import REQUESTS_CTE
from hitledger.reports import navigation
from hitledger.session import session_settings
from hitledger.sources.scratch import get_shared_folder
from tests.support import sort_rows, make_df, make_record, rows, run_duckdb

VISITS_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT list(path ORDER BY ms, path) AS paths
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ms) AS visit_no
          FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause FROM views))
    GROUP BY user_id, visit_no
"""


def reference_prefix_span(prefix, suffixes, min_support):
    suffixes_by_path = defaultdict(list)
    for suffix in suffixes:
        for path in set(suffix):
            suffixes_by_path[path].append(suffix[suffix.index(path) + 1 :])
    for path, projected_suffixes in suffixes_by_path.items():
        if len(projected_suffixes) >= min_support:
            if prefix:
                yield " ".join([*prefix, path]), len(prefix) + 1, len(
                    projected_suffixes
                )
            yield from reference_prefix_span(
                [*prefix, path], projected_suffixes, min_support
            )


def test_journeys_match_reference_on_sample_data(spark, sample_dir):
    visits = [
        [path for path, _ in groupby(paths)]
        for (paths,) in rows(run_duckdb(sample_dir, VISITS_SQL))
    ]
    expected = sort_rows(reference_prefix_span([], visits, max(10, len(visits) / 200)))
    assert expected and rows(pages.frequent_journeys(spark, sample_dir)) == expected


def test_empty_log_has_no_journeys(spark, empty_dir):
    assert rows(pages.frequent_journeys(spark, empty_dir)) == []


def test_visits_are_not_materialized_per_journey(spark):
    visits = [
        ["/a", "/b", "/c", f"/rare{user}", "/d", "/e", "/f"] for user in range(200)
    ]
    logs = [
        make_record(offset, path, user_id=f"u{user}")
        for user, paths in enumerate(visits)
        for offset, path in enumerate(paths)
    ]
    scratch_dir = Path(get_shared_folder(spark))
    existing_files = set(scratch_dir.rglob("part-*.parquet"))
    assert rows(navigation.frequent_journeys(make_df(spark, logs))) == sort_rows(
        reference_prefix_span([], visits, 10)
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(scratch_dir.rglob("part-*.parquet")) - existing_files
    )
    assert 0 < rows_written < 3 * len(logs)


def test_support_is_summed_across_short_and_long_sequences_without_broadcast_joins(
    spark,
):
    rng = random.Random(1)
    event_pool = [
        (position * 100_000, item) for position in range(-20, 20) for item in "abcd"
    ]
    sequences = [
        rng.sample(event_pool, length) for length in (1, 2, 3, 4, 4, 64, 65, 150)
    ]
    sequences += [[(0, "b"), (0, "a"), (1, "a")], [(0, "a"), (1, "b"), (1, "a")]]
    # This item reaches minimum support only when short and long sequences are counted together.
    for sequence in sequences[-4:]:
        sequence.append((-3_000_000, "x"))
    events = [
        (sequence_id, *event)
        for sequence_id, sequence in enumerate(sequences)
        for event in sequence
    ]
    expected = sort_rows(
        reference_prefix_span(
            [], [[item for _, item in sorted(sequence)] for sequence in sequences], 4
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        patterns_df = find_frequent_subsequences(
            spark.createDataFrame(events, "sequence int, position long, item string"), 4
        )
    assert any(journey.startswith("x") for journey, _, _ in expected)
    assert (
        rows(
            patterns_df.selectExpr(
                "array_join(pattern, ' ')", "size(pattern)", "sequences"
            )
        )
        == expected
    )
