"""Test expanding conversations into training examples and parsing them back. All turns are synthetic."""

import hashlib
import itertools

from pyspark.sql import functions as F

from hitledger.llm import chat, queries
from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, rows


def make_turns_df(spark, records):
    df = spark.createDataFrame(
        records, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df.withColumn("turns", F.lit(0)).repartition(3))


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Héllo"),
        ("user", "2+2?"),
        ("assistant", "4"),
    ]
    turns_df = make_turns_df(
        spark,
        [(1, n, *turn) for n, turn in enumerate([*turns, ("user", "Bye")])]
        + [(2, 0, "user", "?")],
    )
    first, second = chat.build_training_examples(turns_df).orderBy("n_turns").collect()
    assert first.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns[:3]
    )
    assert second.text.startswith(first.text) and (second.n_turns, second.complete) == (
        5,
        False,
    )
    assert [
        example.text[example.loss_start : example.loss_end]
        for example in (first, second)
    ] == ["Héllo", "4"]

    complete_df = chat.build_training_examples(turns_df, keep_unanswered=True).filter(
        "complete"
    )
    assert rows(complete_df.select("conv_id", "n_turns", chat.loss_masked_text())) == [
        (1, 6, ""),
        (2, 1, ""),
    ]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant",
        "<|line_break|>",
        "",
    ]
    payloads = ["".join(parts) for parts in itertools.product(fragments, repeat=3)]
    conversations = [
        [{"role": text, "text": text}, {"role": "assistant", "text": text}]
        for text in payloads
    ]
    turns_df = make_turns_df(
        spark,
        [
            (n, index, *turn.values())
            for n, turns in enumerate(conversations)
            for index, turn in enumerate(turns)
        ],
    )
    parsed_df = chat.build_training_examples(turns_df).select(
        "conv_id", chat.parse_turns(F.col("text")), chat.loss_masked_text()
    )
    assert rows(parsed_df) == sort_rows(zip(itertools.count(), conversations, payloads))


def test_digests_of_edge_case_and_long_conversations(spark):
    conversations = {
        1: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, "user", "z"),
        ],
        2: [(n, ("user", "assistant")[n % 2], f"turn {n} é") for n in range(150)],
        3: [(5, "assistant", None), (9, "assistant", "long " * 300_000)],
        None: [(0, "user", "")],
    }

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
    )
    result_df = queries.conversation_digests(turns_df).drop("formatted_chars")
    assert rows(result_df) == sort_rows(
        itertools.starmap(build_expected_row, conversations.items())
    )


def test_long_conversation_examples_span_multiple_partitions(spark):
    examples_df = chat.build_training_examples(
        make_turns_df(spark, [(1, n, "assistant", "ok") for n in range(400)])
    )
    assert len(rows(examples_df.groupBy(F.spark_partition_id()).count())) > 1


def test_short_conversation_examples_are_grouped_without_extra_shuffle(spark, capsys):
    examples_df = chat.build_training_examples(
        make_turns_df(spark, [(n % 5, n, "assistant", "ok") for n in range(20)])
    )
    counts_df = examples_df.filter("NOT scattered").groupBy("conv_id").count()
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert rows(counts_df) == [(conv_id, 4) for conv_id in range(5)]


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.conversation_digests(make_turns_df(spark, []))) == []
