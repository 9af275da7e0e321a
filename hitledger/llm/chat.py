"""Convert conversations into training examples: one per assistant reply, with all earlier turns as context.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent
delimiter injection, a backslash is inserted after each `<` that precedes `|` or a backslash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.operators.windows import repartition_for_explode

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ROLE_LINE_BREAK = "<|line_break|>"
_EXAMPLES_PER_BATCH = 16


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Escape the text so that it contains no `<|`."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return _replace(text, "<\\", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(body: Column) -> Column:
        parts = F.split(body, "\n", 2)
        role = unescape(_replace(parts[0], _ROLE_LINE_BREAK, "\n"))
        return F.struct(
            role.alias("role"), unescape(_replace(parts[1], TURN_END, "")).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def loss_masked_text() -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _turn_header(role: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), _replace(escape(role), "\n", _ROLE_LINE_BREAK), F.lit("\n")
    )


def _build_transcripts(
    turns: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Aggregate each conversation into `rendered` turns, their `total`, and 1-based `replies` and example `ends`."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(
            _turn_header(turn.role), escape(turn.text), F.lit(TURN_END)
        ),
    )
    replies = F.array_compact(
        F.transform(
            "turns", lambda turn, index: F.when(turn.role == reply_role, index + 1)
        )
    )
    example_ends = (
        F.array_union("replies", F.array("total"))
        if keep_unanswered
        else F.col("replies")
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            rendered.alias("rendered"),
            F.size("turns").alias("total"),
            replies.alias("replies"),
        )
        .withColumn("ends", example_ends)
    )


def _split_into_batches(transcripts: DataFrame) -> DataFrame:
    """Split transcripts into small batches of `ends` and repartition them. Each batch keeps only the turns it needs."""
    batch_starts = F.expr(f"explode(sequence(1, size(ends), {_EXAMPLES_PER_BATCH}))")
    batches = (
        transcripts.withColumn("batch", batch_starts)
        .withColumn("ends", F.slice("ends", F.col("batch"), _EXAMPLES_PER_BATCH))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("ends")))
        .withColumn("replies", F.array_intersect("replies", "ends"))
    )
    return repartition_for_explode(batches, "conv_id", "batch").drop("batch")


def build_training_examples(
    turns: DataFrame, reply_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build training examples from conversation rows with `conv_id`, `turn`, `role` and `text` columns.

    An example's `text` holds the first `n_turns` turns of `conv_id`, and `complete` is true if that is all
    of them. Only the code points from `loss_start` up to `loss_end`, the text of the last turn, contribute
    to the loss. With `keep_unanswered`, a conversation that does not end in a reply gets an extra
    example, with all turns and an empty loss mask, so that no turn is dropped.

    A conversation must fit in a single row, as its last example does. The total size of its examples is
    quadratic in its length, so conversations with many examples are repartitioned in small batches
    and flagged as `scattered`. The others stay partitioned by `conv_id`.

    A null role or text is treated as empty, and long values are not truncated. Turns are ordered by number,
    nulls last, then by role and text; a duplicate row counts as another turn. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    transcripts = _build_transcripts(turns, reply_role, keep_unanswered)
    is_long = F.size("ends") > _EXAMPLES_PER_BATCH
    unbatched = transcripts.filter(~is_long).withColumn("scattered", F.lit(False))
    batches = unbatched.union(
        _split_into_batches(transcripts.filter(is_long)).withColumn(
            "scattered", F.lit(True)
        )
    )
    examples = batches.withColumn("n_turns", F.explode("ends")).select(
        "conv_id",
        "scattered",
        "n_turns",
        F.expr("n_turns = total").alias("complete"),
        F.expr("array_join(slice(rendered, 1, n_turns), '')").alias("text"),
        F.expr(
            "IF(array_contains(replies, n_turns), length(rendered[n_turns - 1]), NULL)"
        ).alias("reply_length"),
    )
    loss_end = F.length("text") - len(TURN_END)
    loss_start = (
        F.length("text")
        - F.col("reply_length")
        + F.length(_turn_header(F.lit(reply_role)))
    )
    loss_mask = {"loss_start": F.coalesce(loss_start, loss_end), "loss_end": loss_end}
    return examples.withColumns(loss_mask).drop("reply_length")
