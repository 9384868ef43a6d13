"""Convert conversations to training examples using only built-in Spark functions.

Each turn is serialized as `<turn>role<text>content</turn>` followed by a newline. Within roles and
content, the `<` of these three delimiters is escaped as `&lt;`, and an `&` that could be mistaken
for an escape sequence as `&amp;`. This prevents delimiter injection and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.frames import named

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
    examples_per_task: int = 32,
) -> DataFrame:
    """Build one example per reply from the conversation prefix, with only that reply trainable.

    `columns` names the conversation ID, turn position, role and text columns. The output has
    `conv_id`, `example` (zero-based), `n_turns`, `text`, and the loss mask as zero-based code point
    offsets [`loss_start`, `loss_end`). The example containing the full conversation is marked
    `complete`. If the last turn is not a reply, this is an extra example that is not `trainable`.

    Null roles and texts are treated as empty. Null positions sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns. Rows with a null conversation ID
    form one conversation. Other columns are ignored, and empty input produces empty output.

    Nothing is truncated, so each conversation must fit in a single string. Output size is quadratic
    in conversation length, so conversations with more than `examples_per_task` examples are
    repartitioned across tasks and marked `spread`. The remaining examples can be grouped by
    `conv_id` without another shuffle.
    """
    conversations = _render_conversations(turns, trained_role, columns)
    fits_one_task = F.size("cuts") <= examples_per_task
    chunk_starts = F.sequence(F.lit(0), F.size("cuts") - 1, F.lit(examples_per_task))
    chunked_df = (
        conversations.filter(~fits_one_task)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", F.col("first") + 1, examples_per_task))
        .withColumn("text", F.expr("left(text, element_at(cuts, -1).reach)"))
        .repartition("thread", "first")
    )
    small_df = conversations.filter(fits_one_task).withColumns(
        {"first": F.lit(0), "spread": F.lit(False)}
    )
    combined_df = small_df.unionByName(chunked_df.withColumn("spread", F.lit(True)))
    return combined_df.select(
        "*", F.posexplode("cuts").alias("number", "cut")
    ).selectExpr(
        "thread AS conv_id",
        "first + number AS example",
        "cut.n_turns",
        "left(text, cut.reach) AS text",
        f"cut.reach - {len(_CLOSE)} - cut.masked AS loss_start",
        f"cut.reach - {len(_CLOSE)} AS loss_end",
        "cut.trainable",
        "cut.complete",
        "spread",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of structs with the unescaped `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), _TEXT)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def masked_text(text: Column, start: Column, end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(F.substr(text, start + 1, end - start))


def _render_conversations(
    turns: DataFrame, trained_role: str, columns: tuple[str, ...]
) -> DataFrame:
    """Serialize each conversation into `text` and collect its example boundaries in `cuts`."""
    conv_id, position, *string_cols = map(named, columns)
    string_cols = (
        F.coalesce(column.cast("string"), F.lit("")) for column in string_cols
    )
    normalized_df = turns.select(conv_id, position, *string_cols).toDF(
        "thread", "turn", "role", "text"
    )
    turn_window = Window.partitionBy("thread").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    escaped_role = _escape(F.col("role"))
    escaped_text = _escape(F.col("text"))
    trainable = F.col("role") == trained_role
    rendered_turn = F.concat(
        F.lit(_OPEN), escaped_role, F.lit(_TEXT), "said", F.lit(_CLOSE)
    )
    numbered_df = normalized_df.select(
        "*",
        F.row_number().over(turn_window).alias("n_turns"),
        F.lead("role").over(turn_window).isNull().alias("complete"),
    )
    cumulative_window = Window.partitionBy("thread").orderBy("n_turns")
    rendered_df = (
        numbered_df.withColumn("said", escaped_text)
        .withColumn("written", rendered_turn)
        .withColumn(
            "reach", F.sum(F.length("written")).over(cumulative_window).cast("int")
        )
    )
    mask_length = F.when(trainable, F.length("said")).otherwise(0).alias("masked")
    boundary = F.struct(
        "reach", "n_turns", mask_length, trainable.alias("trainable"), "complete"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))
    return rendered_df.groupBy("thread").agg(
        F.array_join(sorted_turns.written, "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(trainable | F.col("complete"), boundary))
        ).alias("cuts"),
    )


def _escape(text: Column) -> Column:
    amp_escaped = F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
    return F.regexp_replace(amp_escaped, "<(?=/?turn>|text>)", "&lt;")


def _unescape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )
