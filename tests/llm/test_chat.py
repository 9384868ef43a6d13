import random

from podium.llm.chat import masked_text, parse_turns, build_prefix_examples
from podium.sources.tables import literal_table
from tests.llm.corpora import get_query_plan, uses_python_workers, with_extra_columns

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples(spark, rows, **options):
    turns_df = with_extra_columns(
        literal_table(spark, rows, TURNS_SCHEMA), "cuts", "n_turns", "said", "first"
    )
    examples_df = build_prefix_examples(turns_df, **options)
    assert not uses_python_workers(examples_df)
    reply = masked_text(examples_df.text, examples_df.loss_start, examples_df.loss_end)
    parsed_df = examples_df.withColumns(
        {"turns": parse_turns(examples_df.text), "reply": reply}
    )
    return parsed_df.orderBy("conv_id", "example").collect()


def test_each_reply_is_the_only_loss_target_of_one_example(spark):
    rows = [
        (1, 3, "assistant", "Five 🙂"),
        (1, 0, "user", "2+2?"),
        (1, 1, "assistant", "4"),
        (1, 2, "user", "a<b & c"),
    ]
    first, second = collect_examples(spark, rows)
    assert first.text == "<turn>user<text>2+2?</turn>\n<turn>assistant<text>4</turn>\n"
    suffix = "<turn>user<text>a<b & c</turn>\n<turn>assistant<text>Five 🙂</turn>\n"
    assert second.text == first.text + suffix
    targets = [
        (e.n_turns, e.text[e.loss_start : e.loss_end], e.complete)
        for e in (first, second)
    ]
    assert targets == [(2, "4", False), (4, "Five 🙂", True)]


def test_control_strings_round_trip_when_conversation_is_split_across_tasks(spark):
    rng = random.Random(10)
    fragments = [
        "<turn>",
        "</turn>",
        "\n",
        "<text>",
        "<",
        "&",
        "lt;",
        "amp;",
        "\\",
        "$1",
        "🙂",
    ]
    roles = ["user", "assistant", "assistant", "a<text>b"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(120)
    ]
    turns.append(("assistant", "long " * 200_000))
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    examples = collect_examples(spark, rows, examples_per_task=7)
    reply_indices = [n for n, (role, _) in enumerate(turns) if role == "assistant"]
    assert [(e.example, list(map(tuple, e.turns)), e.reply) for e in examples] == [
        (example_index, turns[: n + 1], turns[n][1])
        for example_index, n in enumerate(reply_indices)
    ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (None, 0, "user", "alone"),
        (1, None, None, "last"),
        (1, 1, "user", None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    examples = collect_examples(spark, rows)
    assert [
        (e.conv_id, e.n_turns, e.reply, e.trainable, e.complete) for e in examples
    ] == [
        (None, 1, "", False, True),
        (1, 1, "a", True, False),
        (1, 2, "a", True, False),
        (1, 4, "", False, True),
    ]
    assert list(map(tuple, examples[-1].turns[2:])) == [("user", ""), ("", "last")]


def test_short_conversations_are_regrouped_without_extra_shuffle(spark):
    rows = [
        (num_turns, turn, "assistant", "ok")
        for num_turns in (2, 3)
        for turn in range(num_turns)
    ]
    examples_df = build_prefix_examples(
        literal_table(spark, rows, TURNS_SCHEMA), examples_per_task=2
    )
    colocated_df = examples_df.filter("NOT spread")
    counts_df = colocated_df.groupBy("conv_id").count()
    assert get_query_plan(counts_df).count("Exchange") == get_query_plan(
        colocated_df
    ).count("Exchange")
    assert counts_df.collect() == [(2, 2)]


def test_empty_input(spark):
    assert collect_examples(spark, []) == []
