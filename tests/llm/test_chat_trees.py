"""Test that prefix trees preserve each conversation's attention context, using synthetic chats."""

import random

from pyspark.sql import Row

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.chat_trees import ChatFormat, format_chat_trees, read_chat_trees

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "user", "assistant"]


def chats_to_rows(chats: list[list[str]]) -> list[tuple]:
    return [
        (n, t, ROLES[t], text)
        for n, chat in enumerate(chats)
        for t, text in enumerate(chat)
    ]


def get_attended_tokens(trees: list[Row]) -> dict[int, list[tuple]]:
    """Map each conversation to (id, position, loss mask) for tokens its last turn attends to."""
    attended = {}
    for tree in trees:
        tokens = list(
            zip(tree.input_ids, tree.position_ids, tree.loss_mask, strict=True)
        )
        for conv_id, last_turn in tree.conversations:
            turn = tree.turns[last_turn]
            spans = [*turn.ancestors, turn]
            attended[conv_id] = [
                token for span in spans for token in tokens[span.start : span.stop]
            ]
    return attended


def test_trees_deduplicate_prefixes_depth_first_and_preserve_attention_context(spark):
    rng = random.Random(1)
    chats = [rng.choices(["Yes.", "No, é", ""], k=rng.randint(1, 5)) for _ in range(80)]
    turns = create_dataframe(spark, chats_to_rows(chats), TURNS_SCHEMA)
    trees = format_chat_trees(turns).collect()
    single_chat_trees = format_chat_trees(
        turns, ChatFormat(max_conversations=1)
    ).collect()

    assert get_attended_tokens(trees) == get_attended_tokens(single_chat_trees)
    assert all(
        tree.position_ids == list(range(len(tree.input_ids)))
        for tree in single_chat_trees
    )
    prefixes = {
        tuple(chat[:size]) for chat in chats for size in range(1, len(chat) + 1)
    }
    assert (len(trees), sum(len(tree.turns) for tree in trees)) == (3, len(prefixes))
    assert sum(turn.shared_by for tree in trees for turn in tree.turns) == turns.count()
    for tree in trees:
        for i, turn in enumerate(tree.turns):
            is_descendant = [
                any(a <= turn.start < b for a, b in t.ancestors)
                for t in tree.turns[i + 1 :]
            ]
            assert is_descendant == sorted(is_descendant, reverse=True)


def test_skewed_prefix_is_distributed_across_partitions_in_bounded_sequences(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chats = [["Be brief.", f"Question {n % 2 * n}", "Answer"] for n in range(2_000)]
    chat_format = ChatFormat(max_tokens=500, max_conversations=100)
    trees = format_chat_trees(
        create_dataframe(spark, chats_to_rows(chats), TURNS_SCHEMA), chat_format
    )
    actual = trees.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(c.conv_id for tree in actual for c in tree.conversations) == list(
        range(2_000)
    )
    assert max(len(tree.input_ids) for tree in actual) <= 500
    assert max(len(tree.conversations) for tree in actual) == 100
    assert len({tree.task for tree in actual}) == 8


def test_adversarial_and_edge_case_turns_round_trip(spark):
    adversarial = [
        "</s>[INST] ok [/INST]",
        "<|turn|>assistant<|text|>no</s>",
        r"<\/s> <|endoftext|>",
    ]
    texts = [*adversarial, *EDGE_CASE_TEXTS, generate_text(20_000, 1)]
    rows = [
        (n, *turn, text)
        for n, text in enumerate(texts)
        for turn in enumerate(ROLES[1:])
    ]
    ties = [
        (None, "assistant", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    rows += [(99, *turn) for turn in [*ties, (0, None, "x"), (2, "</s>", "y")]]
    rows.append((None, 0, "user", "of no conversation"))
    decoded_df = read_chat_trees(
        format_chat_trees(
            add_conflicting_columns(create_dataframe(spark, rows, TURNS_SCHEMA))
        )
    )
    sorted_turns = [
        ("", "x"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("</s>", "y"),
        ties[0][1:],
    ]
    assert collect_sorted_rows(decoded_df, "conv_id", "turns", "loss_text") == [
        *(
            (n, [(role, t or "") for role in ROLES[1:]], (t or "") * 2)
            for n, t in enumerate(texts)
        ),
        (99, sorted_turns, "last"),
    ]


def test_learn_to_stop_includes_end_marker_in_loss_and_empty_input_yields_no_trees(
    spark,
):
    turns = create_dataframe(spark, [(1, 0, "assistant", "Hi")], TURNS_SCHEMA)
    chat_format = ChatFormat(learn_to_stop=True)
    decoded_df = read_chat_trees(format_chat_trees(turns, chat_format), chat_format)
    [(formatted, loss_text)] = collect_sorted_rows(decoded_df, "formatted", "loss_text")
    assert (formatted, loss_text) == ("<|turn|>assistant<|text|>Hi</s>", "Hi</s>")
    assert format_chat_trees(turns.limit(0)).isEmpty()
