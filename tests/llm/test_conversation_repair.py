"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from stallkeeper.llm.conversation_repair import (
    METRIC_COLUMNS,
    EditCosts,
    repair_conversations,
)
from stallkeeper.llm.queries import repaired_conversations
from tests.llm.conversations import repair_by_brute_force
from tests.llm.corpus import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def merge_parts(parts_df) -> dict:
    """Merge each conversation's parts into a single result, keyed by conv_id."""
    merged = {}
    for part in parts_df.orderBy("part").toArrow().to_pylist():
        part["messages"] = [
            (message["role"], message["text"]) for message in part["messages"]
        ]
        total = merged.setdefault(
            part["conv_id"],
            dict.fromkeys(METRIC_COLUMNS, 0) | {"audit": "", "messages": []},
        )
        for name in total:
            total[name] += part[name]
    return merged


def run_repair(spark, conversations: dict, **options) -> dict:
    rows = [
        (conv_id, *row)
        for conv_id, turns in conversations.items()
        for row in reversed(turns)
    ]
    return merge_parts(
        repair_conversations(make_df(spark, TURNS_SCHEMA, rows), **options)
    )


def random_conversation(seed: int, length: int) -> list:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", "admin"]
    texts = [
        "",
        " \n",
        "Again.",
        "Cut off {}",
        "Fine {}.",
        "Is it {}? \t",
        "Yes {}!",
        "Odd space {}.\u00a0",
    ]
    turn_numbers = sorted(rng.sample(range(2 * length), length))
    return [
        (turn, rng.choice(roles), rng.choice(texts).format(turn))
        for turn in turn_numbers
    ]


def test_all_conversations_up_to_three_turns_match_brute_force(spark):
    turn_types = list(
        product(["system", "user", "assistant", "tool"], ["Fine {}.", "Cut {}", ""])
    )
    cases = [
        case for length in (1, 2, 3) for case in product(turn_types, repeat=length)
    ]
    inputs = {
        i: [(n, role, text.format(n)) for n, (role, text) in enumerate(case)]
        for i, case in enumerate(cases)
    }
    assert run_repair(spark, inputs) == {
        i: repair_by_brute_force(rows) for i, rows in inputs.items()
    }


@pytest.mark.parametrize("turns_per_part", [512, 3])
def test_long_conversations_match_brute_force_for_any_part_size(
    spark, large_data_plans, turns_per_part
):
    inputs = {seed: random_conversation(seed, 1 + seed % 14) for seed in range(200)} | {
        None: random_conversation(0, 40)
    }
    expected = {
        conv_id: repair_by_brute_force(rows) for conv_id, rows in inputs.items()
    }
    assert run_repair(spark, inputs, turns_per_part=turns_per_part) == expected


def test_skewed_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(3000)
        if turn != 1700
    ]
    parts_df = repair_conversations(
        make_df(spark, TURNS_SCHEMA, rows + [rows[0]] * 2000)
    ).cache()
    assert parts_df.selectExpr("max(size(messages))").first()[0] <= 513
    assert (
        merge_parts(parts_df)[1]["audit"]
        == "K" + "D" * 2000 + "K" * 1699 + "I" + "K" * 1299
    )


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (None, "user", long_text),
        (4, "assistant", "A."),
        (4, "assistant", "B."),
        (4, "assistant", "B."),
    ]
    actual = run_repair(spark, {1: [*rows, (7, None, "Who?"), (8, "user", None)]})[1]
    assert actual == repair_by_brute_force([*rows, (7, "", "Who?"), (8, "user", "")])
    assert (actual["gaps"], actual["audit"], actual["cost"]) == (2, "KKRDRD", 14)


def test_edit_costs_determine_selected_edits(spark):
    inputs = {1: [(0, "user", "One."), (1, "user", "Two."), (2, "assistant", "Three.")]}
    assert run_repair(spark, inputs)[1]["audit"] == "KIKK"
    assert run_repair(spark, inputs, costs=EditCosts(delete=1))[1]["audit"] == "DKK"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_handles_empty_input_and_conflicting_column_names(spark):
    schema = f"{TURNS_SCHEMA}, conv string, part string, position int, audit int"
    assert repair_conversations(make_df(spark, schema, [])).count() == 0
    turns_df = make_df(spark, schema, [(1, 0, "user", "Hi.", "a", "b", 5, 6)])
    assert merge_parts(repair_conversations(turns_df))[1]["audit"] == "KI"


def test_repaired_sample_conversations_have_valid_role_order(spark, sample_corpus):
    initials_expr = (
        "array_join(transform(messages, message -> left(message.role, 1)), '')"
    )
    repaired_df = repaired_conversations(spark, sample_corpus)
    assert (
        repaired_df.filter(f"{initials_expr} RLIKE '^(s?(ua)+)?$'").count()
        == repaired_df.count()
        > 0
    )
