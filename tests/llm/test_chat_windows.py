"""Test chat windows for lossless round trips, token budgets and loss masking. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import length, lit

from hitloom.llm import chat_windows
from hitloom.llm.chat_windows import format_windows, extract_targets, parse_turns
from hitloom.llm.dataset import read_table
from tests.builders import values
from tests.llm.builders import frame, uses_python_workers

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(windows):
    rows = windows.withColumns(
        {"turns": parse_turns("text"), "targets": extract_targets("text", "loss_spans")}
    ).collect()
    return sorted(rows, key=lambda row: (row.conv_id, row.first_turn))


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    messages = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
        ("user", "q3"),
    ]
    turns = frame(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    windows = collect_windows(
        format_windows(turns, budget=40, history_budget=10, text_tokens=lit(6))
    )
    assert [[text for _, text in window.turns] for window in windows] == [
        ["S", "q1", "a1"],
        ["S", "a1", "q2", "a2"],
        ["S", "a2", "q3"],
    ]
    assert [(window.targets, window.n_tokens) for window in windows] == [
        (["a1"], 30),
        (["a2"], 40),
        ([], 30),
    ]
    assert (
        windows[0].text
        == "<s>system<sep>S</s><s>user<sep>q1</s><s>assistant<sep>a1</s>"
    )


def test_random_conversations_round_trip_and_fit_token_budget(spark):
    rng = random.Random(0)
    fragments = [
        *chat_windows.CONTROL_STRINGS,
        "<\\/s>",
        "<\\\\s>",
        "\\",
        "<",
        "/s>",
        "</s",
        "[",
        "\n",
        "😀",
        "$1",
        "plain",
    ]

    def make_random_turn():
        role = rng.choice(["user", "assistant", "assistant", "system", "tool</s>", ""])
        return role, "".join(
            rng.choices(fragments, k=rng.choice([0, 1, 2, 3, 5, 8, 40]))
        )

    conversations = {
        conv_id: [
            make_random_turn() for _ in range(rng.randint(1, 25) if conv_id else 700)
        ]
        for conv_id in range(80)
    }
    rows = [
        (conv_id, 3 * i - 20, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = collect_windows(
        format_windows(
            frame(spark, TURNS_SCHEMA, rows), 120, 40, length("text"), block_turns=16
        )
    )

    assert {window.conv_id for window in windows} == set(conversations)
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        expected_turns, seen, targets = conversations[conv_id], [], []
        system_turns = expected_turns[:1] if expected_turns[0][0] == "system" else []
        for window in conv_windows:
            turns = list(map(tuple, window.turns))
            repeated_turns = turns[: window.n_repeated]
            new_turns = turns[window.n_repeated :]
            history = repeated_turns[len(system_turns) :]
            assert (
                turns[: len(system_turns)] == system_turns
                and history == seen[len(seen) - len(history) :]
            )
            assert sum(len(text) + 4 for _, text in history) <= 40
            assert (window.first_turn, window.n_turns) == (len(seen), len(new_turns))
            assert window.n_tokens == sum(len(text) + 4 for _, text in turns)
            assert window.over_budget == (window.n_tokens > 120)
            assert not window.over_budget or len(turns) <= len(system_turns) + 1
            assert (
                window.text.count("</s>") == len(turns) and "[INST]" not in window.text
            )
            seen = seen + new_turns
            targets = targets + window.targets
        assert seen == expected_turns and targets == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert any(window.n_repeated > 2 for window in windows)


def test_handles_nulls_duplicate_turn_numbers_and_oversized_turn(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "assistant", "a")] * 2,
    ]
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    conflicting_cols = dict.fromkeys(
        ["tokens", "block", "start", "system", "loss_spans"], lit("mine")
    )
    windows = collect_windows(
        format_windows(frame(spark, TURNS_SCHEMA, rows).withColumns(conflicting_cols))
    )
    assert [
        (list(map(tuple, window.turns)), window.targets, window.over_budget)
        for window in windows
    ] == [
        (
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("user", "b"),
                ("user", "last"),
            ],
            ["a", "a"],
            False,
        ),
        ([("system", "alone")], [], False),
        ([("assistant", long_text)], [long_text], True),
    ]


def test_escape_preserves_text_without_control_strings(spark):
    text = "a\\n <b> [x] \\\\ </p>"
    assert spark.range(1).select(chat_windows.escape(lit(text))).first()[0] == text


def test_format_windows_handles_empty_input_and_avoids_python_workers(spark, data_dir):
    assert values(format_windows(frame(spark, TURNS_SCHEMA, []))) == []
    assert not uses_python_workers(
        format_windows(read_table(spark, data_dir, "conversations"))
    )
