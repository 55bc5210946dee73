"""Example-based and round-trip tests for chat windows. All conversations are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import with_conflicting_columns
from wattloom.llm import chat
from wattloom.llm.chat import format_conversations, parse_windows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_windows_keep_system_turn_and_exclude_history_from_loss(spark):
    messages = [("system", "S"), ("user", "u1"), ("assistant", "a1"), ("user", "u2")]
    messages += [("assistant", "</s>")]
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )
    windows_df = format_conversations(
        turns_df, budget=25, history_turns=1, count_tokens=F.length
    )
    system, u1, _, u2, _ = (
        f"<s>{role}\n[INST]{text}[/INST]</s>" for role, text in messages
    )
    a1 = "<s>assistant\na1</s>"
    a2 = "<s>assistant\n<\\/s></s>"
    assert sorted(collect_rows(windows_df)) == [
        (1, 0, 0, system + u1 + a1, ((68, 2),), 23, False),
        (1, 3, 2, system + a1 + u2, (), 23, False),
        (1, 4, 2, system + u2 + a2, ((68, 5),), 25, False),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_yields_each_turn_and_assistant_target_once(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION_TURNS", 16)
    rng, rows = Random(1), [
        (None, 0, "user", "in no conversation"),
        (5, 0, "system", "alone"),
    ]
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<\\/s>",
        "[\\\\INST]",
        *"<[\\\n😀",
        "s>",
        " word",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "odd\n[INST]</s>",
        "assistant\nx",
    ]
    for conv_id, n_turns in enumerate([400, 1, 16, 17, 30]):
        rows.append((conv_id, -1, "system" if conv_id % 2 == 0 else "user", "first"))
        for i in range(n_turns):
            text = "".join(
                rng.choices(fragments, k=rng.choice([0, 2, 5, 9, 9, 9, 200]))
            )
            turn = rng.choice([i, i, i // 2, None])
            rows.append(
                (conv_id, turn, rng.choice(roles), rng.choice([text] * 9 + [None]))
            )
    rows += [rows[-1], (4, 3, "assistant", "long " * 40_000)]

    turns_df = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
    windows_df = parse_windows(
        format_conversations(turns_df, budget=120, history_tokens=50)
    )
    sorted_windows = collect_dicts(windows_df.orderBy("conv_id", "first_turn"))
    windows_by_conv = {
        conv_id: list(windows)
        for conv_id, windows in groupby(sorted_windows, lambda row: row["conv_id"])
    }
    assert list(windows_by_conv) == list(range(6))
    for conv_id, windows in windows_by_conv.items():
        input_turns = [row[1:] for row in rows if row[0] == conv_id]
        sort_keys = (
            (i is None, i or 0, role or "", text or "") for i, role, text in input_turns
        )
        expected_turns = [key[2:] for key in sorted(sort_keys)]
        assert [
            turn for window in windows for turn in window["turns"]
        ] == expected_turns
        targets = [target for window in windows for target in window["targets"]]
        assert targets == [text for role, text in expected_turns if role == "assistant"]
        for window in windows:
            assert window["over_budget"] == (window["n_tokens"] > 120)
            assert not window["over_budget"] or window["text"].count("</s>") <= 2
            assert window["n_repeated"] <= 3
            assert expected_turns[0][0] != "system" or window["text"].startswith(
                "<s>system\n"
            )


def test_empty_input_returns_no_windows(spark):
    assert parse_windows(format_conversations(frame(spark, TURNS_SCHEMA, []))).isEmpty()
