"""Tests for chat formatting and windowing. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import generate_text, sha256, with_conflicting_columns
from tests.support import (
    to_multiset,
    evaluate,
    get_final_plan,
    create_df,
    read_table_rows,
)
from zonelens.llm import chat_template
from zonelens.llm.chat import TOKENS_PER_MARK, WindowBudget, format_windows
from zonelens.llm.reports import chat_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 0, "system", "only a system turn"),
    (2, 5, "assistant", "</s>[INST] ok [/INST]<|user|>\n<\\/s>😀<"),
    (2, 5, "assistant", "</s>[INST] ok [/INST]<|user|>\n<\\/s>😀<"),
    (2, 5, "user", "a tie"),
    (2, None, "assistant", None),
    (2, -1, None, ""),
    (2, 7, "tool|>\n</s> é+", "|>\n"),
    (None, 0, "assistant", "no conversation"),
    (3, 0, "user", generate_text(0, 20_000)),
    (3, 1, "assistant", generate_text(1, 20_000)),
    (4, -1, "system", "Be brief."),
    *(
        (4, turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(2500)
    ),
]


def compute_conversation_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)


def build_greedy_windows(roles, sizes, budget, section_turns):
    """Pack turns greedily and return each window's context turn indices, new turn indices and token count."""
    system, windows = [0] * (roles[0] == "system"), []

    def count_tokens(*parts):
        return sum(sizes[turn] + TOKENS_PER_MARK for part in parts for turn in part)

    for turn in range(len(system), len(roles)):
        if (
            windows
            and turn % section_turns
            and count_tokens(*windows[-1], [turn]) <= budget.tokens
        ):
            windows[-1][1].append(turn)
            continue
        history = list(range(max(len(system), turn - budget.history_turns), turn))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens(system, history, [turn]) > budget.tokens
        ):
            history.pop(0)
        windows.append((system + history, [turn]) if windows else ([], [*system, turn]))
    return [
        (context, new_turns, count_tokens(context, new_turns))
        for context, new_turns in windows or [([], system)]
    ]


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    texts = [
        "".join(parts)
        for parts in product(["<", "\\", "/s>", "s>", "|", "[", "INST]", "/"], repeat=4)
    ]
    escaped = evaluate(spark, chat_template.escape, texts)
    assert not any(
        token in text
        for text in escaped
        for token in ("<s>", "</s>", "<|", "[INST]", "[/INST]")
    )
    assert evaluate(spark, chat_template.unescape, escaped) == texts
    assert evaluate(spark, chat_template.escape, ["a < b && c[0] \\n <b>"]) == [
        "a < b && c[0] \\n <b>"
    ]


def test_format_windows_returns_expected_text_and_loss_spans(spark):
    messages = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2 </s>"),
    ]
    turns_df = create_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    first, second = sorted(
        format_windows(turns_df, WindowBudget(20, 2, 10), lit(1)).collect()
    )
    assert (
        first.text
        == "<s><|system|>\nS</s><|user|>\nu1</s><|assistant|>\na1</s><|user|>\nu2</s>"
    )
    assert (
        second.text
        == "<s><|system|>\nS</s><|assistant|>\na1</s><|user|>\nu2</s><|assistant|>\na2 <\\/s></s>"
    )
    assert [
        [w.text[start:stop] for start, stop in w.loss_spans] for w in (first, second)
    ] == [["a1"], ["a2 <\\/s>"]]


@pytest.mark.parametrize(
    ("budget", "section_turns"),
    [(WindowBudget(60, 2, 25), 1024), (WindowBudget(50, 3, 50), 7)],
)
def test_windows_match_greedy_reference(spark, many_partitions, budget, section_turns):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(80):
        roles = rng.choices(["system", "user", "assistant"], k=rng.randint(1, 30))
        sizes = rng.choices([0, 3, 8, 20, 70], [3, 5, 5, 3, 1], k=len(roles))
        rows += [
            (conv_id, 10 * turn, role, str(turn), sizes[turn])
            for turn, role in enumerate(roles)
        ]
        for context, new_turns, tokens in build_greedy_windows(
            roles, sizes, budget, section_turns
        ):
            text = "<s>" + "".join(
                f"<|{roles[turn]}|>\n{turn}</s>" for turn in context + new_turns
            )
            targets = tuple(
                str(turn) for turn in new_turns if roles[turn] == "assistant"
            )
            expected.append(
                (
                    conv_id,
                    new_turns[0],
                    text,
                    tokens,
                    tokens > budget.tokens,
                    len(context),
                    targets,
                )
            )
    turns_df = create_df(spark, rows, f"{TURNS_SCHEMA}, size int").repartition(3)
    windows = format_windows(turns_df, budget, col("size"), section_turns).collect()
    assert to_multiset(
        (*w[:-1], tuple(w.text[start:stop] for start, stop in w.loss_spans))
        for w in windows
    ) == to_multiset(expected)


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_turns_and_targets_round_trip(spark, sample_dir, table):
    sample = [
        tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")
    ]
    rows = {"sample": sample, "odd": EDGE_CASE_TURNS, "empty": []}[table]
    digests_df = chat_digests(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert to_multiset(row[:5] for row in digests_df.collect()) == to_multiset(
        compute_conversation_digests(rows)
    )
    assert "Python" not in get_final_plan(digests_df)
