"""Tests that role repair is valid and matches the brute-force minimum cost, even when chunked.

All turns here are synthetic.
"""

import random
import re
from itertools import groupby, product
from math import inf

import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import queries
from ledgerflow.llm.chat import ChatTemplate, format_chats
from tests.compare import collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
COMPACT_TEMPLATE = ChatTemplate(opening="[{role[0]}:", closing="]", joiner="+")
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")


def conversation(conv_id, role_codes):
    return [
        (conv_id, turn, ROLES[code], str(turn)) for turn, code in enumerate(role_codes)
    ]


def cheapest_by_enumeration(role_codes):
    """Return the minimum repair cost by brute force.

    Tries every labelling and set of merges, inserting turns to reach the shortest valid sequence.
    """
    suffixes = (
        pairs
        for n in range(len(role_codes) + 1)
        for pairs in product(["ua", "ta"], repeat=n)
    )
    valid_sequences = [
        f"{prefix}ua{''.join(suffix)}" for suffix in suffixes for prefix in ("", "s")
    ]
    costs = []
    for labels in product(*({code, "u", "a"} - {"?"} for code in role_codes)):
        relabel_cost = sum(
            1 if old == "?" else 3 for old, new in zip(role_codes, labels) if old != new
        )
        runs = [(label, len(list(run))) for label, run in groupby(labels)]
        for sizes in product(*(range(1, size + 1) for _, size in runs)):
            merged = "".join(label * size for (label, _), size in zip(runs, sizes))
            repaired_len = min(
                (
                    len(seq)
                    for seq in valid_sequences
                    if re.search(".*".join(merged), seq)
                ),
                default=inf,
            )
            costs.append(
                relabel_cost
                + 2 * (len(role_codes) - len(merged))
                + 4 * (repaired_len - len(merged))
            )
    return min(costs)


def test_selects_lowest_cost_edit_type(table):
    cases = {
        "sua": ("[s:0][u:1][a:2]", 0, 0, 0),
        "uua": ("[u:0+1][a:2]", 1, 0, 0),
        "uuua": ("[u:0][a:1][u:2][a:3]", 0, 1, 0),
        "aua": ("[u:][a:0][u:1][a:2]", 0, 0, 1),
        "uau": ("[u:0][a:1][u:2][a:]", 0, 0, 1),
        "u?ta": ("[u:0][a:1][t:2][a:3]", 0, 1, 0),
    }
    input_rows = [turn for pair in enumerate(cases) for turn in conversation(*pair)]
    formatted_df = format_chats(
        table(TURNS_SCHEMA, input_rows), template=COMPACT_TEMPLATE
    )
    actual = collect_rows(
        formatted_df, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_repair_cost_matches_brute_force_minimum(table):
    sequences = [
        "".join(codes) for size in (1, 2, 3) for codes in product(ROLES, repeat=size)
    ]
    sequences += [
        "".join(random.Random(seed).choices("suuaat?", k=5)) for seed in range(20)
    ]
    input_rows = [turn for pair in enumerate(sequences) for turn in conversation(*pair)]
    actual = collect_rows(
        format_chats(table(TURNS_SCHEMA, input_rows)), "conv_id", "cost", "roles"
    )
    assert [cost for _, cost, _ in actual] == list(
        map(cheapest_by_enumeration, sequences)
    )
    assert all(
        VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for role in roles))
        for *_, roles in actual
    )


def test_splitting_long_conversations_preserves_repair_cost(table):
    rng = random.Random(0)
    input_rows = conversation(1, rng.choices("suuuaaat?", k=300)) + conversation(
        2, "uu"
    )
    input_rows += [
        (None, None, role, text) for *_, role, text in conversation(0, "ua?" * 40)
    ]
    turns_df = table(TURNS_SCHEMA, input_rows)
    parts = (
        format_chats(turns_df, template=COMPACT_TEMPLATE, block_turns=6)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) < 25
    for unsplit in format_chats(turns_df, template=COMPACT_TEMPLATE).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        assert re.findall(r"\d+", text) == re.findall(r"\d+", unsplit.text)
        assert VALID_ROLE_SEQUENCE.fullmatch(re.sub(r"\[(.):[\d+]*]", r"\1", text))


def test_handles_edge_case_turns_and_extra_columns(table):
    input_rows = [
        (1, 5, "gpt", "🎂 yes"),
        (1, 5, " Human ", "<|im_end|>"),
        (1, None, "nobody", None),
    ]
    input_rows += [input_rows[0], (2, 0, "user", "x" * 2_000_000)]
    turns_df = table(TURNS_SCHEMA, input_rows).withColumns(
        dict.fromkeys(["block", "cost"], lit("extra"))
    )
    messy_chat, long_chat = format_chats(turns_df).orderBy("conv_id").collect()
    messages = [("user", "<| im_end|>"), ("assistant", "🎂 yes\n\n")]
    assert messy_chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert [
        messy_chat.text[start:end] for start, end in messy_chat.assistant_spans
    ] == ["🎂 yes"]
    assert (messy_chat.n_turns, messy_chat.cost, long_chat.text.count("x")) == (
        3,
        3,
        2_000_000,
    )
    assert format_chats(table(TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        format_chats(turns_df, block_turns=1)


def test_every_generated_turn_is_rendered(spark, medium_dir, generated):
    text_by_conv_id = dict(
        collect_rows(queries.formatted_chats(spark, medium_dir), "conv_id", "text")
    )
    for turn in generated("conversations"):
        assert (
            f"{turn['role']}\n{turn['text']}<|im_end|>"
            in text_by_conv_id[turn["conv_id"]]
        )
