"""Chat formatting: repair each conversation's roles at minimum cost, then render it.

A typical conversation is a single block of turns, repaired in the task that collects it. A long
one is split into blocks whose cost matrices are combined by a min-plus tree reduction; the optimal
states at the block boundaries are then propagated back down the tree. No task ever holds a whole
long conversation, and the repair is still globally optimal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    floor,
    inline,
    isnull,
    lit,
    lower,
    md5,
    sort_array,
    struct,
    trim,
    try_element_at,
)

from ledgerflow.llm.batches import map_rows, sanitize_text
from ledgerflow.llm.sampling import hash_uniform
from ledgerflow.llm.turn_automaton import (
    ROLE_ALIASES,
    Matrix,
    TurnAutomaton,
    min_plus_product,
)
from ledgerflow.operators.relational import broadcast_if_small, skew_join
from ledgerflow.session import materialize_with_stats

_BLOCK_KEY = ["conversation", "block"]
_MATRIX_TYPE = "array<array<double>>"
_PART_FIELDS = {
    "text": "string",
    "roles": "array<string>",
    "assistant_spans": "array<struct<start: long, end: long>>",
    "n_turns": "long",
    "n_merged": "long",
    "n_relabelled": "long",
    "n_inserted": "long",
    "cost": "long",
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages; ChatML by default. ``joiner`` separates merged turns.

    ``escapes`` lists (token, replacement) pairs applied to turn text to prevent message injection.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<| im_"),)


def format_chats(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``part``, the rendered ``text``, the ``roles`` of the messages that start
    in it, the ``assistant_spans`` to train on (code point offsets, end exclusive), and ``n_turns``,
    ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``cost``. A conversation of up to
    ``block_turns`` rows is returned as part 0. A longer one is split into parts of about that many
    turns; concatenating their texts in ``part`` order gives the full transcript.

    Turns are ordered by number, nulls last, with ties broken by role (system, user, assistant,
    tool) and then by a hash. Exact duplicate rows count once. Roles are trimmed and matched
    case-insensitively, aliases are resolved, and a null or unknown role is assigned by the repair.
    Null text is treated as empty. Rows with a null ``conv_id`` form one conversation. Ties between
    equal-cost repairs are broken deterministically. Other columns are ignored, and empty input
    gives empty output.
    """
    if block_turns < 2:
        raise ValueError("block_turns must be at least 2")
    normalised_df = _normalise_turns(turns, automaton)
    long_convs_df = materialize_with_stats(
        _find_long_conversations(normalised_df, block_turns)
    )
    max_block = long_convs_df.agg(
        F.max(_block_index(col("after_last") + 1, block_turns))
    ).first()[0]
    if max_block is None:
        blocks_df = _with_root_states(
            _collect_block_turns(normalised_df.withColumn("block", lit(0).cast("long")))
        )
    else:
        position = coalesce("turn", "after_last") + col("tiebreak")
        assigned_df = skew_join(
            normalised_df, broadcast_if_small(long_convs_df), ["conversation"], "left"
        ).withColumn("block", coalesce(_block_index(position, block_turns), lit(0)))
        hashed_df = assigned_df.filter("crowd IS NOT NULL").withColumn(
            "text", md5("text")
        )
        costs = map_rows(
            lambda roles: min_plus_product(automaton.matrices(roles)),
            _MATRIX_TYPE,
            "turns.role",
        )
        nodes_df = _collect_block_turns(hashed_df).select(
            *_BLOCK_KEY, costs.alias("costs")
        )
        boundaries_df = materialize_with_stats(
            _resolve_boundary_states(nodes_df, max_block, automaton, block_turns)
        )
        blocks_df = (
            _collect_block_turns(assigned_df)
            .join(boundaries_df, _BLOCK_KEY, "left")
            .fillna(0, ["first"])
        )

    part_schema = ", ".join(f"{name} {dtype}" for name, dtype in _PART_FIELDS.items())
    part = map_rows(
        partial(_render_part, automaton, template),
        part_schema,
        "turns",
        "first",
        "last",
    )
    return blocks_df.select(
        "conversation.conv_id",
        col("block").alias("part"),
        *(part[name].alias(name) for name in _PART_FIELDS),
    )


def _normalise_turns(turns: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Map each role to a known role or null, and add a ``tiebreak`` in [0, 1) for equal turn numbers."""
    roles = automaton.states[1:]
    role_mapping = {
        alias: role for alias, role in ROLE_ALIASES.items() if role in roles
    }
    role_mapping |= {role: role for role in roles}
    role_lookup = create_map(
        *(lit(name) for pair in role_mapping.items() for name in pair)
    )
    normalised_df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        try_element_at(role_lookup, lower(trim("role"))).alias("role"),
        sanitize_text("text").alias("text"),
    )
    role_rank = coalesce(array_position(lit(roles), col("role")) - 1, lit(len(roles)))
    return normalised_df.withColumn(
        "tiebreak", (role_rank + hash_uniform("text")) / (len(roles) + 1)
    )


def _find_long_conversations(df: DataFrame, block_turns: int) -> DataFrame:
    """Return each long conversation's turn number range and maximum rows per number (``crowd``)."""
    turn_counts_df = df.groupBy(
        "conversation", col("turn").cast("double").alias("turn")
    ).count()
    return (
        turn_counts_df.groupBy("conversation")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("crowd"),
            coalesce(F.min("turn"), lit(0.0)).alias("first_turn"),
            coalesce(F.max("turn") + 1, lit(0.0)).alias("after_last"),
        )
        .filter(col("size") > block_turns)
    )


def _block_index(position: Column, block_turns: int) -> Column:
    return floor((position - col("first_turn")) * col("crowd") / block_turns)


def _collect_block_turns(df: DataFrame) -> DataFrame:
    turn = struct(
        isnull("turn").alias("unnumbered"), "turn", "tiebreak", "role", "text"
    )
    return df.groupBy(*_BLOCK_KEY).agg(sort_array(collect_set(turn)).alias("turns"))


def _with_root_states(nodes_df: DataFrame) -> DataFrame:
    """Mark nodes as running from the start state to the end of their conversation."""
    return nodes_df.withColumns({"first": lit(0), "last": lit(None).cast("int")})


def _resolve_boundary_states(
    nodes_df: DataFrame, max_block: int, automaton: TurnAutomaton, fan_in: int
) -> DataFrame:
    """Return each node's ``first`` and ``last`` state on its conversation's minimum-cost path."""
    children = sort_array(collect_list(struct("block", "costs"))).alias("children")
    parent_block = expr(f"block DIV {fan_in}").alias("block")
    parents_df = materialize_with_stats(
        nodes_df.groupBy("conversation", parent_block).agg(children)
    )
    if max_block < fan_in:
        parents_df = _with_root_states(parents_df)
    else:
        costs = map_rows(min_plus_product, _MATRIX_TYPE, "children.costs").alias(
            "costs"
        )
        states_df = _resolve_boundary_states(
            parents_df.select(*_BLOCK_KEY, costs),
            max_block // fan_in,
            automaton,
            fan_in,
        )
        parents_df = parents_df.join(states_df, _BLOCK_KEY)

    def assign_child_states(
        children: list[dict], first: int, last: int | None
    ) -> list[tuple]:
        matrices: list[Matrix] = [child["costs"] for child in children]
        path = [*automaton.cheapest_path(matrices, first, last)[:-1], last]
        return list(zip((child["block"] for child in children), path, path[1:]))

    states_schema = "array<struct<block: long, first: int, last: int>>"
    return parents_df.select(
        "conversation",
        inline(
            map_rows(assign_child_states, states_schema, "children", "first", "last")
        ),
    )


class _TranscriptBuilder:
    """Build a part's text incrementally. A message stays open until the next one begins."""

    def __init__(self, template: ChatTemplate, is_open: bool) -> None:
        self.template, self.is_open = template, is_open
        self.pieces = []
        self.roles = []
        self.assistant_spans = []
        self.length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def begin(self, role: str) -> None:
        self.write(
            self.template.closing * self.is_open
            + self.template.opening.format(role=role)
        )
        self.roles.append(role)
        self.is_open = True

    def say(self, role: str, text: str) -> None:
        for reserved, replacement in self.template.escapes:
            text = text.replace(reserved, replacement)
        if role == "assistant" and text:
            self.assistant_spans.append((self.length, self.length + len(text)))
        self.write(text)


def _render_part(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    turns: list[dict],
    first: int,
    last: int | None,
) -> dict:
    roles = [turn["role"] for turn in turns]
    path = automaton.cheapest_path(automaton.matrices(roles), first, last)
    edits = list(map(automaton.edit, roles, path, path[1:]))
    transcript = _TranscriptBuilder(template, is_open=first != 0)
    for turn, edit, state in zip(turns, edits, path[1:]):
        for role in edit.inserted:
            transcript.begin(role)
        if edit.merged:
            transcript.write(template.joiner)
        else:
            transcript.begin(automaton.states[state])
        transcript.say(automaton.states[state], turn["text"])
    if last is None:
        edits.append(automaton.endings[path[-1]])
        for role in edits[-1].inserted:
            transcript.begin(role)
        transcript.write(template.closing)
    return {
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "assistant_spans": transcript.assistant_spans,
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.relabelled for edit in edits),
        "n_inserted": sum(len(edit.inserted) for edit in edits),
        "cost": sum(edit.cost for edit in edits),
    }
