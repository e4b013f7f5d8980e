"""Repair conversation roles at minimum edit cost, and render the conversations as training text.

Each conversation is aggregated into one row and repaired by dynamic programming over the automaton of
valid turn sequences. A conversation too long for one row is split into chunks. Each chunk is reduced to a
small cost matrix, the minimum-cost path through these matrices determines the state at each chunk boundary,
and the chunks are then repaired in parallel. The combined result is optimal for the whole conversation.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm.frames import checkpoint_and_cleanup
from heatledger.llm.tasks import apply_row_udf
from heatledger.llm.turn_automaton import (
    ASSISTANT,
    NO_ROLE,
    ROLES,
    TOOL,
    USER,
    RepairCosts,
    TurnAutomaton,
    combined,
)
from heatledger.scale.numbering import number_rows

# Common alternative role names.
ROLE_ALIASES = {
    "human": USER,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
    "function": TOOL,
}

_MATRIX_TYPE = "array<array<double>>"
_DEFAULT_BOUNDARY_STATES = {"first_state": str(NO_ROLE), "last_state": "int(NULL)"}
_REPAIR_SCHEMA = (
    "n_turns long, roles array<string>, n_merged long, n_relabelled long, n_inserted long, repair_cost double, "
    "text string"
)


class ChatTemplate(NamedTuple):
    """Turn format: ``begin``, the role, a newline, the texts separated by ``joiner``, ``end`` and a newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    joiner: str = "\n\n"

    def escaped(self, text: str) -> str:
        """Escape turn markers in ``text`` by inserting a space, so that it cannot inject a fake turn."""
        for marker in (self.begin, self.end):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1_000,
) -> DataFrame:
    """Repair and render conversations from ``conv_id, turn, role, text``; other columns are ignored.

    A valid conversation has an optional system turn, then alternating user and assistant turns, ending with
    the assistant. A tool may reply to the assistant instead of the user. No text is dropped or reordered.

    Returns one row per ``conv_id`` and ``part``, the zero-based index of a chunk of at most ``max_turns``
    (2 or more) input turns. Each row has ``n_turns``, the ``roles`` of the turns that start in the chunk,
    ``n_merged``, ``n_relabelled``, ``n_inserted``, ``repair_cost`` and ``text``. Concatenating ``text`` in
    ``part`` order gives the full rendered conversation.

    Role matching ignores case and surrounding spaces; null or unknown roles are inferred. Null text is treated
    as empty. Turns are ordered by ``turn`` with nulls last, then by role and text, and deduplicated on all three.
    Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    if max_turns < 2:
        raise ValueError("A part must have room for two turns")
    automaton = TurnAutomaton(costs)
    role_map_entries = ", ".join(
        f"'{name}', {code}"
        for name, code in (dict(zip(ROLES, range(NO_ROLE))) | ROLE_ALIASES).items()
    )
    role_expr = f"coalesce(try_element_at(map({role_map_entries}), lower(trim(role))), {NO_ROLE})"
    # Wrap the id in a struct to get a null-safe join and grouping key.
    turns_df = turns_df.select(
        *alias_expressions(
            chat="struct(conv_id)",
            said=f"struct(turn IS NULL AS unnumbered, turn, {role_expr} AS role, coalesce(text, '') AS text)",
        )
    )

    long_chats_df = checkpoint_and_cleanup(
        turns_df.groupBy("chat").count().filter(col("count") > max_turns)
    )
    short_chat_groups = turns_df.join(long_chats_df, "chat", "left_anti").groupBy(
        "chat"
    )
    chunks_df = with_columns(
        short_chat_groups.agg(*alias_expressions(said="sort_array(collect_set(said))")),
        part="0L",
        **_DEFAULT_BOUNDARY_STATES,
    )
    if max_chat_length := long_chats_df.agg(F.max("count")).first()[0]:
        long_chat_chunks_df = _chunk_conversations(
            turns_df.join(long_chats_df, "chat", "left_semi"), max_turns
        )
        matrices_df = long_chat_chunks_df.withColumn(
            "step",
            apply_row_udf(
                lambda roles: combined(automaton.steps(roles)),
                _MATRIX_TYPE,
                "said.role",
            ),
        )
        boundaries_df = _compute_boundary_states(
            automaton, matrices_df, math.ceil(max_chat_length / max_turns), max_turns
        )
        chunks_df = chunks_df.unionByName(
            long_chat_chunks_df.join(boundaries_df, ["chat", "part"])
        )

    repair_fn = partial(_repair_chunk, automaton, template)
    repaired_col = apply_row_udf(
        repair_fn, _REPAIR_SCHEMA, "said.role", "said.text", "first_state", "last_state"
    )
    return chunks_df.withColumn("repaired", repaired_col).select(
        "chat.conv_id", "part", "repaired.*"
    )


def _chunk_conversations(turns_df: DataFrame, chunk_size: int) -> DataFrame:
    numbered_df = number_rows(turns_df.distinct(), ["chat", "said"], "number").rows
    offsets_df = checkpoint_and_cleanup(
        numbered_df.groupBy("chat").agg(*alias_expressions(first_number="min(number)"))
    )
    chunk_groups = numbered_df.join(offsets_df, "chat").groupBy(
        "chat", *alias_expressions(part=f"(number - first_number) div {chunk_size}")
    )
    return checkpoint_and_cleanup(
        chunk_groups.agg(*alias_expressions(said="sort_array(collect_list(said))"))
    )


def _compute_boundary_states(
    automaton: TurnAutomaton, matrices_df: DataFrame, max_chunks: int, group_size: int
) -> DataFrame:
    """Return each chunk's ``first_state`` and ``last_state`` on a minimum-cost path through the ``step`` matrices.

    At most ``group_size`` matrices are collected into one row. If a conversation has more, the
    function recurses and treats each group as a single chunk.
    """
    groups_df = matrices_df.selectExpr(
        "chat",
        f"part div {group_size} AS part",
        "struct(part AS place, step) AS member",
    )
    groups_df = groups_df.groupBy("chat", "part").agg(
        *alias_expressions(steps="sort_array(collect_list(member)).step")
    )
    if max_chunks <= group_size:
        groups_df = with_columns(groups_df, **_DEFAULT_BOUNDARY_STATES)
    else:
        groups_df = checkpoint_and_cleanup(
            groups_df.withColumn("step", apply_row_udf(combined, _MATRIX_TYPE, "steps"))
        )
        groups_df = groups_df.join(
            _compute_boundary_states(
                automaton, groups_df, math.ceil(max_chunks / group_size), group_size
            ),
            ["chat", "part"],
        )

    def find_boundaries(
        steps: list, first: int, last: int | None
    ) -> list[tuple[int, int | None]]:
        path, _ = automaton.cheapest_path(steps, first, last)
        return list(zip(path, [*path[1:-1], last]))

    boundaries_col = apply_row_udf(
        find_boundaries,
        "array<struct<first_state: int, last_state: int>>",
        "steps",
        "first_state",
        "last_state",
    )
    exploded_df = groups_df.select(
        "chat", "part", posexplode(boundaries_col).alias("place", "states")
    )
    return exploded_df.selectExpr(
        "chat", f"part * {group_size} + place AS part", "states.*"
    )


def _repair_chunk(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    given: Sequence[int],
    texts: Sequence[str],
    first: int,
    last: int | None,
) -> tuple:
    """Repair and render one chunk. Its last turn is left open unless this is the conversation's final chunk."""
    path, cost = automaton.cheapest_path(automaton.steps(given), first, last)
    fragments, roles, n_merged = [], [], 0

    def open_turns(new_roles: Sequence[int]) -> None:
        for role in new_roles:
            if roles or first != NO_ROLE:
                fragments.append(f"{template.end}\n")
            fragments.append(f"{template.begin}{ROLES[role]}\n")
            roles.append(ROLES[role])

    for state, role, text in zip(path, path[1:], texts):
        edit = automaton.edits[state][role]
        if edit.merged:
            n_merged += 1
            fragments.append(template.joiner)
        else:
            open_turns([*edit.inserted, role])
        fragments.append(template.escaped(text))
    if last is None:
        open_turns(automaton.closings[path[-1]])
        fragments.append(f"{template.end}\n")

    n_relabelled = sum(
        role != original_role for role, original_role in zip(path[1:], given)
    )
    return (
        len(given),
        roles,
        n_merged,
        n_relabelled,
        len(roles) + n_merged - len(given),
        cost,
        "".join(fragments),
    )
