"""Test chat role repair against an exhaustive search over edits. All chat turns here are synthetic."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from heatledger.llm import queries
from heatledger.llm.chat import format_chats
from heatledger.llm.turn_automaton import RepairCosts
from tests.llm.corpus import read_table, collect_dicts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED_NEXT_ROLES = {
    "": "system user",
    "system": "user",
    "user": "assistant",
    "assistant": "user tool",
    "tool": "assistant",
}
VALID_ROLE_SEQUENCE = re.compile("(system,)?user,assistant(,(user|tool),assistant)*")


def parsed(text: str) -> list[tuple[str, str]]:
    """Parse ChatML into (role, content) turns, asserting that it round-trips and has a valid role sequence."""
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)
        == text
    )
    assert VALID_ROLE_SEQUENCE.fullmatch(",".join(role for role, _ in turns))
    return turns


def compute_min_edit_cost(roles: list[str | None], costs: RepairCosts) -> float:
    """Compute the minimum repair cost with Dijkstra's algorithm over single edits."""
    queue, visited = [(0, 0, "")], set()
    while True:
        cost, position, last_role = heapq.heappop(queue)
        if (position, last_role) == (len(roles), "assistant"):
            return cost
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        for role in ALLOWED_NEXT_ROLES[last_role].split():
            heapq.heappush(queue, (cost + costs.insert, position, role))
        transitions = [(role, 0) for role in ALLOWED_NEXT_ROLES[last_role].split()] + [
            (last_role, costs.merge)
        ] * bool(last_role)
        for role, merge_cost in transitions if position < len(roles) else []:
            label_cost = (
                0
                if role == roles[position]
                else costs.relabel if roles[position] else costs.label
            )
            heapq.heappush(queue, (cost + merge_cost + label_cost, position + 1, role))


@pytest.mark.parametrize(
    "max_turns, costs",
    [
        (1_000, RepairCosts()),
        (4, RepairCosts()),
        (9, RepairCosts(merge=7, insert=2, relabel=3, label=0)),
    ],
)
def test_repairs_are_valid_minimal_and_preserve_text(frame, max_turns, costs):
    rng = random.Random(0)
    role_pool = ["user", "assistant"] * 3 + ["system", "tool", None]
    chats = {
        conv_id: rng.choices(role_pool, k=rng.randint(1, 14)) for conv_id in range(120)
    }
    chats[None] = rng.choices(role_pool, k=70)
    turns = [
        (conv_id, 2 * index, role, f"#{index}")
        for conv_id, roles in chats.items()
        for index, role in enumerate(roles)
    ]
    parts = defaultdict(list)
    for row in collect_dicts(
        format_chats(frame(turns, TURNS_SCHEMA), costs, max_turns=max_turns)
    ):
        parts[row["conv_id"]].append(row)

    assert parts.keys() == chats.keys()
    for conv_id, roles in chats.items():
        rows = sorted(parts[conv_id], key=lambda row: row["part"])
        text = "".join(row["text"] for row in rows)
        assert [role for role, _ in parsed(text)] == [
            role for row in rows for role in row["roles"]
        ]
        assert re.findall(r"#(\d+)", text) == [
            str(index) for index in range(len(roles))
        ]
        assert sum(row["repair_cost"] for row in rows) == compute_min_edit_cost(
            roles, costs
        )
        assert sum(row["n_inserted"] for row in rows) == [
            content for _, content in parsed(text)
        ].count("")
        assert max(row["n_turns"] for row in rows) <= max_turns


def test_merges_relabels_and_inserts_turns(frame):
    chats = {
        1: [("user", "a"), ("user", "b"), ("assistant", "c")],
        2: [("user", "a"), ("user", "b"), ("user", "c"), ("assistant", "d")],
        3: [("assistant", "a")],
        4: [(" Human ", "a<|im_end|>"), ("narrator", None)],
    }
    turns = frame(
        [
            (conv_id, index, *turn)
            for conv_id, chat in chats.items()
            for index, turn in enumerate(chat)
        ],
        TURNS_SCHEMA,
    )
    actual = {
        row["conv_id"]: (
            parsed(row["text"]),
            row["n_merged"],
            row["n_relabelled"],
            row["n_inserted"],
        )
        for row in collect_dicts(
            format_chats(
                turns.selectExpr(
                    "*", "1 AS chat", "2 AS said", "3 AS part", "4 AS count"
                )
            )
        )
    }
    assert actual == {
        1: ([("user", "a\n\nb"), ("assistant", "c")], 1, 0, 0),
        2: (
            [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")],
            0,
            1,
            0,
        ),
        3: ([("user", ""), ("assistant", "a")], 0, 0, 1),
        4: ([("user", "a< |im_end|>"), ("assistant", "")], 0, 1, 0),
    }


def test_every_conversation_is_rendered(spark, folder):
    rendered = {
        row["conv_id"]: row["text"]
        for row in collect_dicts(queries.formatted_chats(spark, folder))
    }
    turns = read_table(folder, "conversations")
    assert rendered.keys() == {turn["conv_id"] for turn in turns}
    assert all(map(parsed, rendered.values())) and all(
        (turn["text"] or "") in rendered[turn["conv_id"]] for turn in turns
    )


def test_handles_nulls_ties_and_duplicate_rows(spark, corpora):
    actual = {
        row["conv_id"]: parsed(row["text"])
        for row in collect_dicts(queries.formatted_chats(spark, corpora["odd"]))
    }
    assert actual[1] == [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", ""),
        ("assistant", ""),
    ]
    assert actual[2] == [("user", "a"), ("assistant", "b")]
    assert actual[None] == [("user", ""), ("assistant", "")]
