"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, shiftright, size

from panelcast.llm.conversation_repair import (
    FAULT_TYPES,
    repair_conversations,
    build_repair_report,
    explode_repaired_rows,
)
from panelcast.llm.role_grammar import END, EditCosts, RoleParser
from tests.helpers import assert_rows
from tests.llm.corpora import documents

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_faults(rows):
    for index, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in rows[:index]
        yield (
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else "truncated" if non_whitespace[-1] not in ".!?" else None
            )
        )


def brute_force_min_cost_edits(rows, costs=EditCosts()):
    """Find the minimum-cost edit script by trying every edit at every step.

    Scripts with the same role sequence so far are pruned to the best one, since the others cannot be optimal.
    """
    scripts = {"": (0, "", ())}

    def extend_scripts(scripts, edits):
        candidates = defaultdict(list)
        for (role_prefix, (cost, audit, messages)), (
            edit_cost,
            op_code,
            added,
        ) in product(scripts.items(), edits):
            roles = role_prefix + "".join(role[:1] or "?" for role, _ in added)
            if re.fullmatch("s?(ua)*u?", roles):
                candidates[roles.replace("uaua", "ua")].append(
                    (cost + edit_cost, audit + op_code, messages + added)
                )
        return {roles: min(alternatives) for roles, alternatives in candidates.items()}

    insertions = [
        (0, "", ()),
        *[(costs.insert, "I", ((role, ""),)) for role in ("user", "assistant")],
    ]
    for (role, text), fault in zip(rows, reference_faults(rows)):
        edits, penalty = [(costs.delete, "D", ())], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (costs.rerole + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        scripts = extend_scripts(
            extend_scripts(extend_scripts(scripts, insertions), insertions), edits
        )
    scripts = extend_scripts(extend_scripts(scripts, insertions), insertions)
    return min(
        script for roles, script in scripts.items() if re.fullmatch("(s?(ua)+)?", roles)
    )


def reference_repair(rows):
    """Return the expected report rows and repaired rows."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages, turns = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, _, _ in conv_rows if has_turn
        }
        cost, audit, repaired_messages = brute_force_min_cost_edits(messages)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        )
        digest = sha256(
            "\n".join(map(":".join, repaired_messages)).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(list(reference_faults(messages)).count, FAULT_TYPES),
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
        repaired += [
            (conv_id, n, *message, edit)
            for n, (message, edit) in enumerate(
                zip(repaired_messages, audit.replace("D", ""))
            )
        ]
    return report, repaired


def random_rows(rng, conv_id, n):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        None,
        " \n",
        "Cut of",
        "Same.",
        "Ünï 😀?\t",
        *(f"Line {number}!" for number in range(2 * n + 5)),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * n)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(n)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_parser_minimizes_cost_then_audit_string_for_all_short_conversations(costs):
    parser = RoleParser(costs)
    for case in (
        case
        for n in range(4)
        for case in product(product("suat", [".", "", None]), repeat=n)
    ):
        rows = [
            (role, "" if suffix is None else f"{index}{suffix}")
            for index, (role, suffix) in enumerate(case)
        ]
        pattern = zip([role for role, _ in rows], reference_faults(rows))
        assert (
            parser.repairs(pattern)[END] == brute_force_min_cost_edits(rows, costs)[:2]
        )


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    rows = [("chat", 2 * turn, *row) for turn, row in enumerate(messages)]
    chunks_df = repair_conversations(
        documents(spark, rows, SCHEMA.replace("long", "string", 1))
    )
    assert_rows(
        build_repair_report(chunks_df).drop("repaired_sha256"),
        [("chat", 4, 0, 1, 1, 3, 11, "KKDRD")],
    )
    expected = [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hi!", "K"),
        (2, "assistant", "Hello.", "R"),
    ]
    assert_rows(explode_repaired_rows(chunks_df).drop("conv_id"), expected)


@pytest.mark.parametrize("chunk_bytes", [200, 1 << 20])
def test_malformed_conversations_match_brute_force_regardless_of_chunk_size(
    spark, chunk_bytes
):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in (None, *range(150))
        for row in random_rows(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [
        *random_rows(rng, 77, 400),
        *[(500, 1, "user", "Again.")] * 30,
        (501, 0, "user", "word " * 300_000),
    ]
    conflicting_df = documents(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["piece", "origin", "audit"], lit(1))
    )
    chunks_df, (report, repaired) = repair_conversations(
        conflicting_df, chunk_bytes=chunk_bytes
    ), reference_repair(rows)
    assert_rows(build_repair_report(chunks_df), report)
    assert_rows(explode_repaired_rows(chunks_df), repaired)


def test_large_conversation_is_split_into_bounded_chunks_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(20_001).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "concat(id, '.') AS text"
    )
    chunks_df = repair_conversations(turns_df, chunk_bytes=64 << 10)
    assert chunks_df.agg(
        F.max(size("texts")) < 1000, count_distinct(shiftright("piece", 33)) > 4
    ).first() == (1, 1)
    assert_rows(
        build_repair_report(chunks_df).select("cost", "audit"),
        [(3, "K" * 20_001 + "I")],
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        build_repair_report(
            repair_conversations(documents(spark, [], SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="inserting must cost"):
        RoleParser(EditCosts(insert=0))
