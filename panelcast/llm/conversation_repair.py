"""Repair conversations so that each is an optional system message followed by complete user/assistant exchanges.

Rows are range-partitioned, sorted and read in bounded chunks, so no conversation has to fit in a single task. A
conversation in the interior of a chunk is repaired locally. The segment at either chunk boundary may belong to a
longer conversation, so it is parsed from every parser state (stack top). Only the resulting costs are grouped by
conversation. The minimum-cost path through them determines each segment's entry and exit states, and the segments
are then repaired in parallel. The result is identical to a single parse over all rows.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sha2,
    spark_partition_id,
    split,
    struct,
    zip_with,
)

from panelcast.llm.frames import checkpoint, rebatch_by_size, sanitize_text
from panelcast.llm.role_grammar import END, SPEAKER_ROLES, START, EditCosts, RoleParser
from panelcast.tasks import batch_builder

CHUNK_BYTES = 512 << 10
FAULT_TYPES = ("blank", "duplicate", "truncated")
REPAIR_METRICS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_SENTENCE_TERMINATORS = (".", "!", "?")
_PATTERN_CACHE_SIZE = 4096
_ROWS_SCHEMA = "turns array<long>, roles array<string>, texts array<string>"
_REPORT_SCHEMA = f"{', '.join(f'{name} long' for name in REPAIR_METRICS)}, audit string"
_PATHS_SCHEMA = (
    "ways array<struct<entry: int, exit: int, cost: long, rank: int, n_rows: long>>"
)
_CONTEXT_SCHEMA = "piece long, context struct<entry: int, exit: int, rows_before: long, last_turn: long, last_role: string>"


class _SegmentContext(NamedTuple):
    """State a segment needs from the rest of its conversation. The defaults describe a complete conversation."""

    entry: int = START
    exit: int = END
    rows_before: int = 0
    last_turn: int | None = None
    last_role: str | None = None


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply the minimum-cost edits that make each ``conv_id``, ordered by ``turn``, a well-formed chat.

    Returns consecutive segments of each conversation, with the repaired ``turns``, ``roles`` and ``texts``, the
    ``REPAIR_METRICS`` and an ``audit`` string with one letter per edit: Keep, Rerole, Delete or Insert. Cost ties go
    to the lexicographically smallest audit. See :func:`explode_repaired_rows` and :func:`build_repair_report`.

    Roles are identified by their first letter. A row is ``blank`` if its text is empty or whitespace, otherwise a
    ``duplicate`` if its role and text appeared earlier, and otherwise ``truncated`` if it lacks a sentence
    terminator. Blank rows and duplicates, including fully repeated rows, are always deleted. ``gaps`` counts skipped
    turns, and ``illegal`` counts invalid role transitions between adjacent rows.

    Null roles and texts are treated as empty, null turns sort first, and ties are ordered by role and text. A null
    id is treated like any other id. Texts are processed in full regardless of length, other columns are ignored,
    and empty input gives empty output.
    """
    parser = RoleParser(costs)
    key_ddl = f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
    schema = f"{key_ddl}, {_ROWS_SCHEMA}, {_REPORT_SCHEMA}"
    to_batch = batch_builder(schema)

    def repair_interior_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_repairs = lru_cache(_PATTERN_CACHE_SIZE)(parser.repairs)
        for chunk in rebatch_by_size(batches, "text", chunk_bytes):
            by_id = groupby(zip(*chunk.to_pydict().values()), itemgetter(0))
            segments = [(conv_id, *list(zip(*group))[1:]) for conv_id, group in by_id]
            interior = [
                (conv_id, *_repair_segment(parser, cached_repairs, *segment))
                for conv_id, *segment in segments[1:-1]
            ]
            boundary = [
                (*segment, *[None] * (len(REPAIR_METRICS) + 1))
                for segment in segments[:1] + segments[1:][-1:]
            ]
            yield to_batch(*zip(*interior, *boundary))

    typed_df = df.select(
        "conv_id",
        col("turn").cast("long"),
        sanitize_text("role"),
        sanitize_text("text"),
    )
    # The source partition id is the last sort key, so even identical rows are spread across partitions.
    sorted_df = (
        typed_df.withColumn("origin", spark_partition_id())
        .orderBy(*typed_df.columns, "origin")
        .drop("origin")
    )
    segments_df = checkpoint(
        sorted_df.mapInArrow(repair_interior_segments, schema).withColumn(
            "piece", monotonically_increasing_id()
        )
    )
    boundary_df = checkpoint(
        segments_df.filter("audit IS NULL").select(
            "conv_id", "piece", "turns", "roles", "texts"
        )
    )
    complete_df = segments_df.filter("audit IS NOT NULL").withColumn(
        "is_whole", lit(True)
    )
    return complete_df.unionByName(
        _repair_boundary_segments(boundary_df, parser, key_ddl).withColumn(
            "is_whole", lit(False)
        )
    )


def explode_repaired_rows(segments_df: DataFrame) -> DataFrame:
    """Explode repaired segments into one row per turn, numbered from 0, with the ``edit`` that produced it."""
    edits = split(replace("audit", lit("D")), "")
    exploded_df = segments_df.select(
        "conv_id", inline(arrays_zip("turns", "roles", "texts", edits))
    )
    return exploded_df.toDF("conv_id", "turn", "role", "text", "edit").filter(
        "turn IS NOT NULL"
    )


def build_repair_report(segments_df: DataFrame) -> DataFrame:
    """Return each conversation's ``REPAIR_METRICS``, ``audit``, and the SHA-256 of its repaired ``role:text`` lines.

    Partial digests cannot be merged, so the segments of a long conversation are hashed incrementally, in order.
    """
    lines = array_join(
        zip_with("roles", "texts", lambda role, text: concat_ws(":", role, text)), "\n"
    )
    lines_df = segments_df.withColumn("lines", lines.cast("binary"))
    complete_df = lines_df.filter("is_whole").selectExpr(
        "conv_id", *REPAIR_METRICS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    to_batch = batch_builder(complete_df.schema.toDDL())

    def aggregate_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals, audits, digest, separator = (
                [0] * len(REPAIR_METRICS),
                [],
                hashlib.sha256(),
                b"",
            )
            for segment in group:
                totals = [
                    total + segment[name] for total, name in zip(totals, REPAIR_METRICS)
                ]
                audits.append(segment["audit"])
                if segment["lines"]:
                    digest.update(separator + segment["lines"])
                    separator = b"\n"
            yield to_batch(
                *(
                    [value]
                    for value in (conv_id, *totals, "".join(audits), digest.hexdigest())
                )
            )

    boundary_df = lines_df.filter("NOT is_whole").select(
        "conv_id", "piece", *REPAIR_METRICS, "audit", "lines"
    )
    sorted_df = boundary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return complete_df.union(
        sorted_df.mapInArrow(aggregate_segments, complete_df.schema)
    )


def _repair_boundary_segments(
    segments_df: DataFrame, parser: RoleParser, key_ddl: str
) -> DataFrame:
    """Repair the segments at chunk boundaries, whose conversations may span several chunks."""
    summary_schema = (
        f"{key_ddl}, piece long, last_turn long, last_role string, {_PATHS_SCHEMA}"
    )
    result_schema = f"{key_ddl}, piece long, {_ROWS_SCHEMA}, {_REPORT_SCHEMA}"
    to_context_batch = batch_builder(_CONTEXT_SCHEMA)

    def summarise(
        conv_id: object, piece: int, turns: list, roles: list, texts: list, firsts: list
    ) -> tuple:
        pattern = _build_row_pattern(roles, texts, firsts)
        paths = [
            (entry_state, exit_state, cost, rank, len(audit) - audit.count("D"))
            for entry_state in parser.stacks
            for rank, (exit_state, (cost, audit)) in enumerate(
                sorted(
                    parser.repairs(pattern, entry_state).items(), key=_get_path_audit
                )
            )
        ]
        return conv_id, piece, turns[-1], roles[-1], paths

    def resolve_contexts(summaries: pa.Table) -> pa.Table:
        segments = summaries.sort_by("piece").to_pylist()
        return pa.Table.from_batches(
            [
                to_context_batch(
                    [segment["piece"] for segment in segments],
                    list(_find_min_cost_contexts(segments)),
                )
            ]
        )

    def repair(conv_id: object, piece: int, context: dict, **columns: list) -> tuple:
        return (
            conv_id,
            piece,
            *_repair_segment(
                parser, parser.repairs, **columns, context=_SegmentContext(**context)
            ),
        )

    rows_df = segments_df.select(
        "conv_id", "piece", posexplode(arrays_zip("roles", "texts"))
    )
    by_content = rows_df.groupBy("conv_id", "col.roles", sha2("col.texts", 256))
    first_occurrences_df = by_content.agg(
        F.min(struct("piece", "pos")).alias("first")
    ).select("first.*")
    first_positions_df = first_occurrences_df.groupBy("piece").agg(
        collect_list("pos").alias("firsts")
    )
    annotated_df = checkpoint(
        segments_df.join(first_positions_df, "piece", "left").withColumn(
            "firsts", coalesce("firsts", array())
        )
    )
    contexts_df = (
        _map_segments(annotated_df, summarise, summary_schema)
        .groupBy("conv_id")
        .applyInArrow(resolve_contexts, _CONTEXT_SCHEMA)
    )
    return _map_segments(annotated_df.join(contexts_df, "piece"), repair, result_schema)


def _map_segments(
    segments_df: DataFrame, func: Callable[..., tuple], schema: str
) -> DataFrame:
    to_batch = batch_builder(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_batch(*zip(*[func(**segment) for segment in batch.to_pylist()]))

    return segments_df.mapInArrow(apply, schema)


def _get_path_audit(way: tuple[int, tuple[int, str]]) -> str:
    return way[1][1]


def _find_min_cost_contexts(segments: Sequence[dict]) -> Iterator[_SegmentContext]:
    """Yield each segment's context along the minimum-cost path from ``START`` to ``END``.

    Ties go to the smallest audit in the first segment that differs. Except at the end of the conversation, all of a
    segment's audits stop at its last row, so none is a prefix of another and their ranks can be compared instead.
    """
    cost_to_end, best_paths = {END: 0}, []
    for segment in reversed(segments):
        candidates = [path for path in segment["ways"] if path["exit"] in cost_to_end]
        candidates.sort(
            key=lambda path: (path["cost"] + cost_to_end[path["exit"]], path["rank"]),
            reverse=True,
        )
        best_paths.append({path["entry"]: path for path in candidates})
        cost_to_end = {
            entry: path["cost"] + cost_to_end[path["exit"]]
            for entry, path in best_paths[-1].items()
        }
    context = _SegmentContext()
    for segment, best_by_entry in zip(segments, reversed(best_paths)):
        path = best_by_entry[context.entry]
        yield context._replace(exit=path["exit"])
        rows_before = context.rows_before + path["n_rows"]
        context = _SegmentContext(
            path["exit"], END, rows_before, segment["last_turn"], segment["last_role"]
        )


def _build_row_pattern(
    roles: Sequence[str], texts: Sequence[str], firsts: Iterable[int] | None
) -> tuple:
    """Return each row's role initial and first matching fault type.

    ``firsts`` holds the positions of first occurrences. If ``None``, they are computed from the given rows alone.
    """
    if firsts is None:
        firsts = {
            row: pos for pos, row in reversed(list(enumerate(zip(roles, texts))))
        }.values()
    first_positions, pattern = set(firsts), []
    for pos, (role, text) in enumerate(zip(roles, texts)):
        last_char = text.rstrip(string.whitespace)[-1:]
        fault_flags = (
            not last_char,
            pos not in first_positions,
            last_char not in _SENTENCE_TERMINATORS,
        )
        pattern.append(
            (
                role[:1],
                FAULT_TYPES[fault_flags.index(True)] if any(fault_flags) else None,
            )
        )
    return tuple(pattern)


def _repair_segment(
    parser: RoleParser,
    find_repairs: Callable[[tuple, int], dict[int, tuple[int, str]]],
    turns: Sequence[int | None],
    roles: Sequence[str],
    texts: Sequence[str],
    firsts: Iterable[int] | None = None,
    context: _SegmentContext = _SegmentContext(),
) -> tuple:
    """Repair one segment and return its new turns, roles and texts, followed by its metrics and audit."""
    pattern = _build_row_pattern(roles, texts, firsts)
    cost, audit = find_repairs(pattern, context.entry)[context.exit]
    input_rows = zip(roles, texts)
    new_roles = []
    new_texts = []
    expects_assistant = parser.awaits_answer(context.entry)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(input_rows)
        if edit != "D":
            new_roles.append(
                role
                if edit == "K"
                else SPEAKER_ROLES["a" if expects_assistant else "u"]
            )
            new_texts.append(text)
            expects_assistant = new_roles[-1].startswith("u")

    initials, faults = zip(*pattern)
    transitions = pairwise(
        initials if context.last_role is None else (context.last_role[:1], *initials)
    )
    turn_pairs = pairwise(
        turn for turn in (context.last_turn, *turns) if turn is not None
    )
    gaps = sum(max(b - a - 1, 0) for a, b in turn_pairs)
    illegal = sum(pair not in _VALID_ROLE_TRANSITIONS for pair in transitions)
    new_turns = list(range(context.rows_before, context.rows_before + len(new_roles)))
    return (
        new_turns,
        new_roles,
        new_texts,
        gaps,
        *map(faults.count, FAULT_TYPES),
        illegal,
        cost,
        audit,
    )
