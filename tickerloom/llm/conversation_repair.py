"""Detect structural faults in conversations and repair them with minimum-cost edits.

No step collects a whole conversation into one group. Turns get a global row number without their texts and are parsed
in short spans, whose chart cells are merged level by level; see `repair_grammar`. Only the audit string, about one
byte per turn, ends up in a single row.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    try_subtract,
    try_sum,
    unhex,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.distributed.groups import ROWS_PER_OUTPUT_BATCH
from tickerloom.distributed.joins import lookup_join
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.llm import repair_grammar as grammar
from tickerloom.llm.arrays import (
    lengths_to_offsets,
    flat_bytes,
    offsets_to_run_ids,
    split_batches_by_bytes,
)
from tickerloom.workspace import materialize

TURNS_PER_CHART = 8
SPANS_PER_JOIN = 1024
# Rows with the same turn and role are ordered by a text prefix of this length, then by digest.
TIE_CHARACTERS = 32

NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
FAULT_TYPES = ("blank", "duplicate", "truncated")

CELL_TYPE = "array<struct<cost: long, audit: string, nonterminal: string>>"
ARROW_CELL_TYPE = pa.list_(
    pa.struct({"cost": pa.int64(), "audit": pa.string(), "nonterminal": pa.string()})
)


@dataclass(frozen=True)
class RepairResult:
    """Output of `repair_conversations`.

    - `faults` has each input row's `conv_id`, `turn` and `role`, its `fault` or null, whether the transition from the
      previous role is `illegal`, and `gap`, the count of missing turn numbers directly before it.
    - `report` has one row per `conv_id` with the totals `gaps`, `blank`, `duplicate`, `truncated` and `illegal`, the
      repair `cost`, and `audit`, an edit script with the first letter of each edit in order.
    - `turns` has the repaired conversations: `conv_id`, zero-based `position`, `role`, `text`, the `edit` that
      produced the row, and the original `turn`, which is null for inserted rows.
    """

    faults: DataFrame
    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Repair conversations so that user and assistant turns alternate after an optional system turn.

    `turns` has `conv_id`, `turn`, `role` and `text`. Each row gets the first fault that applies: 'blank' (only ASCII
    whitespace), 'duplicate' (same role and text as an earlier row) or 'truncated' (does not end in `.`, `!` or `?`).
    Blank and duplicate rows are deleted. Other rows can be kept (cost 0), relabeled as user or assistant (cost 3) or
    deleted (cost 4). Retaining a truncated row costs an extra 3, and inserting an empty turn costs 3. Ties in cost go
    to the lexicographically smallest audit string.

    Roles are classified by their first letter. Rows are ordered by turn (nulls first), then role and text; repeated
    rows are duplicates. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content_hash = substring(
        unhex(sha2(concat_ws(":", length(role), role, text), 256)), 1, 16
    )
    # Wrap the id in a struct to get a null-safe join key.
    normalized_turns = turns.select(
        struct("conv_id"), col("turn").cast("long"), role, text, content_hash
    )
    normalized_turns = normalized_turns.toDF(
        "conversation", "turn", "role", "text", "said"
    )

    flagged_turns = materialize(_detect_faults(normalized_turns))
    conversation_stats = flagged_turns.groupBy("conversation").agg(
        F.min("place").alias("first"),
        count("*").alias("length"),
        try_sum("gap").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        count_if("illegal").alias("illegal"),
    )
    conversation_stats = materialize(conversation_stats)
    report = materialize(
        conversation_stats.join(
            _find_min_cost_edits(flagged_turns, conversation_stats), "first"
        )
    )
    return RepairResult(
        flagged_turns.select(
            "conversation.conv_id", "turn", "role", "fault", "illegal", "gap"
        ),
        report.select(
            "conversation.conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", "audit"
        ),
        _apply_edits(report, flagged_turns, normalized_turns),
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return, per `conv_id`, the `sha256` of its repaired turns as newline-separated `role:text` lines.

    SHA-256 cannot be computed in parallel, so a single task streams each conversation, one batch at a time.
    """
    schema = turns.select("conv_id", lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_lines(lines: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for _, line in lines:
            hasher.update(line)
        return hasher.hexdigest()

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
        digests = (
            {"conv_id": conv_id, "sha256": hash_lines(conv_lines)}
            for conv_id, conv_lines in groupby(lines, itemgetter(0))
        )
        while output_rows := list(islice(digests, ROWS_PER_OUTPUT_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    line = concat(
        when(col("position") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    )
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.select("conv_id", line.cast("binary").alias("line")).mapInArrow(
        hash_conversations, schema
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Return each turn with its global row number (`place`) and detected faults, without its text."""
    text = col("text")
    text_fault = when(~text.rlike(NON_BLANK_PATTERN), "blank").when(
        ~text.rlike(SENTENCE_END_PATTERN), "truncated"
    )
    tiebreakers = {
        "opening": left(text, lit(TIE_CHARACTERS)),
        "copy": monotonically_increasing_id(),
    }
    sort_columns = ["conversation.conv_id", "turn", "role", "opening", "said", "copy"]
    numbered_turns = with_global_row_number(
        turns.withColumns({"flaw": text_fault, **tiebreakers}).drop("text"),
        sort_columns,
    )

    first_occurrences = numbered_turns.groupBy("conversation", "said").agg(
        F.min("place").alias("place")
    )
    first_occurrences = first_occurrences.select("place", lit(True).alias("is_new"))
    previous_turns = numbered_turns.selectExpr(
        "place + 1 AS place",
        "struct(conversation, turn, left(role, 1) AS initial) AS before",
    )
    has_previous_turn = col("before.conversation") == col("conversation")
    role_transition = concat("before.initial", left("role", lit(1)))
    turn_increases = has_previous_turn & (col("turn") > col("before.turn"))
    is_duplicate = col("is_new").isNull() & ~col("flaw").eqNullSafe("blank")
    return (
        numbered_turns.join(first_occurrences, "place", "left")
        .join(previous_turns, "place", "left")
        .select(
            *("conversation", "place", "turn", "role", "said"),
            when(is_duplicate, "duplicate").otherwise(col("flaw")).alias("fault"),
            when(has_previous_turn, ~role_transition.isin(*grammar.VALID_TRANSITIONS))
            .otherwise(False)
            .alias("illegal"),
            when(turn_increases, try_subtract("turn", "before.turn") - 1)
            .otherwise(0)
            .alias("gap"),
        )
    )


def _find_min_cost_edits(
    flagged_turns: DataFrame, conversation_stats: DataFrame
) -> DataFrame:
    """Return the `cost` and `audit` of each conversation's minimum-cost repair, keyed by its `first` row number."""

    @arrow_udf(CELL_TYPE)
    def parse_spans(spans: pa.Array) -> pa.Array:
        return _cells_to_arrow(map(grammar.parse, spans.to_pylist()))

    @arrow_udf(CELL_TYPE)
    def join_spans(span_groups: pa.Array) -> pa.Array:
        return _cells_to_arrow(
            grammar.join_spans([_entries_to_cell(entries) for entries in group.as_py()])
            for group in span_groups
        )

    def group_spans(spans: DataFrame, group_size: int) -> DataFrame:
        """Collect the cells of every `group_size` consecutive spans into an ordered `parts` array.

        `last` is the index of the conversation's last span.
        """
        parent_indices = (
            expr(f"{name} div {group_size}").alias(name) for name in ("span", "last")
        )
        sorted_cells = sort_array(collect_list(struct("span", "cell")))["cell"]
        return spans.groupBy("first", *parent_indices).agg(sorted_cells.alias("parts"))

    role_initial = left("role", lit(1))
    fault = col("fault")
    role_initial = when(role_initial.isin(*grammar.INITIALS), role_initial).otherwise(
        grammar.OTHER_ROLE
    )
    symbol = (
        when(fault.isNull(), role_initial)
        .when(fault == "truncated", upper(role_initial))
        .otherwise(grammar.UNUSABLE)
    )
    num_conversations, max_turns = conversation_stats.agg(
        count("*"), zeroifnull(F.max("length"))
    ).first()
    row_ranges = conversation_stats.select("conversation", "first", "length")
    turns = lookup_join(
        flagged_turns, row_ranges, "conversation", "place", at_most=num_conversations
    ).withColumn("cell", symbol)
    turns = turns.selectExpr(
        "first", "place - first AS span", "length - 1 AS last", "cell"
    )

    spans = group_spans(turns, TURNS_PER_CHART).withColumn(
        "cell", parse_spans(array_join("parts", ""))
    )
    turns_per_span = TURNS_PER_CHART
    while turns_per_span < max_turns:
        spans = materialize(spans.drop("parts"))
        merged_spans = group_spans(spans.where("last > 0"), SPANS_PER_JOIN).withColumn(
            "cell", join_spans("parts")
        )
        spans, turns_per_span = (
            spans.where("last = 0").union(merged_spans.drop("parts")),
            turns_per_span * SPANS_PER_JOIN,
        )
    best_entry = array_min(
        F.filter(
            "cell",
            lambda entry: entry.nonterminal.isin(*grammar.ACCEPTING_NONTERMINALS),
        )
    )
    return spans.select("first", best_entry.alias("best")).select(
        "first", "best.cost", "best.audit"
    )


def _cells_to_arrow(cells: Iterable[grammar.Cell]) -> pa.Array:
    return pa.array(
        [
            [(*best_repair, nonterminal) for nonterminal, best_repair in cell.items()]
            for cell in cells
        ],
        ARROW_CELL_TYPE,
    )


def _entries_to_cell(entries: list[dict]) -> grammar.Cell:
    return {entry["nonterminal"]: (entry["cost"], entry["audit"]) for entry in entries}


def _apply_edits(
    report: DataFrame, flagged_turns: DataFrame, normalized_turns: DataFrame
) -> DataFrame:
    audits = report.select("conversation.conv_id", "first", "audit")
    schema = f"conv_id {audits.dtypes[0][1]}, position long, edit string, place long, answers boolean"
    edits = audits.mapInArrow(_expand_edits, schema)
    edits = edits.withColumn(
        "new_role", when(col("answers"), "assistant").otherwise("user")
    )
    # Duplicates are always deleted, so the join key is unique on both sides however often a text repeats.
    texts = normalized_turns.groupBy("conversation", "said").agg(
        first("text").alias("text")
    )
    is_insert = col("edit") == grammar.INSERT
    retained_turns = (
        edits.where(~is_insert)
        .join(flagged_turns, "place")
        .join(texts, ["conversation", "said"])
    )
    repaired_turns = retained_turns.unionByName(
        edits.where(is_insert).withColumn("text", lit("")), allowMissingColumns=True
    )
    role = when(col("edit") == grammar.KEEP, col("role")).otherwise(col("new_role"))
    return repaired_turns.select(
        "conv_id", "position", role.alias("role"), "text", "edit", "turn"
    )


def _expand_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand audit strings into one row per edit, skipping deletes.

    `answers` marks the assistant turns: the last turn of a conversation and every second turn before it.
    """
    for batch in split_batches_by_bytes(batches, "audit"):
        edit_codes, audit_offsets = flat_bytes(batch["audit"])
        input_offsets, output_offsets = (
            lengths_to_offsets(edit_codes != ord(edit))
            for edit in (grammar.INSERT, grammar.DELETE)
        )
        edit_indices = np.flatnonzero(edit_codes != ord(grammar.DELETE))
        row_indices = offsets_to_run_ids(audit_offsets)[edit_indices]
        edits = {
            "conv_id": batch["conv_id"].take(row_indices),
            "position": output_offsets[edit_indices]
            - output_offsets[audit_offsets[row_indices]],
            "edit": pa.array(edit_codes[edit_indices].view("S1"), pa.string()),
            "place": batch["first"].to_numpy()[row_indices]
            + input_offsets[edit_indices]
            - input_offsets[audit_offsets[row_indices]],
            "answers": (
                output_offsets[audit_offsets[row_indices + 1]]
                - output_offsets[edit_indices]
            )
            % 2
            == 1,
        }
        yield from pa.table(edits).to_batches(ROWS_PER_OUTPUT_BATCH)
