"""Repair chat transcripts so that each has an optional system turn followed by complete user/assistant exchanges.

Turns are partitioned by conversation, sorted by turn and streamed through a dynamic program that carries its state
across Arrow batches. Oversized conversations are range-partitioned into runs that are processed in parallel. Each run
is evaluated from every possible entry state and spills its backpointers to the shared checkpoint directory. One summary
row per run then determines which backpointers to follow.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    spark_partition_id,
    split,
    struct,
    substr,
    to_json,
    udf,
    when,
)

from wardloom.functions.text import recode
from wardloom.llm.groups import join_salted
from wardloom.llm.texts import text_or_empty
from wardloom.llm.turn_edits import (
    STATES,
    EditCosts,
    TransitionTable,
    Trellis,
    resolve_boundary_states,
    trace_back,
)
from wardloom.operators.small import broadcast_if_small
from wardloom.scratch import checkpoint

FAULTS = ("blank", "duplicate", "truncated")
MAX_BUFFER_BYTES = 32 << 20

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_OPCODE_TO_EDIT = {"K": "K", "D": "D", "U": "R", "A": "R", "u": "I", "a": "I"}
_OPCODE_TO_ROLE = {"U": "user", "A": "assistant", "u": "user", "a": "assistant"}

_TURN_SORT_COLUMNS = ("conversation", "has_turn", "turn", "role", "text")
_EDIT_SCRIPT_SCHEMA = (
    "conversation string, has_turn boolean, turn long, role string, text string, fault string, place long,"
    " script string"
)
_MAX_SCRIPT_LENGTH = 4
# Task memory used per turn, excluding its text.
_TURN_OVERHEAD_BYTES = 256


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    max_held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Return the minimum-cost edits for each conversation, one row per edit. Ties are broken lexicographically.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. The result has their repaired values, plus:

    - ``step``, which increases within a conversation but is not consecutive;
    - ``edit`` and its ``cost``: ``K`` keeps a turn, ``R`` relabels it as user or assistant, ``D`` deletes it, and ``I``
      inserts an empty turn with null ``turn`` and ``original_role``;
    - ``fault``, the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier turn) and
      ``truncated`` (does not end in one of ``.!?``). Blank and duplicate turns are always deleted.

    Roles are matched on their first character. Null turn numbers sort first, and ties are ordered by role and then by
    text, so a repeated row is a duplicate. Null texts and roles are treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are dropped. A conversation larger than ``max_held_bytes`` is split across
    tasks, which does not affect the result.
    """
    return _restore_conv_id(
        turns,
        reduce(
            DataFrame.unionByName, _compute_edits_by_size(turns, costs, max_held_bytes)
        ),
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``step``, ``role`` and ``text`` of the turns left after :func:`repair_conversations`."""
    return edits.where(col("edit") != "D").select("conv_id", "step", "role", "text")


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits from :func:`repair_conversations`, one row per conversation.

    Counts the ``gaps`` in turn numbers, each fault type, and the ``illegal`` transitions between original roles.
    ``audit`` lists the edit codes in order, ``cost`` is their total, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. Hashing is sequential, so each conversation is streamed through a single task.
    """
    return _restore_conv_id(
        edits,
        _audit_sorted_edits(
            _partition_by_conversation(edits.select("*", _conversation_key()))
        ),
    )


def audit_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    max_held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Apply :func:`repair_conversations` and :func:`audit_repairs`, reshuffling only oversized conversations."""
    regular, *oversized = _compute_edits_by_size(turns, costs, max_held_bytes)
    return _restore_conv_id(
        turns,
        reduce(
            DataFrame.union,
            map(
                _audit_sorted_edits,
                [regular, *map(_partition_by_conversation, oversized)],
            ),
        ),
    )


def _compute_edits_by_size(
    turns: DataFrame, costs: EditCosts, max_held_bytes: int
) -> list[DataFrame]:
    """Return the edits for regular conversations (co-partitioned and sorted), then for oversized ones, if any."""
    prepared = _prepare_turns(turns)
    sizes = prepared.groupBy("conversation").agg(
        F.sum(octet_length("text") + _TURN_OVERHEAD_BYTES).alias("bytes")
    )
    oversized_sizes = checkpoint(sizes.where(col("bytes") > max_held_bytes))
    if oversized_bytes := oversized_sizes.agg(F.sum("bytes")).first()[0]:
        oversized_keys = broadcast_if_small(oversized_sizes.select("conversation"))
        n_ranges = math.ceil(oversized_bytes / max_held_bytes)
        regular, oversized = (
            prepared.join(oversized_keys, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        script_dfs = [
            _compute_edit_scripts(regular, costs),
            _compute_edit_scripts_by_range(oversized, n_ranges, costs),
        ]
    else:
        script_dfs = [_compute_edit_scripts(prepared, costs)]
    return [_apply_edit_scripts(df, costs) for df in script_dfs]


def _partition_by_conversation(edits: DataFrame) -> DataFrame:
    return edits.repartition("conversation").sortWithinPartitions(
        "conversation", "step"
    )


def _audit_sorted_edits(edits: DataFrame) -> DataFrame:
    line = (
        when(col("edit") != "D", concat_ws(":", "role", "text"))
        .cast("binary")
        .alias("line")
    )
    audit_input = edits.select(
        "conversation",
        *_turn_number_columns(),
        "original_role",
        "fault",
        "edit",
        "cost",
        line,
    )
    count_fields = ", ".join(
        f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return audit_input.mapInPandas(
        _audit_partition,
        f"conversation string, {count_fields}, audit string, repaired_sha256 string",
    )


def _conversation_key() -> Column:
    """Encode ``conv_id`` as a string key, because pandas converts integer columns with nulls to lossy floats."""
    return coalesce(concat(lit("#"), col("conv_id").cast("string")), lit("")).alias(
        "conversation"
    )


def _restore_conv_id(turns: DataFrame, df: DataFrame) -> DataFrame:
    conv_id = substr(nullif("conversation", lit("")), lit(2))
    return df.select(
        conv_id.cast(turns.schema["conv_id"].dataType).alias("conv_id"),
        *df.drop("conversation").columns,
    )


def _turn_number_columns() -> tuple[Column, Column]:
    return isnotnull("turn").alias("has_turn"), coalesce(
        col("turn").cast("long"), lit(0)
    ).alias("turn")


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Fill nulls and flag the faults that can be detected from a single row (blank and truncated)."""
    role = coalesce(col("role").cast("string"), lit(""))
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    return turns.select(
        _conversation_key(),
        *_turn_number_columns(),
        make_valid_utf8(role).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    ).withColumn(
        "fault",
        when(last_char == "", "blank").when(~last_char.isin(*".!?"), "truncated"),
    )


def _compute_edit_scripts(turns: DataFrame, costs: EditCosts) -> DataFrame:
    sorted_turns = turns.repartition("conversation").sortWithinPartitions(
        *_TURN_SORT_COLUMNS
    )
    return sorted_turns.mapInPandas(
        partial(_stream_conversations, costs), _EDIT_SCRIPT_SCHEMA
    )


def _stream_conversations(
    costs: EditCosts, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield turns with their edit scripts, buffering each batch's last conversation as it may continue in the next."""
    transitions = TransitionTable(costs)
    current_key, trellis, seen = None, None, set()
    buffer = []
    faults = []
    positions = []
    scripts = []

    def flush() -> pd.DataFrame:
        pending = pd.concat(buffer, ignore_index=True)
        n = len(scripts)
        completed = pending[:n].assign(
            fault=faults[:n], place=positions, script=scripts
        )
        buffer[:], faults[:], positions[:], scripts[:] = (
            [pending[n:]],
            faults[n:],
            [],
            [],
        )
        return completed

    def finish_conversation() -> None:
        turn_scripts = trellis.finish()
        scripts.extend(turn_scripts)
        positions.extend(range(len(turn_scripts)))

    for batch in batches:
        buffer.append(batch.drop(columns="fault"))
        for row in batch.itertuples(index=False):
            if row.conversation != current_key:
                if trellis:
                    finish_conversation()
                current_key, trellis, seen = (
                    row.conversation,
                    Trellis(transitions),
                    set(),
                )
            fault = (
                "duplicate"
                if row.fault != "blank" and (row.role, row.text) in seen
                else row.fault
            )
            seen.add((row.role, row.text))
            faults.append(fault)
            trellis.add(row.role[:1], fault)
        if scripts:
            yield flush()
    if trellis:
        finish_conversation()
        yield flush()


def _compute_edit_scripts_by_range(
    turns: DataFrame, n_ranges: int, costs: EditCosts
) -> DataFrame:
    """Like :func:`_compute_edit_scripts`, but range-partition each conversation into runs of consecutive turns."""
    # Row ids and range bounds are non-deterministic, so checkpoint each before it is used downstream.
    with_row_ids = checkpoint(turns.withColumn("copy", monotonically_increasing_id()))
    sort_columns = [*_TURN_SORT_COLUMNS, "copy"]
    key_columns = {
        "run": spark_partition_id(),
        "place": monotonically_increasing_id(),
        "content": sha2(to_json(struct("conversation", "role", "text")), 256),
    }
    partitioned = checkpoint(
        with_row_ids.repartitionByRange(n_ranges, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(key_columns)
    )
    projected = partitioned.select(
        "conversation", "run", "place", "content", "role", "fault"
    )
    first_seen = checkpoint(
        projected.groupBy("content").agg(
            F.min("place").alias("first"), count("*").alias("group_size")
        )
    )
    fault = expr("if(place > first AND NOT fault <=> 'blank', 'duplicate', fault)")
    flagged = checkpoint(
        join_salted(
            projected, first_seen, "content", "place", sizes=first_seen
        ).withColumn("fault", fault)
    )

    run_results = checkpoint(
        flagged.repartition("conversation", "run")
        .sortWithinPartitions("place")
        .mapInPandas(
            partial(_stream_runs, costs),
            "conversation string, start long, frontiers array<array<array<long>>>, backpointers array<binary>",
        )
    )
    boundary_states = (
        run_results.drop("backpointers")
        .groupBy("conversation")
        .applyInPandas(
            lambda runs: _stitch_runs(runs, costs),
            "start long, entry int, exit int, is_last boolean",
        )
    )
    trace_back_udf = udf(trace_back, "array<string>", useArrow=True)
    run_scripts = trace_back_udf(get("backpointers", "entry"), "exit", "is_last")
    scripts = run_results.join(boundary_states, "start").select(
        "start", posexplode(run_scripts).alias("offset", "script")
    )
    return (
        partitioned.select(*_TURN_SORT_COLUMNS, "place")
        .join(flagged.select("place", "fault"), "place")
        .join(scripts.selectExpr("start + offset AS place", "script"), "place")
    )


def _iter_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in batch.itertuples(index=False))


def _stream_runs(
    costs: EditCosts, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one row per run with its ``start`` position and the frontier and backpointers for each entry state."""
    transitions = TransitionTable(costs)
    for (conversation, _), run in groupby(
        _iter_rows(batches), attrgetter("conversation", "run")
    ):
        trellises, start = [Trellis(transitions, entry) for entry in STATES], None
        for row in run:
            start = row.place if start is None else start
            for trellis in trellises:
                trellis.add(row.role[:1], row.fault)
        frontiers = [trellis.frontier() for trellis in trellises]
        yield pd.DataFrame(
            [
                (
                    conversation,
                    start,
                    frontiers,
                    [bytes(trellis.backpointers) for trellis in trellises],
                )
            ]
        )


def _stitch_runs(runs: pd.DataFrame, costs: EditCosts) -> pd.DataFrame:
    runs = runs.sort_values("start")
    states = resolve_boundary_states(runs["frontiers"], costs)
    return runs[["start"]].assign(
        entry=states[:-1], exit=states[1:], is_last=runs["start"] == runs["start"].max()
    )


def _apply_edit_scripts(scripts: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each turn's edit script into one row per opcode."""
    opcode, fault = col("letter"), col("fault")
    is_original = ~opcode.isin("u", "a")
    penalty = when(
        is_original & (opcode != "D") & (fault == "truncated"), costs.truncated
    ).otherwise(0)
    return scripts.select(
        "*", posexplode(split("script", "")).alias("offset", "letter")
    ).select(
        "conversation",
        (col("place") * _MAX_SCRIPT_LENGTH + col("offset")).alias("step"),
        when(is_original & col("has_turn"), col("turn")).alias("turn"),
        coalesce(recode("letter", _OPCODE_TO_ROLE), "role").alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
        when(is_original, col("role")).alias("original_role"),
        when(is_original, fault).alias("fault"),
        recode("letter", _OPCODE_TO_EDIT).alias("edit"),
        (recode("letter", {op: costs.of(op) for op in _OPCODE_TO_EDIT}) + penalty)
        .cast("long")
        .alias("cost"),
    )


def _audit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audits = (
        (key, *_audit_conversation(edits))
        for key, edits in groupby(_iter_rows(batches), attrgetter("conversation"))
    )
    return (pd.DataFrame(rows) for rows in batched(audits, 1000))


def _audit_conversation(edits: Iterator[tuple]) -> tuple:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_role_code = None
    separator = b""
    for row in edits:
        edit_codes += row.edit.encode()
        counts["cost"] += row.cost
        counts[row.fault] += 1
        if row.edit != "D":
            digest.update(separator + row.line)
            separator = b"\n"
        if row.edit != "I":
            role_code = row.original_role[:1]
            counts["illegal"] += (
                prev_role_code is not None
                and prev_role_code + role_code not in _VALID_ROLE_TRANSITIONS
            )
            prev_role_code = role_code
        if row.has_turn:
            counts["gaps"] += (
                0 if prev_turn is None else max(row.turn - prev_turn - 1, 0)
            )
            prev_turn = row.turn
    return (
        *(counts[name] for name in ("gaps", *FAULTS, "illegal", "cost")),
        edit_codes.decode(),
        digest.hexdigest(),
    )
