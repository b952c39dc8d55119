"""All conversation turns in this file are synthetic test data."""

import random
from collections import defaultdict
from itertools import batched, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from wardloom.llm import conversations
from wardloom.llm.conversations import (
    FAULTS,
    audit_conversations,
    audit_repairs,
    repair_conversations,
    get_repaired_turns,
)
from wardloom.llm.turn_edits import (
    STATES,
    EditCosts,
    TransitionTable,
    Trellis,
    resolve_boundary_states,
    trace_back,
)
from wardloom.operators.small import create_local_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant", "system", "tool")
AUDIT_CODE_TRANSLATION = str.maketrans("uaUA", "IIRR")
TRANSITIONS = TransitionTable(EditCosts())


def build_trellis(validated_turns: list[tuple], entry_state: int = 0) -> Trellis:
    trellis = Trellis(TRANSITIONS, entry_state)
    for role, _, fault in validated_turns:
        trellis.add(role[:1], fault)
    return trellis


def random_validated_turns(rng: random.Random, length: int) -> list[tuple]:
    role_weights, fault_weights = (
        [rng.random() ** 3 for _ in range(4)] for _ in range(2)
    )
    roles = rng.choices(ROLES, role_weights, k=length)
    faults = rng.choices([None, *FAULTS], fault_weights, k=length)
    return [(role, "", fault) for role, fault in zip(roles, faults, strict=True)]


def random_turns(conv_id: int | None, length: int) -> list[tuple]:
    rng = random.Random(str(conv_id))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"Turn {i}{suffix}"
            for i in range(length)
            for suffix in (".", "? \n", "!", "")
        ),
    ]
    turn_numbers = [None, *range(-1, length)]
    roles = [*ROLES, *ROLES[:2] * 3, None, "", "agent"]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(length)
    ]


def assert_audit_matches_brute_force(spark, rows: list[tuple], **options) -> None:
    turns_by_conv_id = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv_id[conv_id].append(turn)
    turns_df = with_clashing_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    expected = {
        conv_id: brute_force.conversation_audit(turns)
        for conv_id, turns in turns_by_conv_id.items()
    }
    for audit_df in (
        audit_repairs(repair_conversations(turns_df, **options)),
        audit_conversations(turns_df, **options),
    ):
        assert {row.conv_id: row[1:] for row in audit_df.collect()} == expected


def test_short_conversation_repair_matches_exhaustive_search():
    turn_variants = [
        (role, "", fault) for role in ROLES for fault in (None, "blank", "truncated")
    ]
    triples = random.Random(0).sample(list(product(turn_variants, repeat=3)), 12)
    for turns in [
        *product(turn_variants, repeat=1),
        *product(turn_variants, repeat=2),
        *triples,
    ]:
        optimal_repair = brute_force.repair_by_enumeration(turns)
        assert brute_force.repair(turns) == optimal_repair
        assert (
            "".join(build_trellis(turns).finish()).translate(AUDIT_CODE_TRANSLATION)
            == optimal_repair[1]
        )


def test_chunked_repair_matches_single_pass_repair():
    rng = random.Random(1)
    for _ in range(300):
        turns = random_validated_turns(rng, rng.randint(1, 30))
        single_pass_scripts = build_trellis(turns).finish()
        assert (
            "".join(single_pass_scripts).translate(AUDIT_CODE_TRANSLATION)
            == brute_force.repair(turns)[1]
        )

        chunks = [
            [build_trellis(chunk, entry_state) for entry_state in STATES]
            for chunk in batched(turns, rng.randint(1, 9))
        ]
        states = resolve_boundary_states(
            [[trellis.frontier() for trellis in chunk] for chunk in chunks], EditCosts()
        )
        chunk_scripts = (
            trace_back(
                chunk[states[i]].backpointers, states[i + 1], chunk is chunks[-1]
            )
            for i, chunk in enumerate(chunks)
        )
        assert [
            script for scripts in chunk_scripts for script in scripts
        ] == single_pass_scripts


def test_trellis_state_stays_compact_for_long_conversations():
    trellis = build_trellis(random_validated_turns(random.Random(2), 200_000))
    assert len(trellis.backpointers) == 4 * 200_000 and len(TRANSITIONS) < 100_000


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hello."),
        ("user", "Hello."),
        ("user", "Hi!"),
        ("user", "And the"),
    ]
    rows = [("chat", turn, *row) for turn, row in enumerate(messages)]
    turns_df = create_local_dataframe(
        spark, rows, "conv_id string, turn int, role string, text string"
    )
    edits_df = repair_conversations(turns_df)
    assert edits_df.orderBy("step").select(
        "turn", "fault", "edit", "cost"
    ).collect() == [
        (0, None, "K", 0),
        (1, None, "K", 0),
        (2, "duplicate", "D", 4),
        (3, None, "R", 3),
        (4, "truncated", "D", 4),
    ]
    # With zero truncation cost, IKR and RKI both cost 6 for the last two turns; IKR wins the tie because it sorts first.
    lenient_df = (
        get_repaired_turns(repair_conversations(turns_df, EditCosts(truncated=0)))
        .orderBy("step")
        .drop("step")
    )
    expected = [
        *messages[:2],
        ("assistant", ""),
        ("user", "Hi!"),
        ("assistant", "And the"),
    ]
    assert lenient_df.collect() == [("chat", *row) for row in expected]
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_edge_case_rows_across_small_arrow_batches(spark, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    conv_ids = [None, 2**62 + 1, 2**62 + 2, *range(100)]
    rows = [
        row
        for i, conv_id in enumerate(conv_ids)
        for row in random_turns(conv_id, 1 + i * 7 % 25)
    ]
    long_text_rows = [
        (-1, 2**60 + 1, "user", "word " * 400_000 + "end."),
        (-1, 2**60 + 4, "assistant", " " * 1_000_000),
    ]
    assert_audit_matches_brute_force(spark, rows + rows[::9] + long_text_rows)


def test_oversized_conversations_are_chunked_and_match_brute_force(
    spark, spark_settings, monkeypatch
):
    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    checkpointed_dfs = []
    original_checkpoint = conversations.checkpoint
    monkeypatch.setattr(conversations, "checkpoint", checkpoint_spy)
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    user_only_turns = [(2, turn, "user", f"Line {turn}.") for turn in range(121)]
    rows = [
        *random_turns(None, 150),
        *user_only_turns,
        *[(3, 5, "user", "Again!")] * 200,
        *random_turns(4, 6),
    ]
    assert_audit_matches_brute_force(spark, rows, max_held_bytes=6000)

    repair_spill_df, audit_spill_df = (
        df for df in checkpointed_dfs if "backpointers" in df.columns
    )
    for spill_df in (repair_spill_df, audit_spill_df):
        chunk_lengths = [
            row[0]
            for row in spill_df.select(F.length(get("backpointers", 0)) / 4).collect()
        ]
        assert sum(chunk_lengths) == len(rows) - 6 and max(chunk_lengths) < 50


def test_empty_input(spark):
    assert audit_repairs(
        repair_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA))
    ).isEmpty()
    assert audit_conversations(
        create_local_dataframe(spark, [], TURNS_SCHEMA)
    ).isEmpty()
