import random
from dataclasses import replace
from itertools import groupby

import pytest

from tempolake.operators import scd
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset

SPEC = scd.ChangeSpec(keys=("id",), sequence_by="seq", tie_break=("arrival",))
CHANGE_SCHEMA = "id INT, seq INT, plan STRING, note INT, arrival INT"


def generate_change_log(seed):
    rng = random.Random(seed)
    ids = [*range(40), None]
    seq_values = [*range(8), None]
    changes = [
        (*map(rng.choice, (ids, seq_values, ["a", "b", None], [1, 2, None])), arrival)
        for arrival in range(400)
    ]
    deletes = [(rng.choice(ids), rng.choice(seq_values)) for _ in range(60)]
    return changes + changes[:50], deletes


def build_expected_history(changes, deletes, track_plan_only):
    expected = []
    for key in {row[0] for row in changes}:
        sorted_changes = sorted(
            (row for row in changes if row[0] == key), key=lambda r: r[-1]
        )
        events = {row[1]: row for row in sorted_changes}
        events |= {seq: None for deleted_key, seq in deletes if deleted_key == key}
        events.pop(None, None)
        state = {
            seq: row and [row[2]] if track_plan_only else seq
            for seq, row in events.items()
        }
        runs = [list(run) for _, run in groupby(sorted(events), state.get)]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            if last_change := events[run[-1]]:
                end = next_run[0]
                expected.append(
                    (*last_change, run[0], end, end is not None and not events[end])
                )
    return expected


@pytest.mark.parametrize("untracked", [None, ("note",)])
@pytest.mark.parametrize("seed", [1, 2])
def test_history_matches_reference_implementation(spark, seed, untracked):
    changes, deletes = generate_change_log(seed)
    spec = replace(SPEC, untracked=untracked)
    deletes_df = literal_frame(spark, deletes, "id INT, gone INT")
    changes_df = scd.with_deletes(
        literal_frame(spark, changes, CHANGE_SCHEMA), deletes_df, spec, "gone"
    )
    expected = build_expected_history(changes, deletes, track_plan_only=bool(untracked))

    history_df = scd.history(changes_df, spec)
    expected_current = [row[:5] for row in expected if row[6] is None]
    assert as_multiset(history_df) == as_multiset(expected)
    assert as_multiset(scd.current_rows(changes_df, spec)) == as_multiset(
        expected_current
    )
    assert scd.open_versions(history_df).count() == len(expected_current)


def test_tie_break_defaults_to_row_values_and_preserves_nested_columns(spark):
    rows = [(1, 5, {"k": 1}, [1]), (1, 5, {"k": 2}, [None]), (1, 4, {"k": 9}, [])]
    for input_rows in (rows, rows[::-1]):
        changes_df = literal_frame(
            spark, input_rows, "id INT, seq INT, m MAP<STRING, INT>, a ARRAY<INT>"
        )
        (current_row,) = scd.current_rows(
            changes_df, replace(SPEC, tie_break=())
        ).collect()
        assert tuple(current_row) == rows[1]


def test_as_of_join_uses_half_open_validity_intervals(spark):
    changes_df = literal_frame(
        spark, [(1, 10, "a", 0, 0), (1, 20, "b", 0, 0)], CHANGE_SCHEMA
    )
    events_df = literal_frame(
        spark, [(1, 9), (1, 10), (1, 19), (1, 20), (None, 20)], "id INT, at INT"
    )
    joined_df = scd.join_as_of(events_df, scd.history(changes_df, SPEC), "id", "at")
    assert as_multiset(joined_df.select("id", "at", "plan")) == as_multiset(
        [(1, 9, None), (1, 10, "a"), (1, 19, "a"), (1, 20, "b"), (None, 20, None)]
    )
