"""Match scoring from reactions and votes on small hand-built rows (pair ids and model names
are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from duelboard.operators import matches as M
from duelboard.sources import schemas

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def pairs_frame(spark, ids):
    rows = [
        {"conversation_pair_id": cid, "created_at": T0, "model_a_name": "left", "model_b_name": "right",
         "categories": ["coding"], "model_a_active_params": 7.0, "model_b_active_params": 70.0,
         "total_conv_a_output_tokens": float("nan"), "total_conv_b_output_tokens": 10.0,
         "total_conv_a_kwh": 0.5, "total_conv_b_kwh": None, "conv_turns": 1}
        for cid in ids
    ]
    return spark.createDataFrame(rows, schemas.PAIRS)


def reactions_frame(spark, rows):
    """rows: (pair id, reaction id, side, msg_rank, liked)."""
    full = []
    for cid, rid, side, rank, liked in rows:
        rec = {f.name: None for f in schemas.REACTIONS.fields}
        rec.update(id=rid, timestamp=T0 + dt.timedelta(seconds=rid), received_at=T0 + dt.timedelta(seconds=rid),
                   conversation_pair_id=cid, model_a_name="left", model_b_name="right", model_pos=side,
                   msg_rank=rank, liked=liked, disliked=None if liked is None else not liked)
        full.append(rec)
    return spark.createDataFrame(full, schemas.REACTIONS)


# (reactions as (side, msg_rank, liked)), expected score: 2 = A wins, 1 = draw, 0 = B wins, None = no match
CASES = {
    "one like": ([("a", 1, True)], 2),
    "one non-like": ([("a", 1, False)], 0),
    "one NULL like counts as not liked": ([("b", 1, None)], 2),
    "two likes same side": ([("b", 1, True), ("b", 3, True)], 0),
    "two likes across, equal rank": ([("a", 2, True), ("b", 2, True)], 1),
    "two likes across, earlier wins": ([("b", 1, True), ("a", 2, True)], 0),
    "two non-likes same side": ([("a", 1, False), ("a", 2, False)], 0),
    "two non-likes across, equal rank": ([("a", 4, False), ("b", 4, False)], 1),
    "two non-likes across, earlier loses": ([("a", 1, False), ("b", 2, False)], 0),
    "one of each across": ([("a", 1, False), ("b", 5, True)], 0),
    "one of each same side, like earlier": ([("a", 1, True), ("a", 2, False)], 2),
    "one of each same side, like later": ([("a", 1, False), ("a", 2, True)], 0),
    "one of each same side, same rank": ([("b", 3, True), ("b", 3, False)], 2),
    "three reactions": ([("a", 1, True), ("a", 2, True), ("b", 3, True)], None),
    "side missing is ignored": ([("a", 1, True), (None, 2, False)], 2),
}


def test_reaction_rules(spark):
    names = sorted(CASES)
    rows, rid = [], 1
    for i, name in enumerate(names):
        for side, rank, liked in CASES[name][0]:
            rows.append((f"cp-{i}", rid, side, rank, liked))
            rid += 1
    rows.append(("cp-0", 1, "a", 1, True))  # an exact repeated copy of reaction 1
    rows.append(("cp-unknown", 999, "a", 1, True))  # a pair missing from the pair table
    got = {
        r.conversation_pair_id: r
        for r in M.reaction_matches(reactions_frame(spark, rows), pairs_frame(spark, [f"cp-{i}" for i in range(len(names))])).collect()
    }
    for i, name in enumerate(names):
        want = CASES[name][1]
        if want is None:
            assert f"cp-{i}" not in got, name
        else:
            assert got[f"cp-{i}"].score == want, name
            assert got[f"cp-{i}"].source == "reaction"
    assert "cp-unknown" not in got
    one = next(iter(got.values()))
    assert one.total_conv_a_output_tokens is None  # NaN read as NULL
    assert one.ts == T0 + dt.timedelta(seconds=min(r[1] for r in rows if r[0] == one.conversation_pair_id))


def votes_frame(spark, rows):
    """rows: (pair id, vote id, seconds after T0, model_a, model_b, chosen, both_equal)."""
    full = []
    for cid, vid, sec, a, b, chosen, equal in rows:
        rec = {f.name: None for f in schemas.VOTES.fields}
        rec.update(id=vid, timestamp=T0 + dt.timedelta(seconds=sec), received_at=T0 + dt.timedelta(seconds=sec),
                   conversation_pair_id=cid, model_a_name=a, model_b_name=b, chosen_model_name=chosen,
                   both_equal=equal)
        full.append(rec)
    return spark.createDataFrame(full, schemas.VOTES)


@pytest.mark.parametrize(
    "votes, expected",
    [
        ([("p", 1, 0, "x", "y", "x", False)], 2),
        ([("p", 1, 0, "x", "y", "y", None)], 0),
        ([("p", 1, 0, "x", "y", "x", True)], 1),  # the draw flag wins over a choice
        ([("p", 1, 0, "x", "x", "x", False)], 2),  # a decisive self-match
        ([("p", 1, 0, "x", "y", "x ", False)], None),  # names compare exactly
        # the first vote decides even when it is unusable and a later one is valid
        ([("p", 2, 5, "x", "y", "y", False), ("p", 1, 1, "x", "y", None, None)], None),
        # equal timestamps: the lower id is first
        ([("p", 7, 3, "x", "y", "y", False), ("p", 4, 3, "x", "y", "x", False)], 2),
    ],
)
def test_vote_scoring(spark, votes, expected):
    got = M.vote_matches(M.vote_dedup(votes_frame(spark, votes)), pairs_frame(spark, ["p"])).collect()
    if expected is None:
        assert got == []
    else:
        assert [r.score for r in got] == [expected]


def test_all_matches_needs_a_source(spark):
    empty = votes_frame(spark, [("p", 1, 0, "x", "y", "x", False)])
    with pytest.raises(ValueError):
        M.all_matches(empty, reactions_frame(spark, []), pairs_frame(spark, ["p"]),
                      include_votes=False, include_reactions=False)
