"""How often the stored match table's jobs read the raw logs (all rows are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duelboard.plans.match_table import MatchTableStore
from duelboard.sources import schemas
from test_matches import T0, pairs_frame, reactions_frame


def counted(rows):
    """The rows, and a counter of how many of them are read."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


@pytest.fixture
def logs(spark):
    """Two votes and two reactions, of one pair each."""
    empty = {f.name: None for f in schemas.VOTES.fields}
    votes = [
        empty | {"id": i, "timestamp": T0, "received_at": T0, "conversation_pair_id": x, "model_a_name": "left",
                 "model_b_name": "right", "chosen_model_name": "left"}
        for i, x in enumerate("pq")
    ]
    reactions = [("p", 1, "a", 0, True), ("q", 2, "b", 0, True)]
    return spark.createDataFrame(votes, schemas.VOTES), reactions_frame(spark, reactions), pairs_frame(spark, "pq")


def test_build_reads_the_logs_for_its_state_and_its_counts_only(spark, tmp_path, logs):
    (votes, votes_read), (reactions, reactions_read) = map(counted, logs[:2])
    built = MatchTableStore(spark, str(tmp_path)).build(votes, reactions, logs[2])
    assert {(x.conversation_pair_id, x.source, x.score) for x in built.collect()} == {
        ("p", "vote", 2), ("q", "vote", 2), ("p", "reaction", 2), ("q", "reaction", 0)
    }
    # the state, the number of rows and the number of pairs
    assert (votes_read.value, reactions_read.value) == (6, 6)


def test_merge_reads_new_rows_for_their_pairs_and_the_state_only(spark, tmp_path, logs):
    store = MatchTableStore(spark, str(tmp_path))
    old, new = F.col("conversation_pair_id") == "p", F.col("conversation_pair_id") == "q"
    store.build(logs[0].where(old), logs[1].where(old), logs[2])
    (votes, votes_read), (reactions, reactions_read) = (counted(x.where(new)) for x in logs[:2])
    assert store.upsert(votes, reactions, logs[2]).count() == 4
    assert (votes_read.value, reactions_read.value) == (2, 2)
