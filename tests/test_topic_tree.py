"""The topic tree of made-up prompts."""

from __future__ import annotations

from duelboard.operators import topics as TP
from duelboard.plans import topics


def test_the_tree_reads_stored_term_weights(spark, monkeypatch):
    rows = [(1, "apple pear", 0), (2, "apple plum", 1), (3, "pear plum", 0)]
    prompts = spark.createDataFrame(rows, "id long, opening_msg_lower string, topic int")
    monkeypatch.setattr(topics, "deduplicated_prompts", lambda *_: prompts)
    monkeypatch.setattr(topics, "clustered_prompts", lambda x: x)
    seen, build = [], TP.topic_hierarchy
    monkeypatch.setattr(TP, "topic_hierarchy", lambda weights: seen.append(weights) or build(weights))
    tree = topics.hierarchy(spark, "").collect()
    assert [(x.left_child, x.right_child, x.n_topics) for x in tree] == [(0, 1, 2)]
    # no terms are counted again
    assert "aggregate" not in seen[0]._jdf.queryExecution().optimizedPlan().toString().lower()
