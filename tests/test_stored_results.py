"""What is written is read back unchanged, and a stopped run loses no committed version."""

from __future__ import annotations

import os

import pytest

from duelboard.operators import bootstrap, topics
from duelboard.sources.pointer import VersionPointer


def test_a_run_stopped_while_publishing_leaves_the_old_version(spark, tmp_path):
    pointer = VersionPointer(spark, str(tmp_path))
    assert pointer.read() is None
    pointer.write("v1")
    (tmp_path / "CURRENT.v2.tmp").write_text("v2")  # written, not yet renamed
    assert VersionPointer(spark, str(tmp_path)).read() == "v1"
    VersionPointer(spark, str(tmp_path)).write("v2")
    assert pointer.read() == "v2"


def test_seeded_bootstrap_does_not_depend_on_partitions(spark):
    rows = [("abcde"[i % 5], "abcde"[(i * i + 1) % 5], i % 3) for i in range(400)]
    matches = spark.createDataFrame(rows, "model_a string, model_b string, score int")
    runs = [
        sorted(bootstrap.multinomial_bt_bootstrap(matches.repartition(n), replicates=20, tasks_per_group=t).collect(), key=str)
        for n, t in ((1, 5), (7, 8))
    ]
    assert runs[0] == runs[1]


def test_small_clusters_join_the_nearest():
    centers = [[0.0], [1.0], [10.0], [11.0]]
    assert topics.merged_topics(centers, {0: 60, 1: 20, 2: 30, 3: 40}, 50) == {0: 0, 1: 0, 2: 1, 3: 1}
    assert set(topics.merged_topics(centers, {0: 5}, 50).values()) == {-1}


def test_a_topic_without_shared_terms_is_in_the_tree(spark):
    rows = [(0, "a", 1.0), (1, "a", 1.0), (2, "z", 1.0)]
    tree = topics.topic_hierarchy(spark.createDataFrame(rows, "topic int, term string, weight double")).orderBy("step").collect()
    assert [(r.left_child, r.right_child, r.n_topics) for r in tree] == [(0, 1, 2), (2, 3, 3)]
    assert tree[1].similarity == pytest.approx(0)
