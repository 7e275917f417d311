"""Vector and conversation operators against brute force on small rows made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import conversation_trie, hard_negatives, vector_dedup

VECTORS = "vec_id bigint, embedding array<double>, label string, linked int, part int, node int"


def _vectors():
    """Clusters, copies of vectors and of rows, ties, and vectors that take no part."""
    draw = np.random.default_rng(4)
    centers = draw.normal(size=(12, 20))
    rows = [(centers[i % 12] + draw.normal(size=20) * 0.1 * (i % 4)).tolist() for i in range(150)]
    rows += [rows[3]] * 40 + [[0.5] * 3, [0.5] * 3 + [0.0], [-0.0] * 20, [], None, [1.0, None], [float("nan")] * 20, [float("inf"), 1.0]]
    rows = [(i, vector, "abc"[i % 3] if i % 11 else None) for i, vector in enumerate(rows)]
    rows += [rows[7], (None, rows[7][1], "a"), (None, None, None)]
    return [(*row, 1, 2, 3) for row in rows]  # the last columns have names that operators use themselves


def _matrix(vectors):
    matrix = np.zeros((len(vectors), 20))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


@pytest.mark.parametrize("part_size", [1 << 15, 20])
def test_near_vectors(spark, monkeypatch, part_size):
    monkeypatch.setattr(vector_dedup, "PART_SIZE", part_size)
    rows = _vectors()
    # With this reach every two vectors of a table's neighbouring cells meet, so all close pairs do.
    found = vector_dedup.group_near_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), reach=1.5)
    usable = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    matrix = _matrix([r[1] for r in usable])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = matrix @ matrix.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.array([r[0] if r[0] is not None else 1 << 40 for r in usable])
    for _ in usable:
        group = np.minimum(group, np.where(linked, group, 1 << 40).min(axis=1))
    expected = [(r[0], int(n), int(g), r[0] == g) for r, n, g in zip(usable, linked.sum(axis=1), group)]
    expected += [(r[0], 0, r[0], r[0] is not None) for r in rows if not any(r is u for u in usable)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_near_vectors_at_the_limit_of_similarity(spark):
    draw = np.random.default_rng(6)
    one, other = draw.normal(size=(2, 2000, 48))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    rows = [*enumerate(one.tolist()), *enumerate((0.901 * one + (1 - 0.901**2) ** 0.5 * other).tolist(), 2000)]
    found = vector_dedup.group_near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert found.filter("NOT kept AND component_id = id - 2000 AND n_links = 1").count() > 0.9 * 2000


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 2
    nearest = vector_dedup.nearest_lattice_points(points)
    steps = vector_dedup.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    own = ((points - nearest) ** 2).sum(axis=1)
    others = (((points - nearest)[:, None] - steps) ** 2).sum(axis=2)
    assert (own[:, None] <= others + 1e-9).all()


@pytest.mark.parametrize("width,largest", [(64, 150), (3, 1), (9, 1 << 30), (1, 0)])
def test_tabulated_scores_equal_inner_products(width, largest):
    draw = np.random.default_rng(width)
    candidates, anchors = (draw.integers(-largest, largest + 1, (n, width)) for n in (70, 9))
    scores = hard_negatives.score(hard_negatives.bit_planes(candidates), hard_negatives.subset_sums(anchors))
    assert (scores == candidates @ anchors.T).all()


@pytest.mark.parametrize("block", [8192, 16])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rows = _vectors()
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 4 == 0)
    rows = [r for r in rows if r[0] is not None and r[2] and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    matrix = np.floor(256 * _matrix([r[1] for r in rows])).astype(np.int64)
    expected = []
    for anchor, vector in zip(rows, matrix):
        if anchor[0] % 4:
            continue
        scored = sorted((-int(score), row[0], row[2]) for score, row in zip(matrix @ vector, rows))
        for positive in [s for s in scored if s[2] == anchor[2] and s[1] != anchor[0]][:5]:
            fit = [s for s in scored if s[2] != anchor[2] and 50 * -positive[0] <= 100 * -s[0] <= 95 * -positive[0]][:3]
            expected += [(anchor[0], positive[1], rank, s[1], -positive[0], -s[0]) for rank, s in enumerate(fit, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("bound", [1 << 18, 8])
def test_conversation_trie(spark, monkeypatch, bound):
    monkeypatch.setattr(conversation_trie, "STRETCH", bound)
    monkeypatch.setattr(conversation_trie, "LISTED_AT_ONCE", bound)
    draw = random.Random(2)
    turns = {c: [(draw.choice("ab"), draw.choice(["x", "x y", ""])) for _ in range(draw.choice([1, 2, 3, 30]))] for c in range(-5, 60)}
    turns[70] = turns[71] = turns[3]
    rows = [(c, n or None, role or None, text or None, 1, "p") for c, own in turns.items() for n, (role, text) in enumerate(own)]
    rows += [(None, 1, "a", "x", 1, "p")]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node int, place string")
    turns[99] = []  # has no turns
    found = conversation_trie.conversation_trie(frame, spark.createDataFrame([(99,), (3,), (None,)], "conv_id bigint"))

    members = defaultdict(list)
    for c, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    expected = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in members)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(inside) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(o) == len(node) + 1 for o in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        expected.append((min(inside), len(node), parent, len(inside), children, len(leaves), saved, digest))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_dedup.group_near_vectors(none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert conversation_trie.conversation_trie(turns).count() == 0
