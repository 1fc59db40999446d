import numpy as np

from tablewright.llm import vectors


def plain_links(rows):
    """Links and groups from all pairs."""
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows}
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    group = {}
    for i in sorted(unit):
        todo = [] if i in group else [i]
        while todo:
            group[j := todo.pop()] = i
            todo += [k for k in links[j] if k not in group]
    return {i: (len(links[i]), group[i]) for i in unit}


def clusters(seed, spread, centres=12, each=25, size=24):
    random = np.random.default_rng(seed)
    rows = [c + random.normal(0, spread, size) for c in random.normal(0, 1, (centres, size)) for _ in range(each)]
    return [(n, [float(x) for x in np.float32(v)]) for n, v in enumerate(random.permutation(rows))]


def test_clusters_equal_all_pairs(spark, monkeypatch):
    rows = clusters(1, 0.05)
    rows += [(1000 + n, rows[5][1]) for n in range(40)] + [(2000, [2 * x for x in rows[5][1]]), (2001, [1.0, 0.0]), (2002, [1.0, 0.1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for part in (1000, 7):  # the second cuts most buckets into parts
        monkeypatch.setattr(vectors, "PART", part)
        got = vectors.similar_vectors(frame, recall=0.999).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain_links(rows)


def test_recall_near_the_threshold(spark):
    rows = clusters(2, 0.3)
    expected = sum(n for n, _ in plain_links(rows).values())
    got = sum(r.n_links for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect())
    assert expected > 500 and 0.9 * expected <= got <= expected


def test_unusable_vectors_link_with_nothing(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(n, v) for n, v in enumerate(bad * 2)] + [(20, [1e200, 1e200]), (21, [1e-200, 1e-200]), (21, [1e-200, 1e-200]), (None, [5.0, -5.0])]
    got = {(r.vec_id, r.n_links, r.component_id) for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got == {(n, 0, n) for n in range(12)} | {(20, 2, 20), (21, 2, 20), (None, 0, None)}
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0
