import numpy as np
import pytest

from churnscope.llm import embeddings


def brute_force(rows, cosine=0.95):
    good = {}
    for vec_id, vector in rows:
        if vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            wide = np.array(vector, np.float32).astype(float)
            good[vec_id] = wide / np.linalg.norm(wide)
    links = {i: {j for j in good if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] >= cosine} for i in good}
    result = {i: (0, i, True) for i, _ in rows}
    seen = set()
    for start in sorted(good):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in seen:
                seen.add(node)
                result[node] = (len(links[node]), start, node == start)
                stack += links[node]
    return result


@pytest.mark.parametrize("part", [1024, 16])
def test_links_and_groups_match_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(embeddings, "GROUP_PART", part)
    rng = np.random.default_rng(part)
    near = lambda center, n, noise: (center + noise * rng.standard_normal((n, 32))).tolist()
    vectors = rng.standard_normal((300, 32)).tolist()
    for size, noise in ((90, 0.1), (20, 0.05), (2, 0.02), (2, 0.02), (5, 0.12)):
        vectors += near(rng.standard_normal(32), size, noise)
    vectors += [vectors[3]] * 40 + [[0.0] * 32, [0.0] * 32, None, [], [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [3e38] * 32, [1e-38] * 32]
    ids = rng.permutation(len(vectors)) * 2
    rows = [(int(i), v) for i, v in zip(ids, vectors)]
    table = spark.createDataFrame([(*r, 1, 0) for r in rows], "vec_id long, embedding array<float>, label int, n_links int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    expected = brute_force(rows)
    assert len(got) == len(rows)
    right = sum(got[i] == expected[i] for i in expected)
    assert right >= 0.99 * len(rows)
    assert all(got[i][0] <= expected[i][0] for i in expected)  # never a false link


def test_passes_grow_with_the_planes_that_part_a_window():
    counts = [embeddings.pass_count(planes) for planes in range(0, 40, 4)]
    assert counts == sorted(counts) and counts[0] == 1 and counts[3] < 20


@pytest.fixture
def shuffle_partitions(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    yield lambda number: spark.conf.set(setting, number)
    spark.conf.set(setting, before)


def test_short_ranges_lose_no_links(spark, shuffle_partitions):
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((15, 16))
    vectors = np.concatenate([centers, centers + 0.05 * rng.standard_normal((15, 16))]).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    for number in (1, 8, 50):
        shuffle_partitions(number)
        got = embeddings.near_duplicates(table, passes=1).collect()  # one window holds all 30
        assert sum(r.n_links for r in got) == 30, number


def test_pairs_in_a_crowded_region_are_found(spark):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    axis = unit(rng.standard_normal(64))
    crowd = unit(axis * 2 + unit(rng.standard_normal((4000, 64))))  # mutual cosine near 0.8
    near = unit(crowd[:150] + 0.29 * unit(rng.standard_normal((150, 64))))  # cosine near 0.96
    table = np.concatenate([crowd, near, unit(rng.standard_normal((8000, 64)))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>").repartition(8)
    got = {r.vec_id: r.component_id for r in embeddings.near_duplicates(rows).collect()}
    pairs = [(i, 4000 + i) for i in range(150) if crowd[i] @ near[i] >= 0.951]
    assert len(pairs) > 100
    assert np.mean([got[a] == got[b] for a, b in pairs]) >= 0.95


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
