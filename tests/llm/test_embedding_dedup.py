import numpy as np

from adscope.llm.components import local_roots
from adscope.llm.embedding_dedup import embedding_components, near_vectors
from adscope.llm.lattice import STEPS, nearest

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def test_nearest_lattice_point_has_no_closer_neighbour():
    points = np.random.default_rng(0).normal(scale=3, size=(500, 8))
    own = nearest(points)
    distance = ((points - own) ** 2).sum(axis=1)
    assert (((points[:, None] - own[:, None] - STEPS) ** 2).sum(axis=2).min(axis=1) >= distance - 1e-9).all()
    assert distance.max() <= 1 + 1e-9


def test_finds_the_links_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(rng.normal(size=(300, 64)), rng.integers(1, 12, 300), axis=0)
    x = (centre + rng.normal(scale=0.25, size=centre.shape) * rng.uniform(0, 1, (len(centre), 1))).astype(np.float32)
    ids = rng.permutation(len(x))
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(int(i), v.tolist(), None) for i, v in zip(ids, x)], SCHEMA)).collect()}
    x = x[np.argsort(ids)].astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(x @ x.T >= 0.9, 1))
    links = np.bincount(np.concatenate([a, b]), minlength=len(x))
    group = local_roots(len(x), a, b)
    assert len(found) == len(x)
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(r.n_links for r in found.values()) >= 0.97 * links.sum() > 1000
    assert np.mean([found[i].component_id == g for i, g in enumerate(group)]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_reads_the_embeddings_table(spark, small_dir):
    assert embedding_components(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()


def test_odd_vectors(spark):
    v, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [float("inf"), 1.0]), (9, v), (8, v), (8, v), (10, [2.0, 4.0, 6.0]), (11, [1.0, 2.0]), (None, v)]
    found = near_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [
        (0, 0, 0), *((i, 0, i) for i in range(1, 7)), (8, 3, 8), (8, 3, 8), (9, 3, 8), (10, 3, 8), (11, 0, 11)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
