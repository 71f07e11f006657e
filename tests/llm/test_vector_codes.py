import hashlib

import numpy as np
import pytest

from adscope.llm.vector_codes import compress, embedding_codes, nearest, sequency_order, walsh
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>, label int, units string, code int"


def expected(rows, parts=4, rounds=4):
    """Everything in plain Python integers: {vec_id: (code, error, label)}, digest of the codebooks."""
    kept = sorted((i, [int(np.floor(x * 1024)) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:256]] for p in range(parts)]

    def best(part, book):
        distance = ((np.array(book) - part) ** 2).sum(axis=1)
        return int(distance.min()), int(distance.argmin())

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(best(c[p], books[p])[1], []).append(c[p])
            for k, own in members.items():
                books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = {}
    for (i, _, label), c in zip(kept, cut):
        hits = [best(c[p], books[p]) for p in range(parts)]
        found[i] = "".join(f"{k:02x}" for _, k in hits), sum(d for d, _ in hits), label
    text = ",".join(str(x) for book in books for e in book for x in e)
    return found, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_integers_on_the_embeddings_table(spark, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()]
    if len({r[0] for r in rows}) < len(rows) or any(r[0] is None for r in rows):
        assert embedding_codes(spark, data_dir(folder)).count() == sum(
            r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) for r in rows)
        return
    codes, digest = expected(rows)
    found = {r.vec_id: r for r in embedding_codes(spark, data_dir(folder)).collect()}
    assert found.keys() == codes.keys()
    by_label = {}
    for code, error, label in codes.values():
        by_label[label] = by_label.get(label, 0) + error
    for i, (code, error, label) in codes.items():
        assert (found[i].code, found[i].error, found[i].label_error, found[i].codebooks_sha256) == (code, error, by_label[label], digest)


def test_early_elimination_keeps_the_first_of_the_nearest():
    draw = np.random.default_rng(3)
    for width in (1, 3, 8, 13):
        order = sequency_order(1 << (width - 1).bit_length())
        rows, entries = draw.integers(-3, 4, (500, width)), draw.integers(-3, 4, (60, width))
        code, distance = nearest(walsh(rows, order), walsh(entries, order))
        whole = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (code == whole.argmin(axis=1)).all()
        assert (distance == whole.min(axis=1) * len(order)).all()


def test_coefficients_come_in_the_order_of_their_sign_changes():
    order = sequency_order(16)
    signs = walsh(np.eye(16, dtype=np.int64), order).T
    assert (np.diff(signs, axis=1) != 0).sum(axis=1).tolist() == list(range(16))


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0, 0.5]), (1, [1.0, 0.0, 0.5]), (2, None), (3, [None, 1.0, 1.0]), (4, [float("nan")] * 3), (5, [float("inf"), 0.0, 0.0]),
            (6, []), (None, [0.0, -0.0001, 0.0]), (7, [1.0, 0.0, 0.5, 0.0, 0.0])]
    coded, books = compress(spark.createDataFrame([(*r, None, "x", 1) for r in rows], SCHEMA))
    found = sorted(((r.vec_id, r.error) for r in coded.collect()), key=str)
    assert found == [(1, 0), (1, 0), (6, 0), (7, 0), (None, 0)]
    assert books.entries.shape == (4, 5, 2)
    empty, _ = compress(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "label", "code", "error"] and empty.count() == 0
    with pytest.raises(ValueError, match="too large"):
        compress(spark.createDataFrame([(1, [1e12], None, None, None)], SCHEMA))
