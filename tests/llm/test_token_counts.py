import numpy as np

from adscope.llm.token_counts import document_lengths


def test_documents_across_blocks_of_any_size(spark, scratch):
    rng, expected = np.random.default_rng(0), []
    for name in "abcdefgh":
        lengths = rng.integers(0, 40, rng.integers(1, 30)).tolist()
        tokens = np.concatenate([np.append(rng.integers(0, 9, n), 9) for n in lengths])
        if name < "d":  # the last document isn't closed
            tokens = tokens[:-1]
            lengths = lengths if lengths[-1] else lengths[:-1]
        tokens.astype("<u2").tofile(f"{scratch}/{name}.tokens")
        expected += [(f"{name}.tokens", i, sum(lengths[:i]) + i, n) for i, n in enumerate(lengths)]
    open(f"{scratch}/none.tokens", "w").close()
    for block in (2, 15, 64, 1 << 20):
        assert sorted(map(tuple, document_lengths(spark, f"file://{scratch}", 9, block=block).collect())) == expected
