"""Tests for matching dense vectors when every row has a match but few pairs match overall."""

import numpy as np
import pyarrow as pa
import pytest

from kinscope.kernels.matrices import DenseRows, list_column, normalize_rows
from kinscope.kernels.reducers import AllMatches
from kinscope.kernels.scoring import BOTH, LEFT, RIGHT, Scoring, Tiles
from kinscope.operators.measures import COSINE

ROWS, FAMILY = 1500, 5


@pytest.mark.parametrize("sides", [[BOTH], [LEFT, RIGHT]])
def test_finds_sparse_matches_without_scoring_full_blocks(monkeypatch, sides):
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.normal(size=(ROWS // FAMILY, 32)), FAMILY, axis=0
    ) + rng.normal(0, 0.2, (ROWS, 32))
    earlier_buckets = [
        rng.choice(12, rng.integers(4), replace=False).tolist() for _ in range(ROWS)
    ]
    side = np.resize(sides, ROWS)
    rows = pa.table(
        {
            "id": range(ROWS),
            "weights": list_column(vectors),
            "side": side,
            "earlier_buckets": earlier_buckets,
        }
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    expected = [
        (a, b)
        for a, b in np.argwhere(np.triu(cosines >= 0.95, 1))
        if (side[a] == BOTH or side[a] != side[b])
        and not set(earlier_buckets[a]) & set(earlier_buckets[b])
    ]
    monkeypatch.setattr(
        DenseRows, "products", lambda *_: pytest.fail("a whole block was scored")
    )
    tiles = Tiles(
        rows,
        np.zeros(ROWS, dtype=int),
        Scoring(COSINE.score, COSINE.overlap, True),
        0.95,
        True,
    )
    (actual,) = AllMatches().reduce(tiles)
    assert len(expected) > ROWS / 2
    assert sorted(zip(actual["a"], actual["b"])) == expected
    assert actual["score"] == pytest.approx(
        cosines[actual["a"], actual["b"]], abs=1e-12
    )
