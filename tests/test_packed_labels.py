"""Tests for label encoding in packed row blocks."""

import numpy as np
import pytest

from tillcast.models.bundles import bundle_features
from tillcast.models.packed import Block, _unpack_blocks

N_ROWS = 100_000


@pytest.mark.parametrize(
    ("n_amounts", "bytes_per_row"), [(256, 2.1), (9000, 2.8), (10**12, 8.1)]
)
def test_label_encoding_is_lossless_and_compresses_repeated_values(
    n_amounts, bytes_per_row
):
    labels = np.log1p(np.random.default_rng(1).integers(n_amounts, size=N_ROWS))
    bins = bundle_features(np.zeros((1, N_ROWS), np.uint8))
    record = Block(0, bins, labels, np.arange(N_ROWS, dtype=np.uint32)).record()
    (block,) = _unpack_blocks([record])
    assert block.labels.tobytes() == labels.tobytes()
    assert record["labels"].nbytes < bytes_per_row * N_ROWS
