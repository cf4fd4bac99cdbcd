from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from ebbwatch.models import binning
from tests.test_models import TIED_FEATURES, make_tied_data


@pytest.mark.parametrize("range_rows", [150, 10_000])
def test_bin_edges_are_exact_regardless_of_range_partitioning(
    spark, monkeypatch, range_rows
):
    monkeypatch.setattr(binning, "RANGE_ROWS", range_rows)
    data = make_tied_data(spark, "id % 2")
    pdf = data.rows.toPandas()
    for name, edges in zip(
        TIED_FEATURES, binning.Binning.fit(data, 32).edges, strict=True
    ):
        values, counts = np.unique(pdf[name], return_counts=True)
        rank_bins = 32 * np.arange(len(values)) // len(values)
        quantile_bins = 32 * (counts.cumsum() - counts) // len(pdf)
        bins = pd.Series(values).groupby(
            [rank_bins, quantile_bins, 32 * counts >= len(pdf)]
        )
        gaps = pairwise(sorted(zip(bins.min(), bins.max())))
        assert edges == (
            [lower / 2 + upper / 2 for (_, lower), (upper, _) in gaps] or [0.0]
        )
