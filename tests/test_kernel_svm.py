from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from ebbwatch.models import KernelSvm, TrainingData
from tests.test_models import PLANE_FEATURE_SPACE, noisy, make_plane_data


def test_fit_does_not_checkpoint_kernel_features(spark):
    data = TrainingData(
        PLANE_FEATURE_SPACE.encode(make_plane_data(spark, noisy, n=5000)[0]),
        PLANE_FEATURE_SPACE,
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    file_sizes = []
    checkpoint = type(data.rows).checkpoint

    def checkpoint_spy(df):
        existing = set(checkpoint_dir.iterdir())
        checkpointed_df = checkpoint(df)
        new_files = (
            file
            for path in set(checkpoint_dir.iterdir()) - existing
            for file in path.iterdir()
        )
        file_sizes.extend(file.stat().st_size for file in new_files)
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(data.rows), "checkpoint", checkpoint_spy)
        KernelSvm().fit(data)
    assert sum(file_sizes) < 200 * data.n_rows


@pytest.mark.parametrize("c", [0.1, 1.0, 10.0])
def test_fit_reaches_spark_linear_svc_objective(spark, c):
    data = TrainingData(
        PLANE_FEATURE_SPACE.encode(make_plane_data(spark, noisy)[0]),
        PLANE_FEATURE_SPACE,
    )
    model = KernelSvm(c=c).for_ranking().fit(data)
    df = model.kernel.with_features(data.rows).select("churn", "features")
    reference = LinearSVC(
        labelCol="churn",
        regParam=1 / (c * data.n_rows),
        standardization=False,
        tol=1e-3,
    ).fit(df)
    signed_x = np.array(
        [(2 * churn - 1) * np.append(x.toArray(), 1) for churn, x in df.collect()]
    )

    def objective(weights):
        return (
            c * np.maximum(1 - signed_x @ weights, 0).sum()
            + weights[:-1] @ weights[:-1] / 2
        )

    reference_loss = objective(
        np.append(reference.coefficients.toArray(), reference.intercept)
    )
    assert objective(model.weights) < 1.003 * reference_loss
