import math

import numpy as np
import pytest

from tests.support import make_df, rows
from wardline.operators.calibration import fit_temperature

SCORES_SCHEMA = "label int, prob double, logit double"


def make_scores_df(spark, labels, probs):
    return make_df(
        spark,
        SCORES_SCHEMA,
        *(
            (y, p, math.log((p + 1e-300) / (1 - p + 1e-300)))
            for y, p in zip(labels, probs)
        )
    )


def fit_temperature_by_bisection(labels, logits):
    margins = np.where(labels == 1, logits, -logits)
    low, high = -60.0, 60.0
    for _ in range(100):
        mid = (low + high) / 2
        is_loss_decreasing = margins @ (1 - np.tanh(margins * math.exp(mid) / 2)) > 0
        low, high = (mid, high) if is_loss_decreasing else (low, mid)
    return math.exp(-low)


@pytest.mark.parametrize(
    "scale, outlier", [(3.0, 1.0), (1e-4, 1e-4), (1e5, 1.0), (1.0, 1e12)]
)
def test_fitted_temperature_minimizes_log_loss(spark, scale, outlier):
    rng = np.random.default_rng(0)
    calibrated_logits = rng.normal(0, 2, 2000)
    labels = np.append(
        rng.random(2000) < 1 / (1 + np.exp(-calibrated_logits)), True
    ).astype(int)
    logits = np.append(calibrated_logits * scale, outlier)
    predictions_df = make_df(
        spark,
        "label int, logit double",
        *zip(labels, logits),
        (0, math.inf),
        (1, math.nan)
    )
    assert fit_temperature(predictions_df) == pytest.approx(
        fit_temperature_by_bisection(labels, logits), rel=1e-6
    )
    assert fit_temperature_by_bisection(labels, logits) == pytest.approx(
        scale, rel=0.15
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 2.0), (0, -1.0), (0, 0.0)],
        [(1, -2.0), (0, -1.0)],
        [(1, 1.0), (0, 1.0)],
        [(1, 0.0)],
        [],
    ],
    ids=["separated", "inverted", "uninformative", "all zero", "empty"],
)
def test_temperature_defaults_to_one_without_finite_minimum(spark, pairs):
    assert fit_temperature(make_df(spark, "label int, logit double", *pairs)) == 1
