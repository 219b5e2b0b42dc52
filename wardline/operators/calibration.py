"""Temperature scaling (Guo et al., 2017): single-parameter calibration of overconfident predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from wardline.operators.metrics import FINITE_LOGIT

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200
# Multiples of the current estimate to evaluate per iteration. The second tests convergence; larger ones speed it up.
_STEP_MULTIPLIERS = (1.0, 1.0 + _TOLERANCE, 1.2, 1.5, 2.0, 4.0, 64.0, 1e6)


def fit_temperature(predictions_df: DataFrame) -> float:
    """Return the temperature that minimizes log loss on the finite logits, or 1 if there is no unique finite optimum.

    The loss is convex in the inverse temperature and its gradient is concave, so a Newton step from below the minimum
    never overshoots. Each iteration runs one aggregation over the predictions, and only a few are needed.
    """
    margins_df = predictions_df.filter(FINITE_LOGIT).selectExpr(
        "IF(label = 1, logit, -logit) AS margin"
    )
    mean_margin, min_margin, max_abs_margin = margins_df.selectExpr(
        "avg(margin)", "min(margin)", "max(abs(margin))"
    ).first()
    if mean_margin is None or mean_margin <= 0 or min_margin >= 0:
        return 1.0

    # Start at most one Newton step from 0. Dividing twice avoids overflow on very large logits.
    inverse_temp = 2 * (mean_margin / max_abs_margin) / max_abs_margin
    for _ in range(_MAX_ITERATIONS):
        candidates = [inverse_temp * multiplier for multiplier in _STEP_MULTIPLIERS]
        derivatives = _compute_loss_derivatives(margins_df, candidates)
        below_optimum = [
            (candidate, *derivs)
            for candidate, derivs in zip(candidates, derivatives)
            if derivs[0] < 0
        ]
        if len(below_optimum) <= 1:
            return 1 / inverse_temp
        candidate, gradient, hessian = below_optimum[-1]
        inverse_temp = candidate * (1 - gradient / hessian)
    raise ArithmeticError("the temperature did not converge")


def _compute_loss_derivatives(
    margins_df: DataFrame, inverse_temps: list[float]
) -> list[tuple[float, float]]:
    """Return ``(b * L'(b), b**2 * L''(b))`` for each inverse temperature ``b``, where ``L`` is the total log loss."""
    exploded_df = margins_df.select(
        "margin",
        posexplode(expr(f"array({', '.join(f'{x!r}D' for x in inverse_temps)})")),
    )
    derivatives_df = (
        exploded_df.selectExpr("pos", "margin * col AS scaled")
        .selectExpr("pos", "scaled", "1 / (1 + exp(scaled)) AS miss")
        .groupBy("pos")
        .agg(
            expr("-sum(scaled * miss)"),
            expr("sum(scaled * miss * scaled * (1 - miss))"),
        )
    )
    return [
        (gradient, hessian) for _, gradient, hessian in sorted(derivatives_df.collect())
    ]


def temperature_scale(
    predictions_df: DataFrame, temperature: float | None = None
) -> DataFrame:
    """Keep rows with a finite logit and rescale them by ``temperature``, which is fitted on those rows if omitted."""
    temperature = (
        fit_temperature(predictions_df) if temperature is None else float(temperature)
    )
    scaled_logit_sql = f"logit / {temperature!r}D"
    return predictions_df.filter(FINITE_LOGIT).withColumns(
        {
            "logit": expr(scaled_logit_sql),
            "prob": expr(f"1 / (1 + exp(-{scaled_logit_sql}))"),
            "temperature": lit(temperature),
        }
    )
