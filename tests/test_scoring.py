import pytest

from tests.support import rows
from wardline.models.scoring import load_model, save_model, score_batches


@pytest.mark.parametrize("batch_size", [1, 4, 200])
def test_saved_model_scores_all_samples_for_any_batch_size(
    spark, workspace, batch_size
):
    save_model(
        workspace, "model", lambda batch: batch[:, -1].sum(axis=1, keepdims=True)
    )
    tensors = spark.range(11).selectExpr(
        "id", "array(array(9D, 9D), array(double(id), -1D)) AS lines"
    )
    scored_df = score_batches(
        tensors, "lines", load_model(workspace, "model"), batch_size
    )
    assert rows(scored_df, "id", "logit") == [(i, i - 1) for i in range(11)]
