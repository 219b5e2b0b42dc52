"""Batch scoring of a dataset with a pretrained sequence model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.execution import stored
from wardline.models.scoring import SequenceModel, score_batches
from wardline.models.tabular import SAMPLE_COLUMNS
from wardline.operators.matrices import build_series_matrix
from wardline.operators.vocabulary import Vocabulary, build_vocabulary
from wardline.plans.datasets import Dataset
from wardline.sources.workspace import Workspace


def score_dataset(
    dataset: Dataset,
    model: SequenceModel,
    workspace: Workspace,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Save ``predictions``, with demographics, from any model that maps time-by-feature arrays to logits.

    The features are the dataset's modalities concatenated, each ordered by code. For a model trained on other samples,
    pass the training ``vocabulary`` so that every code keeps its feature index.
    """
    series = dataset.series
    samples = dataset.samples.select(*SAMPLE_COLUMNS)
    if vocabulary is None:
        series = stored(series)
        vocabulary = build_vocabulary(series=series)
    tensors = build_series_matrix(
        series, samples, vocabulary, dataset.modalities, dataset.n_buckets
    )
    return workspace.write("predictions", score_batches(tensors, "lines", model))
