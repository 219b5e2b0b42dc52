"""Framework-agnostic batch inference for trained sequence models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from wardline.settings import require
from wardline.sources.workspace import Workspace

# Maps an array of shape (samples, time steps, features) to one logit per sample.
SequenceModel = Callable[[np.ndarray], np.ndarray]

MAX_MODEL_BYTES = 1 << 30
PROB_FROM_LOGIT = "1 / (1 + exp(-logit)) AS prob"
_MODEL_FILE = "model.pickle"


def save_model(workspace: Workspace, name: str, model: object) -> None:
    """Save any picklable model, such as a function that closes over its weights."""
    workspace.write_bytes(name, cloudpickle.dumps(model), _MODEL_FILE)


def load_model(workspace: Workspace, name: str):
    """Load a model saved by ``save_model``. Unpickling can execute arbitrary code, so load only trusted models."""
    return cloudpickle.loads(workspace.read_bytes(name, _MODEL_FILE))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Pickle and broadcast a model. Its size is limited because every task must hold a full copy in memory."""
    model_bytes = cloudpickle.dumps(model)
    require(
        len(model_bytes) <= MAX_MODEL_BYTES,
        "the model is too large to send; have it load its weights from a file",
    )
    return spark.sparkContext.broadcast(model_bytes)


def to_tensor(array: pa.Array, dtype: type) -> np.ndarray:
    """Convert a column of uniformly shaped nested lists to a NumPy array, with rows along the first axis."""
    shape = [len(array)]
    while pa.types.is_list(array.type) or pa.types.is_large_list(array.type):
        flattened = array.flatten()
        shape.append(len(flattened) // max(len(array), 1))
        array = flattened
    return array.to_numpy(zero_copy_only=False).astype(dtype).reshape(shape)


def score_batches(
    tensors_df: DataFrame, tensor_col: str, model: SequenceModel, batch_size: int = 200
) -> DataFrame:
    """Score each sample, replacing its (time steps, features) array in ``tensor_col`` with ``logit`` and ``prob``."""
    model_broadcast = broadcast_model(tensors_df.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = cloudpickle.loads(model_broadcast.value)
        for record_batch in batches:
            for start in range(0, record_batch.num_rows, batch_size):
                batch = record_batch.slice(start, batch_size)
                logits = np.asarray(
                    predict(to_tensor(batch[tensor_col], np.float64)), np.float64
                ).reshape(batch.num_rows)
                yield batch.drop_columns(tensor_col).append_column(
                    "logit", pa.array(logits)
                )

    schema = StructType(
        [*tensors_df.drop(tensor_col).schema, StructField("logit", DoubleType())]
    )
    return tensors_df.mapInArrow(score_partition, schema).selectExpr(
        "*", PROB_FROM_LOGIT
    )
