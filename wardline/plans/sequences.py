"""Jobs that build labelled visit sequences per patient from directories of code histories and outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import run_concurrently, stored
from wardline.operators.codes import exclude_code_prefixes
from wardline.operators.events import union_with_key
from wardline.operators.sequences import (
    attach_outcomes,
    summarize_outcomes,
    visit_sequences,
)
from wardline.operators.splits import SPLITS, apply_split, random_split
from wardline.operators.vocabulary import empty_code_vocabulary, extend_vocabulary
from wardline.sources.delimited import read_shards
from wardline.sources.workspace import Workspace

VOCABULARY_TABLE = "code_vocabulary"


def read_history(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read files of patient id, code and date. Columns are matched by position, not by header name."""
    return read_shards(spark, path, "subject_id bigint, code string, day date", sep)


def read_outcomes(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read files of patient id, 0/1 mortality and length of stay. Columns are matched by position, not by header name."""
    return read_shards(
        spark, path, "subject_id bigint, mort_label int, los double", sep
    )


def merge_vocabulary(
    workspace: Workspace, events: DataFrame, earlier: Workspace | None = None
) -> DataFrame:
    """Extend the vocabulary from ``earlier`` (default: ``workspace``) with new codes in ``events`` and save it.

    Returns the vocabulary with an ``is_new`` flag. The merge is idempotent: repeating it adds no codes and changes no ids.
    """
    if earlier or workspace.find(VOCABULARY_TABLE):
        existing_vocabulary = (earlier or workspace).read(VOCABULARY_TABLE)
    else:
        existing_vocabulary = empty_code_vocabulary(workspace.spark)
    merged = extend_vocabulary(existing_vocabulary, events)
    workspace.write(VOCABULARY_TABLE, merged.drop("is_new"))
    return merged


def save_patient_lists(workspace: Workspace, patients: DataFrame) -> None:
    """Save ``patients/<split>`` from a table of ``subject_id`` and ``split``."""
    patients_by_split = {
        split: patients.filter(f"split = {split!r}").select("subject_id")
        for split in SPLITS
    }
    (workspace / "patients").write_all(patients_by_split)


def build_visit_sequences(
    workspace: Workspace,
    history: DataFrame,
    outcomes: DataFrame | None = None,
    earlier: Workspace | None = None,
    exclude_prefixes: Sequence[str] = (),
    newest_first: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Save the code vocabulary and, for each split, ``sequences/<split>`` and ``patients/<split>``.

    Without ``earlier``, 20% of the patients are sampled for testing and 10% for validation. With it, that run's
    vocabulary is extended and its patient lists are reused, so results stay comparable and new patients are excluded.
    Passing ``outcomes`` adds labels and an ``outcome_report``.
    """
    history = stored(
        exclude_code_prefixes(history.filter("day IS NOT NULL"), exclude_prefixes)
    )
    sequences = visit_sequences(
        history, merge_vocabulary(workspace, history, earlier), newest_first
    )
    if outcomes is not None:
        sequences = attach_outcomes(sequences, outcomes)
    if earlier:
        patient_splits = union_with_key(
            {split: earlier.read(f"patients/{split}") for split in SPLITS}, "split"
        )
    else:
        patients_with_codes = (
            history.filter("code IS NOT NULL").select("subject_id").distinct()
        )
        patient_splits = random_split(patients_with_codes, seed=seed, key="subject_id")
    result = stored(apply_split(sequences, patient_splits, "subject_id"))

    sequences_by_split = {
        split: result.filter(f"split = {split!r}") for split in SPLITS
    }
    write_tasks = [
        lambda: (workspace / "sequences").write_all(sequences_by_split),
        lambda: save_patient_lists(workspace, result),
    ]
    if outcomes is not None:
        write_tasks.append(
            lambda: workspace.write_csv("outcome_report", summarize_outcomes(result))
        )
    run_concurrently(workspace.spark, *write_tasks)
    return result
