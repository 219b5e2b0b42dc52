"""Command-line interface to ingest a release, run a study or job, score records, search notes or audit predictions."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardline import plans
from wardline.operators.metrics import fold_report
from wardline.plans.evaluation import audit_predictions
from wardline.plans.fitted import FittedStudy
from wardline.plans.ingest import ingest_release
from wardline.plans.notes import save_note_findings
from wardline.plans.running import score_point_in_time
from wardline.plans.study import STAGES, Study
from wardline.session import build_session
from wardline.settings import StudySettings, require
from wardline.sources.records import Records
from wardline.sources.release import VERSIONS, Release
from wardline.sources.workspace import Workspace

_MAX_ROWS_SHOWN = 40


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``wardline.plans`` functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            continue
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest_release(
        Release(spark, args.release_dir, args.version),
        args.out,
        args.icd_map,
        args.ndc,
        args.notes,
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    settings = StudySettings.from_json(args.settings.read_text())
    study = Study(Records(spark, args.data_dir), Workspace(spark, args.out), settings)
    study.run(args.until)
    return (
        study.outcome_counts().orderBy("attribute", "value")
        if args.until == STAGES[-1]
        else None
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require(
        args.running or not (args.now or args.wait_hours),
        "--now and --wait-hours need --running",
    )
    study = FittedStudy(Workspace(spark, args.study))
    records = Records(spark, args.data_dir)
    scores = (
        score_point_in_time(study, records, args.wait_hours, args.now)
        if args.running
        else study.score(records)
    )
    return Workspace(spark, args.out).write("predictions", scores)


def _notes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        save_note_findings(Records(spark, args.data_dir), Workspace(spark, args.out))
        .groupBy("label")
        .count()
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = find_jobs()[args.job]
    job_kwargs = (
        {"output_dir": args.out}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return Workspace(spark, args.out).write(
        f"results/{args.job}", job(spark, args.data_dir, **job_kwargs)
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    predictions = spark.read.parquet(args.predictions)
    audit_predictions(Workspace(spark, args.out), predictions)
    return fold_report(predictions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        action=None
    )

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--out", required=True, help="the folder to write to")
        subparser.set_defaults(action=action)
        return subparser

    ingest = add_command(
        "ingest", _ingest, "convert a release of gzip CSV files into typed tables"
    )
    ingest.add_argument("release_dir")
    ingest.add_argument("--version", type=int, choices=VERSIONS, required=True)
    ingest.add_argument(
        "--icd-map", required=True, help="the tab-separated ICD-9 to ICD-10 mapping"
    )
    ingest.add_argument(
        "--ndc", required=True, help="the tab-separated list of drug products"
    )
    ingest.add_argument(
        "--notes", help="the folder with discharge.csv.gz and radiology.csv.gz"
    )

    study = add_command("study", _study, "run or resume a study")
    study.add_argument("data_dir")
    study.add_argument(
        "--settings", type=Path, required=True, help="a JSON file of study settings"
    )
    study.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )

    score = add_command(
        "score",
        _score,
        "apply a saved study with a fixed split to other records, which need no labels",
    )
    score.add_argument("data_dir")
    score.add_argument(
        "--study", required=True, help="the folder that the study was saved in"
    )
    score.add_argument(
        "--running",
        action="store_true",
        help="score ICU stays as they stood at their window's end",
    )
    score.add_argument(
        "--wait-hours",
        type=int,
        default=0,
        help="with --running, wait this long for late charts",
    )
    score.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="with --running, leave out stays not due by then",
    )

    notes = add_command(
        "notes",
        _notes,
        "find terms in notes, by the editable rule tables in the output folder",
    )
    notes.add_argument("data_dir")

    run = add_command("run", _run, "run one ready-made job")
    run.add_argument("job", choices=find_jobs(), metavar="job")
    run.add_argument("data_dir")

    audit = add_command(
        "audit",
        _audit,
        "report the accuracy, fairness and calibration of saved predictions",
    )
    audit.add_argument(
        "predictions", help="Parquet with label, prob, logit, ethnicity, gender and age"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        result = args.action(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    if result is not None:
        result.show(_MAX_ROWS_SHOWN)
