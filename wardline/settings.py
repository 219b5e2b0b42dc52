"""Study configuration. Each settings class validates its values on construction."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field, fields, replace

ICU, HOSPITAL = "icu", "hospital"
COND = "COND"
MEDS = "MEDS"
PROC = "PROC"
OUT = "OUT"
CHART = "CHART"
LAB = "LAB"

# Event types available at each grain, in model input order.
MODALITIES = {ICU: (MEDS, PROC, OUT, CHART, COND), HOSPITAL: (MEDS, PROC, LAB, COND)}
MEASUREMENT_MODALITIES = (CHART, LAB)
NUMERIC_MODALITIES = (CHART, LAB, MEDS)

CATEGORICAL_COLUMNS = ("gender", "ethnicity", "insurance")
DEMOGRAPHIC_COLUMNS = ("age", *CATEGORICAL_COLUMNS)

# ICD-10 roots of heart failure, coronary artery disease, chronic kidney disease and COPD.
CHRONIC_DISEASES = ("I50", "I25", "N18", "J44")

# SQL predicates that select the training and test visits of a fixed split.
TRAINING = "split = 'train'"
TESTING = "split = 'test'"

MODEL_TYPES = ("logistic", "forest", "boosting", "categorical_boosting")


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def require_choice(name: str, value: object, choices) -> None:
    require(value in choices, f"{name} must be one of {list(choices)}, not {value!r}")


@dataclass(frozen=True)
class CohortSettings:
    """Cohort selection and labelling settings.

    ``days`` is the readmission window or the length-of-stay threshold. ``phenotype`` and ``disease`` are regular
    expressions over three-character ICD-10 roots. ``phenotype`` filters visits before readmissions are identified,
    so the label means a readmission with the same disease; ``disease`` filters them after labelling.
    ``drop_censored`` drops negative readmission labels whose window may extend past the end of the records.
    """

    grain: str = ICU
    task: str = "mortality"
    days: int = 0
    phenotype: str | None = None
    disease: str | None = None
    min_age: int = 18
    drop_censored: bool = False

    def __post_init__(self) -> None:
        require_choice("grain", self.grain, MODALITIES)
        require_choice(
            "task", self.task, ("mortality", "readmission", "length_of_stay")
        )
        if self.task == "mortality":
            require(self.days == 0, "the mortality task takes no number of days")
        else:
            require(
                isinstance(self.days, int) and self.days >= 1,
                f"the {self.task} task needs days of 1 or more",
            )
        if self.phenotype or self.drop_censored:
            require(
                self.task == "readmission",
                "phenotype and drop_censored apply to the readmission task only",
            )

    def for_any_disease(self) -> CohortSettings:
        return replace(self, disease=None)

    @property
    def name(self) -> str:
        """A directory name that encodes every setting, such as ``icu_readmission_30d_with_I50``."""
        parts = [
            self.grain,
            self.task,
            self.days and f"{self.days}d",
            self.phenotype and f"of_{self.phenotype}",
            self.disease and f"with_{self.disease}",
            self.min_age != 18 and f"from_age_{self.min_age}",
            self.drop_censored and "uncensored",
        ]
        return re.sub(
            r"\W", lambda match: f"-{ord(match[0]):x}", "_".join(filter(None, parts))
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Event extraction, grouping and cleaning settings.

    ``modalities`` defaults to all modalities of the grain. ``selected`` lists those to filter by their code lists.
    """

    modalities: tuple[str, ...] = ()
    diagnosis_grouping: str = "root"
    generic_drugs: bool = True
    procedure_versions: tuple[int, ...] = (10,)
    unit_cutoff: float = 0.95
    selected: tuple[str, ...] = ()
    outliers: str = "keep"
    lower_percentile: float = 0
    upper_percentile: float = 98

    def __post_init__(self) -> None:
        require_choice(
            "diagnosis_grouping", self.diagnosis_grouping, ("raw", "converted", "root")
        )
        require_choice("generic_drugs", self.generic_drugs, (True, False))
        require_choice("outliers", self.outliers, ("keep", "clip", "remove"))
        require_choice(
            "procedure_versions",
            tuple(sorted(self.procedure_versions)),
            ((9,), (10,), (9, 10)),
        )
        require(0.5 <= self.unit_cutoff <= 1, "unit_cutoff must lie from 0.5 to 1")
        require(
            0 <= self.lower_percentile < self.upper_percentile <= 100,
            "percentiles must rise within 0 to 100",
        )

    def modalities_at(self, grain: str) -> tuple[str, ...]:
        """Return the requested modalities in model input order. Raises if any is unavailable at ``grain``."""
        requested = self.modalities or MODALITIES[grain]
        for modality in requested:
            require_choice(
                f"a modality of the {grain} grain", modality, MODALITIES[grain]
            )
        for modality in self.selected:
            require_choice("a selected modality", modality, requested)
        return tuple(
            modality for modality in MODALITIES[grain] if modality in requested
        )


@dataclass(frozen=True)
class SeriesSettings:
    """Observation window and time bucket settings.

    The window is the ``first`` or ``last`` ``hours`` of a visit. The visit must extend ``gap_hours`` past a ``first``
    window, so that the outcome occurs after the observations. ``fill`` imputes measurements for empty buckets.
    """

    hours: int = 72
    bucket_hours: int = 1
    gap_hours: int = 0
    anchor: str = "first"
    fill: bool = False

    def __post_init__(self) -> None:
        require_choice("anchor", self.anchor, ("first", "last"))
        require_choice("fill", self.fill, (True, False))
        durations = (self.hours, self.bucket_hours, self.gap_hours)
        require(
            all(isinstance(duration, int) and duration >= 0 for duration in durations),
            "lengths must be whole hours",
        )
        require(
            1 <= self.bucket_hours <= self.hours,
            "bucket_hours must lie from 1 to hours",
        )
        require(
            self.anchor == "first" or self.gap_hours == 0, "a last window takes no gap"
        )

    @property
    def n_buckets(self) -> int:
        """The number of complete buckets in the window. A trailing partial bucket is dropped."""
        return self.hours // self.bucket_hours


@dataclass(frozen=True)
class ModelSettings:
    """Model training and validation settings.

    ``folds=0`` uses a 20% holdout instead of cross-validation. ``split_by="patient"`` keeps all of a patient's visits
    in the same split. ``layout`` controls whether tabular models receive each series aggregated over time or
    concatenated by bucket. ``depth`` has a model-specific default, and tree models discretize each feature into
    ``bins`` bins. ``ridge`` sets the L2 penalty for logistic regression and enables feature standardization.
    Random sampling happens per partition of the training data, so the number of ``partitions`` affects the model;
    by default it depends only on the sample count.
    """

    learner: str = "boosting"
    layout: str = "aggregate"
    folds: int = 5
    split_by: str = "visit"
    oversample: bool = False
    seed: int = 0
    trees: int = 100
    depth: int | None = None
    bins: int = 32
    ridge: float | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        require_choice("learner", self.learner, MODEL_TYPES)
        require_choice("layout", self.layout, ("aggregate", "concatenate"))
        require_choice("split_by", self.split_by, ("visit", "patient"))
        require_choice("oversample", self.oversample, (True, False))
        require(
            self.folds == 0 or self.folds >= 2,
            "folds must be 0, for one holdout, or at least 2",
        )
        require(
            self.trees >= 1 and self.bins >= 2,
            "a model needs at least one tree and two bins",
        )
        optional_params = (self.depth, self.ridge, self.partitions)
        require(
            all(value is None or value > 0 for value in optional_params),
            "depth, ridge and partitions must be positive",
        )

    @property
    def split_key(self) -> str:
        return "subject_id" if self.split_by == "patient" else "visit_id"


@dataclass(frozen=True)
class SplitSettings:
    """Settings for a fixed cohort split, which replaces cross-validation and produces a single final model.

    ``by="order"`` splits visits 70/10/20 into training, validation and test sets in id order, and ``random`` splits
    patients randomly in the same proportions. ``year`` tests on patients whose anchor years begin in ``test_from``
    or later. ``training_only`` prevents data leakage from held-out visits: units, outlier bounds, summaries,
    vocabularies and quartiles are all fitted on the training visits.
    """

    by: str | None = None
    test_from: int = 2017
    seed: int = 0
    training_only: bool = True

    def __post_init__(self) -> None:
        require_choice("by", self.by, (None, "order", "random", "year"))
        require_choice("training_only", self.training_only, (True, False))
        require(isinstance(self.test_from, int), "test_from must be a year")

    @property
    def fitted_on(self) -> str | None:
        """The SQL predicate that selects the visits used to fit preprocessing rules, or None to use all visits."""
        return TRAINING if self.training_only else None


@dataclass(frozen=True)
class StudySettings:
    """The full configuration needed to reproduce a study."""

    cohort: CohortSettings = field(default_factory=CohortSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    series: SeriesSettings = field(default_factory=SeriesSettings)
    model: ModelSettings = field(default_factory=ModelSettings)
    split: SplitSettings = field(default_factory=SplitSettings)

    def __post_init__(self) -> None:
        series_modalities = set(self.features.modalities_at(self.cohort.grain)) - {COND}
        require(
            bool(series_modalities),
            "a study needs at least one modality besides diagnoses",
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> StudySettings:
        """Parse settings in the ``to_json`` format. Missing keys use their defaults; unknown keys raise an error."""
        section_classes = {
            section.name: section.default_factory for section in fields(cls)
        }
        sections = {}
        for section, values in json.loads(text).items():
            require_choice("a section", section, section_classes)
            for name in values:
                require_choice(
                    f"a {section} setting",
                    name,
                    section_classes[section].__dataclass_fields__,
                )
            kwargs = {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
            sections[section] = section_classes[section](**kwargs)
        return cls(**sections)
