"""Build cohorts, features, time series and model audits from hospital records with Apache Spark."""

from wardline.session import build_session
from wardline.settings import (
    CohortSettings,
    FeatureSettings,
    ModelSettings,
    SeriesSettings,
    SplitSettings,
    StudySettings,
)
from wardline.sources.records import Records
from wardline.sources.workspace import Workspace

__all__ = [
    "CohortSettings",
    "FeatureSettings",
    "ModelSettings",
    "Records",
    "SeriesSettings",
    "SplitSettings",
    "StudySettings",
    "Workspace",
    "build_session",
]
