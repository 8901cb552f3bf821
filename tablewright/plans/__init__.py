"""Projects: sources, seeds, models, snapshots and tests that are built in dependency order."""

from tablewright.plans.folder import load_project
from tablewright.plans.nodes import (
    CopiedSource,
    DataTest,
    Ephemeral,
    ExternalSource,
    IncrementalModel,
    Outcome,
    Seed,
    SnapshotModel,
    TableModel,
    ViewModel,
)
from tablewright.plans.project import BuildReport, Project

__all__ = [
    "BuildReport",
    "CopiedSource",
    "DataTest",
    "Ephemeral",
    "ExternalSource",
    "IncrementalModel",
    "Outcome",
    "Project",
    "Seed",
    "SnapshotModel",
    "TableModel",
    "ViewModel",
    "load_project",
]
