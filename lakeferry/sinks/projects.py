"""Resolve `project:dataset` names to catalog databases.

Each project is configured with a dataset prefix: `prod_` maps `shop:lake` to the database `prod_lake`, while `prod.`
maps it to the database `lake` in the catalog `prod`. The config value is a comma-separated list of `project=prefix`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakeferry.errors import LoadRefused

PROJECTS_CONFIG_KEY = "spark.lakeferry.projects"

_PREFIX = re.compile(
    r"(?:spark_catalog\.)?(?P<catalog>(?:\w+\.)?)(?P<start>\w*)",
    re.ASCII | re.IGNORECASE,
)


def configure_projects(spark: SparkSession, prefixes: Mapping[str, str]) -> None:
    """Add or update project prefixes in the session config."""
    spark.conf.set(
        PROJECTS_CONFIG_KEY,
        ",".join(
            map("=".join, (_get_project_prefixes(spark) | dict(prefixes)).items())
        ),
    )


def resolve_dataset(spark: SparkSession, name: str) -> str:
    """Resolve `[project:]dataset` to its database name in the catalog.

    Raises `LoadRefused` if the project is not configured or its prefix overlaps with another project's.
    """
    project, _, dataset = name.rpartition(":")
    if not project:
        return dataset
    namespaces = {
        project_id: _parse_prefix(prefix)
        for project_id, prefix in _get_project_prefixes(spark).items()
    }
    if project not in namespaces:
        raise LoadRefused(
            f"the project {project} is not configured in {PROJECTS_CONFIG_KEY}"
        )
    catalog, db_prefix = namespaces.pop(project)
    for other, (other_catalog, other_db_prefix) in namespaces.items():
        if catalog == other_catalog and (
            db_prefix.startswith(other_db_prefix)
            or other_db_prefix.startswith(db_prefix)
        ):
            raise LoadRefused(
                f"the projects {project} and {other} could share tables; give them distinct prefixes"
            )
    return catalog + db_prefix + dataset


def _get_project_prefixes(spark: SparkSession) -> dict[str, str]:
    entries = [
        entry.strip()
        for entry in spark.conf.get(PROJECTS_CONFIG_KEY, "").split(",")
        if entry.strip()
    ]
    if not all("=" in entry for entry in entries):
        raise ValueError(f"each entry of {PROJECTS_CONFIG_KEY} must be project=prefix")
    return dict(entry.rsplit("=", 1) for entry in entries)


def _parse_prefix(prefix: str) -> tuple[str, str]:
    match = _PREFIX.fullmatch(prefix)
    if match is None:
        raise ValueError(f"{prefix!r} is not the start of a dataset's name")
    return match["catalog"], match["start"].lower()
