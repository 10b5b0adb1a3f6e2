"""Versioned outputs that replace the previous result only once they are committed.

Every write goes to a new numbered folder, ``<path>/_versions/v00000001`` and so on, and ends by writing
a commit marker. Readers use the latest committed version, so an interrupted job leaves the previous
result current. Concurrent writers to the same path are not supported.

For a plain table, the current data files are then moved into ``<path>`` itself. Other tools skip folders
that start with an underscore, so they see only the latest result there.

An application deletes only the stale versions that it wrote itself, never those of another application.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelcast.sources import files

_COMMIT_MARKER = "_COMPLETE.json"
_VERSION_DIGITS = 8
_VERSION_GLOB = f"v{'[0-9]' * _VERSION_DIGITS}"

# Version numbers written by this process and not yet deleted, keyed by application ID and path.
_written_versions: defaultdict[tuple[str, str], set[int]] = defaultdict(set)


class Version(NamedTuple):
    """A committed version: its number, its folder and the metadata (``notes``) from its commit marker."""

    number: int
    folder: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema from the commit metadata, for formats that store it there."""
        return StructType.fromJson(self.notes["schema"])

    @property
    def layers(self) -> list[int]:
        """The numbers of the base versions this one depends on (``lies_on``), followed by its own."""
        return [*self.notes.get("lies_on", ()), self.number]


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in files.list_matching_names(
            spark, f"{path}/_versions/{_VERSION_GLOB}"
        )
    ]


def _format_version_name(number: int) -> str:
    return f"v{number:0{_VERSION_DIGITS}d}"


def version_folder(path: str, number: int) -> str:
    """Return the folder path for the given version number."""
    return f"{path}/_versions/{_format_version_name(number)}"


@contextmanager
def new_version(spark: SparkSession, path: str, **metadata: Any) -> Iterator[str]:
    """Yield a folder to write to, and commit it as the current version if the block exits without an error.

    If ``exposed`` is true in ``metadata``, the data files are then moved into ``path``.
    """
    previous = get_current_version(spark, path)
    number = max(_numbers(spark, path), default=0) + 1
    version = Version(number, version_folder(path, number), metadata)
    yield version.folder
    files.write_json(spark, f"{version.folder}/{_COMMIT_MARKER}", metadata)
    _promote_version(spark, path, version)

    # Retain the previous version too, since readers may still be using it.
    owned_versions = _written_versions[spark.sparkContext.applicationId, path]
    owned_versions.add(number)
    for stale_number in owned_versions.difference(
        version.layers, previous.layers if previous else ()
    ):
        fs, hadoop_path = files.resolve(spark, version_folder(path, stale_number))
        fs.delete(hadoop_path, True)
        owned_versions.remove(stale_number)


def _promote_version(spark: SparkSession, path: str, version: Version) -> None:
    """Move earlier versions' files back to their folders, then move this version's into ``path`` if exposed."""
    for name in files.list_matching_names(spark, f"{path}/{_VERSION_GLOB}-part-*"):
        files.move(
            spark, f"{path}/{name}", f"{path}/_versions/{name.replace('-', '/', 1)}"
        )
    if version.notes.get("exposed"):
        for name in files.list_matching_names(spark, f"{version.folder}/part-*"):
            files.move(
                spark,
                f"{version.folder}/{name}",
                f"{path}/{_format_version_name(version.number)}-{name}",
            )


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for number in reversed(_numbers(spark, path)):
        marker = f"{version_folder(path, number)}/{_COMMIT_MARKER}"
        if files.exists(spark, marker):
            return Version(
                number, version_folder(path, number), files.read_json(spark, marker)
            )
    return None


def get_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the read paths for a plain table's current version, or ``path`` itself if it is unversioned.

    If a job was interrupted while moving a version's files, they may be split across two locations.
    """
    version = get_current_version(spark, path)
    if version:
        patterns = (
            f"{path}/{_format_version_name(version.number)}-part-*",
            f"{version.folder}/part-*",
        )
        matched_patterns = [
            pattern for pattern in patterns if files.list_matching_names(spark, pattern)
        ]
        return matched_patterns or [version.folder]
    if _numbers(spark, path):
        raise FileNotFoundError(f"{path} holds only unfinished output.")
    if not files.list_matching_names(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    return [path]
