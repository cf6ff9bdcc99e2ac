"""Versioned outputs with atomic replacement, on any file system that Spark can write to.

Overwriting a folder in place deletes the old output before the new one exists. Instead, a job writes
to a new subfolder and then commits a small manifest that points to it. Readers use the latest
manifest, so an interrupted job has no visible effect. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from turfcast.files import HadoopFileSystem

METADATA_FOLDER = "_published"


@dataclass(frozen=True)
class Version:
    """A published version: its data folders, oldest first, and the metadata recorded by its writer."""

    number: int
    paths: tuple[str, ...]
    notes: dict[str, Any]

    @property
    def path(self) -> str:
        """The data folder added by this version."""
        return self.paths[-1]


class VersionedFolder:
    """A folder of versioned outputs, where readers see the most recently published version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = str(folder).rstrip("/")
        self.files = HadoopFileSystem(spark)
        self._own: list[Version] = []

    def latest(self) -> Version | None:
        """Return the current version, or ``None`` if nothing has been published."""
        number = self._latest_number()
        return (
            self._version(
                number, json.loads(self.files.read_text(self._note_path(number)))
            )
            if number
            else None
        )

    def current(self) -> Version:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version

    @contextmanager
    def publish(
        self, metadata: dict[str, Any] | None = None, on_top_of: Sequence[str] = ()
    ) -> Iterator[str]:
        """Yield a new output path and commit it as the current version if the block exits without an error.

        ``on_top_of`` lists the paths of the current version to carry over into the new one.
        """
        number = self._latest_number() + 1
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{name}"

        manifest = {
            "folders": [*(path.rpartition("/")[2] for path in on_top_of), name],
            "notes": metadata or {},
        }
        temp_path = f"{self.folder}/{METADATA_FOLDER}/{name}.draft"
        self.files.write_text(temp_path, json.dumps(manifest, indent=1))
        if not self.files.rename(temp_path, self._note_path(number)):
            raise RuntimeError(
                f"another job published version {number} of {self.folder} first"
            )
        self._own.append(self._version(number, manifest))

    def prune(self) -> None:
        """Delete superseded versions published by this instance, retaining the last two for active readers.

        Versions written by other runs are never deleted.
        """
        retained_paths = {path for version in self._own[-2:] for path in version.paths}
        for version in self._own:
            if version.path not in retained_paths:
                self.files.remove(self._note_path(version.number))
                self.files.remove(version.path)
        self._own = [version for version in self._own if version.path in retained_paths]

    def _version(self, number: int, manifest: dict[str, Any]) -> Version:
        return Version(
            number,
            tuple(f"{self.folder}/{name}" for name in manifest["folders"]),
            manifest["notes"],
        )

    def _latest_number(self) -> int:
        names = self.files.names(f"{self.folder}/{METADATA_FOLDER}")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if re.fullmatch(r"\d+\.json", name)
            ),
            default=0,
        )

    def _note_path(self, number: int) -> str:
        return f"{self.folder}/{METADATA_FOLDER}/{number:06d}.json"
