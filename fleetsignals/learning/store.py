"""Versioned model storage: each fitted model is saved in a numbered directory with JSON metadata."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from fleetsignals.sources.paths import SharedPath

logger = logging.getLogger(__name__)

_METADATA_FILE = "description.json"


class ModelStore:
    """Stores the versions of one model. The metadata file is written last and marks a version as committed."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def new_fit(self) -> SharedPath:
        """Create and return the directory for the next model version."""
        latest_version = max(map(int, self._folder.names()), default=0)
        return (self._folder / f"{latest_version + 1:06d}").make_folder()

    def describe(
        self, metadata: Mapping[str, Any], version_dir: SharedPath | None = None
    ) -> None:
        """Commit ``version_dir``, or a new version if omitted, by writing its parameters or evaluation metrics."""
        version_dir = version_dir or self.new_fit()
        (version_dir / _METADATA_FILE).write_text(json.dumps(metadata, indent=2))
        logger.info("Stored %s: %s", version_dir.uri, metadata)

    def latest_fit(self) -> SharedPath:
        """Return the directory of the latest committed version."""
        for name in reversed(self._folder.names()):
            if (self._folder / name / _METADATA_FILE).exists():
                return self._folder / name
        raise FileNotFoundError(f"no model has been stored in {self._folder.uri}")

    def latest_description(self) -> dict[str, Any]:
        """Return the metadata of the latest committed version."""
        return json.loads((self.latest_fit() / _METADATA_FILE).read_text())
