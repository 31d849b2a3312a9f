"""Fault injection that crashes a job after a table is staged but before it is published."""

from unittest import mock

from pairloom.sources.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_publish(path_suffix: str):
    """Return a patch that raises ``SimulatedCrash`` on publishing a path ending in ``path_suffix``."""
    original_rename = Folder.rename

    def rename_or_crash(staged: Folder, target: Folder) -> None:
        if target.path.endswith(path_suffix):
            raise SimulatedCrash(target.path)
        original_rename(staged, target)

    return mock.patch.object(Folder, "rename", rename_or_crash)
