"""Persistent stage checkpoints that let a restarted run skip completed stages."""

from __future__ import annotations

from collections.abc import Mapping

from barwright.locations import Location
from barwright.sources.datasets import Dataset

_PARAMETERS = "parameters"


class RunJournal:
    """Tracks one run attempt as a folder with a marker file for each completed stage.

    A marker is created only after the stage's output is complete, and records the output version.
    """

    def __init__(self, folder: Location, outputs: Mapping[str, Dataset | None]):
        self.folder = folder
        self.outputs = outputs

    @classmethod
    def open(
        cls,
        run_folder: Location,
        parameters: str,
        outputs: Mapping[str, Dataset | None],
    ) -> RunJournal:
        """Resume the run's latest attempt if possible; otherwise start a new one.

        ``outputs`` maps each stage to the dataset it writes, if any.
        """
        attempts = [folder for folder in run_folder.children() if folder.name.isdigit()]
        if attempts and (latest := cls(attempts[-1], outputs))._can_continue(
            parameters
        ):
            return latest
        folder = run_folder / f"{int(attempts[-1].name) + 1 if attempts else 1:04d}"
        (folder / _PARAMETERS).create_text(parameters)
        return cls(folder, outputs)

    def is_finished(self, stage: str) -> bool:
        return (self.folder / stage).exists()

    def finish(self, stage: str) -> None:
        (self.folder / stage).create_text(self._current_version(stage))

    def _can_continue(self, parameters: str) -> bool:
        """Return whether the attempt is incomplete, its parameters match and its output versions are current."""
        finished = [stage for stage in self.outputs if self.is_finished(stage)]
        return (
            len(finished) < len(self.outputs)
            and (self.folder / _PARAMETERS).exists()
            and (self.folder / _PARAMETERS).read_text() == parameters
            and all(
                (self.folder / stage).read_text() == self._current_version(stage)
                for stage in finished
            )
        )

    def _current_version(self, stage: str) -> str:
        output = self.outputs[stage]
        return output.current().name if output and output.exists() else ""
