"""An append-only, headerless CSV log for numeric data such as evaluation metrics."""

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from gradloom.sources.files import SharedPath

CsvRow = Sequence[int | float | None]


class CsvLog:
    """A CSV log that writes one small file per append, because shared storage has no atomic append.

    ``cat <folder>/*.csv`` prints the rows in order, and ``spark.read.csv(<folder>)`` reads them.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder

    def __contains__(self, step: int) -> bool:
        return self._step_file(step).exists()

    def append(self, rows: Iterable[CsvRow]) -> None:
        """Append rows to the log in a new timestamped file."""
        _write_lines(
            self.folder / f"time-{time.time_ns()}-{uuid.uuid4().hex[:8]}.csv", rows
        )

    def append_once(self, step: int, rows: Iterable[CsvRow]) -> None:
        """Append rows unless ``step`` is already logged, keeping writes idempotent when a job resumes."""
        if step not in self:
            _write_lines(self._step_file(step), rows)

    def lines(self, step: int | None = None) -> list[CsvRow]:
        """Return all rows in order, or only those logged for ``step`` if given."""
        if step is None:
            files = [
                self.folder / name
                for name in self.folder.names()
                if name.endswith(".csv")
            ]
        else:
            files = [self._step_file(step)]
        lines = (line for file in files for line in file.read_text().splitlines())
        return [
            tuple(json.loads(field) if field else None for field in line.split(","))
            for line in lines
        ]

    def _step_file(self, step: int) -> SharedPath:
        return self.folder / f"step-{step:019d}.csv"


def _write_lines(path: SharedPath, rows: Iterable[CsvRow]) -> None:
    serialized_rows = (
        ["" if value is None else json.dumps(value) for value in row] for row in rows
    )
    path.write_text("".join(",".join(row) + "\n" for row in serialized_rows))
