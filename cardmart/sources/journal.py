"""A commit log of completed steps that a new process can resume from."""

import json

from cardmart.sources.files import Location


class Journal:
    """A single-writer log of numbered JSON files. The highest-numbered entry is the current one."""

    def __init__(self, folder: Location):
        self._folder = folder

    def latest(self) -> dict | None:
        """Return the latest entry, including its ``number``, or None if the journal is empty."""
        # Entry numbers are contiguous, so exponential search finds the last without listing files.
        number, stride = 0, 1
        while self._file(number + stride).exists():
            number, stride = number + stride, stride * 2
        while stride := stride // 2:
            if self._file(number + stride).exists():
                number += stride
        return self.entry(number) if number else None

    def entry(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def add(self, entry: dict, after: dict | None) -> None:
        """Append ``entry`` following ``after``. Fails if another entry was appended first."""
        number = after["number"] + 1 if after else 1
        self._file(number).create_text(json.dumps({**entry, "number": number}))

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:08d}.json"
