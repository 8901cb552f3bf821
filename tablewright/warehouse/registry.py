"""Persistent copies of catalog entries, stored in the warehouse directory.

Spark's default catalog is in-memory and is lost when the process exits. The next process
re-registers the relations from these copies. There is no history: a relation has one current entry.
"""

import json

from tablewright.storage import FileSystem

# Writes alternate between two files, so an interrupted write leaves the previous entry intact.
_SLOTS = ("a", "b")


class Registry:
    """Stores the catalog entries of one warehouse location, keyed by relation name."""

    def __init__(self, fs: FileSystem, location: str):
        self._files = fs
        self._folder = f"{location}/_relations"

    def save(self, name: str, entry: dict | None) -> None:
        """Replace a relation's entry. Pass None to write a tombstone for a dropped relation."""
        stem = name.lower().encode().hex()
        version = self._newest(stem).get("turn", -1) + 1
        record = json.dumps({"turn": version, "name": name, "entry": entry})
        self._files.write_text(f"{self._folder}/{stem}.{_SLOTS[version % 2]}", record)

    def entries(self) -> dict[str, dict]:
        """Return the latest entry for each relation that has not been dropped."""
        stems = {
            file.partition(".")[0] for file in self._files.find(self._folder, "*.?")
        }
        records = map(self._newest, sorted(stems))
        return {
            record["name"]: record["entry"] for record in records if record.get("entry")
        }

    def _newest(self, stem: str) -> dict:
        contents = (
            self._files.read_text(f"{self._folder}/{stem}.{slot}") for slot in _SLOTS
        )
        return max(
            map(_parse_record_or_empty, contents),
            key=lambda record: record.get("turn", -1),
        )


def _parse_record_or_empty(text: str) -> dict:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return {}
