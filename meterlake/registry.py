"""Generic registry for objects that a config references by name."""

from collections.abc import Mapping
from typing import Generic, TypeVar

Entry = TypeVar("Entry")


class Registry(Generic[Entry]):
    """Named entries of one kind, such as cleaning rules. Lookups require an exact name match."""

    def __init__(self, kind: str, entries: Mapping[str, Entry]) -> None:
        self._kind = kind
        self._entries = dict(entries)

    def register(self, name: str, entry: Entry) -> None:
        """Add an entry. Raise on a name conflict to avoid accidentally changing existing jobs."""
        if self._entries.setdefault(name, entry) != entry:
            raise ValueError(f"There already is a {self._kind} named {name!r}")

    def get(self, name: str) -> Entry:
        if name not in self._entries:
            raise ValueError(
                f"Unknown {self._kind} {name!r}; known are {', '.join(self.names())}"
            )
        return self._entries[name]

    def names(self) -> list[str]:
        return sorted(self._entries)

    def only(self, *names: str) -> "Registry[Entry]":
        """Return a new registry containing only the named entries."""
        return Registry(self._kind, {name: self.get(name) for name in names})
