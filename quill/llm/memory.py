"""What Python workers remember between batches and tasks, within bounds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from typing import Any

# Bytes that an entry takes besides its key's and value's content.
ENTRY_BYTES = 200


class Recent:
    """Results for parts of texts, such as words. Of two generations, only the older one is dropped when both are full,
    so whatever occurs again and again stays known."""

    def __init__(self, most_bytes: int = 32 << 20):
        self.known: dict = {}
        self._older: dict = {}
        self._used, self._room = 0, most_bytes // 2

    def turn(self) -> None:
        """Make room if a generation is full. What was known before has to be asked for with :meth:`missing`."""
        if self._used > self._room:
            self._older, self.known, self._used = self.known, {}, 0

    def missing(self, keys: Collection) -> list:
        """The distinct keys without a result; the results of all others are in ``known`` until the next turn."""
        new = set(keys).difference(self.known)
        old = [key for key in new if key in self._older]
        self.learn(old, [self._older[key] for key in old])
        return list(new.difference(old))

    def learn(self, keys: list, values: Iterable) -> None:
        """Keep the values, strings or bytes like the keys."""
        if keys:
            values = list(values)
            self.known.update(zip(keys, values))
            self._used += len(keys[0][:0].join(keys)) + len(values[0][:0].join(values)) + ENTRY_BYTES * len(keys)


_kept: tuple[Any, Any] = (None, None)


def kept_by_worker(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, made once for a worker's tasks in a row that ask for the same key, and dropped for the next key."""
    global _kept
    if _kept[0] != key:
        _kept = (None, None)
        _kept = (key, make())
    return _kept[1]
