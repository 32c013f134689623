"""What Python workers keep between tasks: encoders, and the encodings of words met before."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa

_state: dict[Hashable, Any] = {}


def worker_state(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for the later tasks of this worker that ask for the same ``key``.

    Workers outlive the stage that started them, so asking for another key
    first lets go of what was kept: a worker never holds the caches of two operators.
    """
    if key not in _state:
        _state.clear()
        _state[key] = make()
    return _state[key]


def forget_latest(known: dict, room: int) -> None:
    """Drop what was added last beyond ``room`` entries; words met first are mostly the frequent ones."""
    for word in list(islice(reversed(known), max(0, len(known) - room))):
        del known[word]


def in_portions(texts: pa.Array, characters: int) -> Iterator[list[str]]:
    """The texts in lists of about ``characters`` characters, or one text if that is longer."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


class Remembered(dict):
    """Values by word, each computed when first asked for; once ``room`` words are held, new ones are not kept.

    Words met first are mostly the frequent ones, so what stays is what recurs.
    """

    def __init__(self, compute: Callable[[str], bytes], room: int) -> None:
        super().__init__()
        self._compute, self._room = compute, room

    def __missing__(self, word: str) -> bytes:
        value = self._compute(word)
        if len(self) < self._room:
            self[word] = value
        return value
