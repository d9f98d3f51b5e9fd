"""A table from distinct text chunks to their token ids, kept by each worker process."""

from __future__ import annotations

from collections.abc import Callable, Iterable


GROUP = 10_000  # chunks encoded at a time; the libraries' own results take far more memory than the ids


class ChunkTable:
    """Encodes each distinct chunk once and joins the ids of a text's chunks by position.

    ``encode`` gives the packed ids of a list of chunks. The table starts anew when it
    holds ``most_chars`` characters, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most_chars: int = 6_000_000):
        self._encode, self._most, self._ids, self._chars = encode, most_chars, {}, 0

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of each text, given as the list of its chunks."""
        if self._chars > self._most:
            self._ids, self._chars = {}, 0
        new = list(set().union(*texts).difference(self._ids))
        for at in range(0, len(new), GROUP):
            group = new[at : at + GROUP]
            self._ids.update(zip(group, self._encode(group), strict=True))
            self._chars += sum(map(len, group))
        return [b"".join(map(self._ids.__getitem__, chunks)) for chunks in texts]
