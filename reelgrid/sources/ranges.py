"""Reading parts of stored files, for jobs that need a header and not the body."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs as pafs


class StoredBody:
    """A stored file that is sliced like ``bytes`` and read only where it is sliced.

    ``path`` is as Spark lists it, on storage that every executor reaches.  Short slices are cut from
    one block that is kept, so a header's many fields cost one read.  A file that is gone raises
    ``OSError`` and is no body without content.
    """

    def __init__(self, path: str, block: int = 16 << 10):
        files, place = pafs.FileSystem.from_uri(quote(path, safe=":/"))
        self._file, self._block = files.open_input_file(place), block
        self._size, self._start, self._kept = self._file.size(), 0, b""
        self.bytes_read = 0

    def __enter__(self) -> StoredBody:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, place: int | slice) -> int | bytes:
        if isinstance(place, int):
            return self[place:place + 1][0]
        start, stop, step = place.indices(self._size)
        if step != 1:
            raise ValueError("only whole ranges can be read")
        if stop <= start:
            return b""
        if start < self._start or stop > self._start + len(self._kept):
            self._start, self._kept = start, self._file.read_at(min(max(stop - start, self._block), self._size - start), start)
            self.bytes_read += len(self._kept)
        return self._kept[start - self._start:stop - self._start]
