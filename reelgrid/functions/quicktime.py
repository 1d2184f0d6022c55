"""Delivered video files: the index of a QuickTime movie, its plain sound and its PNG pictures.

A movie is a tree of boxes.  The box ``moov`` holds a table for every track
that says where its samples lie in the file, so sound and single pictures are
cut out of the body without reading the rest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from reelgrid.functions.signal import NoAudio, WavHeader, read_fields

# Sample formats of uncompressed sound.
SOUND_FORMATS = {"sowt": "<i2", "twos": ">i2", "raw": "u1"}
PNG_START = b"\x89PNG\r\n\x1a\n"


class NotAMovie(ValueError):
    """The body has no readable movie index."""


@dataclass(frozen=True)
class Box:
    """A box's content: the bytes from ``start`` to ``end``."""

    kind: bytes
    start: int
    end: int


def boxes(body: bytes, start: int, end: int) -> Iterator[Box]:
    """The boxes that follow each other in a part of the file."""
    while start + 8 <= end:
        size, kind, head = int.from_bytes(body[start:start + 4], "big"), bytes(body[start + 4:start + 8]), 8
        if size == 1:
            size, head = int.from_bytes(body[start + 8:start + 16], "big"), 16
        elif size == 0:
            size = end - start
        if size < head:
            raise NotAMovie("damaged box")
        yield Box(kind, start + head, min(start + size, end))
        start += size


def _find(body: bytes, box: Box, path: str) -> Box | None:
    for kind in path.split("/"):
        box = next((b for b in boxes(body, box.start, box.end) if b.kind == kind.encode()), None)
        if box is None:
            return None
    return box


def _duration(body: bytes, box: Box) -> tuple[int, int]:
    """Time units a second, and duration in them, of a movie or media header."""
    layout, at = (">IQ", 20) if body[box.start] == 1 else (">II", 12)
    return read_fields(layout, body, box.start + at)


@dataclass(frozen=True)
class Track:
    """One track: its codec, duration and number of samples (pictures or sound frames)."""

    kind: str
    codec: str
    units: int  # of time, a second
    length: int
    count: int
    entry: Box | None
    tables: Box


class Movie:
    """The index of a movie; ``NotAMovie`` if the body has none."""

    def __init__(self, body: bytes | None):
        self.body = body = body if body is not None else b""
        if not len(body):
            raise NotAMovie("empty body")
        index = _find(body, Box(b"", 0, len(body)), "moov")
        if index is None:
            raise NotAMovie("no movie index")
        try:
            units, length = _duration(body, _find(body, index, "mvhd"))
            self.seconds = length / units
            self.tracks = [self._track(b) for b in boxes(body, index.start, index.end) if b.kind == b"trak"]
        except (AttributeError, IndexError, ZeroDivisionError, struct.error) as fault:
            raise NotAMovie("damaged movie index") from fault

    def _track(self, track: Box) -> Track:
        body, tables = self.body, _find(self.body, track, "mdia/minf/stbl")
        units, length = _duration(body, _find(body, track, "mdia/mdhd"))
        handler = _find(body, track, "mdia/hdlr")
        entry = next(boxes(body, (d := _find(body, tables, "stsd")).start + 8, d.end), None)
        count, = read_fields(">I", body, _find(body, tables, "stsz").start + 8)
        return Track(bytes(body[handler.start + 8:handler.start + 12]).decode("latin-1"), entry.kind.decode("latin-1").rstrip() if entry else "",
                     units, length, count, entry, tables)

    def first(self, kind: str) -> Track | None:
        return next((t for t in self.tracks if t.kind == kind), None)

    def _numbers(self, track: Track, name: str, kind: str, skip: int = 8) -> np.ndarray:
        box = _find(self.body, track.tables, name)
        raw = bytes(self.body[box.start + skip:box.end]) if box else b""
        return np.frombuffer(raw[:len(raw) // np.dtype(kind).itemsize * np.dtype(kind).itemsize], kind).astype(np.int64)

    def chunks(self, track: Track) -> tuple[np.ndarray, np.ndarray]:
        """Where each chunk of samples begins, and how many samples it holds."""
        offsets = self._numbers(track, "stco", ">u4") if _find(self.body, track.tables, "stco") else self._numbers(track, "co64", ">u8")
        runs = self._numbers(track, "stsc", ">u4").reshape(-1, 3)
        run = np.searchsorted(runs[:, 0], np.arange(1, len(offsets) + 1), side="right") - 1
        return offsets, runs[run, 1] if len(offsets) else offsets

    def pictures(self, track: Track) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every picture."""
        offsets, held = self.chunks(track)
        every, = read_fields(">I", self.body, _find(self.body, track.tables, "stsz").start + 4)
        sizes = np.full(track.count, every) if every else self._numbers(track, "stsz", ">u4", 12)[:track.count]
        chunk = np.repeat(np.arange(len(offsets)), held)[:track.count]
        before = np.cumsum(sizes) - sizes
        first = before[np.minimum(np.cumsum(held) - held, max(track.count - 1, 0))] if track.count else before
        return offsets[chunk] + before - first[chunk], sizes


def probe(body: bytes | None) -> dict:
    """Frame rate, frame count, size, audio codec and duration of a movie with a video track."""
    movie = Movie(body)
    video, sound = movie.first("vide"), movie.first("soun")
    if video is None:
        raise NotAMovie("no video track")
    width, height = read_fields(">HH", movie.body, video.entry.start + 24) if video.entry else (None, None)
    codec = sound.codec if sound else ""
    return {"fps": video.count * video.units / video.length if video.count and video.length else None, "frame_count": video.count, "width": width,
            "height": height, "audio_codec": "aac" if codec == "mp4a" else codec, "container_s": movie.seconds}


def decode_sound(body: bytes | None) -> tuple[WavHeader, np.ndarray]:
    """The first sound track as interleaved 16-bit samples; 8-bit ones become ``(x - 128) * 256``."""
    try:
        movie = Movie(body)
        track = movie.first("soun")
        if track is None or not track.count:
            raise NoAudio("no sound track")
        if track.codec not in SOUND_FORMATS:
            raise NoAudio(f"unknown sound codec {track.codec}")
        channels, = read_fields(">H", movie.body, track.entry.start + 16)
        rate, = read_fields(">I", movie.body, track.entry.start + 24)  # 16.16 fixed point
        kind = np.dtype(SOUND_FORMATS[track.codec])
        width = kind.itemsize * channels
        parts = [movie.body[at:at + n * width] for at, n in zip(*(c.tolist() for c in movie.chunks(track)))]
    except (NotAMovie, IndexError, struct.error) as fault:
        raise NoAudio(str(fault)) from fault
    data = b"".join(parts)[:track.count * width]
    samples = np.frombuffer(data[:len(data) // width * width], kind) if width else np.zeros(0, np.int16)
    if not len(samples) or not rate >> 16:
        raise NoAudio("no sound frame")
    samples = (samples.astype(np.int16) - 128) * 256 if track.codec == "raw" else samples
    return WavHeader(rate >> 16, channels, 8 * kind.itemsize, 0, len(samples) // channels), samples.astype(np.int16)


def decode_png(data: bytes) -> np.ndarray:
    """An 8-bit truecolour PNG, rows filtered by left or upper neighbours or not at all, as height x width x 3."""
    if data[:8] != PNG_START:
        raise ValueError("not a PNG picture")
    at, packed, size = 8, [], None
    while at + 8 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        if kind == b"IHDR":
            size = struct.unpack_from(">IIBBBBB", data, at + 8)
        elif kind == b"IDAT":
            packed.append(data[at + 8:at + 8 + length])
        at += length + 12
    if size is None or size[2:] != (8, 2, 0, 0, 0):
        raise ValueError("not an 8-bit truecolour picture")
    width, height = size[:2]
    rows = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(height, 1 + 3 * width)
    picture = rows[:, 1:].reshape(height, width, 3).copy()
    filters = rows[:, 0]
    if filters.max(initial=0) > 2:
        raise ValueError("unknown row filter")
    left = filters == 1
    picture[left] = np.cumsum(picture[left], axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters == 2):
        if y:
            picture[y] += picture[y - 1]
    return picture


def frame_reader() -> Callable[[bytes], Callable[[int], np.ndarray]]:
    """Opens a movie's body and returns a function from frame number to picture."""
    def open_movie(body: bytes) -> Callable[[int], np.ndarray]:
        movie = Movie(body)
        track = movie.first("vide")
        if track is None or track.codec != "png":
            raise NotAMovie("no video track of PNG pictures")
        starts, sizes = movie.pictures(track)
        return lambda i: decode_png(bytes(movie.body[starts[i]:starts[i] + sizes[i]]))
    return open_movie
