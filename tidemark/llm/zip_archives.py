"""Read stored members of ZIP archives by byte range, without extracting them."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow.fs as pafs

_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_ENTRY, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"
_TOO_LARGE = 0xFFFFFFFF


@dataclass(frozen=True)
class StoredMember:
    name: str
    header_offset: int
    size: int


class ZipArchive:
    """The directory of one archive and ranges of its stored members."""

    def __init__(self, path: str):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        self._file = filesystem.open_input_file(inner)
        self.members = {m.name: m for m in self._directory()}
        self._starts: dict[str, int] = {}

    def __enter__(self) -> ZipArchive:
        return self

    def __exit__(self, *error) -> None:
        self._file.close()

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a member from ``offset``; by default all that follow."""
        member = self.members[name]
        length = member.size - offset if length is None else min(length, member.size - offset)
        return self._file.read_at(max(length, 0), self._start(member) + offset)

    def _start(self, member: StoredMember) -> int:
        """Where a member's bytes begin: after its own header, whose length the directory doesn't tell."""
        if member.name not in self._starts:
            header = self._file.read_at(30, member.header_offset)
            if header[:4] != _LOCAL:
                raise ValueError(f"{member.name}: no local header at {member.header_offset}")
            self._starts[member.name] = member.header_offset + 30 + sum(struct.unpack_from("<HH", header, 26))
        return self._starts[member.name]

    def _directory(self) -> list[StoredMember]:
        size = self._file.size()
        tail_at = max(0, size - (1 << 16) - 22 - 20)  # the longest comment, the end record, the ZIP64 locator
        tail = self._file.read_at(size - tail_at, tail_at)
        end = tail.rfind(_END)
        if end < 0:
            raise ValueError("no end of central directory: not a ZIP archive, or a truncated one")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20:end - 16] == _LOCATOR64:
            record = self._file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
            if record[:4] != _END64:
                raise ValueError("the ZIP64 end record is missing")
            count, length, start = struct.unpack_from("<QQQ", record, 32)
        return self._entries(self._file.read_at(length, start), count)

    @staticmethod
    def _entries(directory: bytes, count: int) -> list[StoredMember]:
        members, at = [], 0
        for _ in range(count):
            if directory[at:at + 4] != _ENTRY:
                raise ValueError("the central directory is damaged")
            flags, method = struct.unpack_from("<HH", directory, at + 8)
            packed, size, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
            offset = struct.unpack_from("<I", directory, at + 42)[0]
            name = directory[at + 46:at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
            extra_at = at + 46 + name_length
            at = extra_at + extra_length + comment_length
            wide = [size == _TOO_LARGE, packed == _TOO_LARGE, offset == _TOO_LARGE]
            if any(wide):
                size, packed, offset = _wide_fields(directory[extra_at:extra_at + extra_length], wide, [size, packed, offset])
            if method == 0 and not flags & 1:
                members.append(StoredMember(name, offset, size))
        return members


def _wide_fields(extra: bytes, wide: list[bool], values: list[int]) -> list[int]:
    """Replace the fields that don't fit 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            found = iter(struct.unpack_from(f"<{sum(wide)}Q", extra, at + 4))
            return [next(found) if w else v for w, v in zip(wide, values)]
        at += 4 + length
    raise ValueError("a ZIP64 field is missing")
