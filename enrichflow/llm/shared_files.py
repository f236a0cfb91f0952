"""Files of gzip members on shared storage, written and read by position from inside tasks."""

import uuid
import zlib
from typing import Self
from urllib.parse import quote

from pyarrow import NativeFile, fs

# Hadoop's names for file systems that Arrow knows under another.
_SCHEME_ALIASES = {"s3a": "s3"}
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 1 << 20
_MAX_OPEN_FILES = 32


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and the path in it, for an absolute Hadoop URI."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


class MemberWriter:
    """Writes a new file under a random name, so a repeated task never touches an earlier one's.

    A file counts only once a committed task has reported its name; any other is never read.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        files, path = resolve_filesystem(folder)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = files.open_output_stream(
            f"{path}/{self.name}", None, _BUFFER_BYTES
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def add(self, content: bytes) -> dict:
        """Append a member that can be read alone; give its ``file``, ``offset`` and ``length``."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return {
            "file": self.name,
            "offset": self.size - len(member),
            "length": len(member),
        }


class MemberReader:
    """Reads members from the files of one folder, keeping the most recently used ones open."""

    def __init__(self, folder: str) -> None:
        self._files, self._path = resolve_filesystem(folder)
        self._open: dict[str, NativeFile] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for stream in self._open.values():
            stream.close()

    def read(self, file: str, offset: int, length: int) -> bytes:
        """One member's content, by a single range read. Its checksum is verified."""
        stream = self._open.pop(file, None) or self._files.open_input_file(
            f"{self._path}/{file}"
        )
        self._open[file] = stream
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)
