"""Direct file I/O from tasks, for formats that Spark has no writer for.

Folders are qualified URIs on a file system that all executors share and PyArrow can open: a shared
mount, HDFS, S3, GCS or Azure.
"""

import uuid
from urllib.parse import quote

import xxhash
from pyarrow import fs

from barwright.locations import Location


def require_empty_folder(folder: Location) -> str:
    """Check that an output folder is missing or empty, and return its qualified URI."""
    if folder.children():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.qualified()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class AtomicFileWriter:
    """Writes to a temporary file and, once complete, moves it to a name that includes its checksum.

    A retried or speculative task therefore never changes a file that another attempt has published.
    """

    def __init__(self, folder: str, stem: str, suffix: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._stem, self._suffix = stem, suffix
        self._draft = f"{self._folder}/.{stem}-{uuid.uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        self._checksum = xxhash.xxh3_64()
        self.size = 0

    def append(self, data: bytes) -> int:
        """Append bytes and return their start offset."""
        self._stream.write(data)
        self._checksum.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self) -> str:
        """Close the file, move it to its final path and return its name."""
        self._stream.close()
        name = f"{self._stem}-{self._checksum.hexdigest()}{self._suffix}"
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._name = self._file = None

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes from ``offset``, or to the end of the file if ``length`` is None."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        length = self._file.size() - offset if length is None else length
        data = self._file.read_at(length, offset)
        if len(data) != length:
            raise EOFError(f"{name} ends before byte {offset + length}")
        return data
