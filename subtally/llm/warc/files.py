"""Files made of independent gzip members, written and range-read by tasks on any file system that Arrow reaches."""

import gzip
from functools import lru_cache
from hashlib import sha1
from uuid import uuid4

from pyarrow import fs


class MemberWriter:
    """Writes one file under a hidden name, and gives it its real name, made from its content, once it is whole.

    A task that is run again therefore leaves the same file or another one, but never a partial or mixed one.
    """

    def __init__(self, folder: str, suffix: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid4().hex}"
        self._suffix = suffix
        self._stream = self._files.open_output_stream(self._draft, compression=None)
        self._digest = sha1(usedforsecurity=False)
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and return its offset and length."""
        member = gzip.compress(content, 6, mtime=0)
        offset = self.size
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return offset, len(member)

    def finish(self) -> str:
        """Close the file and return its name."""
        self._stream.close()
        name = f"{self._digest.hexdigest()}{self._suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Reads single members of a folder's files, keeping the last few files open."""

    def __init__(self, folder: str):
        files, path = fs.FileSystem.from_uri(folder)
        self._open = lru_cache(maxsize=16)(
            lambda name: files.open_input_file(f"{path}/{name}")
        )

    def read(self, name: str, offset: int, length: int) -> bytes:
        return gzip.decompress(self._open(name).read_at(length, offset))
