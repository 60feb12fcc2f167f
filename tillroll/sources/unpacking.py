"""Extract an export file into blocks of complete lines within a task, using bounded memory.

The format is detected from the content, because tar archives arrive named like gzipped JSON.
"""

import gzip
import math
import tarfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
READ_BUFFER_BYTES = 1024 * 1024
CORRUPT_FILE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error, tarfile.TarError)

# Maximum output buffered while validating a compressed file. Larger files are decompressed twice.
HELD_BYTES = 64 * READ_BUFFER_BYTES


class Block(NamedTuple):
    """Complete lines and their start offset, or only an error in ``damage`` for a corrupt file."""

    member_name: str | None = None
    byte_offset: int | None = None
    text: bytes | None = None
    damage: str | None = None


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a truncated or corrupt header, which ``tarfile`` otherwise treats as EOF."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


def read_blocks(
    file: BinaryIO, start: int, end: int, archives: bool | None = None
) -> Iterator[Block]:
    """Yield blocks of lines for the byte range ``[start, end)`` of a seekable file.

    In a plain file, a line belongs to the range in which it starts. Gzip is not splittable, so all
    of its lines belong to the first range. Set ``archives`` to True to read only archives, or to
    False to skip them. Skipped files are read only far enough to detect their format.
    """
    if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC:
        if start == 0:
            yield from _read_compressed_blocks(file, archives)
    elif not archives:
        file.seek(max(start - 1, 0))
        if start > 0:
            file.readline()
        yield from _split_into_blocks(file, None, file.tell(), end)


def _read_compressed_blocks(file: BinaryIO, archives: bool | None) -> Iterator[Block]:
    """Validate the entire file before yielding blocks, so a corrupt file produces no lines."""
    buffered_blocks, n_bytes = [], 0
    try:
        for block in _decompress_blocks(file, archives):
            n_bytes += len(block.text)
            if n_bytes <= HELD_BYTES:
                buffered_blocks.append(block)
    except CORRUPT_FILE_ERRORS as error:
        yield Block(damage=str(error))
    else:
        yield from (
            buffered_blocks
            if n_bytes <= HELD_BYTES
            else _decompress_blocks(file, archives)
        )


def _decompress_blocks(file: BinaryIO, archives: bool | None) -> Iterator[Block]:
    """Yield blocks from a gzip file, or from its JSON members if it contains a tar archive."""
    file.seek(0)
    with gzip.GzipFile(fileobj=file, mode="rb") as gzip_file:
        is_archive = _is_tar_header(gzip_file.read(tarfile.BLOCKSIZE))
        if archives not in (None, is_archive):
            return
        gzip_file.seek(0)
        for member_name, stream in (
            _iter_json_members(gzip_file) if is_archive else [(None, gzip_file)]
        ):
            yield from _split_into_blocks(stream, member_name)
        while gzip_file.read(READ_BUFFER_BYTES):
            pass


def _iter_json_members(stream: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    with tarfile.open(
        fileobj=stream,
        mode="r|",
        tarinfo=_StrictTarInfo,
        encoding="utf-8",
        errors="replace",
    ) as archive:
        for member in archive:
            if member.isfile() and member.name.endswith(".json"):
                yield member.name, archive.extractfile(member)


def _is_tar_header(block: bytes) -> bool:
    try:
        tarfile.TarInfo.frombuf(block, "utf-8", "replace")
    except tarfile.HeaderError as error:
        # An empty archive starts with the end-of-archive marker.
        return isinstance(error, tarfile.EOFHeaderError)
    return True


def _split_into_blocks(
    stream: BinaryIO, member_name: str | None, offset: int = 0, end: float = math.inf
) -> Iterator[Block]:
    while offset < end and (text := stream.read(min(READ_BUFFER_BYTES, end - offset))):
        if not text.endswith(b"\n"):
            text += stream.readline()
        yield Block(member_name, offset, text)
        offset += len(text)
