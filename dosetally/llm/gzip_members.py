"""Read arbitrary byte ranges of a multi-member gzip file without an index or a scan of the preceding bytes."""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 31
_BUFFER_BYTES = 1024 * 1024
_STEP_BYTES = 16 * 1024
_MAX_BUFFERED_BYTES = 4 * 1024 * 1024
# Maximum size of a DEFLATE stored (uncompressed) block.
_MAX_STORED_BLOCK_BYTES = 65_535


class GzipMembers:
    """Reader for the gzip members of ``file`` whose decompressed content starts with ``signature``."""

    def __init__(self, file: pa.NativeFile, signature: bytes):
        self._file = file
        self._size = file.size()
        self._signature = signature
        self._buffer_start, self._buffer = 0, b""

    def starting_in(
        self, start: int, end: int
    ) -> Iterator[tuple[int, int, Iterable[bytes] | None]]:
        """Yield the offset, length and content chunks of each member that starts in a byte range.

        Content is None for corrupt regions. Reading runs from this split's first confirmed top-level member to the
        next split's. Adjacent splits find that boundary by the same rule, so each byte is reported exactly once
        regardless of how the file is split.
        """
        offset = self._next_certain(start, end) if start else 0
        if offset >= end:
            return
        boundary = self._next_certain(end, self._size)
        while offset < boundary:
            content, next_offset = self._decode(offset) or (
                None,
                self._next_decodable(offset + 1, boundary),
            )
            yield offset, next_offset - offset, content
            offset = next_offset

    def _next_certain(self, start: int, end: int) -> int:
        return next(filter(self._is_certain, self._candidates(start, end)), end)

    def _next_decodable(self, start: int, end: int) -> int:
        return next(filter(self._decode, self._candidates(start, end)), end)

    def _is_certain(self, start: int) -> bool:
        """Check whether ``start`` begins a top-level member rather than part of an archive nested in another member.

        A nested archive is contiguous for at most one stored block, so a longer chain of members must be top-level.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if not (member := self._decode(offset)):
                return False
            offset = member[1]
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, min(end, self._size), _STEP_BYTES):
            chunk = self._read(
                chunk_start, min(_STEP_BYTES, end - chunk_start) + len(_MAGIC) - 1
            )
            match_pos = -1
            while (match_pos := chunk.find(_MAGIC, match_pos + 1)) >= 0:
                yield chunk_start + match_pos

    def _decode(self, start: int) -> tuple[Iterable[bytes], int] | None:
        """Return the content and end offset of the member at ``start``, or None for a bad header, signature or checksum.

        Large members are validated without being fully buffered, then decompressed again lazily when consumed.
        """
        buffered = bytearray()
        try:
            for chunk, end in self._inflate(start):
                if len(buffered) <= _MAX_BUFFERED_BYTES:
                    buffered += chunk
                if not self._signature.startswith(buffered[: len(self._signature)]):
                    return None
        except (zlib.error, EOFError):
            return None
        if len(buffered) > _MAX_BUFFERED_BYTES:
            return (chunk for chunk, _ in self._inflate(start)), end
        return (
            ([bytes(buffered)], end) if len(buffered) >= len(self._signature) else None
        )

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Yield a member's decompressed chunks, each with the file offset consumed so far."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        while not decompressor.eof:
            if not (chunk := self._read(offset, _STEP_BYTES)):
                raise EOFError("The file ends inside a member.")
            decompressed = decompressor.decompress(chunk)
            offset = offset + len(chunk)
            yield decompressed, offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if (
            not self._buffer_start
            <= offset
            <= end
            <= self._buffer_start + len(self._buffer)
        ):
            self._buffer_start, self._buffer = offset, self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]
