"""Broadcast binary task output in chunks, without holding all of it in driver memory."""

from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_SCHEMA = "offset bigint, content binary"

_CHUNK_BYTES = 2**18
_BYTES_PER_BROADCAST = 2**22


def chunk_bytes(content: bytes, offset: int = 0) -> pa.Table:
    """Split `content`, which starts at `offset` in the full buffer, into CHUNK_SCHEMA rows."""
    starts = range(0, len(content), _CHUNK_BYTES)
    chunks = [content[start : start + _CHUNK_BYTES] for start in starts]
    return pa.table({"offset": [offset + start for start in starts], "content": chunks})


class BroadcastBytes:
    """Broadcasts a materialised table of `chunks` as a `size`-byte buffer that any task can `read`.

    Gaps are zero-filled. The broadcasts are destroyed on context exit, so any result that reads
    them must be materialised by then.
    """

    def __init__(self, chunks: DataFrame, size: int):
        self._size, self._broadcasts = size, []
        sc = chunks.sparkSession.sparkContext
        pending = []
        pending_bytes = 0
        for offset, content in (
            chunks.select("offset", "content").coalesce(1).toLocalIterator()
        ):
            pending.append((offset, content))
            pending_bytes += len(content)
            if pending_bytes >= _BYTES_PER_BROADCAST:
                self._broadcasts.append(sc.broadcast(pending))
                pending, pending_bytes = [], 0
        self._broadcasts.append(sc.broadcast(pending))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for broadcast in self._broadcasts:
            broadcast.destroy()

    def read(self) -> bytearray:
        buffer = bytearray(self._size)
        for broadcast in self._broadcasts:
            for offset, content in broadcast.value:
                buffer[offset : offset + len(content)] = content
        return buffer
