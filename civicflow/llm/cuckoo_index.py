"""A cuckoo filter that keeps the digests it stands for, and so answers exactly."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with a value each.

    A digest has a 16-bit fingerprint and two buckets of four slots. A lookup reads fingerprints;
    a hit counts only if the slot's stored digest is the same. When an insertion finds no room
    after ``MAX_MOVES`` moves, the table doubles and fills again from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = bytearray(2 * SLOTS * buckets)
        self._prints16 = memoryview(self._prints).cast("H")
        self._stored: list[tuple[bytes, Any] | None] = [None] * (SLOTS * buckets)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[8:16], "little") & self._mask
        return fingerprint, first, self._other(first, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self._mask

    def _slot(self, digest: bytes) -> int:
        fingerprint, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._prints16[slot] == fingerprint and self._stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> Any:
        """The digest's value, or None if it isn't live."""
        slot = self._slot(digest)
        return self._stored[slot][1] if slot >= 0 else None

    def delete(self, digest: bytes) -> bool:
        """Take a digest out; false if it wasn't live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._prints16[slot], self._stored[slot] = 0, None
        self.size -= 1
        return True

    def put(self, digest: bytes, value: Any) -> None:
        """Insert a digest, or give a live one a new value."""
        slot = self._slot(digest)
        if slot >= 0:
            self._stored[slot] = (digest, value)
            return
        entry = (digest, value)
        fingerprint, bucket, second = self._places(digest)
        for move in range(MAX_MOVES):
            for at in (bucket, second) if not move else (bucket,):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if not self._prints16[slot]:
                        self._prints16[slot], self._stored[slot] = fingerprint, entry
                        self.size += 1
                        return
            slot = bucket * SLOTS + move % SLOTS
            entry, self._stored[slot] = self._stored[slot], entry
            fingerprint, self._prints16[slot] = self._prints16[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        live = [*self.items(), entry]
        self._clear(2 * (self._mask + 1))
        for one in live:
            self.put(*one)

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return (entry for entry in self._stored if entry is not None)
