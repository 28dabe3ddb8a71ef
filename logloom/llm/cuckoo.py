"""A cuckoo filter over 64-bit keys that grows when it overflows (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 16
_MAX_KICKS = 250


def _alternate_bucket(bucket: int, fingerprint: int, n_buckets: int) -> int:
    """Return a fingerprint's other candidate bucket, so it can be relocated without its original key."""
    return (bucket ^ (fingerprint * 0x5BD1E995 >> 7)) % n_buckets


class CuckooFilter:
    """An approximate multiset of uniformly distributed keys.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Each key has a 16-bit
    fingerprint in one of two buckets of ``slots``. Lookups need only ``slots``; the stored ``keys``
    are used to rebuild the filter at twice the capacity.
    """

    def __init__(self, slots: bytes = b"", keys: bytes = b""):
        self.slots = array(
            "H", slots or bytes(2 * _SLOTS_PER_BUCKET * _INITIAL_BUCKETS)
        )
        self.keys = array("Q", keys)

    def __contains__(self, key: int) -> bool:
        fingerprint, *buckets = self._places(key)
        return self._find(fingerprint, buckets) is not None

    def insert(self, key: int) -> None:
        """Insert a key. If no slot can be freed for it, double the capacity until all keys fit."""
        self.keys.append(key)
        inserted = self._settle(key)
        while not inserted:
            self.slots = array("H", bytes(2 * self.slots.itemsize * len(self.slots)))
            inserted = all(map(self._settle, self.keys))

    def delete(self, keys: Iterable[int]) -> None:
        """Remove one occurrence of each key. Keys that were never inserted are ignored and do not affect others."""
        pending_deletes = Counter(keys)
        remaining_keys = array("Q")
        for key in self.keys:
            if pending_deletes[key]:
                pending_deletes[key] -= 1
                fingerprint, *buckets = self._places(key)
                self.slots[self._find(fingerprint, buckets)] = 0
            else:
                remaining_keys.append(key)
        self.keys = remaining_keys

    def _places(self, key: int) -> tuple[int, int, int]:
        n_buckets = len(self.slots) // _SLOTS_PER_BUCKET
        fingerprint = key >> 48 or 1
        bucket = key % n_buckets
        return fingerprint, bucket, _alternate_bucket(bucket, fingerprint, n_buckets)

    def _find(self, fingerprint: int, buckets: Iterable[int]) -> int | None:
        for bucket in buckets:
            fingerprints = self.slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if fingerprint in fingerprints:
                return bucket * _SLOTS_PER_BUCKET + fingerprints.index(fingerprint)
        return None

    def _settle(self, key: int) -> bool:
        """Insert a key's fingerprint, evicting others to their alternate buckets. Failure loses one fingerprint."""
        fingerprint, *buckets = self._places(key)
        for kick in range(_MAX_KICKS):
            if (free_slot := self._find(0, buckets)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            slot = (
                buckets[0] * _SLOTS_PER_BUCKET
                + (fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            buckets = [
                _alternate_bucket(
                    buckets[0], fingerprint, len(self.slots) // _SLOTS_PER_BUCKET
                )
            ]
        return False
