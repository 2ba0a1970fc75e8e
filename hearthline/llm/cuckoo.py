"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """An approximate set of 64-bit hashes with two bytes per slot and no false negatives.

    The false positive rate is about 1 in 10,000. Only hashes that were added may be removed.
    """

    def __init__(self, data: bytes):
        self._buckets = np.frombuffer(bytearray(data), _FINGERPRINT_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )
        self._mask = len(self._buckets) - 1
        self._chance = random.Random(0)

    @classmethod
    def of(cls, hashes: list[int]) -> "CuckooFilter":
        """Build a filter from the given hashes with a load factor of at most 50%."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        for attempt in range(8):
            candidate = cls(
                bytes(
                    (num_buckets << attempt)
                    * _SLOTS_PER_BUCKET
                    * _FINGERPRINT_DTYPE.itemsize
                )
            )
            if all(map(candidate.add, hashes)):
                return candidate
        raise ValueError("Too many equal hashes for a cuckoo filter")

    def add(self, key_hash: int) -> bool:
        """Add a hash. Return ``False`` if the filter overflowed and must be rebuilt."""
        fingerprint, bucket = self._home(key_hash)
        if self._replace(bucket, 0, fingerprint):
            return True
        for _ in range(_MAX_KICKS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = self._chance.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
        return False

    def remove(self, key_hash: int) -> bool:
        """Remove a previously added hash. Return ``False`` if its fingerprint is not found."""
        fingerprint, bucket = self._home(key_hash)
        return self._replace(bucket, fingerprint, 0) or self._replace(
            self._other(bucket, fingerprint), fingerprint, 0
        )

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that are probably in the filter."""
        fingerprints, buckets = self._home(hashes)
        slots = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def _home(self, key_hash):
        return ((key_hash >> 40) & 0xFFFFFF) % 0xFFFF + 1, key_hash & self._mask

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & self._mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
