"""Read-only maps from 64-bit hashes to count vectors, stored as sorted arrays and memory-mapped for zero-copy reads."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewmart.llm import files
from viewmart.llm.words import combine, mix

# A slot of the directory covers 16 to 32 hashes on average.
_SLOT_BITS = 5


class HashArray(NamedTuple):
    """Sorted hashes with dictionary-encoded counts: ``codes`` indexes into a table of distinct ``values``.

    The leading bits of each hash are not stored; ``directory`` maps each such prefix to its start offset.
    ``remainders`` holds either all remaining bits or the next 32. With 32 bits, the false positive rate is below 1e-8
    regardless of array size. The last row of ``values`` is all zeros and is returned for missing hashes.
    """

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, values: np.ndarray, exact: bool = False
    ) -> "HashArray":
        """Build a map from sorted, distinct ``hashes``. ``values`` has one row per count and one column per hash."""
        prefix_bits = max(len(hashes).bit_length() - _SLOT_BITS, 1)
        slots, remainders = _split(
            hashes, prefix_bits, np.dtype(np.uint64 if exact else np.uint32)
        )
        directory = np.searchsorted(slots, np.arange((1 << prefix_bits) + 1)).astype(
            np.int32
        )
        signatures = np.zeros(len(hashes), np.uint64)
        for counts in values:
            combine(signatures, mix(counts))
        codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
        table = np.zeros((codes.max(initial=-1) + 2, len(values)), np.int64)
        table[codes] = values.T
        missing_code = len(table) - 1
        codes = np.append(codes, missing_code).astype(np.min_scalar_type(missing_code))
        return cls(
            directory, np.append(remainders, remainders.dtype.type(0)), codes, table
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of counts for each hash, using a vectorized binary search."""
        slots, targets = _split(
            hashes, (len(self.directory) - 1).bit_length() - 1, self.remainders.dtype
        )
        low = self.directory[slots].astype(np.int64)
        end = self.directory[slots + 1]
        for power in reversed(range(int((end - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + (1 << power), end)
            low = np.where(self.remainders[probe - 1] < targets, probe, low)
        found = (low < end) & (self.remainders[low] == targets)
        return self.values.take(self.codes[np.where(found, low, -1)], axis=0)

    def save(self, uri: str, summary: list[int]) -> None:
        """Write the arrays to an uncompressed Arrow file, with ``summary`` as separately readable schema metadata."""
        columns = {
            name: pa.LargeListArray.from_arrays([0, array.size], array.ravel())
            for name, array in self._asdict().items()
        }
        metadata = {"width": str(self.values.shape[1]), "summary": json.dumps(summary)}
        batch = pa.record_batch(columns, metadata=metadata)
        with files.create(uri) as output, pa.ipc.new_file(
            output, batch.schema
        ) as writer:
            writer.write_batch(batch)

    @classmethod
    def open(cls, uri: str) -> "HashArray":
        """Open the saved arrays as views of the memory-mapped file. Workers on the same machine share its pages."""
        with files.open_mapped(uri) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        *arrays, values = (column.values.to_numpy() for column in batch.columns)
        return cls(*arrays, values.reshape(-1, int(batch.schema.metadata[b"width"])))


def read_summary(uri: str) -> list[int]:
    """Return the size of a saved array in bytes, followed by its summary."""
    with files.open_mapped(uri) as source:
        return [
            source.size(),
            *json.loads(pa.ipc.open_file(source).schema.metadata[b"summary"]),
        ]


def _split(
    hashes: np.ndarray, prefix_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - prefix_bits).view(np.int64), (
        hashes << prefix_bits >> 64 - 8 * dtype.itemsize
    ).astype(dtype)
