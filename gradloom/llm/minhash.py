"""Word shingling and MinHash signatures with LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradloom.llm.text import RaggedArray, mix, shingle_hashes, word_hashes


def shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every window of ``width`` words, keeping duplicates. A shorter text with any words gives one shingle."""
    words = word_hashes(texts)
    hashes, is_valid = shingle_hashes(words, width)
    is_valid[words.bounds[:-1][words.sizes > 0]] = True
    return RaggedArray(hashes, words.bounds).where(is_valid)


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets are a candidate pair if all ``rows`` MinHash values match in any of ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the longest (most selective) bands that find a pair at ``threshold`` with probability ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: RaggedArray) -> np.ndarray:
        """Return one row of hashes per set, salted by band index. Empty sets get a row of zeros."""
        is_nonempty = sets.sizes > 0
        starts = sets.bounds[:-1][is_nonempty]
        # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
        values = sets.values.astype(np.uint32) | 1
        multipliers = mix(np.arange(self.rows * self.bands)).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        hashes = mix(np.arange(self.bands))[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, len(starts))):
            hashes = mix(hashes + row)
        result = np.zeros((len(is_nonempty), self.bands), np.int64)
        result[is_nonempty] = hashes.T
        return result
