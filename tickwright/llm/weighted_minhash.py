"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weight vectors produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of their element-wise minima divided by the sum of their element-wise maxima.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickwright.llm.words import mix64

_POOL_BITS = 18
_ELEMENTS_PER_BATCH = 512


class WeightedSampler:
    """Draws ``bands * rows`` samples from weighted sets, and hashes each band of ``rows`` samples.

    Each element needs three random numbers per sample, consistent across documents. They are read
    as slices of three seeded pools, at offsets given by separate bit ranges of the element's hash.
    """

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        self._bands, self._samples = bands, bands * rows
        rng = np.random.default_rng(seed)
        size = 2**_POOL_BITS + self._samples
        pools = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self._runs = [
            sliding_window_view(pool.astype(np.float32), self._samples)
            for pool in pools
        ]

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a weighted set of 64-bit hashes.

        Each sample is a hash of the selected element and its quantized log weight (its level).
        """
        columns = np.arange(self._samples)
        min_costs = np.full(self._samples, np.inf, np.float32)
        selected = np.zeros(self._samples, np.uint64)
        levels = np.zeros(self._samples, np.int64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            step, log_scale, shift = (
                windows[(elements[batch] >> (pool_index * _POOL_BITS)) % 2**_POOL_BITS]
                for pool_index, windows in enumerate(self._runs)
            )
            level = np.floor(log_weights[batch] / step + shift)
            cost = log_scale - step * (level - shift + 1)
            min_rows = cost.argmin(axis=0)
            is_new_min = cost[min_rows, columns] < min_costs
            min_costs[is_new_min] = cost[min_rows, columns][is_new_min]
            selected[is_new_min] = elements[batch][min_rows[is_new_min]]
            levels[is_new_min] = level[min_rows, columns][is_new_min]
        return mix64(selected + mix64((levels << 20 | columns).view(np.uint64)))

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        return (
            self.sample(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
