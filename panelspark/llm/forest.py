"""Small link sets inside one task: reduce them to one link per row without losing a component."""

from __future__ import annotations

import numpy as np


def spanning_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 and links (left[i], right[i]), the smallest row each row is linked to.

    Links are transitive. Labels are hooked at their roots and then halved, so a chain of k links
    takes about log(k) passes.
    """
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        open_ = a != b
        if not open_.any():
            break
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while True:
            halved = label[label]
            if np.array_equal(halved, label):
                break
            label = halved
    return label
