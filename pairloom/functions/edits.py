"""Bounded edit distance, in time linear in the string length.

This module imports nothing from the package and is pickled by value with the tasks that use it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bounded_edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the edit distance, or -1 if it exceeds ``max_distance`` (Ukkonen's algorithm)."""
    # For each diagonal (offset of b against a), the furthest index in a with the edits so far.
    furthest = {0: -1}
    for edits in range(max_distance + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            transitions = ((diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0))
            start = max(
                previous[source] + step
                for source, step in transitions
                if source in previous
            )
            furthest[diagonal] = _find_first_mismatch(
                a, b, min(start, len(a), len(b) - diagonal), diagonal
            )
        if furthest.get(len(b) - len(a)) == len(a):
            return edits
    return -1


def _find_first_mismatch(a: str, b: str, pos: int, offset: int) -> int:
    """Return the first index ``i >= pos`` where ``a[i] != b[i + offset]`` or either string ends."""
    end, stride = min(len(a), len(b) - offset), 4096
    while pos < end and stride:
        stop = min(pos + stride, end)
        if a[pos:stop] == b[pos + offset : stop + offset]:
            pos = stop
        else:
            stride //= 8
    return pos
