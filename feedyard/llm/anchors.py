"""Anchors: places in a text that equal stretches of any two texts choose alike.

Short runs of symbols get names, equal exactly if the runs are.  Of all the runs
within a window, the one with the smallest name is the window's anchor.  Equal
windows thus have equal anchors at the same distance from their start, and
neighbouring windows mostly share theirs, so a text has far fewer anchors than
windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Anchors of a text in order: the place of each, and the first and last start of the windows it stands for."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread over all 64-bit numbers; equal codes stay equal, others stay apart."""
    codes = (codes ^ (codes >> np.uint64(32))) * _ODD
    return codes ^ (codes >> np.uint64(29))


def joined(names: np.ndarray, *steps: int) -> np.ndarray:
    """Names of the runs made up of the run at each place and those ``steps`` after it."""
    length = max(len(names) - steps[-1], 0)
    out = mixed(names[:length])
    for step in steps:
        out = mixed(out + names[step : step + length])
    return out


def anchors(names: np.ndarray, runs: int) -> Anchors:
    """Anchors of all windows that hold ``runs`` neighbouring ``names``.

    The upper half of a name decides, then the earlier place.
    """
    if len(names) < runs:
        none = np.empty(0, np.int64)
        return Anchors(none, none, none)
    least = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    width = 1
    while 2 * width <= runs:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < runs:
        least = np.minimum(least[: width - runs], least[runs - width :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return Anchors(place[first], first, np.append(first[1:], len(place)) - 1)
