"""Memory of Python workers, which run the tasks of one operator after those of another."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[Any, Any] = {}


def keep(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, for all tasks of this worker until one with another key, or ``release``."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Give back memory that earlier tasks of this worker left behind."""
    _kept.clear()
    trim()


def trim() -> None:
    """Give back memory that is free but still held for later use."""
    pa.default_memory_pool().release_unused()
    malloc_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library only
    if malloc_trim:
        malloc_trim(0)
