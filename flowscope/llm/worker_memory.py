"""The one large object that a Python worker keeps from task to task.

Spark reuses its Python workers for later stages, also for those of other operators.
A model or vocabulary that a worker loaded for one stage is freed when it starts on another.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object of ``key``; it is built, and any other one freed, if the worker does not hold it."""
    if key not in _held:
        free()
        _held[key] = build()
    return _held[key]


def free() -> None:
    _held.clear()
    pa.default_memory_pool().release_unused()
