"""Per-stage caching and memory management for Python workers.

Spark reuses workers for the lifetime of an executor. In a multi-stage job, each worker would accumulate the
caches and unreleased memory of all earlier stages, so both are released when it starts a new stage.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

Kept = TypeVar("Kept")

_stage_cache: dict[int | None, dict] = {}


def get_stage_cache() -> dict:
    """Return the cache for the current stage, evicting entries from any other stage."""
    task_context = TaskContext.get()
    stage_id = task_context.stageId() if task_context else None
    if stage_id not in _stage_cache:
        _stage_cache.clear()
        release_unused_memory()
    return _stage_cache.setdefault(stage_id, {})


def cached_per_stage(factory: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return ``factory(*args)``, cached across this worker's tasks in the current stage."""
    cache, key = get_stage_cache(), (factory, *args)
    if key not in cache:
        cache[key] = factory(*args)
        release_unused_memory()
    return cache[key]


def release_unused_memory() -> None:
    """Release freed pages to the OS, since the Arrow and glibc allocators otherwise retain them."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
