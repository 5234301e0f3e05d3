"""Models loaded in Python workers: one load per worker, one model kept."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import cloudpickle

_loaded: dict[str, object] = {}


def loader_key(loader: Callable) -> str:
    """A name for a loader that stays the same in every task that receives a copy of it."""
    return hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()


def worker_model(key: str, loader: Callable):
    """The worker's model for ``key``, loaded on first use; another key replaces it."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = loader()
    return _loaded[key]
