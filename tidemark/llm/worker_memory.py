"""What a Python worker keeps from task to task: one thing at a time, and only while it is in use.

Spark hands the same worker processes to one stage after the other.  An encoder
with the words it remembers is worth keeping while the tasks of its own stage
follow each other, and only takes memory from every later stage.  So it is
dropped when another operator keeps something, or when nobody has asked for it
for a moment.  Operators ask with every few texts they handle; one whose tasks wait
longer for their first text, such as for a sort, names a longer time.
"""

from __future__ import annotations

import ctypes
import gc
import threading
import time
from collections.abc import Callable, Hashable
from typing import Any

IDLE_SECONDS = 1.5

_kept: dict[Hashable, Any] = {}
_lock = threading.Lock()
_last_asked = 0.0
_idle_seconds = IDLE_SECONDS


def forget() -> None:
    """Drop what is kept and give its memory back."""
    with _lock:
        had_some = bool(_kept)
        _kept.clear()
    if had_some:
        gc.collect()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim is not None:
            trim(0)


def _watch() -> None:
    while (left := _last_asked + _idle_seconds - time.monotonic()) > 0:
        time.sleep(left)
    forget()


def keep(key: Hashable, make: Callable[[], Any], idle_seconds: float = IDLE_SECONDS) -> Any:
    """What this worker keeps under ``key``, made if it isn't there; all else is dropped."""
    global _last_asked, _idle_seconds
    _last_asked, _idle_seconds = time.monotonic(), idle_seconds
    with _lock:
        found = _kept.get(key)
    if found is None:
        forget()
        found = make()
        with _lock:
            _kept[key] = found
        _last_asked = time.monotonic()
        threading.Thread(target=_watch, daemon=True).start()
    return found
