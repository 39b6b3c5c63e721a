"""Reduce per-task overhead in Python workers."""

import gc
import socket
import sys
from contextlib import suppress
from functools import cache
from weakref import WeakSet

# Disable Nagle's algorithm and delayed ACKs. TCP_QUICKACK is Linux-only and resets whenever the worker responds.
_LOW_LATENCY_SOCKET_OPTIONS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]

_connections: WeakSet[socket.socket] = WeakSet()


def prepare_task() -> None:
    """Avoid the GC and TCP delays that dominate short tasks. Call this before the task reads its input.

    A reused worker runs garbage collection after every task, traversing all NumPy, pandas and Arrow objects.
    Freezing the loaded objects avoids this; they are still freed by reference counting. Between worker and executor,
    TCP also buffers the end of a message until the rest is acknowledged, and that ACK is delayed by about 40 ms.
    """
    _freeze_gc_once(len(sys.modules))
    for connection in _connections:
        # Closed connections and Unix sockets reject these options and do not need them.
        with suppress(OSError):
            for option in _LOW_LATENCY_SOCKET_OPTIONS:
                connection.setsockopt(socket.IPPROTO_TCP, option, 1)


@cache
def _freeze_gc_once(n_modules: int) -> None:
    """Freeze GC-tracked objects once per module count. Record sockets first, as frozen objects cannot be listed."""
    gc.collect()
    _connections.update(obj for obj in gc.get_objects() if type(obj) is socket.socket)
    gc.freeze()
