"""Clients of external key-value stores holding attribute hashes, for
:func:`lakeops.operators.attributes.enrich_with_client`.

A client factory is shipped to the workers and called once per task; clients must
only read. Credentials come from the caller and are never logged.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence


def redis_hash_client_factory(
    host: str,
    port: int = 6379,
    password: str | None = None,
    db: int = 0,
    sentinels: Sequence[tuple[str, int]] = (),
    service_name: str | None = None,
    socket_timeout: float = 5.0,
) -> Callable[[], object]:
    """A factory of read-only clients for a Redis-protocol store (e.g. Valkey).

    With ``sentinels`` and ``service_name`` the client reads from a replica found
    through Sentinel; otherwise it connects to ``host:port``. Each ``fetch`` sends one
    pipelined ``HGETALL`` per distinct key of a batch in a single round trip. The
    ``redis`` package is imported on the worker, only when a client is made.
    """

    def make():
        import redis  # imported on the worker, only when a store is used
        from redis.sentinel import Sentinel

        if sentinels and service_name:
            sentinel = Sentinel(list(sentinels), socket_timeout=socket_timeout)
            conn = sentinel.slave_for(service_name, password=password, decode_responses=True, db=db)
        else:
            conn = redis.Redis(
                host=host, port=port, password=password, db=db,
                decode_responses=True, socket_timeout=socket_timeout,
            )
        return _RedisHashClient(conn)

    return make


class _RedisHashClient:
    def __init__(self, conn):
        self._conn = conn

    def __repr__(self) -> str:
        return "RedisHashClient()"

    def fetch(self, keys: Sequence[str]) -> Mapping[str, Mapping[str, str]]:
        pipe = self._conn.pipeline(transaction=False)
        for k in keys:
            pipe.hgetall(k)
        return {k: v for k, v in zip(keys, pipe.execute()) if v}
