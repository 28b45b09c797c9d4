"""Column roles, schemas and options shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Database and table whose changes the capture keeps.
SOURCE_DB = "gamedb"
SOURCE_TABLE = "item_asset"

# Longest payload the history table stores (VARCHAR(255), in code points).
MAX_PAYLOAD_CHARS = 255

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("asset_info", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

HISTORY_SCHEMA = T.StructType([
    T.StructField("source_id", T.IntegerType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("effective_start_ts", T.TimestampType()),
    T.StructField("asset_info", T.StringType()),
    T.StructField("effective_end_ts", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("op_type", T.StringType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
HISTORY_KEY = ["source_id", "owner_id", "effective_start_ts"]

# Wire keys of an encoded change event, in the order they are written.
WIRE_KEYS = ["op", "id", "ownerId", "assetInfo", "ts_ms"]


@dataclass(frozen=True)
class HistorySpec:
    """How a change log becomes a validity-interval history.

    ``key`` is the event column whose versions close each other (the owner by
    default; ``"id"`` gives one chain per source row).  ``order`` is
    ``"arrival"`` (by ``seq``, times never compared) or ``"event_time"``
    (by ``ts_ms`` then ``seq``).  ``open_ops`` open a version, ``close_ops``
    end the key's open version; ``None`` means every kept op closes.
    Output names follow the history table; the shipped layout renames the
    owner and payload columns.
    """

    key: str = "owner_id"
    order: str = "arrival"
    open_ops: tuple[str, ...] = ("c", "u")
    delete_ops: tuple[str, ...] = ("d",)
    close_ops: tuple[str, ...] | None = None
    owner_name: str = "owner_id"
    payload_name: str = "asset_info"

    @property
    def kept_ops(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.open_ops + self.delete_ops))

    def with_(self, **kw) -> "HistorySpec":
        return replace(self, **kw)


DEFAULT_SPEC = HistorySpec()
