"""A row-at-a-time model of the history sink, used to check the set-based rules.

Events are applied one by one in seq order, as the sink does: c and u close
every open row of the owner at the event time and then insert a new open
row (an insert with an existing primary key replaces that row); d only
closes; every other op does nothing.
"""

from __future__ import annotations


def apply_events(events, table=None, key="owner_id", close_ops=None, open_ops=("c", "u"),
                 by_time=False):
    """``events``: dicts with seq, op, id, owner_id, asset_info, ts_ms.  Returns {pk: row}."""
    table = {} if table is None else table
    kept_ops = set(open_ops) | {"d"}
    order = (lambda e: (e["ts_ms"], e["seq"])) if by_time else (lambda e: e["seq"])
    for e in sorted(events, key=order):
        if e["op"] not in kept_ops or e[key] is None:
            continue
        if close_ops is None or e["op"] in close_ops:
            for row in table.values():
                if row[key] == e[key] and row["is_current"]:
                    row["effective_end_ts"] = e["ts_ms"]
                    row["is_current"] = False
        if e["op"] in open_ops:
            pk = (e["id"], e["owner_id"], e["ts_ms"])
            table[pk] = {"source_id": e["id"], "owner_id": e["owner_id"], "id": e["id"],
                         "effective_start_ts": e["ts_ms"], "asset_info": e["asset_info"],
                         "effective_end_ts": None, "is_current": True, "op_type": e["op"]}
    return table


def rows(table):
    return sorted((r["source_id"], r["owner_id"], r["effective_start_ts"], r["asset_info"],
                   r["effective_end_ts"], r["is_current"], r["op_type"]) for r in table.values())
