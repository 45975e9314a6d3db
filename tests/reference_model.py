"""Plain-Python models of the change fold, used as brute-force oracles.

They read the change messages row by row with the standard ``json`` module
and apply events one at a time, which is the obvious sequential reading of
the rules the Spark operators implement with aggregations.
"""

from __future__ import annotations

import copy
import json

KNOWN_OPS = {"c", "r", "u", "d"}


def _valid(text):
    if text is None:
        return True
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _id_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, dict) and list(v.keys()) == ["$oid"] and isinstance(v["$oid"], str):
        return v["$oid"]
    return json.dumps(v, separators=(",", ":"), sort_keys=True)


def _blank(t):
    return None if t is None or (isinstance(t, str) and t.strip() == "") else t


def decode_rows(rows):
    """rows: iterable of dicts with key, value, topic, partition, offset, timestamp."""
    seen = set()
    out = []
    for r in rows:
        mid = (r["topic"], r["partition"], r["offset"])
        if mid in seen:
            continue
        seen.add(mid)
        if r["value"] is None:
            continue
        try:
            env = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("payload"), dict):
            continue
        p = env["payload"]
        before, after = _blank(p.get("before")), _blank(p.get("after"))
        ud = p.get("updateDescription") or {}
        patch = _blank(ud.get("updatedFields"))
        if not (_valid(before) and _valid(after) and _valid(patch)):
            continue
        op = p.get("op")
        if op not in KNOWN_OPS:
            continue
        coll = (p.get("source") or {}).get("collection")
        if not coll:
            continue
        doc_id = None
        for t in (after, before):
            if t is not None:
                d = json.loads(t)
                if isinstance(d, dict) and d.get("_id") is not None:
                    doc_id = _id_text(d["_id"])
                    break
        if doc_id is None and r["key"] is not None:
            try:
                kid = json.loads(r["key"])["payload"]["id"]
                try:
                    doc_id = _id_text(json.loads(kid))
                except (ValueError, TypeError):
                    doc_id = kid
            except (ValueError, KeyError, TypeError):
                doc_id = None
        if doc_id is None:
            continue
        if op in ("c", "r") and after is None:
            continue
        out.append(dict(collection=coll, doc_id=doc_id, seq=r["offset"], part=r["partition"], op=op,
                        before=before, after=after, patch=patch, removed=ud.get("removedFields"),
                        src_ts=(p.get("source") or {}).get("ts_ms")))
    return out


def _set_path(doc, path, value):
    parts = path.split(".")
    cur = doc
    for name in parts[:-1]:
        if not isinstance(cur.get(name), dict):
            cur[name] = {}
        cur = cur[name]
    cur[parts[-1]] = value


def fold(events):
    """Sequential fold: {(collection, doc_id): document dict} of live documents."""
    state = {}
    for e in sorted(events, key=lambda e: (e["collection"], e["doc_id"], e["seq"], e["part"])):
        k = (e["collection"], e["doc_id"])
        if e["op"] in ("c", "r") or (e["op"] == "u" and e["after"] is not None):
            state[k] = json.loads(e["after"])
        elif e["op"] == "d":
            state.pop(k, None)
        elif e["op"] == "u":
            if k not in state:
                continue
            doc = state[k]
            for name, v in (json.loads(e["patch"]) if e["patch"] else {}).items():
                if name == "_id":
                    continue
                _set_path(doc, name, copy.deepcopy(v))
            for name in e["removed"] or []:
                _set_path(doc, name, None)
    return state


def field_rows(state):
    """{(collection, doc_id, field): parsed value} without _id."""
    out = {}
    for (c, d), doc in state.items():
        for f, v in doc.items():
            if f != "_id":
                out[(c, d, f)] = v
    return out
