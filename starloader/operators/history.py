"""Every version of every document, from the same change events as the fold.

A document's events are cut into chunks by offset, so that one with very many events is
spread over many tasks:

1. each chunk is reduced to its *effect*: the document it ends with or, if it holds
   patches only, the last value of each path they set;
2. the effects of a document, one row for each chunk, give the document and the number of
   versions with which each chunk starts;
3. each chunk replays its events from there.

Every step streams through sorted rows and holds one document at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.operators.fold import DOC_KEY

CHUNK_OFFSETS = 1 << 16
BATCH_CHARS = 1 << 23
CHUNK = [*DOC_KEY, "chunk"]
EFFECTS = "collection string, doc_id string, chunk long, replaces boolean, doc string, writes string, if_live long, if_gone long"
STARTS = "collection string, doc_id string, chunk long, doc string, version long"
VERSIONS = "collection string, doc_id string, version int, offset long, valid_from timestamp, deleted boolean, doc string"


def _frames(rows: Iterable[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as frames of bounded size."""
    columns, held, size = [c.split()[0] for c in schema.split(", ")], [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > BATCH_CHARS:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _groups(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[tuple, Iterator]]:
    return groupby((row for frame in frames for row in frame.itertuples(index=False)), attrgetter(*columns))


def _object(text: str | None) -> dict:
    found = json.loads(text) if text else None
    return found if isinstance(found, dict) else {}


def _text(doc: dict | None) -> str | None:
    return None if doc is None else json.dumps(doc, ensure_ascii=False, separators=(",", ":"))


def _writes(event) -> list[tuple[str, object]]:
    """Paths and values that a patch sets; removed fields become null, and ``_id`` never changes."""
    removed = [] if event.removed is None else event.removed
    pairs = [*_object(event.patch).items(), *((name, None) for name in removed)]
    return [(path, value) for path, value in pairs if path.split(".")[0] != "_id"]


def _apply(doc: dict, writes: Iterable[tuple[str, object]]) -> None:
    for path, value in writes:
        *above, name = path.split(".")
        place = doc
        for step in above:
            if not isinstance(place.get(step), dict):
                place[step] = {}
            place = place[step]
        place[name] = value


def _effect(events: Iterator) -> tuple:
    """What a chunk does to a document, and how many versions it adds if the document is live or gone before it."""
    replaces, doc, writes = False, None, {}
    added, live = [0, 0], [True, False]
    for event in events:
        if event.action == "image":
            added, live = [n + 1 for n in added], [True, True]
            replaces, doc = True, _object(event.after)
            continue
        added = [n + alive for n, alive in zip(added, live)]
        if event.action == "delete":
            replaces, doc, live = True, None, [False, False]
        elif not replaces:
            for path, value in _writes(event):
                writes = {p: v for p, v in writes.items() if p != path and not p.startswith(f"{path}.")}
                writes[path] = value
        elif doc is not None:
            _apply(doc, _writes(event))
    return replaces, _text(doc), _text(None if replaces else writes), *added


def _effects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _frames(((*key, *_effect(events)) for key, events in _groups(frames, CHUNK)), EFFECTS)


def _starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for key, chunks in _groups(frames, DOC_KEY):
            doc, version = None, 0
            for chunk in chunks:
                if version:
                    yield *key, chunk.chunk, _text(doc), version
                version += chunk.if_gone if doc is None else chunk.if_live
                if chunk.replaces:
                    doc = None if chunk.doc is None else _object(chunk.doc)
                elif doc is not None:
                    _apply(doc, _object(chunk.writes).items())

    return _frames(rows(), STARTS)


def _replayed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for key, events in _groups(frames, CHUNK):
            doc, version = None, 0
            for event in events:
                if event.action == "start":
                    doc, version = None if event.after is None else _object(event.after), event.version
                    continue
                if event.action == "image":
                    doc = _object(event.after)
                elif doc is None:
                    continue
                elif event.action == "delete":
                    doc = None
                else:
                    _apply(doc, _writes(event))
                version += 1
                yield *key[:2], version, event.seq, event.src_ts, doc is None, _text(doc)

    return _frames(rows(), VERSIONS)


def versions(events: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """``collection, doc_id, version, offset, valid_from, deleted, doc`` for every change of a document.

    ``events`` are decoded without redelivered copies. An image always makes a version; a patch
    or delete does if the document is live. ``doc`` is the whole document after the event, null
    after a delete. ``valid_from`` is the source time, null if the event has none.
    """
    events = events.where(F.col("action").isin("image", "patch", "delete")).select(
        *DOC_KEY, F.floor(F.col("seq") / chunk_offsets).alias("chunk"), "seq", "part", "action", "after", "patch", "removed", "src_ts",
        F.lit(0).cast("long").alias("version"))
    order = [*CHUNK, "seq", "part"]
    effects = events.repartition(*CHUNK).sortWithinPartitions(*order).mapInPandas(_effects, EFFECTS)
    starts = effects.repartition(*DOC_KEY).sortWithinPartitions(*CHUNK).mapInPandas(_starts, STARTS)
    starts = starts.select(*CHUNK, F.lit(-1).cast("long").alias("seq"), F.lit("start").alias("action"), F.col("doc").alias("after"), "version")
    replay = events.unionByName(starts, allowMissingColumns=True)
    return replay.repartition(*CHUNK).sortWithinPartitions(*order).mapInPandas(_replayed, VERSIONS)


def with_ends(found: DataFrame) -> DataFrame:
    """Stored ``versions`` with ``valid_to``, the time of the next version; null for the last one.

    The join is on document and version, so a document with many versions is spread over all tasks.
    """
    following = found.select(*DOC_KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return found.join(following, [*DOC_KEY, "version"], "left").select(
        *DOC_KEY, "version", "offset", "valid_from", "valid_to", "deleted", "doc")
