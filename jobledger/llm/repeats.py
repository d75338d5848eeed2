"""Passages that documents repeat from earlier ones, removed byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import byte_grams, minimizers, mix, pieces
from jobledger.llm.suffix_array import permuted_repeats, suffix_array
from jobledger.operators.materialize import materialize

LENGTH = 50
"""Bytes that a repeated passage has at least."""

GRAM = 24
BEFORE = LENGTH - GRAM
"""An anchor is the gram of least hash among those of some passage, so each
passage has one, which begins at most so many bytes after it."""

CONTEXT = BEFORE + LENGTH
SHARD_CONTEXTS = 1 << 15

ANCHORS = {"anchor": np.uint32, "doc": np.int64, "text": np.int64, "place": np.int32}
CONTEXTS = ANCHORS | {"context": np.dtype(f"S{CONTEXT}"), "left": np.int8, "right": np.int8}


def _packed_schema(columns: dict) -> str:
    return ", ".join(["part int, size int", *(f"{c} binary" for c in columns)])


def _squeezed(values: np.ndarray) -> bytes:
    """Array as compressed bytes, numbers with their first bytes first."""
    if values.dtype.kind != "S":
        values = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, count: int, kind: np.dtype) -> np.ndarray:
    kind = np.dtype(kind)
    raw = np.frombuffer(pa.decompress(data, count * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return raw.view(kind) if kind.kind == "S" else np.ascontiguousarray(raw.reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def _deal(hashes: np.ndarray, values: dict[str, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each part of the anchors, holding whole arrays: far fewer
    and smaller rows to shuffle than one for each anchor.

    The lower bits of an anchor's hash choose the part, the upper ones stand
    for the anchor there. Two that fall together only cost a comparison.
    """
    values = {"anchor": (hashes >> np.uint64(32)).astype(np.uint32), **values}
    part = (hashes % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    present, start = np.unique(part[order], return_index=True)
    cuts = [*start.tolist(), len(part)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(present), pa.array(np.diff(cuts).astype(np.int32)),
         *(pa.array([_squeezed(v[order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for v in values.values())],
        ["part", "size", *values])


def _gathered(batches: Iterator[pa.RecordBatch], columns: dict) -> dict[str, np.ndarray]:
    """The arrays of all rows of a task, sorted by anchor."""
    found = {c: [np.empty(0, kind)] for c, kind in columns.items()}
    for batch in batches:
        sizes = batch.column("size").to_pylist()
        for c, kind in columns.items():
            found[c] += [_restored(x, n, kind) for x, n in zip(batch.column(c).to_pylist(), sizes)]
    values = {c: np.concatenate(found.pop(c)) for c in columns}
    order = np.argsort(values["anchor"], kind="stable")
    return {c: values.pop(c)[order] for c in columns}


def _anchors(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            data = np.frombuffer(b"".join(texts), np.uint8)
            if len(data) < GRAM:
                continue
            hashes = mix(byte_grams(data, GRAM))
            at = minimizers(hashes, BEFORE + 1)
            first = np.cumsum([0, *map(len, texts)])
            text = np.searchsorted(first, at, "right") - 1
            whole = (at + GRAM <= first[text + 1]) & (first[text + 1] - first[text] >= LENGTH)
            at, text = at[whole], text[whole]
            yield from _deal(hashes[at], {"doc": batch.column("doc_id").to_numpy()[text],
                              "text": batch.column("text_key").to_numpy()[text],
                              "place": (at - first[text]).astype(np.int32)}, parts)
    return run


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that different texts have, once for the first document of each text."""
    v = _gathered(batches, ANCHORS)
    anchor, text, doc = v["anchor"], v["text"], v["doc"]
    if not len(anchor):
        return
    start = np.r_[True, anchor[1:] != anchor[:-1]]
    group = np.cumsum(start) - 1
    several = np.bincount(group)[group] > 1
    anchor, text, doc, place, group = anchor[several], text[several], doc[several], v["place"][several], group[several]
    order = np.lexsort((doc, text, group))
    group, text, doc, place = group[order], text[order], doc[order], place[order]
    new = np.r_[True, (group[1:] != group[:-1]) | (text[1:] != text[:-1])][:len(group)]
    texts = np.bincount(group, new)[group] if len(group) else new
    earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    keep = (texts > 1) & (doc == earliest)
    yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(text[keep]), pa.array(place[keep])],
                                     ["doc_id", "text_key", "place"])


def _contexts(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            places = [np.sort(np.array(p, np.int64)) for p in batch.column("places").to_pylist()]
            count = np.array([len(p) for p in places])
            pad = bytes(CONTEXT)
            data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
            first = np.cumsum([CONTEXT, *(len(t) + CONTEXT for t in texts)])[:-1]
            place, size = np.concatenate(places), np.repeat([len(t) for t in texts], count)
            at = place + np.repeat(first, count)
            rows = np.lib.stride_tricks.sliding_window_view(data, CONTEXT)[at - BEFORE]
            yield from _deal(mix(byte_grams(data, GRAM))[at], {
                "doc": np.repeat(batch.column("doc_id").to_numpy(), count),
                "text": np.repeat(batch.column("text_key").to_numpy(), count), "place": place.astype(np.int32),
                "context": np.ascontiguousarray(rows).view(f"S{CONTEXT}")[:, 0],
                "left": np.maximum(BEFORE - place, 0).astype(np.int8),
                "right": np.maximum(place + LENGTH - size, 0).astype(np.int8)}, parts)
    return run


def _repeated(v: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Spans that begin like one in an earlier document, for whole groups of
    equal anchors, by the suffix array of their different surroundings."""
    rows = v["context"].copy().view(np.uint8).reshape(-1, CONTEXT)
    key = np.stack([v["left"], v["right"]], 1).view(np.uint8)
    wide = np.zeros((len(rows), -(-(CONTEXT + 2) // 8) * 8), np.uint8)
    wide[:, :CONTEXT], wide[:, CONTEXT:CONTEXT + 2] = rows, key
    code = np.zeros(len(rows), np.uint64)
    for column in wide.view(np.uint64).T:
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + column)
    _, one, of = np.unique(code, return_index=True, return_inverse=True)
    # 0 ends the text, 1 each context; bytes follow from 2, as UTF-8 never uses the last two.
    symbols = np.ones((len(one), CONTEXT + 1), np.uint8)
    symbols[:, :-1] = rows[one] + np.uint8(2)
    column = np.arange(CONTEXT)
    left, right = v["left"][one, None], v["right"][one, None]
    symbols[:, :-1][(column < left) | (column >= CONTEXT - right)] = 1
    text = np.append(symbols.ravel(), np.uint8(0))
    order = suffix_array(text)
    start = np.flatnonzero(~permuted_repeats(text, order, LENGTH)[order])
    earliest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(earliest, of, v["doc"])
    owner = np.append(np.repeat(earliest, CONTEXT + 1), np.iinfo(np.int64).max)[order]
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner, start), np.diff(np.r_[start, len(text)]))
    least = least[:-1].reshape(len(one), -1)[:, :BEFORE + 1]
    begins = np.arange(BEFORE + 1)
    inside = (begins >= left) & (begins + LENGTH <= CONTEXT - right)
    gone = np.zeros((len(of), BEFORE + 3), np.int8)
    gone[:, 1:-1] = inside[of] & (least[of] < v["doc"][:, None])
    turn = np.diff(gone, axis=1)
    row, begin = np.nonzero(turn == 1)
    end = np.nonzero(turn == -1)[1]
    at = v["place"][row].astype(np.int64) - BEFORE
    return pa.RecordBatch.from_arrays([pa.array(v["doc"][row]), pa.array(v["text"][row]), pa.array(at + begin),
                                       pa.array(at + end - 1 + LENGTH)], ["doc_id", "text_key", "start", "end"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    v = _gathered(batches, CONTEXTS)
    at, n = 0, len(v["anchor"])
    while at < n:
        end = n if at + SHARD_CONTEXTS >= n else int(np.searchsorted(v["anchor"], v["anchor"][at + SHARD_CONTEXTS], "right"))
        yield _repeated({c: x[at:end] for c, x in v.items()})
        at = end


def merged(spans: np.ndarray) -> np.ndarray:
    """Join (start, end) rows that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[new, 0], reach[np.r_[new[1:], True]]], 1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches):
        removed, count, kept = [], [], []
        for text, starts, ends in zip(texts, batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
            spans = merged(np.array([starts, ends]).T)
            removed.append(int((spans[:, 1] - spans[:, 0]).sum()))
            count.append(len(spans))
            digest, at = hashlib.sha256(), 0
            for start, end in spans.tolist():
                digest.update(text[at:start])
                at = end
            digest.update(text[at:])
            kept.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()),
                                          pa.array(count, pa.int64()), pa.array(kept, pa.string())],
                                         ["doc_id", "text_key", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove the bytes of each text that repeat an earlier document.

    A byte goes if it is in a string of ``LENGTH`` bytes that also begins in a
    document with a smaller doc_id, judged on the texts as they came. Returns
    (doc_id, n_bytes, n_removed, n_spans, kept_sha256) per row of ``docs``: the
    text's size, the bytes removed and the runs they form, and the SHA-256 of
    what is left. Null texts are empty; rows without a doc_id lose nothing.

    Copies of whole texts are settled by their hash. For the others, anchors
    (grams picked by their hash, the same ones in each copy of a passage) tell
    where different texts may agree. Only the bytes around shared anchors
    travel on, each to the shard of its anchor, where a suffix array with its
    common prefixes finds the equal strings. A shard's work follows its
    different surroundings, not their copies.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text.alias("text"))
    base = materialize(texts.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
                                    F.sha2("text", 256).alias("sha")))
    first = base.groupBy("sha").agg(F.min("doc_id").alias("first_id"))

    known = texts.filter("doc_id is not null")
    places = (known.mapInArrow(_anchors(parts), _packed_schema(ANCHORS)).repartition(parts, "part")
              .mapInArrow(_shared_anchors, "doc_id long, text_key long, place int")
              .groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places")))
    spans = (known.join(places, ["doc_id", "text_key"]).mapInArrow(_contexts(parts), _packed_schema(CONTEXTS))
             .repartition(parts, "part").mapInArrow(_search, "doc_id long, text_key long, start long, end long")
             .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    cut = materialize(known.join(spans, ["doc_id", "text_key"]).mapInArrow(
        _cut, "doc_id long, text_key long, n_removed long, n_spans long, kept_sha256 string").distinct())

    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    return base.join(first, "sha").join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))
