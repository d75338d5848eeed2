"""Personal data in texts, and the words that give it away."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import NOT_WORD, own_prefix, pieces, words
from jobledger.operators.materialize import materialize

PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = (*PATTERNS, "generalise", "remove")

# The same spans in time that grows with the text alone: no start inside a run
# of characters is tried that must fail as the run's own start did.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FAST = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": PATTERNS["phone"],
}

_TERM = re.compile("[" + "".join(re.escape(chr(b)) for b in range(128) if not NOT_WORD[b]) + "\x80-\U0010ffff]+")
_DIGIT = re.compile("[0-9]")

NEAR_WORDS = 8
NEAR_CHARS = 160
MAP_BITS = 24
COUNTED_AT_ONCE = 1 << 20

SPAN = "struct<kind: string, start: long, end: long>"
VALUE = "struct<entity: long, context: long>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in value.split(".")))
    if len(value) - sum(map(value.count, " ().-+")) > 19:
        return False
    digits = "".join(_DIGIT.findall(value))
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each sought from its @ to both sides."""
    free, at = 0, text.find("@")
    while at >= 0:
        local, domain = _LOCAL.match(text[free:at][::-1]), _DOMAIN.match(text, at + 1)
        if local and domain:
            yield at - local.end(), domain.end()
        free = domain.end() if local and domain else at + 1
        at = text.find("@", free)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the e-mail addresses, IP addresses, payment cards
    and phone numbers of a text, by kind and place, in code points."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [(k, *m.span()) for k, pattern in _FAST.items() if k != "phone" or "+" in text
                  for m in pattern.finditer(text) if _valid(k, m[0])]
    return spans


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _terms(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end, in code points, of the words of a text that have no
    part in a personal value. Letters are folded for the hash only."""
    own = words([text.encode()], NOT_WORD)
    hashes = words([text.casefold().encode()], NOT_WORD).hashes()
    point = np.cumsum((own.data & 0xC0) != 0x80, dtype=np.int32)  # the separator before the text is the first
    start, end = point[own.start] - 2, point[own.end] - 2
    taken = np.zeros(len(text) + 1, np.int32)
    for _, a, b in personal_spans(text):
        taken[a + 1:b + 1] = 1
    np.cumsum(taken, out=taken)
    free = taken[start] == taken[end]
    return hashes[free], start[free], end[free]


def _surroundings(text: str, start: int, end: int) -> str:
    """The nearest words before and after a personal value."""
    before = _TERM.findall(text[max(0, start - NEAR_CHARS):start])[-NEAR_WORDS:]
    return " ".join([*before, "", *_TERM.findall(text[end:end + NEAR_CHARS])[:NEAR_WORDS]]).casefold()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text, and its different values with their surroundings."""
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    pairs = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64())]))
    for batch, texts in pieces(batches):
        spans, values = [], []
        for raw in texts:
            text = raw.decode(errors="replace")
            own, context = personal_spans(text), {}
            for _, start, end in own:
                context.setdefault(text[start:end].casefold(), []).append(_surroundings(text, start, end))
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            values.append([{"entity": _hash(v), "context": _hash("\n".join(c))} for v, c in context.items()])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(spans, kinds),
                                          pa.array(values, pairs)], ["doc_id", "text_key", "spans", "values"])


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size, packed, with the 64-bit hashes of the only
    column of ``keys`` marked by their first bits. Their number has no bound;
    what is marked by chance must be told apart later."""
    place = F.shiftrightunsigned(keys.columns[0], 64 - MAP_BITS)
    marks = (keys.select(place.alias("place")).groupBy(F.expr("cast(place div 64 as int)").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bitmap[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("binary").alias("text"))


def _places(docs: DataFrame, texts: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """(doc_id, text_key, places) of the documents whose text is in ``texts``;
    ``places`` has the (term, start, end) of their words, or only of those in
    ``terms``. Some other texts and words may be there by chance."""
    context = docs.sparkSession.sparkContext
    wanted, sought = context.broadcast(_marks(texts)), context.broadcast(None if terms is None else _marks(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for part, own in pieces([batch.filter(pa.array(_marked(wanted.value, keys)))]):
                found = []
                for raw in own:
                    terms = _terms(raw.decode(errors="replace"))
                    keep = slice(None) if sought.value is None else _marked(sought.value, terms[0])
                    found.append([column[keep] for column in terms])
                cuts = np.cumsum([0, *(len(h) for h, _, _ in found)])
                hashes, start, end = (np.concatenate(c) for c in zip(*found))
                places = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (hashes.view(np.int64), start.astype(np.int64), end.astype(np.int64))],
                    ["term", "start", "end"])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.ListArray.from_arrays(
                    pa.array(cuts, pa.int32()), places)], ["doc_id", "text_key", "places"])

    return _keyed(docs).mapInArrow(
        run, "doc_id long, text_key long, places array<struct<term: long, start: long, end: long>>")


def _term_texts(docs: DataFrame, terms: DataFrame, copied: DataFrame) -> DataFrame:
    """(term, texts) for the given terms: how many different texts of ``docs``
    have each. Of the texts in ``copied``, which several rows have, one copy is
    chosen first; the others are counted where they are read."""
    context = docs.sparkSession.sparkContext
    shared, several = context.broadcast(_marks(terms)), context.broadcast(_marks(copied))

    def choose(batches: Iterator[pa.RecordBatch], copies: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(several.value, batch.column("text_key").to_numpy()) == copies))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, n = np.empty(0, np.uint64), np.empty(0, np.int64)
        for _, texts in pieces(batches):
            split = words([t.decode(errors="replace").casefold().encode() for t in texts], NOT_WORD)
            hashes = split.hashes()
            own = _marked(shared.value, hashes)
            found = np.unique(np.stack([hashes[own], split.text[own].astype(np.uint64)]), axis=1)[0]
            both = np.concatenate([term, found])
            term, of = np.unique(both, return_inverse=True)
            n = np.bincount(of, np.concatenate([n, np.ones(len(found), np.int64)]), len(term)).astype(np.int64)
            if len(term) > COUNTED_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])
                term, n = term[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    keyed = _keyed(docs).select("text_key", "text")
    copies = (keyed.mapInArrow(lambda batches: choose(batches, True), keyed.schema)
              .groupBy("text_key").agg(F.first("text").alias("text")))
    counted = [copies.mapInArrow(count, "term long, n long"),
               keyed.mapInArrow(lambda batches: count(choose(batches, False)), "term long, n long")]
    return counted[0].unionAll(counted[1]).groupBy("term").agg(F.sum("n").alias("texts"))


def find_personal_data(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95,
                       least_contexts: int = 3) -> DataFrame:
    """Personal values in texts, and the words of these texts that reveal them.

    A word reveals a value as far as meeting it tells which value the text has:
    the pointwise mutual information of word and value, as a share of the
    value's own information, with probabilities counted over all different
    texts, so that copies change nothing.
    From ``generalise_at`` on, the word is to be replaced by a general one, from
    ``remove_at`` on to be removed, wherever it stands in a text that has the
    value. A pair counts only if it was met in texts that have the value in
    ``least_contexts`` different surroundings, so near copies prove nothing.

    Returns (doc_id, text_key, spans) per row of ``docs``; ``spans`` is an array
    of (kind, start, end), ordered by kind as in ``KINDS`` and then by start, in
    code points, the end exclusive. Null and empty texts have no spans; rows
    with a repeated doc_id are judged each by its own text.
    """
    found = materialize(_keyed(docs).mapInArrow(
        _scan, f"doc_id long, text_key long, spans array<{SPAN}>, values array<{VALUE}>"))
    held = (found.filter(F.size("values") > 0).select("text_key", F.explode("values").alias("v"))
            .select("text_key", "v.*").distinct())
    values = (held.groupBy("entity").agg(F.count("*").alias("value_count"), F.countDistinct("context").alias("contexts"))
              .filter(F.col("contexts") >= least_contexts).drop("contexts"))
    held = materialize(held.join(values, "entity"))
    terms = (_places(docs, held.select("text_key")).select("text_key", F.array_distinct("places.term").alias("terms"))
             .groupBy("text_key").agg(F.first("terms").alias("terms")))
    pairs = materialize(held.join(terms, "text_key").select("entity", "value_count", "context", F.explode("terms").alias("term"))
                        .groupBy("entity", "value_count", "term", "context").agg(F.count("*").alias("n"))
                        .groupBy("entity", "value_count", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
                        .filter(F.col("contexts") >= least_contexts))
    copies = materialize(found.groupBy("text_key").count())
    total = copies.count()
    pairs = pairs.join(_term_texts(docs, pairs.select("term"), copies.filter("count > 1").select("text_key")), "term")
    # A value that every text has is told by no word.
    share = F.try_divide(F.log(F.col("together") * float(total) / (F.col("value_count") * F.col("texts"))),
                         F.log(float(total) / F.col("value_count")))
    kind = F.when(share >= remove_at, "remove").when(share >= generalise_at, "generalise")
    revealing = pairs.select("entity", "term", kind.alias("kind")).filter("kind is not null")
    # A word that reveals two values is named once, by the stricter kind.
    revealing = materialize(held.join(revealing, "entity").groupBy("text_key", "term").agg(F.max("kind").alias("kind")))
    terms = (_places(docs, revealing.select("text_key"), revealing.select("term"))
             .select("doc_id", "text_key", F.explode("places").alias("p")).select("doc_id", "text_key", "p.*").distinct()
             .join(revealing, ["text_key", "term"]).groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("terms")))
    left, right = found.alias("f"), terms.alias("t")
    return left.join(right, F.col("f.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("f.text_key") == F.col("t.text_key")),
                     "left").select("f.doc_id", "f.text_key", F.concat(
                         "f.spans", F.coalesce("t.terms", F.array().cast(f"array<{SPAN}>"))).alias("spans"))


def _clean(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            out.append(text[at:s["start"]])
            if s["kind"] == "generalise":
                out.append("[number]" if text[s["start"]:s["end"]].isdigit() else "[word]")
            elif s["kind"] != "remove":
                out.append(f"[{s['kind']}]")
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal values replaced by their kind, and revealing words
    generalised or removed. Rows and other columns stay as they are."""
    own = own_prefix(docs)
    spans = (find_personal_data(docs).filter(F.size("spans") > 0)
             .groupBy(F.col("doc_id").alias(f"{own}id"), F.col("text_key").alias(f"{own}key")).agg(F.first("spans").alias(f"{own}spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            at, last = batch.schema.get_field_index("text"), batch.num_columns - 1
            spans = batch.column(last).to_pylist()
            if any(spans):
                text = [None if missing else _clean(raw.decode(errors="replace"), found or [])
                        for raw, found, missing in zip(texts, spans, batch.column(at).is_null().to_pylist())]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(text, batch.schema.field(at).type))
            yield batch.select(range(last))

    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col(f"{own}id")) & (F.xxhash64(docs["text"]) == F.col(f"{own}key")), "left")
    return joined.select(*(docs[c] for c in docs.columns), f"{own}spans").mapInArrow(run, docs.schema)
