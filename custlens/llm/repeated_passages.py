"""Removing passages that earlier documents hold, by merging Burrows-Wheeler transforms.

Every 50-byte string is filed under its anchor: the 20-byte string in it with the least
hash. Equal strings have equal anchors. Text is cut into pieces, one for each run of strings
with one anchor, and handled in two steps:

1. Digests of all pieces are dealt out by anchor. A piece that an earlier document holds as a
   whole is removed. Most anchors end here, with no text sent.
2. Where an anchor has several surroundings, one copy of each is sent. Tasks sort them in
   shards and merge the shards' transforms; the merged order shows which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored
from .hashing import mix, powers, text_chunks

LENGTH = 50
ANCHOR = 20
SIDE = LENGTH - ANCHOR
# An anchor counts as one letter, so a string has this many letters.
LETTERS = SIDE + 1
WIDEST = 2 * SIDE + 1
PLACE_BITS = 30
FILTER_BITS = 27
BLOCK_WORDS = 1 << 12
GROUP_BYTES = 24 << 20
BATCH_PIECES = 1 << 20
MERGED_PIECES = 8_000
SHARD_PIECES = 2_000

LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
# Columns of a packed piece: name (half of the anchor's and of the text's hash), more of the text's hash, document, start, size.
PIECE = ("u8", "u2", "i8", "i4", "u1")


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, anchor hash, text hash, start, size, anchor's place) of each run of strings with one anchor."""
    n = len(data)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    start = np.zeros(0, np.int64)
    if n >= LENGTH:
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, 15):  # windows of 2, 4, 8, 16 and 31 anchors
            least = np.minimum(least[:-step], least[step:])
        start = np.flatnonzero(np.arange(len(least)) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(least)])
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none.view(np.uint64), none, none, none
    anchor = (least[start] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
    first, end = start[new], start[np.append(new[1:], len(start)) - 1] + LENGTH
    anchor = anchor[new]
    return (np.searchsorted(offsets, first, "right") - 1, mix(hashes[anchor]), mix((sums[end] - sums[first]) * down[first]),
            first, end - first, anchor - first)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers byte by byte, all first bytes first, which compresses well."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def unpacked(data: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    widths = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(widths), 0, []
    for kind, width in zip(kinds, widths):
        planes = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(-1))
        at += n * width
    return out


def slices(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The values of several slices, one after the other."""
    return values[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]


def joined(parts: list[list[np.ndarray]], kinds: tuple[str, ...]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip([np.zeros(0, k) for k in kinds], *parts)]


def joined_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(document, run) with touching runs joined; a run holds its start and end in one number."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(doc))[:new.sum()] - 1
    return pa.array(doc[new], pa.int64()), pa.array(start[new] << 32 | end[last], pa.int64())


def first_holders(doc: np.ndarray, *names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, group, least): rows ordered by name and document, their groups of equal names, and each row's least document."""
    order = np.lexsort((doc, *reversed(names)))
    new = np.zeros(len(doc), bool)
    new[:1] = True
    for name in names:
        new[1:] |= name[order[1:]] != name[order[:-1]]
    group = np.cumsum(new) - 1
    return order, group, doc[order][new][group] if len(doc) else doc


def merged_blocks(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, block) in the merged order of all suffixes, from the shards' transforms.

    The interleave starts as one shard after the other. Each round reads the transforms'
    letters in the present order and deals them out stably by letter, which orders the suffixes
    by one letter more. Suffixes in one block share their first ``depth`` letters.
    """
    text = np.concatenate(shards)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(x) for x in shards])
    block = np.zeros(len(text), np.int32)
    read = np.empty_like(text)
    for _ in range(depth):
        read[np.argsort(shard, kind="stable")] = text
        order = np.argsort(read, kind="stable")
        letter, shard, block = read[order], shard[order], block[order]
        block = np.cumsum(np.concatenate([[0], (letter[1:] != letter[:-1]) | (block[1:] != block[:-1])]), dtype=np.int32)
    return shard, block


def least_documents(letters: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int = LETTERS) -> np.ndarray:
    """The least document that holds each string of ``length`` letters, for all strings of all texts in order.

    ``letters`` has a row for each text, filled up with 0, which is no letter; ``sizes`` are the
    texts' lengths and ``docs`` the documents they stand in.
    """
    width = letters.shape[1] + 1
    transforms, owners, places = [], [], []
    for first in range(0, len(letters), SHARD_PIECES):
        rows = np.zeros((min(SHARD_PIECES, len(letters) - first), 2 * width), ">u2")
        rows[:, :width - 1] = letters[first:first + SHARD_PIECES]
        by_text = np.argsort(rows.view(f"S{4 * width}").reshape(-1), kind="stable")
        rows, size = rows[by_text], sizes[first:first + SHARD_PIECES][by_text] + 1
        text = np.repeat(np.arange(len(rows)), size)
        at = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
        # Equal suffixes keep the order of their texts, as if each text ended in a letter of its own.
        suffixes = np.lib.stride_tricks.sliding_window_view(rows, width, 1)[text, at]
        order = np.argsort(suffixes.view(f"S{2 * width}").reshape(-1), kind="stable")
        text, at = text[order], at[order]
        transforms.append(np.where(at > 0, rows[text, at - 1], 0).astype(np.uint16))
        owners.append(by_text[text] + first)
        places.append(at)
    shard, block = merged_blocks(transforms, length)
    group = block[np.argsort(shard, kind="stable")]
    owner, at = np.concatenate(owners), np.concatenate(places)
    whole = at + length <= sizes[owner]
    owner, at, group = owner[whole], at[whole], group[whole]
    least = np.full(int(block[-1]) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs[owner])
    return least[group[np.lexsort((at, owner))]]


def partly_repeated(anchor: np.ndarray, doc: np.ndarray, size: np.ndarray, place: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, from, to) of the runs in distinct pieces that a piece of a smaller document holds too.

    Pieces are ordered by anchor; ``text`` has their bytes one after the other.
    """
    first = np.cumsum(size) - size
    column = np.arange(WIDEST) - SIDE
    byte = place[:, None] + np.where(column > 0, column + ANCHOR - 1, column)
    inside = (byte >= 0) & (byte < size[:, None])
    letters = np.where(inside, text[np.where(inside, first[:, None] + byte, 0)].astype(np.uint16) + np.uint16(1), np.uint16(0))
    # A string takes in half of the bytes on one side of its anchor at least: others must share these.
    weights = np.random.default_rng(5).integers(1, 1 << 62, SIDE // 2, dtype=np.uint64) | np.uint64(1)
    keep = np.zeros(len(anchor), bool)
    for near in (letters[:, SIDE - SIDE // 2:SIDE], letters[:, SIDE + 1:SIDE + 1 + SIDE // 2]):
        _, which, times = np.unique(mix(near.astype(np.uint64) @ weights) ^ anchor, return_inverse=True, return_counts=True)
        keep |= times[which] > 1
    chosen = np.flatnonzero(keep)
    found = [np.zeros((3, 0), np.int64)]
    begin = 0
    while begin < len(chosen):
        end = min(len(chosen), begin + MERGED_PIECES)
        end = int(np.searchsorted(anchor[chosen], anchor[chosen[end - 1]], "right"))
        part = chosen[begin:end]
        _, name = np.unique(anchor[part], return_inverse=True)
        rows = letters[part]
        rows[:, SIDE] = 257 + name
        left = SIDE - place[part]
        rows = np.take_along_axis(np.pad(rows, ((0, 0), (0, SIDE))), left[:, None] + np.arange(WIDEST), 1)
        strings = size[part] - LENGTH + 1
        least = least_documents(rows, size[part] - ANCHOR + 1, doc[part])
        owner = np.repeat(part, strings)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        hit = np.flatnonzero(least < doc[owner])
        owner, at = owner[hit], at[hit]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)])) if len(hit) else hit
        last = np.append(new[1:], len(hit))[:len(new)] - 1
        found.append(np.stack([owner[new], at[new], at[last] + LENGTH]))
        begin = end
    return tuple(np.concatenate(found, 1))


def filter_blocks(places: DataFrame) -> DataFrame:
    """(block, bits): the bits at the places in column ``run``, as bytes of whole blocks of words."""

    def pack(table: pa.Table) -> pa.Table:
        words = np.zeros(BLOCK_WORDS, "<u4")
        words[table["word"].to_numpy() % BLOCK_WORDS] = table["bits"].to_numpy()
        return pa.table({"block": table["word"].slice(0, 1).cast(pa.int64()).to_numpy() // BLOCK_WORDS, "bits": pa.array([words.tobytes()], pa.binary())})

    words = (places.groupBy(F.expr("shiftright(run, 5)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(run & 31 as int)))").alias("bits")))
    return words.groupBy(F.floor(F.col("word") / BLOCK_WORDS)).applyInArrow(pack, "block long, bits binary")


def filter_bits(places: DataFrame) -> np.ndarray:
    """All bits of the filter. Tasks pack them, so the driver gets one bit for each place at most, however many rows there are."""
    bits = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    for block, held in filter_blocks(places).collect():
        bits[block * BLOCK_WORDS:(block + 1) * BLOCK_WORDS] = np.frombuffer(held, "<u4")
    return bits


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller key.

    Texts are UTF-8 bytes; matches never cross documents, may overlap, and are judged on the
    input. Of equal pieces in a batch of rows only the first document's is sent on, so a
    passage that very many documents share is sent once for each batch.

    Returns the rows of ``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` (removed runs), which replace columns of the same names. Null counts as
    empty. Rows with a null key stay whole and count for no other; rows that share a key are
    one document, and copies within a document stay. If such rows differ in text, a run found in
    one is cut at the same place in each, so keys should be unique. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    groups = 1 + (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // GROUP_BYTES

    def group_of(anchor: np.ndarray) -> np.ndarray:
        return ((anchor & LOW) % np.uint64(groups)).astype(np.int64)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces packed for each group, and the runs that a smaller document of the batch holds."""

        def sent(parts: list) -> Iterator[pa.RecordBatch]:
            doc, anchor, digest, start, size = (np.concatenate(x) for x in zip(*parts))
            order, _, least = first_holders(doc, anchor, digest)
            doc, anchor, digest, start, size = (x[order] for x in (doc, anchor, digest, start, size))
            gone = doc > least
            ids, runs = joined_runs(doc[gone], start[gone], start[gone] + size[gone])
            yield pa.record_batch([pa.array(ids.to_numpy() % groups), pa.nulls(len(ids), pa.binary()), ids, runs], ["part", "data", "doc", "run"])
            name, check = anchor & ~LOW | digest >> HALF, (digest & np.uint64(0xFFFF)).astype(np.uint16)
            part = group_of(anchor)
            left = np.flatnonzero(~gone)
            left = left[np.lexsort((name[left], part[left]))]
            cuts = np.flatnonzero(np.concatenate([[True], np.diff(part[left]) > 0])) if len(left) else left
            data = [packed(np.diff(name[x], prepend=np.uint64(0)), check[x], doc[x], start[x].astype(np.int32), size[x].astype(np.uint8))
                    for x in np.split(left, cuts[1:]) if len(x)]
            yield pa.record_batch([pa.array(part[left[cuts]]), pa.array(data, pa.binary()), pa.nulls(len(data), pa.int64()),
                                   pa.nulls(len(data), pa.int64())], ["part", "data", "doc", "run"])

        held, number = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_chunks(batch.column(1)):
                doc, anchor, digest, start, size, _ = pieces(data, offsets)
                held.append((ids[doc + first], anchor, digest, start - offsets[doc], size))
                number += len(doc)
                if number >= BATCH_PIECES:
                    yield from sent(held)
                    held, number = [], 0
        if held:
            yield from sent(held)

    def settle(table: pa.Table) -> pa.Table:
        """Runs to remove, and with no document the filter places of anchors with several surroundings."""
        parts = [unpacked(x, PIECE) for x in table["data"].drop_null().to_pylist()]
        for part in parts:
            part[0] = np.cumsum(part[0], dtype=np.uint64)
        name, check, doc, start, size = joined(parts, PIECE)
        order, group, least = first_holders(doc, name, check)
        name, doc, start, size = name[order], doc[order], start[order], size[order]
        gone = doc > least
        ids, runs = joined_runs(doc[gone], start[gone], start[gone] + size[gone])
        out = [table.filter(table["doc"].is_valid()).select(["doc", "run"]), pa.table([ids, runs], ["doc", "run"])]
        if len(name):
            anchor = name >> HALF
            new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            last = np.append(new[1:], len(name)) - 1
            several = (group[last] > group[new]) & (np.maximum.reduceat(doc, new) > np.minimum.reduceat(doc, new))
            places = np.unique(anchor[new[several]] >> np.uint64(32 - FILTER_BITS)).astype(np.int64)
            out.append(pa.table([pa.nulls(len(places), pa.int64()), pa.array(places)], ["doc", "run"]))
        return pa.concat_tables(out)

    settled = stored(rows.mapInArrow(digests, "part long, data binary, doc long, run long")
                     .groupBy("part").applyInArrow(settle, "doc long, run long"), "whole-pieces")

    # A bit for each anchor with several surroundings, in a table of fixed size. A chance hit only lets more text through.
    several = docs.sparkSession.sparkContext.broadcast(filter_bits(settled.where("doc is null").select("run")))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of pieces whose anchors have several surroundings, equal ones once for each batch."""

        def sent(parts: list, texts: list) -> pa.RecordBatch:
            doc, anchor, digest, start, size, place = (np.concatenate(x) for x in zip(*parts))
            begin, held = np.cumsum(size) - size, np.concatenate(texts)
            order, _, least = first_holders(doc, anchor, digest)
            left = order[doc[order] == least]
            part = group_of(anchor)
            left = left[np.argsort(part[left], kind="stable")]
            cuts = np.flatnonzero(np.diff(part[left], prepend=-1))
            each = [x for x in np.split(left, cuts[1:]) if len(x)]
            data = [packed(anchor[x], digest[x], doc[x], start[x].astype(np.int32), size[x].astype(np.uint8), place[x].astype(np.uint8)) for x in each]
            return pa.record_batch([pa.array(part[left[cuts]]), pa.array(data, pa.binary()),
                                    pa.array([slices(held, begin[x], size[x]).tobytes() for x in each], pa.binary())], ["part", "data", "bytes"])

        held, texts, number = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_chunks(batch.column(1)):
                found = pieces(data, offsets)
                spot = (found[1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                keep = np.flatnonzero(several.value[spot >> 5] >> (spot & 31).astype(np.uint32) & 1)
                doc, anchor, digest, start, size, place = (x[keep] for x in found)
                held.append((ids[doc + first], anchor, digest, start - offsets[doc], size, place))
                texts.append(slices(data, start, size))
                number += len(keep)
                if number >= BATCH_PIECES // 4:
                    yield sent(held, texts)
                    held, texts, number = [], [], 0
        if held:
            yield sent(held, texts)

    def compare(table: pa.Table) -> pa.Table:
        kinds = ("u8", "u8", "i8", "i4", "u1", "u1")
        anchor, digest, doc, start, size, place = joined([unpacked(x, kinds) for x in table["data"].to_pylist()], kinds)
        held = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        size, place = size.astype(np.int64), place.astype(np.int64)
        begin = np.cumsum(size) - size
        order, group, least = first_holders(doc, anchor, digest)
        own = doc[order] == least  # the rest is removed as a whole
        order, group = order[own], group[own]
        one = order[np.flatnonzero(np.diff(group, prepend=-1))]
        piece, a, b = partly_repeated(anchor[one], doc[one], size[one], place[one], slices(held, begin[one], size[one]))
        # A document may hold the piece several times.
        first, last = np.searchsorted(group, piece), np.searchsorted(group, piece, "right")
        times = last - first
        row = slices(order, first, times)
        ids, runs = joined_runs(doc[row], start[row] + np.repeat(a, times), start[row] + np.repeat(b, times))
        return pa.table([ids, runs], ["doc", "run"])

    parts = (rows.mapInArrow(surroundings, "part long, data binary, bytes binary").groupBy("part").applyInArrow(compare, "doc long, run long"))
    owner, runs, done = free_names(docs, "repeat_owner", "repeat_runs", "repeat_result")
    repeats = (settled.where("doc is not null").union(parts).groupBy(F.col("doc").alias(owner))
               .agg(F.collect_list("run").alias(runs)))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, cuts):
            data = (value.as_py() or "").encode()
            kept, end, spans = [], 0, 0
            if found.is_valid and data:
                run = np.sort(found.values.to_numpy())
                a, b = run >> 32, np.maximum.accumulate(run & 0xFFFFFFFF)
                new = np.flatnonzero(np.concatenate([[True], a[1:] > b[:-1]]))
                spans = len(new)
                for start, stop in zip(a[new].tolist(), b[np.append(new[1:], len(b)) - 1].tolist()):
                    kept.append(data[end:start])
                    end = stop
            kept = b"".join([*kept, data[end:]])
            out.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    names = [c for c in docs.columns if c.lower() not in ("kept", "n_bytes", "n_removed", "n_spans")]
    matched = docs.join(repeats, docs[key].cast("long") == repeats[owner], "left").withColumn(done, without(F.col(text), F.col(runs)))
    return matched.select(*[F.col(f"`{c}`") for c in names], f"{done}.*")
