"""Repeated passages: maximal repeats of at least a given length, found with suffix arrays.

Every window of ``length`` bytes names an anchor, the place in it whose next ``SEED`` bytes hash
lowest, so that equal windows name the same place. Windows in a row with one anchor form a
block. Blocks are counted by content first, which reduces copied text to one row. For
each anchor that occurs again, the suffixes that begin there are sorted; a stack scan over
the lengths of their common prefixes lists the intervals of suffixes that agree, and each
interval's left contexts tell how far its members also agree to the left. That gives the
maximal repeats with all their occurrences.

An anchor with very many different surroundings (a passage that a large share of all documents
quote) is not gathered in one task: the windows of its blocks are counted one by one, by hash,
which gives the same ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import Stage, key_groups
from candela.llm.words import _power_tables, mix, slices, text_bytes
from candela.sources.landed import landed_table

LENGTH = 400
SEED = 128
# Length and seed for cleaning a corpus: fifty words in a row are hardly ever shorter.
PASSAGE = 200
PASSAGE_SEED = 64
GROUP = 4000

_STEP = 1 << 17
_BYTE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    return sums, inverse


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def find_blocks(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Blocks: text number, start, windows, offset of the anchor, hashes of anchor and content, times.

    In periodic text one block follows itself many times; such a run comes as one with ``times``.
    """
    out = []
    ends = at[1:] - length + 1
    cuts = np.unique(np.concatenate([at[:-1], ends[ends > at[:-1]]]))
    for lo in range(0, len(data) - length + 1, _STEP):
        part = data[lo : lo + _STEP + length - 1]
        sums, inverse = _prefix_sums(part)
        seeds = mix((sums[seed:] - sums[:-seed]) * inverse[: len(part) - seed + 1])
        low = np.uint64((1 << 20) - 1)
        keys = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
        anchor = (_sliding_minimum(keys, length - seed + 1) & low).astype(np.int64)
        change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        own = cuts[(cuts > lo) & (cuts < lo + len(anchor))] - lo
        start = np.unique(np.concatenate([[0], change, own]))
        windows = np.diff(np.append(start, len(anchor)))
        text = np.searchsorted(at, start + lo, "right") - 1
        good = start + lo < ends[text]
        start, windows, text = start[good], windows[good], text[good]
        stop = start + windows - 1 + length
        content = mix((sums[stop] - sums[start]) * inverse[start] + stop.astype(np.uint64) - start.astype(np.uint64))
        place = anchor[start]
        out.append((text, start + lo - at[text], windows, place - start, seeds[place].view(np.int64), content.view(np.int64)))
    if not out:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    text, start, windows, place, anchor, content = (np.concatenate(x) for x in zip(*out))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    new[1:] |= (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1])
    new = np.flatnonzero(new)
    times = np.diff(np.append(new, len(text)))
    return *(x[new] for x in (text, start, windows, place, anchor, content)), times


_BLOCK = "start long, windows int, place int, anchor long, content long, times int"


def _blocks(length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            text, start, windows, place, anchor, content, times = find_blocks(data, at, length, seed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(start),
                    pa.array(windows.astype(np.int32)),
                    pa.array(place.astype(np.int32)),
                    pa.array(anchor),
                    pa.array(content),
                    pa.array(times.astype(np.int32)),
                ],
                ["doc_id", "start", "windows", "place", "anchor", "content", "times"],
            )

    return run


def _cut(length: int):
    """The bytes of each wanted block, from the text of the document that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, wanted = batch.column("text"), batch.column("blocks")
            rows = wanted.flatten()
            owner = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            data, at = text_bytes(texts)
            start = rows.field("start").to_numpy() + at[owner]
            stop = start + rows.field("windows").to_numpy() + length - 1
            whole = data.tobytes()
            body = [whole[i:j] for i, j in zip(start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.field(c) for c in ("anchor", "content", "place", "copies", "many")]
                + [pa.array(body, pa.binary())],
                ["anchor", "content", "place", "copies", "many", "body"],
            )

    return run


def _agree(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    lo = 0
    while n - lo > 1:
        mid = (lo + n) // 2
        if a[lo:mid] == b[lo:mid]:
            lo = mid
        else:
            n = mid
    return lo


def _intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of sorted strings that share a prefix longer than with their neighbours: its length, first and last string.

    ``common`` has the lengths that neighbours share. A stack scan closes an interval where they get shorter.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        begin = i
        while stack and stack[-1][0] > depth:
            reach, begin = stack.pop()
            yield reach, begin, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, begin))


def _neighbours(texts: list[bytes], rows: list[int]) -> tuple[list[int], list[int]]:
    """The rows in the order of their texts, and how much neighbours share."""
    order = sorted(rows, key=texts.__getitem__)
    return order, [_agree(texts[i], texts[j]) for i, j in zip(order, order[1:])]


def maximal_repeats(
    bodies: list[bytes], places: list[int], length: int, nested: bool = True
) -> list[tuple[int, int, int, int]]:
    """Repeats that hold the anchor: repeat number, member, first and end byte in the member.

    ``places`` has the anchor's offset in each body. The suffixes that begin at the anchor are sorted into intervals by
    common prefix, and the members of each interval into intervals by what stands before the anchor. The members of an inner interval
    hold one string; it is a maximal repeat if some of them go on differently on either side.

    Without ``nested``, each member of an interval is only extended as far left as any other one agrees. That covers the same
    bytes, but the members of one number can hold different strings.
    """
    right = [b[p:] for b, p in zip(bodies, places)]
    left = [b[:p][::-1] for b, p in zip(bodies, places)]
    order, common = _neighbours(right, list(range(len(bodies))))
    rank = {m: k for k, m in enumerate(order)}
    out, number = [], 0
    for reach, begin, end in _intervals(common):
        members, agree = _neighbours(left, order[begin : end + 1])
        if nested:
            for back, first, last in _intervals(agree):
                group = members[first : last + 1]
                ranks = [rank[m] for m in group]
                if back + reach >= length and min(common[min(ranks) : max(ranks)]) == reach:
                    out += [(number, m, places[m] - back, places[m] + reach) for m in group]
                    number += 1
        else:
            widest = map(max, [0, *agree], [*agree, 0])
            out += [(number, m, places[m] - back, places[m] + reach) for m, back in zip(members, widest) if back + reach >= length]
    return out


def _joined(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The same bytes of each member in as few ranges as possible."""
    out: list[tuple[int, int, int, int]] = []
    for number, member, lo, hi in sorted(found, key=lambda x: x[1:]):
        if out and out[-1][1] == member and lo <= out[-1][3]:
            number, _, lo, end = out.pop()
            hi = max(hi, end)
        out.append((number, member, lo, hi))
    return out


def _scan(length: int, nested: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "anchor"):
            group = group.sort_by("content")
            copies = np.minimum(group.column("copies").to_numpy(), 2)
            row = np.repeat(np.arange(len(group)), copies)
            bodies, places = group.column("body").to_pylist(), group.column("place").to_pylist()
            found = maximal_repeats([bodies[i] for i in row], [places[i] for i in row], length, nested)
            found = [(n, int(row[m]), lo, hi) for n, m, lo, hi in found]
            found = sorted(set(found)) if nested else _joined(found)
            if found:
                number, member, lo, hi = (np.array(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        group.column("anchor").combine_chunks().take(pa.array(member)),
                        group.column("content").combine_chunks().take(pa.array(member)),
                        pa.array(number.astype(np.int64)),
                        pa.array(lo.astype(np.int32)),
                        pa.array(hi.astype(np.int32)),
                    ],
                    ["anchor", "content", "repeat", "lo", "hi"],
                )

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", 1 << 18):
            data, at = text_bytes(batch.column("body"))
            sums, inverse = _prefix_sums(data)
            count = np.diff(at) - length + 1
            row = np.repeat(np.arange(len(batch)), count)
            lo = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = at[row] + lo
            window = mix((sums[start + length] - sums[start]) * inverse[start])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(row)) for c in ("anchor", "content", "copies")]
                + [pa.array(window.view(np.int64)), pa.array(lo.astype(np.int32))],
                ["anchor", "content", "copies", "window", "lo"],
            )

    return run


def repeat_occurrences(
    docs: DataFrame,
    length: int = LENGTH,
    seed: int = SEED,
    group: int = GROUP,
    nested: bool = True,
    stage: Stage | None = None,
) -> DataFrame:
    """Maximal repeats of ``length`` bytes or more, a row for each occurrence.

    All rows of one ``repeat`` are the same string, and every place where it stands in the texts has a row. ``start`` and ``end``
    are bytes of document ``doc_id``. A repeat much longer than ``length`` comes as several that overlap, one for each anchor.
    Without ``nested``, ranges of one block that overlap are joined, which keeps the bytes covered. Takes ``doc_id`` (unique) and
    ``text``; null and short texts have no repeats.
    """
    stage = stage or Stage(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stage.keep(texts.mapInArrow(_blocks(length, seed), f"doc_id long, {_BLOCK}"), "blocks")
    again = stage.keep(
        blocks.groupBy("anchor").agg(F.sum("times").alias("seen")).where("seen > 1"), "again"
    )
    repeated = stage.keep(blocks.join(again.select("anchor"), "anchor"), "repeated")
    stage.drop("blocks", "again")
    kinds = stage.keep(
        repeated.groupBy("anchor", "content").agg(
            F.sum("times").alias("copies"),
            F.min(F.struct("doc_id", "start", "windows", "place")).alias("at"),
        ),
        "kinds",
    )
    crowded = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group)
    crowded = stage.keep(crowded.select("anchor", F.lit(True).alias("many")), "crowded")
    wanted = (
        kinds.join(crowded, "anchor", "left")
        .select("at.*", "anchor", "content", "copies", F.coalesce("many", F.lit(False)).alias("many"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "place", "anchor", "content", "copies", "many")).alias("blocks"))
    )
    bodies = stage.keep(
        wanted.join(texts, "doc_id").mapInArrow(
            _cut(length), "anchor long, content long, place int, copies long, many boolean, body binary"
        ),
        "bodies",
    )
    found = (
        bodies.where("not many")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_scan(length, nested), "anchor long, content long, repeat long, lo int, hi int")
        .withColumn("repeat", F.xxhash64("anchor", "repeat"))
    )
    if not crowded.isEmpty():
        windows = stage.keep(
            bodies.where("many").mapInArrow(
                _windows(length), "anchor long, content long, copies long, window long, lo int"
            ),
            "windows",
        )
        twice = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
        twice = stage.keep(twice.select("anchor", "window"), "twice")
        found = found.unionByName(
            windows.join(twice, ["anchor", "window"]).select(
                "anchor", "content", F.col("window").alias("repeat"), "lo", (F.col("lo") + length).alias("hi")
            )
        )
    found = stage.keep(found, "found")
    # A run of equal blocks that is repeated as a whole is one range; others are placed one by one.
    whole = (F.col("lo") == 0) & (F.col("hi") == F.col("windows") - 1 + length) & F.lit(not nested)
    last = F.when(whole, F.col("times") - 1).otherwise(F.col("step"))
    return (
        repeated.join(found, ["anchor", "content"])
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.when(whole, 0).otherwise(F.col("times") - 1))))
        .select(
            "repeat",
            "doc_id",
            (F.col("start") + F.col("step") * F.col("windows") + F.col("lo")).alias("start"),
            (F.col("start") + last * F.col("windows") + F.col("hi")).alias("end"),
        )
    )


def merge_runs(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as maximal runs in order."""
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    new = np.append(True, lo[1:] > hi[:-1])
    return lo[new], hi[np.append(np.flatnonzero(new)[1:] - 1, len(hi) - 1)]


def _remaining(text: bytes, ranges: pa.StructScalar, characters: bool) -> tuple[bytes, list[dict]]:
    """What is left of a text, and the runs removed; with ``characters``, only whole ones go."""
    if not ranges.is_valid:
        return text, []
    lo, hi = merge_runs(ranges.values.field("start").to_numpy(), ranges.values.field("end").to_numpy())
    kept, runs, end = [], [], 0
    for i, j in zip(lo.tolist(), hi.tolist()):
        while characters and i < j and text[i] & 0xC0 == 0x80:
            i += 1
        while characters and i < j < len(text) and text[j] & 0xC0 == 0x80:
            j -= 1
        kept.append(text[end:i])
        runs.append({"start": i, "end": j})
        end = j
    return b"".join([*kept, text[end:]]), runs


def _with_ranges(docs: DataFrame, length: int, options: dict) -> DataFrame:
    """``docs`` with the repeated ranges of each document as column ``_ranges``."""
    found = (
        repeat_occurrences(docs, length, nested=False, **options)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
    )
    return docs.join(found, docs["doc_id"].cast("long") == found["_doc"], "left").drop("_doc")


def without_repeats(docs: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """Per document, the bytes that are left after removing every repeated passage.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in any
    document. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``spans``
    (their first and end bytes) and ``kept`` (the remaining bytes). Null texts count as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 23):
            data, at = text_bytes(batch.column("text"))
            whole, ranges = data.tobytes(), batch.column("_ranges")
            kept, runs = zip(
                *(_remaining(whole[at[d] : at[d + 1]], ranges[d], False) for d in range(len(batch)))
            )
            sizes = np.diff(at)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(sizes - [len(x) for x in kept]),
                    pa.array([len(x) for x in runs], pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_ranges(texts, length, options).mapInArrow(
        cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long,"
        " spans array<struct<start: long, end: long>>, kept binary",
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages takes from each document, and a digest of the rest."""
    out = without_repeats(landed_table(spark, root, "documents"))
    return out.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with passages of ``PASSAGE`` bytes that occur again cut out of their texts; every document stays.

    A character of which only some bytes are repeated stays too. ``n_chars`` follows the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 23):
            texts, ranges = batch.column("text"), batch.column("_ranges")
            new = [
                _remaining(texts[d].as_py().encode(), ranges[d], True)[0].decode()
                if ranges[d].is_valid
                else texts[d].as_py()
                for d in range(len(batch))
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(new, pa.string())).select(names)

    names = docs.columns
    out = _with_ranges(docs, PASSAGE, {"seed": PASSAGE_SEED}).mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else out
