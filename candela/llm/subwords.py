"""Encode texts to SentencePiece ids and back, by the best path through the lattice of pieces.

Most texts are cut where no piece can cross, before a run of spaces and around bytes that only stand
alone; each distinct stretch of a batch is then solved once. A giant document is split into
chunks instead: every chunk yields the transfer matrix between its boundary states, the matrices of
a document combine to the states on its best path, and each chunk finds its own pieces from
there, in whatever task holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.lattice import (
    BLOCK,
    Vocabulary,
    chunk_marks,
    chunk_matrix,
    route,
    solve,
)
from candela.llm.repeats import _BYTE
from candela.llm.tables import Stage, key_groups
from candela.llm.words import hash_ranges, slices, text_bytes
from candela.sources.landed import landed_table

MODEL = "piece_bpe_32k.model"
CHUNK = 1024 * BLOCK
LONG = 4 * BLOCK


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file (default: ``MODEL`` in the folder ``TOKENIZER_DIR``).

    A unigram model's scores are log-probabilities and stay as they are. A merge model has ranks in
    their place; the piece of rank r gets the log-probability of a Zipf law, -log(r + 2).
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, single = {}, np.full(256, model.unk_id(), np.int64)
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            single[int(model.id_to_piece(i)[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("▁", " ").encode()
            pieces[text] = i, float(model.get_score(i))
    if all(score == int(score) for _, score in pieces.values()):
        pieces = {p: (i, -float(np.log(2 - score))) for p, (i, score) in pieces.items()}
    return Vocabulary(pieces, single)


def _gather(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``rows`` of ``values`` one after another, and where each begins."""
    sizes = at[rows + 1] - at[rows]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(at[rows] - out[:-1], sizes)], out


def _chunks(data: np.ndarray, size: int, width: int) -> list[tuple[np.ndarray, int]]:
    """Chunks of a string, each with up to ``width`` bytes of the next one, and how many those are."""
    ahead = [max(0, min(width, len(data) - lo - size)) for lo in range(0, len(data), size)]
    return [(data[k * size : (k + 1) * size + more], more) for k, more in enumerate(ahead)]


def _long_ids(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Ids of one long string by its chunks, all in this task."""
    chunks = _chunks(data, CHUNK, vocabulary.width)
    states = route([chunk_matrix(vocabulary, *c) for c in chunks])
    return np.concatenate([_chunk_ids(vocabulary, *c, *s) for c, s in zip(chunks, zip(states, states[1:]))])


def _chunk_ids(vocabulary: Vocabulary, data: np.ndarray, ahead: int, entry: int, leave: int) -> np.ndarray:
    starts = np.flatnonzero(chunk_marks(vocabulary, data, ahead, entry, leave))
    ends = np.append(starts[1:], len(data) - ahead + leave)
    return vocabulary.ids(data, starts, ends - starts)


def encode_texts(vocabulary: Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text, and where each text's begin. A text is encoded with a space before it."""
    data, at = text_bytes(column)
    full = at[:-1][at[1:] > at[:-1]]
    data = np.insert(data, full, 32)
    at = at + np.concatenate([[0], np.cumsum(at[1:] > at[:-1])])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    cut = vocabulary.alone[data]
    cut[1:] |= cut[:-1].copy()
    if vocabulary.space_begins:
        space = data == 32
        cut[1:] |= space[1:] & ~space[:-1]
    cut[at[:-1][at[1:] > at[:-1]]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    _, first, kind = np.unique(hash_ranges(data, starts, ends, _BYTE), return_index=True, return_inverse=True)
    long = ends[first] - starts[first] > LONG
    bounds = np.append(starts, len(data))
    short, short_at = _gather(data, bounds, first[~long])
    marks = solve(vocabulary, short, short_at, total=False)[1]
    pieces = np.flatnonzero(marks)
    ids = vocabulary.ids(short, pieces, np.diff(np.append(pieces, len(short))))
    parts, sizes = [ids], np.zeros(len(first), np.int64)
    sizes[~long] = np.diff(np.searchsorted(pieces, short_at))
    for k in np.flatnonzero(long):
        parts.append(_long_ids(vocabulary, data[starts[first[k]] : ends[first[k]]]))
        sizes[k] = len(parts[-1])
    order = np.concatenate([np.flatnonzero(~long), np.flatnonzero(long)])
    place = np.empty(len(first), np.int64)
    place[order] = np.arange(len(first))
    kind_at = np.concatenate([[0], np.cumsum(sizes[order])])
    out, out_at = _gather(np.concatenate(parts), kind_at, place[kind])
    return out, out_at[np.searchsorted(starts, at)]


def _id_lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))


def _encode_giants(giants: DataFrame, vocabulary: Vocabulary, chunk: int, stage: Stage) -> DataFrame:
    width = vocabulary.width

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row in range(len(batch)):
                data = np.append(np.uint8(32), text_bytes(batch.column("text").slice(row, 1))[0])
                for k, (body, ahead) in enumerate(_chunks(data, chunk, width)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).slice(row, 1) for c in ("doc_id", "row")]
                        + [pa.array([k], pa.int32()), pa.array([ahead], pa.int32()), pa.array([body.tobytes()])],
                        ["doc_id", "row", "k", "ahead", "body"],
                    )

    def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                yield one, np.frombuffer(one.column("body")[0].as_py(), np.uint8), one.column("ahead")[0].as_py()

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, data, ahead in chunks_of(batches):
            matrix = chunk_matrix(vocabulary, data, ahead).tobytes()
            yield pa.RecordBatch.from_arrays(
                [one.column("row"), one.column("k"), pa.array([matrix])], ["row", "k", "matrix"]
            )

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in key_groups(batches, "row"):
            parts = text.column("matrix").to_pylist()
            states = np.array(route([np.frombuffer(m).reshape(width, width) for m in parts]), np.int32)
            rows, k = (text.column(c).combine_chunks() for c in ("row", "k"))
            yield pa.RecordBatch.from_arrays(
                [rows, k, pa.array(states[:-1]), pa.array(states[1:])], ["row", "k", "entry", "leave"]
            )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, data, ahead in chunks_of(batches):
            entry, leave = (one.column(c)[0].as_py() for c in ("entry", "leave"))
            ids = _chunk_ids(vocabulary, data, ahead, entry, leave)
            yield pa.RecordBatch.from_arrays(
                [one.column(c) for c in ("doc_id", "row", "k")] + [_id_lists(ids, np.array([0, len(ids)]))],
                ["doc_id", "row", "k", "ids"],
            )

    chunks = stage.keep(
        giants.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            split, "doc_id long, row long, k int, ahead int, body binary"
        ),
        "chunks",
    ).repartition("row", "k")
    states = (
        chunks.mapInArrow(matrices, "row long, k int, matrix binary")
        .repartition("row")
        .sortWithinPartitions("row", "k")
        .mapInArrow(routes, "row long, k int, entry int, leave int")
    )
    parts = chunks.join(states, ["row", "k"]).mapInArrow(pieces, "doc_id long, row long, k int, ids array<int>")
    return (
        parts.groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
        .select("doc_id", F.flatten("parts.ids").alias("ids"))
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text's best spelling; null and empty texts have none.

    Texts of more than ``chunk`` bytes, a multiple of ``BLOCK``, are split over tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    large = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = _id_lists(*encode_texts(vocabulary, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    out = texts.where(~large).mapInArrow(run, "doc_id long, ids array<int>")
    giants = _encode_giants(texts.where(large), vocabulary, chunk, Stage(docs.sparkSession, "subwords"))
    return out.unionByName(giants)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` spell; no ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            lists = lists.fill_null([]) if lists.null_count else lists
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            texts = [vocabulary.decode(ids[i:j])[1:].decode(errors="replace") for i, j in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(
        run, "doc_id long, text string"
    )


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """Each document's ids and the text that they decode to, with the number of ids and digests of both."""
    vocabulary = load_vocabulary()
    encoded = encode(landed_table(spark, root, "documents"), vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            lists = batch.column("ids")
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            own = [ids[i:j] for i, j in zip(at, at[1:])]
            decoded = [vocabulary.decode(x)[1:] for x in own]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    lists,
                    pa.array([x.decode(errors="replace") for x in decoded], pa.string()),
                    pa.array(np.diff(at).astype(np.int64)),
                    pa.array([hashlib.sha256(x.astype("<i4").tobytes()).hexdigest() for x in own]),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded]),
                ],
                ["doc_id", "ids", "text", "n_ids", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(
        digest, "doc_id long, ids array<int>, text string, n_ids long, ids_sha256 string, decoded_sha256 string"
    )


def encode_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document of ``docs``."""
    return encode(docs, load_vocabulary())
