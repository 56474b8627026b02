"""Remove passages that an earlier document already has.

A byte goes if it lies in a string of `length` bytes that also starts in a
document with a smaller id. To bring equal strings together without comparing
all documents, every string is filed under its smallest hashed run of 24 bytes:
equal strings have equal ones. Neighbouring strings mostly share it, so they
are handled as one piece of text.

First only numbers meet: for each run, the checksums of its pieces and the first
document of each. A piece that an earlier document has too goes as a whole. Of
runs that different pieces share, one copy of each piece is sent on, and a run-length compressed
Burrows-Wheeler index over them tells for each string the first document that
has it. Runs with very many different pieces, such as a footer below changing
text, are dealt out by string instead, so that no task holds all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import chunks, flat_utf8, mix, tidy
from souk.llm.mapped import MappedTable, write_mapped
from souk.llm.packed import Arrays, exchange
from souk.llm.run_index import RunIndex
from souk.llm.stored import stored

RUN = 24
INDEX_BYTES = 1 << 20
RANGE_BYTES = 2 << 20  # text whose runs one range of the first exchange holds
RANGES = 4096  # beyond so many, ranges grow up to 16 times first, since every task sends rows to each
HOT_PIECES = 50_000  # different pieces of a run that one task may hold
WHOLE, INDEXED, HOT = range(3)  # a run has one piece, several, or very many
FACTOR = 0x9E3779B97F4A7C15
PIECE = "run long, doc long, text_key long, start long, stop long, piece binary"


def rolling_runs(data: np.ndarray) -> np.ndarray:
    """A number for each run of 24 bytes."""
    eight, factor = data.astype(np.uint64) + np.uint64(1), FACTOR
    for width in (1, 2, 4):
        eight = eight[:-width] * np.uint64(factor) + eight[width:]
        factor = factor * factor % (1 << 64)
    sixteen = eight[:-8] * np.uint64(factor) + eight[8:]
    return mix(sixteen[:-8] * np.uint64(factor) + eight[16:])


def checksums(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for the text of each stretch, made from the runs of 24 bytes that cover it; stretches are at least as long."""
    out, last = mix((ends - starts).astype(np.uint64)), ends - RUN
    left, at = np.arange(len(starts)), starts
    while len(left):
        out[left] = mix(out[left] * np.uint64(FACTOR) + runs[np.minimum(at, last[left])])
        more = at < last[left]
        left, at = left[more], at[more] + RUN
    return out


def pieces(runs: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run, text number, start and end of each stretch of text whose strings have the same smallest run."""
    least, width, wanted = runs, 1, length - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.arange(len(least)) + length <= offsets[1:][owner]
    fresh = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])) & whole
    starts = np.flatnonzero(fresh)
    ends = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole)  # the next string opens another piece, or is none
    return mix(least[starts]), owner[starts], starts, ends + length  # the smallest of many are small, and ranges of keys need even ones


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before it."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return changed


def shared_pieces(docs: DataFrame, length: int, hot_pieces: int) -> MappedTable:
    """(key, first, kind) of the pieces whose run occurs in several documents: the first document of each and how to treat it.

    The key of a run with more than `hot_pieces` pieces is the run itself.
    """
    def produce(batch: pa.RecordBatch) -> Iterator[Arrays]:
        for part in chunks(batch, "text"):
            data, offsets = flat_utf8(part.column("text"))
            if len(data) >= length:
                runs = rolling_runs(data)
                run, owner, starts, ends = pieces(runs, offsets, length)
                yield run, checksums(runs, starts, ends) >> np.uint64(16), _numbers(part, "doc")[owner], np.zeros(len(run), np.uint8)

    def first_of_each(rows: Arrays) -> Arrays:
        """One row per run and piece. Rows of hot runs shrink to a mark."""
        run, text, doc, several = rows
        order = np.argsort(run)
        heads = _heads(run[order])
        places = np.flatnonzero(~(heads & np.append(heads[1:], True)[:len(run)]))  # only rows of the same run need more than that
        tied = order[places]
        order[places] = tied[np.lexsort((doc[tied], text[tied], run[tied]))]
        run, text, doc, several = (column[order] for column in (run, text, doc, several))
        new = np.flatnonzero(_heads(run, text))
        if len(new) == 0:
            return run, text, doc, several
        last = np.append(new[1:], len(run)) - 1
        several = np.maximum(np.maximum.reduceat(several, new), doc[last] != doc[new])  # the piece itself occurs in several documents
        run, text, doc = run[new], text[new], doc[new]
        heads = np.flatnonzero(_heads(run))
        kinds = np.diff(np.append(heads, len(run)))
        hot = (kinds > hot_pieces) | (np.maximum.reduceat(several, heads) == HOT)
        several[heads[hot]] = HOT
        kept = ~np.repeat(hot, kinds)
        kept[heads] = True
        return run[kept], text[kept], doc[kept], several[kept].astype(np.uint8)

    def finish(rows: Arrays) -> pa.RecordBatch:
        run, text, doc, several = rows
        heads = np.flatnonzero(_heads(run))
        times = np.diff(np.append(heads, len(run)))
        if len(run):
            shared = np.maximum.reduceat(several, heads) | (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads))
            kept = np.repeat(shared > 0, times)
        else:
            kept = np.zeros(0, bool)
        kind = np.where(several == HOT, HOT, np.where(np.repeat(times, times) > 1, INDEXED, WHOLE)).astype(np.int8)
        key = np.where(kind == HOT, run, piece_keys(run, text))
        return pa.RecordBatch.from_arrays([pa.array(key[kept].view(np.int64)), pa.array(doc[kept]), pa.array(kind[kept])], names=["key", "first", "kind"])

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(min(size // RANGE_BYTES, RANGES), size // (16 * RANGE_BYTES), 1)
    found = exchange(docs.select("doc", "text"), produce, [np.uint64, np.uint64, np.int64, np.uint8], first_of_each, finish,
                     "key long, first long, kind byte", ranges)
    return write_mapped(stored(found))


def piece_keys(run: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(run * np.uint64(FACTOR) + text)


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    edges = np.append(0, np.cumsum(lengths))
    letters = data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters)])


def earlier_spans(docs: DataFrame, length: int, hot_pieces: int) -> DataFrame:
    """(doc, text_key, start, stop): bytes of (doc, text_key, text) that a document with a smaller id has too."""
    shared = shared_pieces(docs, length, hot_pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat_utf8(part.column("text"))
                if len(data) < length:
                    continue
                runs = rolling_runs(data)
                run, owner, starts, ends = pieces(runs, offsets, length)
                doc, key = _numbers(part, "doc"), _numbers(part, "text_key")

                def rows(run: np.ndarray, owner: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: pa.Array | None) -> pa.RecordBatch:
                    columns = (run.view(np.int64), doc[owner], key[owner], starts - offsets[owner], ends - offsets[owner])
                    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(run), pa.binary()) if text is None else text],
                                                      names=["run", "doc", "text_key", "start", "stop", "piece"])

                at, (first, kind) = shared.find(piece_keys(run, checksums(runs, starts, ends) >> np.uint64(16)).view(np.int64))
                gone = np.sort(at[first < doc[owner[at]]])  # an earlier document has all of these pieces
                if len(gone):
                    fresh = np.append(True, (owner[gone[1:]] != owner[gone[:-1]]) | (starts[gone[1:]] > ends[gone[:-1]]))
                    opens, closes = gone[fresh], gone[np.append(fresh[1:], True)]
                    yield rows(run[opens], owner[opens], starts[opens], ends[closes], None)
                own = at[(first == doc[owner[at]]) & (kind == INDEXED)]
                yield rows(run[own], owner[own], starts[own], ends[own], _binary(data, starts[own], ends[own]))
                hot = shared.find(run.view(np.int64))[0]
                strings = ends[hot] - starts[hot] - length + 1
                begins = np.repeat(starts[hot] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
                if len(begins):
                    yield rows(checksums(runs, begins, begins + length), np.repeat(owner[hot], strings), begins, begins + length,
                               _binary(data, begins, begins + length))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: pa.Table) -> pa.RecordBatch:
            doc, key, start = (rows.column(c).to_numpy() for c in ("doc", "text_key", "start"))
            coded = rows.column("piece").combine_chunks().dictionary_encode()
            texts, text = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            first = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(first, text, doc)
            patterns = [t.replace(b"\0", b"\xff") for t in texts]  # UTF-8 has no such byte
            strings = np.array([len(t) for t in texts], np.int64) - length + 1
            owners = np.concatenate([found[:n] for found, n in zip(RunIndex(patterns, first, length).stream(), strings)])
            offsets = np.cumsum(strings) - strings
            # every string of every row, and the stretches of those that an earlier document has
            sizes = strings[text]
            begins = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(text)), sizes)
            at = np.arange(len(row)) - begins[row]
            owner = owners[offsets[text][row] + at]
            gone = (owner >= 0) & (owner < doc[row])
            opens = np.flatnonzero(gone & ((at == 0) | ~np.append(False, gone[:-1])))
            closes = np.flatnonzero(gone & ((at == sizes[row] - 1) | ~np.append(gone[1:], False)))
            its = row[opens]
            columns = (doc[its], key[its], start[its] + at[opens], start[its] + at[closes] + length)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        names = ["doc", "text_key", "start", "stop"]
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            known = pc.is_null(table.column("piece"))
            yield from table.filter(known).select(names).to_batches()
            held.append(table.filter(pc.invert(known)))
            size += held[-1].nbytes
            if size > INDEX_BYTES:  # search what is complete; the last run may go on
                table = pa.concat_tables(held)
                runs = table.column("run").to_numpy()
                cut_at = int(np.searchsorted(runs, runs[-1])) if len(runs) else 0
                if cut_at:
                    yield spans(table.slice(0, cut_at))
                    held = [table.slice(cut_at)]
                    size = held[0].nbytes * (len(runs) - cut_at) // max(1, len(runs))
        if held and (table := pa.concat_tables(held)).num_rows:
            yield spans(table)

    return (docs.mapInArrow(tidy(cut), PIECE).repartition("run").sortWithinPartitions("run")
            .mapInArrow(tidy(search), "doc long, text_key long, start long, stop long"))


def remove_repeated_passages(docs: DataFrame, *, length: int = 50, hot_pieces: int = HOT_PIECES, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per document; kept is the text that is left, as bytes.

    All strings are judged on the texts as given. Null texts are empty. Rows with
    equal ids do not affect each other, and rows without an id stay whole. One task
    needs some thirty times the size of the longest text in memory. Other columns are not returned.
    `hot_pieces` bounds what one task holds of a run; it changes no result.
    """
    if length < RUN:
        raise ValueError(f"passages are at least {RUN} bytes long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = earlier_spans(keyed.where("doc is not null"), length, hot_pieces)
    spans = write_mapped(stored(found.select(F.xxhash64("doc", "text_key").alias("key"), "start", "stop")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat_utf8(part.column("text"))
                owner, (start, stop) = spans.find(_numbers(part, "key"))
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, start + offsets[owner], 1)
                np.add.at(edges, stop + offsets[owner], -1)
                gone = np.cumsum(edges[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                heads = offsets[:-1][offsets[1:] > offsets[:-1]]
                opens[heads] = gone[heads]
                removed, n_spans = (np.diff(np.append(0, np.cumsum(marks))[offsets]) for marks in (gone, opens))
                left = data[~gone].tobytes()
                ends = (offsets - np.append(0, np.cumsum(gone))[offsets]).tolist()
                kept = [left[a:b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(n_spans),
                     pa.array([hashlib.sha256(text).hexdigest() for text in kept], pa.string()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (keyed.select("doc", F.xxhash64("doc", "text_key").alias("key"), "text")
            .mapInArrow(tidy(apply), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
