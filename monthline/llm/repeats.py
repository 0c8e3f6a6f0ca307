"""Removal of byte strings that a corpus holds more than once, by prefix-free parsing.

A rolling hash picks trigger strings, and these cut every text into phrases: a
phrase holds all strings of the wanted length that share their least trigger,
so equal strings lie in phrases with the same trigger at the same distance.
Two sorted orders then tell which strings recur:

- that of all phrases, by trigger and content. Neighbours with equal content
  settle every string in them at once, however often a passage recurs, and a
  trigger that occurs once settles its phrase as new.
- that of the suffixes of the dictionary, for triggers that occur in different
  phrases. These lie at the edges of repeated passages.

Both orders sort hashes of the strings, as only equality matters here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from monthline.llm.storage import stored
from monthline.llm.text_arrays import TextSlice, mix, segment_hashes, text_key, text_slices, with_results

#: Low bits of a trigger's sort key, which hold its place; longer texts are searched in stretches of that size.
PLACE_BITS = 28
#: Stands for a missing id.
NO_ID = -(1 << 63)
#: What is known of a phrase: all its strings recur; the same, and it stands for them in the dictionary; nothing yet.
FULL, ENTRY, OPEN = 0, 1, 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


def least_triggers(triggers: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive triggers is; ties go to the first."""
    low, size, places = np.uint64(PLACE_BITS), 1 << PLACE_BITS, []
    for start in range(0, len(triggers) - width + 1, size - width + 1):
        stretch = triggers[start:start + size]
        least = sliding_least(stretch >> low << low | np.arange(len(stretch), dtype=np.uint64), width)
        places.append(start + (least & np.uint64(size - 1)).astype(np.int64))
    return np.concatenate(places)


def parse(part: TextSlice, length: int) -> dict[str, np.ndarray]:
    """The phrases of all rows: how many strings of ``length`` bytes begin in each, from ``start`` on.

    Triggers are half as long as those strings.
    """
    data, ends, width = part.data, part.offsets[1:], length // 2
    if len(data) < length:
        return {n: np.zeros(0, np.int64) for n in ("row", "start", "strings", "trigger", "content")}
    at = np.arange(len(data) - width + 1)
    triggers = segment_hashes(data, at, at + width, 3)
    place = least_triggers(triggers, length - width + 1)
    row = np.repeat(np.arange(part.rows), np.diff(part.offsets))[:len(place)]
    # Strings that would cross into the next row aren't strings of the corpus.
    begin = np.flatnonzero(np.arange(len(place)) + length <= ends[row])
    place, row = place[begin], row[begin]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    strings, begin, row = np.diff(np.append(first, len(begin))), begin[first], row[first]
    content = segment_hashes(data, begin, begin + strings + length - 1, 4)
    return {"row": row, "start": begin - part.offsets[row], "strings": strings,
            "trigger": triggers[place[first]].view(np.int64), "content": content.view(np.int64)}


def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
    """What sorted phrases show of each other; phrases that are new are left out.

    The first and last trigger of a batch may go on beyond it, so its phrases
    stay open or stand in the dictionary.
    """
    trigger, content = batch["trigger"].to_numpy(), batch["content"].to_numpy()
    new_trigger = np.diff(trigger, prepend=~trigger[:1]) != 0
    new = new_trigger | (np.diff(content, prepend=~content[:1]) != 0)
    phrase, group = np.cumsum(new) - 1, np.cumsum(new_trigger) - 1
    copies, different = np.bincount(phrase)[phrase], np.bincount(group, new)[group]
    border = (group == 0) | (group == group[-1])
    kind = np.where(copies == 1, OPEN, np.where(new & (border | (different > 1)), ENTRY, FULL))
    known = (copies > 1) | (different > 1) | border
    columns = [batch[c] for c in ("id", "text_key", "start", "strings")] + [pa.array(kind.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["id", "text_key", "start", "strings", "kind"]).filter(pa.array(known))


def phrases_with_partner(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``text_key`` and ``phrases`` of each document with a phrase that may recur."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = parse(part, length)
                rows = pa.array(part.first + found["row"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["text_key"].take(rows), *(pa.array(found[c].astype(np.int32)) for c in ("start", "strings")),
                     *(pa.array(found[c].astype(np.int64)) for c in ("trigger", "content"))],
                    ["id", "text_key", "start", "strings", "trigger", "content"])

    order = ["trigger", "content", "id", "text_key", "start"]
    parsed = docs.mapInArrow(cut, "id long, text_key int, start int, strings int, trigger long, content long")
    settled = parsed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: (settle(b) for b in batches if b.num_rows), "id long, text_key int, start int, strings int, kind int")
    return settled.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "strings", "kind")).alias("phrases"))


def dictionary_suffixes(marked: DataFrame, length: int) -> DataFrame:
    """A hash of each string in phrases that are open or stand in the dictionary, with its place.

    Strings that recur within a batch are ``sure``; only one of them keeps its
    hash, so a string found everywhere is sorted once for each batch.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["phrases"].is_valid())
            phrases, lists = batch["phrases"].flatten(), batch["phrases"].value_lengths().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(batch.num_rows), lists.astype(np.int64))
            start, strings, kind = (phrases.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            found = []
            for part in text_slices(batch["text"]):
                mine = np.flatnonzero((kind != FULL) & (owner >= part.first) & (owner < part.first + part.rows))
                size = strings[mine].astype(np.int64)
                row = np.repeat(owner[mine], size)
                place = np.repeat(start[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
                begin = part.offsets[row - part.first] + place
                found.append((segment_hashes(part.data, begin, begin + length, 5), row, place))
            if not found:
                continue
            hashes, row, place = map(np.concatenate, zip(*found))
            order = np.argsort(hashes, kind="stable")
            hashes, row, place = hashes[order], row[order], place[order]
            again = np.diff(hashes, prepend=~hashes[:1]) == 0
            sure = again | np.append(again[1:], False)
            hashes = np.where(again, mix(hashes + np.arange(len(hashes), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)), hashes)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(sure), batch["id"].take(rows),
                                              batch["text_key"].take(rows), pa.array(place.astype(np.int32))],
                                             ["suffix", "sure", "id", "text_key", "place"])

    return marked.mapInArrow(
        work, "suffix long, sure boolean, id long, text_key int, place int")


def repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of strings that are sure to recur or have an equal neighbour, from sorted suffixes."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last suffix waits for its neighbour in the next batch.
        table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        suffix = table["suffix"].to_numpy()
        same = np.diff(suffix) == 0
        keep = table["sure"].to_numpy() | np.append(same, False) | np.insert(same, 0, False)
        yield from table.select(["id", "text_key", "place"]).filter(pa.array(np.append(keep[:-1], False))).to_batches()
        held = table.slice(len(table) - 1).set_column(1, "sure", pa.array([bool(keep[-1])])).to_batches()[0]
    if held is not None and held["sure"][0].as_py():
        yield held.select(["id", "text_key", "place"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that begin anywhere else too.

    Returns ``doc_id``, ``kept`` (bytes, as a cut may fall within a character),
    ``n_bytes`` before, ``n_removed`` and ``n_spans`` (separate stretches
    removed). All copies go, the first one too. Null texts count as empty.
    """
    spark = docs.sparkSession
    # All steps read the same columns, so that the texts are shuffled once.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.shiftright(text_key(), 32).cast("int").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = stored(phrases_with_partner(texts, length), "repeated-phrases")
    marked = texts.join(phrases, ["id", "text_key"], "left")
    suffixes = dictionary_suffixes(marked, length)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = suffixes.repartition(parts, "suffix").sortWithinPartitions("suffix").mapInArrow(
        repeated_suffixes, "id long, text_key int, place int")
    places = places.groupBy("id", "text_key").agg(F.collect_set("place").alias("places"))

    def cut(batch: pa.RecordBatch) -> list:
        kept, sizes, removed, spans = [], [], [], []
        lists = [batch[c].to_pylist() for c in ("phrases", "places")]
        for text, found, single in zip(batch["text"], *lists):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for p in found or ():
                if p["kind"] != OPEN:
                    change[p["start"]] += 1
                    change[p["start"] + p["strings"] + length - 1] -= 1
            if single:
                np.add.at(change, single, 1)
                np.add.at(change, np.array(single) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
        return [pa.array(kept, pa.binary()), sizes, removed, spans]

    fields = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    cuts = with_results(marked.join(places, ["id", "text_key"], "left"), cut, fields, ("id",))
    return cuts.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), *(f.name for f in fields))
