"""Benchmark questions that leaked into documents, also with other numbers or names.

Texts are read as templates: numbers, units after a number and names inside a sentence
become typed placeholders. Windows of template words are joined with those of the
benchmark by hash; windows that are mostly placeholders must match in their original words.
Where windows match in a row, each value of the question must have become one value in the
document; windows in which it became another one do not count. A window that several
questions share, such as one of a common instruction, weighs one over their number.

Most windows of a document occur in no question. A bitmap of the question hashes, bounded in
size, drops nearly all of them before any row is shuffled. A text and a question are compared
only if they share one of the question's rarest windows: the others weigh too little to make
a leak on their own, so common instructions bring no pairs and no leak is lost.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.text_blocks import FOLDED_TERMS, Block, mix, ngrams, runs, stretch_hash, text_blocks, within
from rillet.operators.broadcast import broadcast_if_small
from rillet.sources.shared_tables import SharedTables

WINDOW = 8
#: Windows with fewer plain words say too little as templates. They count word for word, from LEAST_EXACT words on.
LEAST_PLAIN = 4
LEAST_EXACT = 5
#: Share of a question's windows by weight that a document must hold, or how many in a row of a long one.
COVERAGE = 0.3
ENOUGH_IN_A_ROW = 40
#: Bits of the bitmap for each window of the benchmark, and at most (16 MB). A fuller bitmap only drops fewer windows.
BITS_A_WINDOW, MOST_BITS = 1024, 1 << 27

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw mw v a j kj cal kcal "
    "usd eur gbp percent dollars dollar cents cent euros euro pounds pound seconds second minutes minute hours hour days day weeks week "
    "months month years year meters meter metres metre kilometers kilometer kilometres kilometre miles mile feet foot inches inch yards yard "
    "grams gram kilograms kilogram tons ton liters liter litres litre degrees degree"
).split()

_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_LETTER = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
_POINT = np.isin(np.arange(256), list(b".,"))
_CAPITAL = np.array([65 <= b < 91 for b in range(256)])
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\n\"|"))
_NUMBER, _UNIT, _NAME = mix(np.arange(1, 4, dtype=np.uint64))


@dataclass
class Template:
    """Words of a block: template hash, hash of the word itself, and where each text's words begin."""

    words: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, whether each counts, and whether it is one of original words."""
        hashes = ngrams(self.words, tuple(range(size)))
        _, inside = within(self.offsets, size)
        if not len(inside):
            return hashes, inside, inside
        plain = np.concatenate([[0], np.cumsum(self.plain())])
        exact = plain[size:] - plain[:-size] < min(size, LEAST_PLAIN)
        hashes = np.where(exact, mix(ngrams(self.values, tuple(range(size)))), hashes)
        return hashes, inside & (~exact | (size >= LEAST_EXACT)), exact

    def plain(self) -> np.ndarray:
        return (self.words != _NUMBER) & (self.words != _UNIT) & (self.words != _NAME)


def _unit_hashes() -> np.ndarray:
    block = next(text_blocks(pa.array(UNITS)))
    return np.sort(stretch_hash(block.running_hash(FOLDED_TERMS), block.offsets[:-1], block.offsets[1:]))


_UNITS = _unit_hashes()


def template(block: Block) -> Template:
    """Words and numbers of a block, the typed ones replaced by placeholders."""
    data = block.data
    digit = _DIGIT[data]
    number = digit.copy()
    if len(data) > 2:
        number[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    spans = [runs(number, block.offsets), runs(_LETTER[data], block.offsets)]
    starts, ends = (np.concatenate([s[i] for s in spans]) for i in (0, 1))
    order = np.argsort(starts, kind="stable")
    starts, ends, is_number = starts[order], ends[order], (np.arange(len(starts)) < len(spans[0][0]))[order]
    values = stretch_hash(block.running_hash(FOLDED_TERMS), starts, ends)
    offsets = np.searchsorted(starts, block.offsets)
    words = values.copy()
    if len(words):
        first = np.zeros(len(words) + 1, bool)
        first[offsets] = True
        stops = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
        before = np.concatenate([[0], ends[:-1]])
        words[_CAPITAL[data[starts]] & ~first[:-1] & (stops[starts] == stops[before])] = _NAME
        after_number = np.concatenate([[False], is_number[:-1]]) & ~first[:-1]
        at = np.flatnonzero(after_number & ~is_number)
        words[at[_UNITS[np.minimum(np.searchsorted(_UNITS, values[at]), len(_UNITS) - 1)] == values[at]]] = _UNIT
        words[is_number] = _NUMBER
    return Template(words, values, offsets)


@dataclass
class HashBitmap:
    """Which leading bits occur among some hashes; has no false negatives."""

    bits: int
    data: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> HashBitmap:
        """The bitmap of column ``hash``, put together by Spark from pieces of 4 KB."""
        bits = min(MOST_BITS, max(1 << 15, windows.count() * BITS_A_WINDOW)).bit_length() - 1
        # Spark numbers the bits of its bitmaps from one.
        place = F.shiftrightunsigned("hash", 64 - bits) + 1
        pieces = windows.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("data"))
        data = np.zeros((1 << bits >> 15, 1 << 12), np.uint8)
        for piece, found in pieces.collect():
            data[piece - 1] = np.frombuffer(found, np.uint8)
        return cls(bits, data.reshape(-1))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.bits)
        return (self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


_WINDOWS = pa.struct([("hash", pa.int64()), ("size", pa.int32()), ("place", pa.int32()), ("exact", pa.bool_()), ("spots", pa.list_(pa.int32())), ("held", pa.list_(pa.int64()))])


def _block_windows(words: Template, sizes: list[int], known: HashBitmap | None) -> pa.Array:
    """The windows of each text; without ``known`` only those of its own size, ``WINDOW`` or its number of words."""
    starts, lengths, found = words.offsets[:-1], np.diff(words.offsets), []
    for size in sizes:
        hashes, counts, exact = words.windows(size)
        text, _ = within(words.offsets, size)
        wanted = known.may_hold(hashes) if known else np.minimum(lengths, WINDOW)[text] == size
        at = np.flatnonzero(counts & wanted)
        found.append((text[at], at, hashes[at], exact[at], np.full(len(at), size)))
    text, at, hashes, exact, size = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    text, at, hashes, exact, size = (x[order] for x in (text, at, hashes, exact, size))
    typed = np.flatnonzero(~words.plain())
    first, last = np.searchsorted(typed, at), np.searchsorted(typed, at + size)
    ends = np.concatenate([[0], np.cumsum(last - first)])
    slots = typed[np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)]
    ends = pa.array(ends, pa.int32())
    columns = [
        pa.array(hashes.view(np.int64)),
        pa.array(size.astype(np.int32)),
        pa.array((at - starts[text]).astype(np.int32)),
        pa.array(exact.astype(bool)),
        pa.ListArray.from_arrays(ends, pa.array((slots - np.repeat(at, last - first)).astype(np.int32))),
        pa.ListArray.from_arrays(ends, pa.array(words.values[slots].view(np.int64))),
    ]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(lengths) + 1)), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_WINDOWS)))


def _windows(sizes: list[int], known: HashBitmap | None = None):
    """A function that lists the windows of a text, with what their placeholders held. Not deterministic to Spark, which would else run it once more for a filter."""

    def find(column: pa.Array) -> pa.Array:
        blocks = [_block_windows(template(block), sizes, known) for block in text_blocks(column)]
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(_WINDOWS))

    return F.arrow_udf(find, "array<struct<hash:long,size:int,place:int,exact:boolean,spots:array<int>,held:array<long>>>").asNondeterministic()


def _match(windows: list[Row], total: float, plain_total: float, most: float) -> tuple[float, bool] | None:
    """The share of an item that a text holds, if it is enough, from all their common windows."""
    covered, changed, longest = {}, False, 0.0
    for _, aligned in groupby(sorted(windows, key=lambda w: (w.shift, w.place)), key=lambda w: w.shift):
        aligned = list(aligned)
        pairs = {w.place + spot: (old, new) for w in aligned for spot, old, new in zip(w.spots, w.old, w.new)}
        became = {a: b for (a, b), _ in sorted(Counter(pairs.values()).items(), key=lambda x: (x[0][0] == x[0][1], x[1]))}
        row, last = 0.0, None
        for w in aligned:
            if all(became[a] == b for a, b in zip(w.old, w.new)):
                covered[w.place] = w
                row, last = w.weight / most + (row if last == w.place - 1 else 0), w.place
                longest = max(longest, row)
                changed |= w.old != w.new
    share = sum(w.weight for w in covered.values()) / total
    if plain_total:
        share = max(share, sum(w.weight for w in covered.values() if not w.exact) / plain_total)
    return (min(share, 1.0), changed) if share >= COVERAGE or longest >= ENOUGH_IN_A_ROW else None


def _weighed(windows: DataFrame) -> DataFrame:
    """Adds to windows of items their weight, the item's totals, and whether a leak can do without this and all commoner windows."""
    sharing = windows.groupBy("hash").agg(F.count_distinct("item").alias("sharing"))
    item = Window.partitionBy("item")
    so_far = item.orderBy("weight", "place").rowsBetween(Window.unboundedPreceding, 0)
    plain = F.when(F.col("exact"), 0.0).otherwise(F.col("weight"))
    below = lambda value, limit: value < limit * (1 - 1e-9)
    spare = below(F.sum("weight").over(so_far), COVERAGE * F.col("total")) & below(F.sum("weight").over(so_far), ENOUGH_IN_A_ROW * F.col("most"))
    return (
        windows.join(sharing, "hash")
        .withColumn("weight", 1 / F.col("sharing"))
        .withColumns({"total": F.sum("weight").over(item), "plain_total": F.sum(plain).over(item), "most": F.max("weight").over(item)})
        .withColumn("spare", spare & ((F.col("plain_total") == 0) | below(F.sum(plain).over(so_far), COVERAGE * F.col("plain_total"))))
        .drop("sharing")
    )


def text_digest(text: Column | str) -> Column:
    """What names a text in the result of ``leaked_items``."""
    return F.md5(text)


def leaked_items(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that each distinct ``text`` of ``texts`` holds.

    One row for each text and item: the text's ``digest`` (see ``text_digest``), ``item_id``,
    the ``share`` of the item's windows found, and whether its numbers, units or names were
    ``changed``. Null and empty texts hold none; other columns are ignored. Items without an
    id or with fewer than ``LEAST_PLAIN`` words cannot be found, nor those with fewer than
    ``LEAST_EXACT`` words of which some are numbers, units or names. Repeated items count once.
    """
    tables = SharedTables(texts.sparkSession, "benchmark-leaks")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    numbered = items.select("item_id", F.monotonically_increasing_id().alias("item"), _windows(list(range(LEAST_PLAIN, WINDOW + 1)))("text").alias("windows"))
    listed = tables.write(numbered.select("item_id", "item", F.inline("windows")), "item-windows")
    asked = tables.write(_weighed(listed), "weighed-windows")
    sizes = sorted(r[0] for r in listed.select("size").distinct().collect()) or [WINDOW]

    found = texts.select(text_digest("text").alias("digest"), _windows(sizes, HashBitmap.of(listed))("text").alias("windows")).where(F.size("windows") > 0)
    kept = F.transform("windows", lambda w: F.struct(w.hash, w.place.alias("at"), w.held.alias("new")))
    held = tables.write(found.select("digest", kept.alias("windows")).dropDuplicates(["digest"]), "text-windows").select("digest", F.inline("windows"))

    telling, _ = broadcast_if_small(asked.where("not spare").select("hash", "item").distinct())
    pairs = tables.write(held.select("digest", "hash").join(telling, "hash").select("digest", "item").distinct(), "pairs")
    shared = pairs.join(asked, "item").join(held, ["digest", "hash"])
    window = F.struct((F.col("at") - F.col("place")).alias("shift"), "place", "weight", "exact", "spots", F.col("held").alias("old"), "new")
    matched = shared.groupBy("digest", "item", "item_id", "total", "plain_total", "most").agg(F.collect_list(window).alias("windows"))
    match = F.udf(_match, "share double, changed boolean", useArrow=False).asNondeterministic()
    leaks = matched.select("digest", "item_id", match("windows", "total", "plain_total", "most").alias("leak")).where("leak is not null")
    return tables.write(leaks.select("digest", "item_id", "leak.*"), "leaks")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the ``documents`` that holds a ``benchmark`` item, with that item; clean documents have no row."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    leaks, _ = broadcast_if_small(leaked_items(documents, benchmark))
    return documents.select("doc_id", text_digest("text").alias("digest")).join(leaks, "digest").drop("digest")
