"""Benchmark items inside documents, also with their numbers, names and units exchanged.

Texts become templates: numbers, names and units turn into typed placeholders, other
words into lower case without punctuation. A text with names of several words has a second
form, in which each such name is one placeholder, so that a name may stand for a longer one. Runs of
template words of a document are joined by hash with those of the benchmark. A capital at the start of a sentence and a
unit without its number count as placeholders in one more form, if the same word is one close by. Runs found in one
place of a document are judged together: each value in the item stands for the value that most of its
occurrences have in the document, and runs with other values do not count unless they are verbatim.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from storefront.llm.arrays import slices, texts_as_bytes, windows
from storefront.llm.bits import bit_filter, may_hold
from storefront.llm.staging import saved

#: Words in a window; shorter items are one window, down to the least length.
WINDOW, LEAST_WORDS = 8, 5
#: Words within which a placeholder makes the same word one.
NEAR = 60
#: Words in a name; more capitals in a row are a title.
NAME_WORDS = 4
REMEMBERED = 500_000
UNITS = frozenset(
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams pound pounds lb ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts".split())

WORD, NAME, NUMBER, UNIT = range(4)
_EDGES = re.compile(r"^\W+|\W+$")


class Words(dict):
    """For a written word, its place in arrays of template codes, kinds, values and sentence ends."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.codes, self.kinds, self.values, self.ends = (np.zeros(REMEMBERED, kind) for kind in ("u8", "u1", "u8", "?"))

    def __missing__(self, written: bytes) -> int:
        word = written.decode("utf-8", "replace")
        # Most words are letters only, without edges to trim or digits.
        word = word if word.isalpha() else _EDGES.sub("", word)
        low = word.lower()
        kind = (NUMBER if not word.isalpha() and any(map(str.isdigit, word)) else UNIT if low in UNITS
                else NAME if word[:1].isupper() and not word[1:].isupper() else WORD)
        place = len(self)
        self.values[place] = self.codes[place] = xxh3_64_intdigest(low)
        self.kinds[place], self.ends[place] = kind, written[-1:] in b".!?:"
        self[written] = place
        return place

    def template(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the text's template words, the values behind them, which are placeholders, and each word's kind."""
        codes, values, open_, kinds = [], [], [], []
        words, before = (text or b"").split(), np.array([True])
        number = np.array([False])
        for k in range(0, len(words), REMEMBERED // 2):
            part = words[k : k + REMEMBERED // 2]
            if len(self) + len(part) > REMEMBERED:
                self.forget()
            at = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            kind, end = self.kinds[at], self.ends[at]
            starts = np.concatenate([before, end[:-1]])
            after_number = np.concatenate([number, kind[:-1] == NUMBER])
            # A capital says nothing where a sentence starts, nor does a unit without its number.
            placed = (kind == NUMBER) | (kind == NAME) & ~starts | (kind == UNIT) & after_number
            codes.append(np.where(placed, kind, self.codes[at]))
            values.append(self.values[at])
            open_.append(placed)
            kinds.append(kind)
            before, number = end[-1:], kind[-1:] == NUMBER
        return tuple(np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((codes, "u8"), (values, "u8"), (open_, "?"), (kinds, "u1")))


def _one_name(codes: np.ndarray, values: np.ndarray, placed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The same template with one placeholder for each name of several words; None without such a name."""
    name = placed & (codes == NAME)
    if not (name[1:] & name[:-1]).any():
        return None
    edges = np.flatnonzero(np.diff(np.concatenate([[False], name, [False]])))
    first, length = edges[::2], edges[1::2] - edges[::2]
    keep, values = np.ones(len(codes), bool), values.copy()
    for k in range(1, NAME_WORDS):
        at = first[(length > k) & (length <= NAME_WORDS)]
        values[at] = values[at] * np.uint64(31) + values[at + k]
        keep[at + k] = False
    return codes[keep], values[keep], placed[keep]


def _repeated(codes: np.ndarray, values: np.ndarray, placed: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The same template with names and units as placeholders where the same word is one close by; None if there are none."""
    named = (kinds == NAME) | (kinds == UNIT)
    known = np.flatnonzero(named & placed)
    if not len(known):
        return None
    open_ = np.flatnonzero(named & ~placed)
    open_ = open_[np.isin(values[open_], values[known])]
    if not len(open_):
        return None
    # Sorted by value and place, the nearest placeholder of a value is next to where a word belongs.
    known = known[np.lexsort((known, values[known]))]
    _, number = np.unique(values[np.concatenate([known, open_])], return_inverse=True)
    keys = number[: len(known)] * len(codes) + known
    wanted = number[len(known) :] * len(codes) + open_
    after = np.searchsorted(keys, wanted)
    gaps = [np.abs(keys[np.clip(at, 0, len(keys) - 1)] - wanted) for at in (after - 1, after)]
    same = [number[: len(known)][np.clip(at, 0, len(keys) - 1)] == number[len(known) :] for at in (after - 1, after)]
    found = open_[(gaps[0] <= NEAR) & same[0] | (gaps[1] <= NEAR) & same[1]]
    if not len(found):
        return None
    codes, placed = codes.copy(), placed.copy()
    codes[found], placed[found] = kinds[found], True
    return codes, values, placed


def _forms(words: Words, text: bytes | None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    *template, kinds = words.template(text)
    forms = [tuple(template)]
    if repeated := _repeated(*template, kinds):
        forms.append(repeated)
    return forms + [short for form in forms if (short := _one_name(*form))]


def _runs(form: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """A hash for every run of a template.

    A run of mostly placeholders would fit too much: it counts with its own values instead.
    """
    codes, values, placed = form
    if len(codes) < size:
        return codes[:0]
    slots = np.concatenate([[0], np.cumsum(placed)])
    plain = slots[size:] - slots[:-size] <= size // 2
    return np.where(plain, windows(codes, size), windows(values, size))


_RUNS = "owner long, position long, size int, window long, slots array<long>"
_ITEM_RUNS = f"{_RUNS}, places array<long>, form int, windows int"


def _rows(found: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of runs: owner, position, size, window and its slot values, in order."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = zip(*found, strict=True) if found else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, kind in zip(columns, types, strict=True)], list(names))


def _slots(form: tuple[np.ndarray, np.ndarray, np.ndarray], start: int, size: int) -> list[int]:
    return form[1][start : start + size][form[2][start : start + size]].view(np.int64).tolist()


def _item_runs(items: DataFrame) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in slices(batches):
            found = []
            for item, text in zip(batch.column("item_id").to_pylist(), texts_as_bytes(batch), strict=True):
                for number, form in enumerate(_forms(words, text)):
                    size = min(WINDOW, len(form[0]))
                    if size >= LEAST_WORDS:
                        hashes = _runs(form, size).view(np.int64).tolist()
                        found += [(item, p, size, h, _slots(form, p, size), (p + np.flatnonzero(form[2][p : p + size])).tolist(), number, len(hashes))
                                  for p, h in enumerate(hashes)]
            yield _rows(found, _ITEM_RUNS)

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(runs, _ITEM_RUNS)


def held(runs: list[dict]) -> tuple[int, int]:
    """How many runs of an item a place holds with fitting values, and how many values it replaces.

    Each of ``runs`` has its ``item_position``, the ``places`` of its placeholders in the item, and
    their values in the item (``item_slots``) and in the document (``slots``).
    """
    seen = {x for run in runs for x in zip(run["places"], run["item_slots"], run["slots"], strict=True)}
    places = Counter(value for _, value in {(place, value) for place, value, _ in seen})
    # A value that stands for several, none of them at most of its places, stands for none.
    stands = {(value, other) for (value, other), n in Counter(x[1:] for x in seen).items() if 2 * n > places[value]}
    fitting = [run for run in runs if run["item_slots"] == run["slots"] or stands.issuperset(zip(run["item_slots"], run["slots"], strict=True))]
    replaced = {value for run in fitting for value, other in zip(run["item_slots"], run["slots"], strict=True) if value != other}
    return len({run["item_position"] for run in fitting}), len(replaced)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = [held(runs) for runs in batch.column("runs").to_pylist()]
        shares = [found / all_ for (found, _), all_ in zip(counts, batch.column("windows").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64()), pa.array([-n for _, n in counts], pa.int32())],
            ["doc_id", "item_id", "share", "less"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.3) -> DataFrame:
    """Documents that hold at least ``share`` of an item's windows in one place.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``benchmark`` needs ``item_id``
    (integer) and ``text``; other columns are left out. Returns one row for each document
    and item: ``doc_id, item_id, share`` and ``exchanged``, the number of the item's
    values that the document replaces. Null and empty texts hold nothing; items of
    fewer than five words are too short to tell. Rows that repeat an id are one document.
    """
    items = saved(_item_runs(benchmark))
    # The filter spares the join most windows of clean documents.
    sizes = [row["size"] for row in items.select("size").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(items, "window"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in slices(batches):
            found = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch), strict=True):
                for form in _forms(words, text):
                    for size in sizes:
                        hashes = _runs(form, size)
                        found += [(doc, p, size, int(hashes[p].astype(np.int64)), _slots(form, p, size))
                                  for p in np.flatnonzero(may_hold(bits.value, hashes)).tolist()]
            yield _rows(found, _RUNS)

    inside = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(runs, _RUNS)
    own = items.select(F.col("owner").alias("item_id"), F.col("position").alias("item_position"), "size", "window",
                       F.col("slots").alias("item_slots"), "places", "form", "windows")
    # Places overlap by half: runs that are shifted by up to an item's length against each other share one.
    place = F.floor((F.col("position") - F.col("item_position")) / (F.col("windows") + WINDOW))
    together = (inside.join(own, ["window", "size"])
                .where(F.size("slots") == F.size("item_slots"))
                .select(F.col("owner").alias("doc_id"), "item_id", "form", "windows", F.explode(F.array(place, place - 1)).alias("place"),
                        "item_position", F.struct("item_position", "places", "item_slots", "slots").alias("run"))
                .groupBy("doc_id", "item_id", "form", "windows", "place")
                .agg(F.collect_set("run").alias("runs"), F.size(F.collect_set("item_position")).alias("found"))
                .where(F.col("found") / F.col("windows") >= share))
    return (together.select("doc_id", "item_id", "windows", "runs").mapInArrow(_judge, "doc_id long, item_id long, share double, less int")
            .where(F.col("share") >= share).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("share", "less")).alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.less")).alias("exchanged")))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    return docs.join(find_benchmark_items(docs, benchmark, share).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def find_benchmark_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that the folder's documents hold."""
    return find_benchmark_items(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
