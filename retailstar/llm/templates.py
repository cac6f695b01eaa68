"""Benchmark questions leaked into documents, re-parameterised ones included.

Texts are compared as templates: numbers, names and units become typed slots,
so a question asked again with other values keeps its template.  Windows of
template words are looked up in a hash index of all benchmark windows.  Where
most windows of an item line up in a document word for word, it is a copy.
Where they do so only as templates, the slots must agree too: each name and
unit of the item has to turn into one other throughout.  Numbers may change
freely from place to place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.near_duplicates import MIXERS, _mix
from retailstar.llm.text import documents
from retailstar.sources.tables import read_table

UNITS = ("mm cm m km in ft mi g kg mg lb oz t l ml s sec min h hr ms day days week weeks month months year years hour "
         "hours minute minutes second seconds meter meters metre metres mile miles gram grams litre litres liter liters "
         "dollar dollars euro euros cent cents percent usd eur").split()
# Units that are also ordinary words count only after a number.
AFTER_NUMBER = "m in g t l s h second seconds".split()
NUMBERS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
           "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million").split()
# Words that open a sentence without being a name.
OPENERS = ("a after all an and any are as at because before both but by can could did do does during each every find first for "
           "from given had has have he her here his how i if in into is it its last let many more most my next no not now of on "
           "once only or our over she should so some suppose that the their then there these they this those to today together "
           "under until was we were what when where which while who whose why will with would yesterday you your").split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_KEPT = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint64)
_STOP = np.isin(_BYTES, list(b".!?:\n"))


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The words of a text as hashed values and as template words.

    Case and ASCII punctuation do not count.  A name is a capitalised word
    inside a sentence, a unit one of ``UNITS`` after a number.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    kept = np.flatnonzero(_KEPT[data])
    if not len(kept):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    blank = _SPACE[data]
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    word = np.searchsorted(begins, kept, "right") - 1
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sizes = np.diff(first, append=len(kept))
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    values = _mix(np.add.reduceat(_LOWER[data[kept]] * _mix((np.arange(sizes.max()) + 1).astype(np.uint64) * MIXERS[0])[place], first))
    initial = data[kept[first]]
    # A word opens a sentence after a stop or at the start of a line.
    start = begins[word[first]]
    opens = (start < 2) | _STOP[data[np.maximum(start - 1, 0)]] | _STOP[data[np.maximum(start - 2, 0)]]
    words, kinds = _listed_words()
    at = np.minimum(np.searchsorted(words, values), len(words) - 1)
    kind = np.where(words[at] == values, kinds[at], 0)
    number = _DIGIT[initial] | (kind == IS_NUMBER)
    after_number = np.concatenate([[False], number[:-1]])
    # At the start of a sentence, a name is what also has a capital inside one,
    # or is no common opening word.
    name = _UPPER[initial] & ~opens
    first = np.flatnonzero(_UPPER[initial] & opens)
    name[first] = (kind[first] != IS_OPENER) | np.isin(values[first], values[name])
    slots = np.where(name, NAME, values)
    slots = np.where((kind == IS_UNIT) | (kind == IS_LATE_UNIT) & after_number, UNIT, slots)
    return values, np.where(number, NUMBER, slots)


IS_UNIT, IS_LATE_UNIT, IS_NUMBER, IS_OPENER = range(1, 5)
_listed: list[np.ndarray] = []


def _listed_words() -> list[np.ndarray]:
    """The hashes of all listed words in order, and what each is."""
    if not _listed:
        kinds = (dict.fromkeys(OPENERS, IS_OPENER) | dict.fromkeys(NUMBERS, IS_NUMBER) | dict.fromkeys(UNITS, IS_UNIT)
                 | dict.fromkeys(AFTER_NUMBER, IS_LATE_UNIT))
        _listed.extend([np.zeros(1, np.uint64), np.zeros(1, int)])
        hashes = np.concatenate([template(word)[0] for word in kinds])
        order = np.argsort(hashes)
        _listed[:] = hashes[order], np.array(list(kinds.values()))[order]
    return _listed


def windows(values: np.ndarray, slots: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window's place and hash, by its values and again as a template.

    Windows with fewer than two plain words say too little as templates.
    """
    n = min(n_words, len(values))
    if not n:
        return np.empty(0, int), values
    count, hashes = len(values) - n + 1, []
    for words in (values, slots):
        out = np.full(count, n, np.uint64)
        for k in range(n):
            out = _mix(out + words[k:count + k] * MIXERS[k])
        hashes.append(out)
    telling = np.flatnonzero((hashes[0] != hashes[1]) & (np.convolve(slots > UNIT, np.ones(n, int), "valid") >= 2))
    return np.concatenate([np.arange(count), telling]), np.concatenate([hashes[0], hashes[1][telling]])


class Index:
    """All windows of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], n_words: int, share: float):
        self.n_words, self.share = n_words, share
        self.ids = [i for i, _ in items]
        self.texts = [template(t) for _, t in items]
        found = [windows(v, s, n_words) for v, s in self.texts]
        self.sizes = np.array([p.max(initial=-1) + 1 for p, _ in found], int)
        # As a template, an item has no more windows than those without slots
        # and the telling ones; at least half must be of these.
        plain = [n - np.count_nonzero(np.convolve(s <= UNIT, np.ones(min(n_words, len(s)), int), "valid")) if n else 0
                 for n, (_, s) in zip(self.sizes, self.texts)]
        self.findable = np.array([max(n / 2, n_plain + len(p) - n) for n, n_plain, (p, _) in zip(self.sizes, plain, found)])
        # An item shorter than a window is one window of its own length.
        self.lengths = sorted({min(n_words, len(v)) for v, _ in self.texts} - {0})
        flat = np.concatenate([*(h for _, h in found), np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.item = np.repeat(np.arange(len(items)), [len(p) for p, _ in found])[order]
        self.place = np.concatenate([*(p for p, _ in found), np.empty(0, int)])[order]
        # An item's windows by value come before those as templates.
        self.literal = np.concatenate([*(np.arange(len(p)) < n for (p, _), n in zip(found, self.sizes)), np.empty(0, bool)])[order]

    def leaks(self, text: str | None) -> list[tuple[int, float, bool]]:
        """(item id, share of its windows found, whether values changed)."""
        values, slots = template(text)
        cut = [windows(values, slots, n) for n in self.lengths if n <= len(values)]
        if not cut:
            return []
        start, found = (np.concatenate(c) for c in zip(*cut))
        low = np.searchsorted(self.hashes, found, "left")
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == found)
        if not len(hit):
            return []
        count = np.searchsorted(self.hashes, found[hit], "right") - low[hit]
        at = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
        shift, item, place = np.repeat(start[hit], count) - self.place[at], self.item[at], self.place[at]
        literal = self.literal[at]
        out = []
        enough = np.bincount(item, minlength=len(self.ids)) >= self.share * self.findable
        for i in np.unique(item[enough[item]]):
            mine = item == i
            shifts, counts = np.unique(shift[mine], return_counts=True)
            best = shifts[counts.argmax()]
            # Inserted or dropped words move the rest of the item a little.
            near = mine & (np.abs(shift - best) <= max(2, self.sizes[i] // 5))
            share = min(1.0, len(np.unique(place[near])) / self.findable[i])
            if share >= self.share:
                copied = len(np.unique(place[near & literal])) >= self.share * self.sizes[i]
                # A repeated template also hits at its neighbours' places: of
                # each place's hits, the one nearest to the alignment counts.
                near = np.flatnonzero(near)
                near = near[np.lexsort((np.abs(shift[near] - best), place[near]))]
                near = near[np.unique(place[near], return_index=True)[1]]
                same, changed = self._consistent(i, values, slots, place[near], shift[near])
                if copied or same:
                    out.append((self.ids[i], share, changed))
        return out

    def _consistent(self, i, values, slots, place, shift) -> tuple[bool, bool]:
        """Whether each name and unit of the item turns into one here, and
        whether any slot has another value."""
        item_values, item_slots = self.texts[i]
        n = min(self.n_words, len(item_values))
        theirs = (place[:, None] + np.arange(n)).ravel()
        here = theirs + np.repeat(shift, n)
        slot = (item_slots[theirs] <= UNIT) & (item_slots[theirs] == slots[here])
        changed = bool((item_values[theirs[slot]] != values[here[slot]]).any())
        slot &= item_slots[theirs] != NUMBER
        pairs = np.unique(np.stack([item_values[theirs[slot]], values[here[slot]]]), axis=1)
        return len(np.unique(pairs[0])) == pairs.shape[1], changed


def _indexes(benchmark: DataFrame, n_words: int, share: float):
    """Item indexes of bounded size; a larger benchmark takes more passes."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(-(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield Index([tuple(r) for r in block.collect()], n_words, share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, n_words: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` and ``changed`` for every leaked item.

    An item leaks when ``share`` of its windows line up in a document, word for
    word or with consistent values.  An item of fewer than ``n_words`` words
    leaks wherever all of it stands.  Items without words and texts without any leak nothing.
    """
    schema = "doc_id long, item_id long, share double, changed boolean"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, n_words, share):
        def scan(batches, index=index):
            for batch in batches:
                rows = [(d.as_py(), *leak) for d, t in zip(batch.column("doc_id"), batch.column("text"))
                        for leak in index.leaks(t.as_py())]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                    ["doc_id", "item_id", "share", "changed"])
        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, n_words: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaked."""
    for index in _indexes(benchmark, n_words, share):
        def clean(batches, index=index):
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(t.as_py()) for t in batch.column("text")], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
