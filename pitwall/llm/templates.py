"""Find benchmark questions in a corpus, also with other numbers, names or units."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import Words, runs, small_batches, words_of

#: Tokens of a template window, and how many of them must be plain words.
WINDOW, PLAIN = 10, 6
#: Text bytes of benchmark items that are sent to the tasks at once.
SLICE_BYTES = 8 << 20

#: Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms hz khz mhz ghz w kw mw kwh j kj "
    "v a k c f pa bar psi b kb mb gb tb usd eur gbp dollars euros pounds cents percent "
    "metres meters kilometres kilometers miles feet inches yards grams kilograms litres liters "
    "seconds minutes hours days weeks months years degrees"
).split()

NUMBER, NAME, UNIT = np.uint64(0xA5A5_0001), np.uint64(0xA5A5_0002), np.uint64(0xA5A5_0003)
DIGIT = np.isin(np.arange(256), list(b"0123456789"))
NUMERIC = np.isin(np.arange(256), list(b"0123456789.,%$+-/:"))
AROUND = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))
CLOSING = np.isin(np.arange(256), list(b".!?:"))


def template(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts without the punctuation around them, each word's hash, its slot type or 0, and whether it
    may be a name as well.

    A word of digits and number signs is a number.  A word that starts with a
    capital inside a sentence is a name; one that opens a sentence may be a name
    or not.  A known unit after a number is a unit.
    """
    words = words_of(texts)
    data, start, end = words.data, words.start.copy(), words.end.copy()
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = CLOSING[data[end[:-1] - 1]]
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    opens[1:] |= lines[start[1:]] > lines[end[:-1]]
    opens[words.first[:-1][words.first[:-1] < len(start)]] = True
    for _ in range(3):
        end -= (end - start > 1) & AROUND[data[end - 1]]
        start += (end - start > 1) & AROUND[data[start]]
    capital = (data[start] >= 65) & (data[start] <= 90)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    numeric = np.concatenate([[0], np.cumsum(NUMERIC[data])])
    number = (digits[end] > digits[start]) & (numeric[end] - numeric[start] == end - start)
    bare = Words(np.frombuffer(data.tobytes().lower(), np.uint8), start, end, words.first, words.at)
    token = bare.hashes() if len(start) else np.zeros(0, np.uint64)
    unit = np.isin(token, words_of(pa.array([" ".join(UNITS)])).hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    slot = np.select([number, unit, capital & ~opens], [1, 3, 2], 0)
    return bare, token, slot, capital & (slot == 0)


def _windows(
    words: Words, token: np.ndarray, slot: np.ndarray, opener: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template windows with enough plain words: their hashes, the word each starts at, and whether openers are names.

    A window with capitalised sentence openers is read twice, with all of them as words and all as names.
    """
    found = []
    openers = np.concatenate([[0], np.cumsum(opener)])
    for named in (False, True):
        kinds = np.where(opener, 2, slot) if named else slot
        keys, start = runs(np.choose(kinds, [token, NUMBER, NAME, UNIT]).astype(np.uint64), words.first, size)
        plain = np.concatenate([[0], np.cumsum(kinds == 0)])
        use = WINDOW * (plain[start + size] - plain[start]) >= PLAIN * size
        if named:
            use &= openers[start + size] > openers[start]
        found.append((keys[use], start[use], np.full(use.sum(), named)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _text_of(words: Words, at: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.searchsorted(words.first, at, side="right") - 1


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of key and value, by key."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return keys[new], values[new]


def _known(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the keys that are among the sorted known ones."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys)


def _under(known: np.ndarray, values: np.ndarray, key: np.uint64) -> np.ndarray:
    """All values of one key."""
    return values[np.searchsorted(known, key) : np.searchsorted(known, key, side="right")]


def _written(words: Words, at: np.ndarray) -> list[bytes]:
    """The words as they stand, in lower case."""
    return [words.data[words.start[j] : words.end[j]].tobytes() for j in at]


def _consistent(mine: list[bytes], theirs: list[bytes]) -> bool:
    """Whether slot values that are equal in the item (``theirs``) are equal in the text; new ones may coincide."""
    return len(set(zip(mine, theirs, strict=True))) == len(set(theirs))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    column: str = "leaks",
) -> DataFrame:
    """Add to each text the benchmark items it contains, as an array ``column`` of
    (item, start, end) with word positions; other columns pass through.

    Numbers, names and units of both sides become typed placeholders.  Windows
    of ``WINDOW`` template tokens are matched by hash; a match counts if slot
    values that are equal in the item are equal in the text, so a question asked
    with other figures is found, also when some of them coincide.  Items shorter than a
    window are matched from their second word on, from five words up.

    A capitalised word that opens a sentence is tried as a word and as a name.

    Windows are also matched word for word, in any case of A to Z, so a copy is
    found whatever it consists of.  An item shorter than a window is then one
    window, down to a single word.

    The benchmark travels to the tasks in slices of ``SLICE_BYTES``, and texts are
    read once per slice, so memory stays bounded for any benchmark and no text
    is shuffled.  Null and empty texts and items match nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(
        "text is not null")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(1, math.ceil(size / SLICE_BYTES))
    found = docs.withColumn(column, F.expr("cast(array() as array<struct<item:string,start:int,end:int>>)"))
    for part in range(slices):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == part).toArrow()
        found = _search(found, own, text_col, column)
    return found


def _search(docs: DataFrame, items: pa.Table, text_col: str, column: str) -> DataFrame:
    names = items["item"].to_pylist()
    asked, token, slot, opener = template(items["text"])
    n = np.diff(asked.first)
    copies, likes = {}, {}
    for length in {min(int(x), WINDOW) for x in n if x}:
        keys, start = runs(token, asked.first, length)
        item = _text_of(asked, start)
        fits = (n[item] == length) | (length == WINDOW)
        copies[length] = _sorted(keys[fits], item[fits])
    for length in {min(int(x) - 1, WINDOW) for x in n if x >= 5}:
        keys, start, _ = _windows(asked, token, slot, opener, length)
        size = n[_text_of(asked, start)]
        fits = size > WINDOW if length == WINDOW else size == length + 1
        if fits.any():
            likes[length] = _sorted(keys[fits], start[fits])
    shared = docs.sparkSession.sparkContext.broadcast((names, asked, copies, likes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked, copies, likes = shared.value
        for batch in small_batches(batches, text_col):
            words, token, slot, opener = template(batch[text_col])
            hits: dict[int, dict[str, list[int]]] = defaultdict(dict)

            def add(d: int, item: int, start: int, end: int) -> None:
                span = hits[d].setdefault(names[item], [start, end])
                span[:] = min(span[0], start), max(span[1], end)

            for length, (known, of) in copies.items():
                keys, start = runs(token, words.first, length)
                i = _known(keys, known)
                if not len(i):
                    continue
                keys, start, d = keys[i], start[i], _text_of(words, start[i])
                order = np.lexsort((start, keys, d))
                keys, start, d = keys[order], start[order], d[order]
                cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (d[1:] != d[:-1])) + 1
                for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                    begin, end = (int(start[x] - words.first[d[a]]) for x in (a, b - 1))
                    for item in _under(known, of, keys[a]):
                        add(int(d[a]), item, begin, end + length)

            for length, (known, places) in likes.items():
                keys, start, named = _windows(words, token, slot, opener, length)
                for i in _known(keys, known):
                    at = start[i]
                    d = int(_text_of(words, at))
                    slots = np.flatnonzero(slot[at : at + length] + named[i] * opener[at : at + length])
                    mine = _written(words, at + slots)
                    for place in _under(known, places, keys[i]):
                        if _consistent(mine, _written(asked, place + slots)):
                            begin = int(at - words.first[d])
                            add(d, _text_of(asked, place), begin, begin + length)
            before = batch[column].to_pylist()
            rows = [
                was + [{"item": k, "start": s, "end": e} for k, (s, e) in sorted(hits.get(d, {}).items())]
                for d, was in enumerate(before)
            ]
            at = batch.schema.get_field_index(column)
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return docs.mapInArrow(search, docs.schema)
