"""Quality rules: text statistics, and decision lists learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.words import mix, runs, small_batches, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct"]

#: What rules may test, from the counts.
FEATURES = {
    "n_words": "n_words",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "n_dup_lines": "n_dup_lines",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}


def _counts(texts: pa.Array) -> list[np.ndarray]:
    words = words_of(texts)
    first, n = words.first, np.diff(words.first)
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end[words.end < len(inside)]] -= 1
    letters = (np.cumsum(inside[:-1]) > 0) & (words.data & 0xC0 != 0x80)

    hashes, doc = words.hashes(), np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys, start = runs(hashes, first, 3)
    _, place, seen = np.unique(mix(keys + mix(doc[start])), return_inverse=True, return_counts=True)
    again = start[seen[place] > 1]
    repeated = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        repeated[again + i] = True
    new = np.zeros(len(hashes), dtype=bool)
    new[np.unique(mix(hashes + mix(doc)), return_index=True)[1]] = True

    doubled = np.zeros(len(n), dtype=np.int64)
    for d, text in enumerate(texts.cast(pa.binary())):
        lines = [line for line in (text.as_py() or b"").split(b"\n") if line.strip()]
        doubled[d] = len(lines) - len(set(lines))
    return [n, words.bytes_marked(letters), words.bytes_marked(SYMBOLS[words.data]), doubled,
            words.words_marked(repeated), words.words_marked(new)]


def with_statistics(docs: DataFrame, text_col: str = "text", column: str = "statistics") -> DataFrame:
    """Add a struct of counts over each whole text; all other columns pass through.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in three-word windows found twice or more in
    the text; ``n_distinct`` words.  Null counts as an empty text, all zeros.
    A column named ``column`` is replaced.
    """
    docs = docs.drop(column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            counts = [pa.array(x, pa.int64()) for x in _counts(batch[text_col])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(counts, COUNTS)], [*batch.schema.names, column])

    struct = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, T.StructField(column, struct)]))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    bound: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values >= self.bound if self.above else values <= self.bound

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>=' if self.above else '<='} {self.bound!r}D"


def _covers(rule: list[Test], rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    hit = np.ones(size, dtype=bool)
    for test in rule:
        hit &= test.holds(rows)
    return hit


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> list[Test]:
    """Add the test with the largest information gain until only bad rows are left or nothing gains."""
    rule: list[Test] = []
    here = np.ones(len(bad), dtype=bool)
    while len(rule) < most_tests and (here & ~bad).any():
        p, n = (here & bad).sum(), here.sum()
        best, gain = None, 1e-9
        for feature, values in rows.items():
            for bound in np.unique(np.quantile(values[here], np.linspace(0, 1, 65), method="nearest")):
                for above in (True, False):
                    test = Test(feature, above, float(bound))
                    left = here & test.holds(rows)
                    q, m = (left & bad).sum(), left.sum()
                    if q and (won := q * (np.log2(q / m) - np.log2(p / n))) > gain:
                        best, gain = test, won
        if best is None:
            break
        rule.append(best)
        here &= best.holds(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, most_tests: int = 4
) -> list[list[Test]]:
    """Sequential covering: rules for bad rows, each grown on two thirds of what is left and pruned on the rest.

    Pruning drops trailing tests while that does not lower (hits - misses) /
    (hits + misses) on the rows held back.  Learning ends when a rule's
    precision there falls below ``precision``.
    """
    rules: list[list[Test]] = []
    third = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < most_rules and (left & bad & ~third).any():
        part = lambda mask: ({k: v[mask] for k, v in rows.items()}, bad[mask])
        rule = _grow(*part(left & ~third), most_tests)
        held, truth = part(left & third)

        def worth(tests: list[Test]) -> float:
            hit = _covers(tests, held, len(truth))
            return (2 * (hit & truth).sum() - hit.sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows, len(bad))
    return rules


def learn(measured: DataFrame, bad: Column, sample: int = 50_000) -> list[list[Test]]:
    """Learn rules from rows with the counts as columns.

    At most about ``sample`` labelled rows are brought to the driver; that
    bounds the fit only, never what the rules are applied to.  They are chosen by
    a hash of all columns, so give an id among them to draw copies one by one.
    Rows where ``bad`` is null are left out; without labelled rows there are
    no rules.
    """
    features = (F.expr(e).cast("double").alias(k) for k, e in FEATURES.items())
    labelled = measured.select(bad.alias("bad"), F.xxhash64(*measured.columns).alias("order"), *features)
    labelled = labelled.where("bad is not null")
    share = sample / max(sample, labelled.count())
    rows = labelled.where(F.col("order") / 2.0**64 + 0.5 <= share).orderBy("order").toPandas()
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["bad"].to_numpy(bool))


def verdict(rules: list[list[Test]]) -> Column:
    """The decision list as one conditional expression over the counts: false at the first rule that holds."""
    branches = " ".join(f"WHEN {' AND '.join(test.sql() for test in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {branches} ELSE true END") if rules else F.lit(True)


def too_little_text() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
