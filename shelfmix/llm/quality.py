"""Text quality from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.text import SPACED, find_words, hash_words, mix, slices

STATISTICS = ("log_words", "word_length", "capitals", "marks", "digits", "stops", "line_words", "distinct_words", "repeated_lines")
_IS = {
    "capitals": np.array([65 <= c <= 90 for c in range(256)]),
    "marks": np.array([c < 128 and chr(c).isprintable() and not chr(c).isalnum() and chr(c) not in " .,;:'\"?-" for c in range(256)]),
    "digits": np.array([48 <= c <= 57 for c in range(256)]),
    "stops": np.array([chr(c) in ".?!" for c in range(256)]),
}
_IN_LINE = np.array([c != 10 for c in range(256)])

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold), all of which hold


def _distinct(owner: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each of ``n`` owners has."""
    pairs = np.sort(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))) >> np.uint64(32) | owner.astype(np.uint64) << np.uint64(32))
    new = np.r_[True, pairs[1:] != pairs[:-1]] if len(pairs) else np.zeros(0, bool)
    return np.bincount((pairs[new] >> np.uint64(32)).astype(np.int64), minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each whole text; a text without words has zeros."""
    words = find_words(texts, SPACED)
    n = len(texts)
    count = np.diff(words.offsets)
    per_word = np.maximum(count, 1)
    size = np.maximum(np.diff(words.bounds), 1)
    out = np.zeros((n, len(STATISTICS)))
    out[:, 0] = np.log1p(count)
    letters = np.r_[0, np.cumsum(words.ends - words.starts)]
    out[:, 1] = np.diff(letters[words.offsets]) / per_word
    for i, name in enumerate(("capitals", "marks", "digits"), 2):
        out[:, i] = np.diff(np.searchsorted(np.flatnonzero(_IS[name][words.data]), words.bounds)) / size
    out[:, 5] = np.diff(np.searchsorted(np.flatnonzero(_IS["stops"][words.data]), words.bounds)) / per_word
    lines = find_words(texts, _IN_LINE)
    n_lines = np.diff(lines.offsets)
    out[:, 6] = count / np.maximum(n_lines, 1)
    out[:, 7] = _distinct(words.owners(), hash_words(words), n) / per_word
    out[:, 8] = 1 - _distinct(lines.owners(), hash_words(lines), n) / np.maximum(n_lines, 1)
    out[count == 0] = 0
    return out


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: Rule) -> list[Rule]:
    """The paths to all nodes of a randomised decision tree on binary labels."""
    if not depth or len(y) < 20 or y.min() == y.max():
        return []
    best = (np.inf, 0, 0.0)
    for feature in rng.choice(x.shape[1], 4, replace=False):
        values = np.sort(x[:, feature])
        for threshold in np.unique(values[(np.linspace(0.02, 0.98, 25) * (len(values) - 1)).astype(int)]):
            above = x[:, feature] > threshold
            n = above.sum()
            if 5 <= n <= len(y) - 5:
                a, b = y[above].mean(), y[~above].mean()
                best = min(best, (n * a * (1 - a) + (len(y) - n) * b * (1 - b), int(feature), float(threshold)))
    if best[0] == np.inf:
        return []
    _, feature, threshold = best
    above = x[:, feature] > threshold
    out: list[Rule] = []
    for side in (True, False):
        longer = (*path, (feature, side, threshold))
        out += [longer, *_grow(x[above == side], y[above == side], rng, depth - 1, longer)]
    return out


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, [(x[:, i] > t) == above for i, above, t in rule])


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, and the constant, by accelerated proximal steps."""
    x = np.c_[rules, np.ones(len(y))].astype(np.float32)
    step = 4 / np.linalg.norm(x.T @ x / len(y), 2)
    weights = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(y)
        stepped = ahead - step * slope
        shrunk = np.sign(stepped) * np.maximum(np.abs(stepped) - step * penalty, 0)
        shrunk[-1] = stepped[-1]
        ahead = shrunk + i / (i + 3) * (shrunk - weights)
        weights = shrunk
    return weights[:-1], float(weights[-1])


class RuleEnsemble:
    """Conjunctive rules with logistic weights, fitted to a labelled sample."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 1e-3):
        self.rules: list[tuple[Rule, float]] = []
        self.constant = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        if not len(y) or y.min() == y.max():
            return
        rng = np.random.default_rng(7)
        paths: dict[Rule, None] = {}
        for _ in range(trees):
            drawn = rng.integers(0, len(y), min(len(y), 4000))
            paths |= dict.fromkeys(_grow(x[drawn], y[drawn], rng, depth, ()))
        found = [p for p in paths if 0 < _holds(p, x).mean() < 1]
        if found:
            weights, self.constant = _lasso(np.stack([_holds(p, x) for p in found], 1), y, penalty)
            self.rules = [(p, float(w)) for p, w in zip(found, weights) if w]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1 as an expression over a struct of STATISTICS."""
        def condition(rule: Rule) -> Column:
            return reduce(and_, [(statistics[STATISTICS[i]] > t) if above else (statistics[STATISTICS[i]] <= t) for i, above, t in rule])

        total = F.lit(self.constant)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Columns row (everything that ``docs`` has) and statistics (of its text)."""
    rows = docs.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = pa.record_batch({"row": batch.column("row"), "text": batch.column("row").field("text")})
            for part in slices(iter([flat]), "text", 8 << 20):
                found = text_statistics(part.column("text"))
                yield pa.record_batch({"row": part.column("row"), "statistics": pa.StructArray.from_arrays([pa.array(c) for c in found.T], STATISTICS)})

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, statistics struct<{','.join(f'{s}:double' for s in STATISTICS)}>")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> RuleEnsemble:
    """Learn quality (0 or 1) from about ``sample`` labelled documents, chosen by a hash of their id.

    Rows whose id or quality is null are not learnt from. Without labelled
    documents, or with one label only, every text scores alike.
    """
    usable = labels.select(F.col("doc_id").alias("labelled_id"), "quality").where("labelled_id is not null and quality in (0, 1)")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "quality")
    rows = with_statistics(texts).select("row.doc_id", "row.quality", "statistics.*").toPandas().sort_values(["doc_id", "quality", *STATISTICS])
    return RuleEnsemble(rows[list(STATISTICS)].to_numpy(float), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Columns row (everything that ``docs`` has) and score (0 to 1, higher is better).

    The rules are column expressions over the text's statistics. A null text
    scores as the empty one. One row per input row.
    """
    return with_statistics(docs).select("row", model.score(F.col("statistics")).alias("score"))
