"""Language of whole texts: first the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmix.llm.text import FOLD_CASE, slices, text_bytes

#: Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
FEATURES = 1 << 13
LETTER = regex.compile(r"\p{L}")
_PLACE = np.array([chr(c).isalpha() if c < 128 else True for c in range(256)])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed three-byte sequence at each place of the texts' letters, and where each text's begin."""
    data, bounds = text_bytes(texts)
    raw = np.frombuffer(bytes(data).translate(FOLD_CASE), np.uint8)
    letters = np.where(_PLACE[raw], raw, 32).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    code = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B)) * np.uint32(31) ^ letters[2:] * np.uint32(0xC2B2AE35)
    place = (code >> np.uint32(19)).astype(np.int64)
    use = (letters[:-2] != 32) | (letters[1:-1] != 32)
    border = bounds[1:-1]
    for back in (1, 2):  # sequences that reach into the next text
        at = border - back
        use[at[(at >= 0) & (at < len(use))]] = False
    before = np.r_[0, np.cumsum(use)]
    return place[use], before[np.minimum(bounds, len(use))]


def frequencies(texts: pa.Array) -> np.ndarray:
    """A row of feature frequencies for each text, scaled to unit length."""
    place, begin = _features(texts)
    out = np.stack([np.bincount(place[a:b], minlength=FEATURES) for a, b in zip(begin[:-1], begin[1:])]).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def train_svm(rows: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the last for a constant, of a linear SVM with squared hinge loss and balanced classes."""
    x = np.c_[rows, np.ones(len(rows), np.float32)]
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights, momentum = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for i in range(rounds):  # accelerated gradient steps; rows have length sqrt(2)
        ahead = momentum
        slack = np.maximum(0, 1 - y * (x @ ahead))
        stepped = ahead + 0.25 * (2 * x.T @ (share * y * slack) - penalty * ahead)
        momentum = stepped + i / (i + 3) * (stepped - weights)
        weights = stepped
    return weights


class Discriminator:
    """One-versus-one SVMs between families, and between the languages of each family."""

    def __init__(self, rows: np.ndarray, langs: list[str]):
        family = {lang: name for name, members in FAMILIES.items() for lang in members}
        of = np.array(langs, object)
        families = np.array([family.get(x, x) for x in langs], object)
        self.members = {f: sorted(set(of[families == f])) for f in sorted(set(families))}
        self.pairs: list[tuple[str | None, str, str]] = []
        weights = []
        for group, names, labels in [(None, [*self.members], families), *((f, m, of) for f, m in self.members.items())]:
            for a, b in combinations(names, 2):
                among = (labels == a) | (labels == b)
                self.pairs.append((group, a, b))
                weights.append(train_svm(rows[among], labels[among] == a))
        self.weights = np.array(weights, np.float32).reshape(len(weights), FEATURES + 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language, and how sure the narrowest decision on the way to it is."""
        place, begin = _features(texts)
        n = len(begin) - 1
        margins = np.zeros((len(self.pairs), n))
        for i in range(n):
            counts = np.bincount(place[begin[i] : begin[i + 1]], minlength=FEATURES)
            margins[:, i] = self.weights[:, :-1] @ (counts / max(1.0, np.linalg.norm(counts))) + self.weights[:, -1]
        family, sure = self._vote(None, [*self.members], margins)
        out, score = np.array(family, object), sure.copy()
        for name, members in self.members.items():
            lang, within = self._vote(name, members, margins)
            here = np.array(family, object) == name
            out[here] = np.array(lang, object)[here]
            score[here] = np.minimum(sure, within)[here]
        return out.tolist(), score

    def _vote(self, group: str | None, names: list[str], margins: np.ndarray) -> tuple[list[str], np.ndarray]:
        votes, total = np.zeros((len(names), margins.shape[1])), np.zeros((len(names), margins.shape[1]))
        least = np.full((len(names), margins.shape[1]), np.inf)
        for (g, a, b), margin in zip(self.pairs, margins):
            if g == group and a in names and b in names:
                for name, m in ((a, margin), (b, -margin)):
                    i = names.index(name)
                    votes[i] += m > 0
                    total[i] += np.tanh(m)
                    least[i] = np.minimum(least[i], m)
        best = np.argmax(votes + 1e-3 * total, axis=0)
        margin = least[best, np.arange(margins.shape[1])]
        return [names[i] for i in best], 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """Predict the language of each whole text.

    ``labelled`` has doc_id, text and lang; about ``per_language`` rows of each
    language, chosen by a hash of the id, are learnt from. Features are the
    frequencies of three-byte letter sequences in the whole text. A linear SVM
    picks the language family, then one-versus-one SVMs the language.

    Returns doc_id, lang_pred and score (0 to 1), one row per input row, and
    nothing but the text decides. A text that is null or has no letter is
    'und' with score 0. With no labelled rows every text is 'und'. Rows with a
    null id, text or lang are not learnt from. Other columns are not read.
    """
    usable = labelled.select("doc_id", "lang", "text").dropna()
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))]) if counts else None

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield pa.record_batch({"lang": part.column("lang"), "row": pa.array([x.astype(np.float16).tobytes() for x in frequencies(part.column("text"))], pa.binary())})

    sample = []
    if counts:
        chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")
        sample = chosen.mapInArrow(featurise, "lang string, row binary").collect()
    model = None
    if sample:
        sample.sort(key=lambda r: (r[0], bytes(r[1])))
        model = Discriminator(np.stack([np.frombuffer(r[1], np.float16) for r in sample]).astype(np.float32), [r[0] for r in sample])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            texts = batch.column("text")
            letters = np.array([x is not None and LETTER.search(x) is not None for x in texts.to_pylist()])
            langs, score = shared.value.predict(texts) if shared.value else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([x if ok else UNKNOWN for x, ok in zip(langs, letters)], pa.string()),
                                   "score": pa.array(np.where(letters, score, 0.0))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
