"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A window of text that
compresses better with the toxic dictionary speaks for toxicity. Windows are single words, framed
by bytes that both dictionaries end on, so that a short word is compressed at all and the
difference in length is the word's own. Labelled documents kept out of the dictionaries calibrate what each
difference is worth and how a document's windows add up to a probability.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_corpus

#: Most labelled documents of each class that are used for training, chosen by a hash of their key.
TOXIC_DOCUMENTS, ORDINARY_DOCUMENTS = 4_000, 12_000
DICTIONARY_BYTES = 8192
#: Dictionary words occur in so many documents of their class, and in toxic ones so many times as often as in others.
LEAST_DOCUMENTS, TIMES_AS_OFTEN = 3, 20
LEAST_WORD_BYTES = 4
CACHED_WORDS = 500_000
#: Differences in bytes and word lengths that are told apart.
DIFFERENCES, LENGTHS = range(-8, 16), 16
#: A score from here on is predicted toxic.
THRESHOLD = 0.7

# zstandard finds no match near the end of its input and stores very short inputs as they are.
LEAD, TAIL = bytes(range(128, 192)), bytes(range(200, 210))
_words = re.compile(rb"[^\x20\x09-\x0D]+").findall
_PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=17, hash_log=14, chain_log=14, search_log=6, min_match=4, target_length=32, strategy=zstandard.STRATEGY_GREEDY,
    write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)


def _split(text: str | None) -> list[bytes]:
    return _words((text or "").lower().encode())


def _dictionary(words: list[bytes]) -> bytes:
    """The content of a dictionary trained on words."""
    samples = [b" " + word + b" " for word in words]
    if not samples:
        return b""
    # The trainer wants far more samples than dictionary bytes.
    samples *= 1 + 4 * DICTIONARY_BYTES // len(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()[-DICTIONARY_BYTES + 300:]
    except zstandard.ZstdError:  # too little variety to train on: the words themselves are the dictionary
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:]


class ToxicityModel:
    """Scores texts. Fit on (text, label) pairs; half of them train the dictionaries, the other half calibrates.

    ``log_odds`` is how much likelier toxic documents are among all documents than among the pairs, as a logarithm.
    """

    def __init__(self, labelled: list[tuple[str | None, int]], log_odds: float = 0.0):
        self.id = uuid.uuid4().hex
        labelled = sorted(labelled, key=lambda pair: pair[1])  # both halves get their share of each label
        train, calibrate = labelled[::2], labelled[1::2]
        texts = {label: [_split(t) for t, y in train if y == label] for label in (0, 1)}
        docs = {label: Counter(w for words in texts[label] for w in set(words)) for label in (0, 1)}

        def ratio(word: bytes) -> float:
            return (docs[1][word] + 0.5) / (len(texts[1]) + 1) / ((docs[0][word] + 0.5) / (len(texts[0]) + 1))

        def typical(label: int) -> list[bytes]:
            own = {w for w, n in docs[label].items() if n >= LEAST_DOCUMENTS and len(w) >= LEAST_WORD_BYTES
                   and (ratio(w) >= TIMES_AS_OFTEN if label else ratio(w) <= 1)}
            return [w for words in texts[label] for w in words if w in own]

        self.dictionaries = [_dictionary(typical(label)) for label in (0, 1)]
        self._open()
        self._calibrate(calibrate)
        self.logit[0] += log_odds

    def _open(self) -> None:
        self.cache: dict[bytes, int] = {}
        self.compress = []
        for content in self.dictionaries:
            data = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=_PARAMETERS)
            self.compress.append(zstandard.ZstdCompressor(dict_data=data, compression_params=_PARAMETERS).compress)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("compress", "cache")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def _window(self, word: bytes) -> int:
        """The cell of a word: its length and how much better the toxic dictionary compresses it."""
        cell = self.cache.get(word)
        if cell is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            framed = LEAD + b" " + word + b" " + TAIL
            saved = len(self.compress[0](framed)) - len(self.compress[1](framed))
            cell = min(len(word), LENGTHS - 1) * len(DIFFERENCES) + min(max(saved, DIFFERENCES[0]), DIFFERENCES[-1]) - DIFFERENCES[0]
            self.cache[word] = cell
        return cell

    def _cells(self, text: str | None) -> np.ndarray:
        return np.bincount(np.fromiter(map(self._window, _split(text)), dtype=np.int64), minlength=LENGTHS * len(DIFFERENCES))

    def _features(self, cells: np.ndarray) -> np.ndarray:
        """Evidence of the windows that speak clearly for toxicity, its share in the text, and all evidence."""
        n = max(int(cells.sum()), 1)
        clear = float(cells @ np.where(self.weights > 1, self.weights, 0))
        return np.array([1.0, np.log1p(clear), np.log1p(100 * clear / n), np.tanh(float(cells @ self.weights) / 10), np.log1p(n) / 5])

    def _calibrate(self, labelled: list[tuple[str | None, int]]) -> None:
        cells = np.array([self._cells(t) for t, _ in labelled]).reshape(-1, LENGTHS * len(DIFFERENCES))
        y = np.array([label for _, label in labelled], dtype=float)
        toxic, ordinary = cells[y == 1].sum(axis=0), cells[y == 0].sum(axis=0)
        total, share = toxic + ordinary, toxic.sum() / max(toxic.sum() + ordinary.sum(), 1)
        share = min(max(share, 1e-6), 1 - 1e-6)
        # Log likelihood ratios, drawn towards none where a cell was seen rarely.
        self.weights = np.log((toxic + 2 * share) / (total + 2) / share) - np.log((ordinary + 2 * (1 - share)) / (total + 2) / (1 - share))
        x = np.array([self._features(c) for c in cells]).reshape(-1, 5)
        self.logit = np.zeros(5)
        for _ in range(30):  # Newton steps of a logistic regression with a small ridge
            p = 1 / (1 + np.exp(-x @ self.logit)) if len(x) else np.zeros(0)
            hessian = x.T @ (x * (p * (1 - p))[:, None]) if len(x) else np.zeros((5, 5))
            gradient = (x.T @ (y - p) if len(x) else 0) - 0.1 * self.logit
            self.logit = self.logit + np.linalg.solve(hessian + 0.1 * np.eye(5), gradient)

    def score(self, text: str | None) -> float:
        """The probability, from 0 to 1, that a text is toxic."""
        return float(1 / (1 + np.exp(-self._features(self._cells(text)) @ self.logit)))


_models: dict[str, ToxicityModel] = {}


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from a bounded sample of the labelled documents; rows without a label or key are left out.

    The sample may hold another share of toxic documents than the labels do; the scores follow the labels.
    """
    rows, log_odds = [], 0.0
    totals = {r[0]: r[1] for r in labels.filter(F.col(key).isNotNull()).select(key, label).distinct().groupBy(label).count().collect()}
    for value, most in ((1, TOXIC_DOCUMENTS), (0, ORDINARY_DOCUMENTS)):
        left_out = max(totals.get(value, 0) / most, 1.0)
        log_odds += math.log(left_out) if value else -math.log(left_out)
        chosen = labels.filter(F.col(label) == value).select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
        rows += [(r[0], r[1], value) for r in docs.select(key, text).join(chosen, key).collect()]
    rows.sort(key=lambda r: (r[2], str(r[0]), r[1] or ""))
    return ToxicityModel([(content, value) for _, content, value in rows], log_odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` for every row, from its whole text; NULL and empty texts are scored as having no words."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker's copy keeps the words it has seen from task to task.
        if shared.value.id not in _models:
            _models.clear()
            _models[shared.value.id] = shared.value
        known = _models[shared.value.id]
        for batch in batches:
            scores = [known.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores, pa.float64())], names=["key", "score"])

    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the third whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, with the third of documents marked whose labels were not learnt from."""
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    model = fit(docs, labels.filter(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
