"""Text quality by learnt subword embeddings.

A word stands for its own hash bucket and those of its character n-grams; a word
that repeats the one before also for a bucket of its own.  A text is the average of the learnt vectors of all its buckets; a softmax layer
turns that into a probability.  Vectors and layer are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts.
For scoring, vectors and layer fold into one number per bucket, a table of
fixed size that every task receives.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.tables import small_text_batches, stored

BUCKETS = 1 << 18
SIZES = (3, 4)
# The bucket of a word said twice in a row, and how many buckets it counts for.
AGAIN, AGAIN_WEIGHT = 0, 10
# Words whose buckets a task remembers at once, and the bytes of the longest of them.
_CACHE, _CACHED_BYTES = 400_000, 100
# Labelled texts that training takes at most, chosen by a hash of their id.
SAMPLE = 3000


def buckets(word: bytes) -> list[int]:
    """The bucket of ``word`` and of its character n-grams, with marks at its ends."""
    word = b"<" + word + b">"
    return [1 + crc32(word) % (BUCKETS - 1), *(1 + crc32(word[k:k + n], n) % (BUCKETS - 1) for n in SIZES for k in range(len(word) - n + 1))]


def _repeats(words: list[bytes]) -> int:
    """How many words equal the one before: the one kind of word pair that means the same for every word."""
    return sum(map(eq, words, words[1:]))


class _Features:
    """Turns texts into distinct buckets and the share each has in the text."""

    def __init__(self):
        self._of: dict[bytes, np.ndarray] = {}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        seen = Counter(words)
        for word in seen:
            if word not in self._of:
                self._of[word] = np.array(buckets(word), np.int32)
        parts = [self._of[w] for w in seen]
        ids = np.concatenate([*parts, np.array([AGAIN], np.int32)])
        count = np.append(np.repeat(np.fromiter(seen.values(), np.float32, len(seen)), list(map(len, parts))), AGAIN_WEIGHT * _repeats(words))
        ids, place = np.unique(ids, return_inverse=True)
        share = np.bincount(place, count).astype(np.float32)
        return ids, share / max(share.sum(), 1)


class Embedder:
    """Bucket vectors with a softmax layer of two classes."""

    def __init__(self, size: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
        self.layer = np.zeros((size, 2), np.float32)
        self.bias = np.zeros(2, np.float32)
        self._rng = rng

    def fit(self, texts: list[str | None], labels: list[int], turns: int = 4, rate: float = 0.5) -> "Embedder":
        features = _Features()
        data = [features(t) for t in texts]
        steps, step = turns * max(len(data), 1), 0
        for _ in range(turns):
            for i in self._rng.permutation(len(data)):
                ids, share = data[i]
                mean = share @ self.vectors[ids]
                z = mean @ self.layer + self.bias
                p = np.exp(z - z.max())
                p /= p.sum()
                p[labels[i]] -= 1
                now = rate * (1 - step / steps)
                back = self.layer @ p
                self.layer -= now * 0.1 * np.outer(mean, p)
                self.bias -= now * 0.05 * p
                # Scaled so that the text's average moves by the same step however many buckets share it.
                self.vectors[ids] -= (now / max(share @ share, 1e-4)) * share[:, None] * back
                step += 1
        return self

    def folded(self) -> tuple[np.ndarray, float]:
        """One weight per bucket, and the bias, of the log odds of class 1."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), float(self.bias[1] - self.bias[0])


class _WordWeights(dict):
    """Per word the sum of its buckets' weights and their number, as one complex number that sums in one go."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> complex:
        ids = buckets(word)
        found = complex(float(self.weights[ids].sum()), len(ids))
        if len(word) <= _CACHED_BYTES:
            if len(self) >= _CACHE:
                self.clear()
            self[word] = found
        return found


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE) -> Embedder:
    """An :class:`Embedder` fitted on the whole texts of at most ``sample`` rows of ``labels (id, label)``.

    The sample is chosen among the labels alone, by a hash of their id.  So only
    its ids travel to the texts, and only its texts to the driver.  Rows without
    an id or with another label than 0 and 1 are left out.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(stored(chosen, "labelled_sample")), "id").collect()
    rows.sort(key=lambda r: (crc32(str(r.id).encode()), str(r.id), r.text or ""))
    return Embedder().fit([r.text for r in rows], [r.label for r in rows])


def score(docs: DataFrame, model: Embedder, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 as column ``name`` (0 to 1; blank and null texts get the bias alone)."""
    weights, bias = model.folded()
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    words: list[_WordWeights] = []

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        if not words:
            words.append(_WordWeights(shared.value))
        total = []
        for text in texts:
            found = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            again = AGAIN_WEIGHT * _repeats(found)
            total.append(sum(map(words[0].__getitem__, found)) + complex(again * float(shared.value[AGAIN]), again))
        odds = np.array([z.real / z.imag if z else 0.0 for z in total]) + bias
        return pa.array(1 / (1 + np.exp(-odds)), pa.float64())

    return small_text_batches(docs).withColumn(name, run(F.col(text_col)))
