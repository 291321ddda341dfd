"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for every term, the model learns a short vector for every term; the product of
two vectors is the weight of the two terms occurring together, so an insult beside a mention of a
group can count for more than the sum of both. Proximal steps set the weights of terms that
explain nothing to zero, which keeps long harmless texts harmless.
"""

from __future__ import annotations

import dataclasses
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.pair_merging import Cache

TERMS = 1 << 18
# Lower-cases A-Z and blanks every other ASCII character that is not a letter; the rest of UTF-8 stays.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_numbers = Cache(lambda word: zlib.crc32(word) % TERMS)


def terms(text: bytes | None) -> np.ndarray:
    """The numbers of the distinct terms of a text, in ascending order."""
    words = set((text or b"").translate(_LETTERS).split())
    return np.unique(np.fromiter(map(_numbers.__getitem__, words), np.int32, len(words)))


def term_lists(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers of all texts in order, and where each text's begin (with the end of the last)."""
    found = [terms(t) for t in texts]
    return np.concatenate([*found, np.zeros(0, np.int32)]), np.append(0, np.cumsum([len(f) for f in found])).astype(np.int64)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[begins[1:]] - total[begins[:-1]]


@dataclasses.dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of products of vectors``, as a probability."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _raw(self, numbers: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        v = self.vectors[numbers]
        together = _sums(v, begins)
        pairs = 0.5 * ((together**2).sum(1) - _sums((v * v).sum(1), begins))
        return self.bias + _sums(self.weights[numbers], begins) + pairs, together

    def score(self, numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(numbers, begins)[0], -30, 30)))

    @classmethod
    def fit(
        cls, numbers: np.ndarray, begins: np.ndarray, labels: np.ndarray,
        factors: int = 4, l1: float = 0.001, l2: float = 5e-5, most_docs: float = 0.2,
    ) -> FactorizationMachine:
        """Choose terms with a penalised linear model, then learn their weights and vectors together.

        Terms found in more than ``most_docs`` of the texts are left out, and so are terms whose first
        gradient is under half the penalty ``l1``: their linear weight would stay zero.
        """
        rate = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        model = cls(float(np.log(rate / (1 - rate))), np.zeros(TERMS), np.zeros((TERMS, factors)))
        texts = np.repeat(np.arange(len(labels)), np.diff(begins))
        pull = np.abs(np.bincount(numbers, (labels - rate)[texts], TERMS)) / max(1, len(labels))
        used = np.flatnonzero((np.bincount(numbers, minlength=TERMS) <= most_docs * len(labels)) & (pull > l1 / 2))
        linear = cls(model.bias, np.zeros(len(used)), np.zeros((len(used), 0)))
        linear._descend(*_restrict(numbers, begins, used), labels, rounds=80, l1=l1)
        chosen = np.flatnonzero(linear.weights)
        start = np.random.default_rng(7).normal(0, 0.01, (len(chosen), factors))
        small = cls(linear.bias, linear.weights[chosen], start)
        used = used[chosen]
        small._descend(*_restrict(numbers, begins, used), labels, rounds=80, l2=l2)
        model.bias, model.weights[used], model.vectors[used] = small.bias, small.weights, small.vectors
        return model

    def _descend(
        self, numbers: np.ndarray, begins: np.ndarray, labels: np.ndarray, rounds: int, l1: float = 0.0, l2: float = 0.0
    ) -> None:
        """Full-batch AdaGrad steps on the log loss, each followed by the shrinking that the penalties ask for."""
        if not len(self.weights):
            return
        texts = np.repeat(np.arange(len(labels)), np.diff(begins))
        gather = lambda values: np.bincount(numbers, values, len(self.weights)) / len(labels)
        seen = [1e-8, np.full(self.weights.shape, 1e-8), np.full(self.vectors.shape, 1e-6)]
        for _ in range(rounds):
            raw, together = self._raw(numbers, begins)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels
            slope = gather(error[texts])
            bends = np.stack([gather((error * column)[texts]) for column in together.T] or [slope[:0]], 1)
            bends = bends - slope[:, None] * self.vectors if self.vectors.shape[1] else self.vectors
            for k, (name, grad) in enumerate((("bias", error.mean()), ("weights", slope), ("vectors", bends))):
                now = getattr(self, name)
                grad = grad + (l2 * now if k else 0)
                seen[k] = seen[k] + grad**2
                pace = 0.3 / np.sqrt(seen[k])
                moved = now - pace * grad
                setattr(self, name, np.sign(moved) * np.maximum(np.abs(moved) - pace * l1, 0) if k and l1 else moved)


def _restrict(numbers: np.ndarray, begins: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with only the terms in ``used``, numbered by their place in it."""
    keep = np.isin(numbers, used)
    return np.searchsorted(used, numbers[keep]), np.append(0, np.cumsum(keep))[begins]


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 12_000
) -> FactorizationMachine:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    The sample is drawn from ``labels`` before any text is read. Terms are extracted on the executors;
    only the sample's term numbers come together. Null labels are ignored; with no labelled text, every
    text scores the smallest prior.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    total = known.count()
    if total > sample_rows:  # the same share of every hash range, then an exact bound
        share = int(1_000_000 * min(1.0, 1.05 * sample_rows / total))
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(known), "id").select("text", "label")

    def extract(batch: pa.RecordBatch) -> list:
        numbers, begins = term_lists(batch.column(0).to_pylist())
        return [pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(numbers)), batch.column(1)]

    found = map_slices(rows, "text", extract, [("terms", "array<int>"), ("label", "int")]).toArrow().combine_chunks()
    lists = found.column("terms").combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if found.num_rows else np.zeros(0)
    begins = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return FactorizationMachine.fit(lists.flatten().to_numpy(), begins, found.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score`` (0 to 1, higher is likelier toxic).

    Null and empty texts get the score of a text without terms; ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the hashed term table has a fixed size

    def run(batch: pa.RecordBatch) -> list:
        return [batch.column(0), shared.value.score(*term_lists(batch.column(1).to_pylist()))]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, "text", run, [("id", id_type), ("score", "double")]).withColumnRenamed("id", id_col)
