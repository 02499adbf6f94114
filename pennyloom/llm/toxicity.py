"""Score documents for toxicity with a small recurrent network, to filter abusive content out of a corpus.

The network scores overlapping windows of a text, and the text gets the maximum window score. Labels are per document,
so training alternates between finding each document's highest-scoring window and fitting to those windows.
Training runs in numpy on a bounded sample. Scoring runs on the executors with a broadcast model and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from pennyloom.llm import recurrent
from pennyloom.llm.arrays import sizes_to_offsets, sizes_to_row_indices, ranges
from pennyloom.llm.recurrent import Adam, ForwardPass, Weights, sigmoid
from pennyloom.llm.tasks import select_id_and_text, map_values, encode_utf8
from pennyloom.llm.word_inputs import Vocabulary, WordInputs
from pennyloom.llm.words import LOWER_ALPHANUMERIC, Words
from pennyloom.sources.scratch import materialize

THRESHOLD = 0.5

_CHUNK_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters.

    The training sample is capped at ``sample_documents`` whole texts and ``sample_bytes``, half of each per class.
    ``label_noise`` is the expected fraction of clean texts mislabelled as toxic; the network need not fit those.
    """

    window: int = 48
    stride: int = 36
    embedding: int = 8
    hidden: int = 12
    sample_documents: int = 6000
    sample_bytes: int = 24 << 20
    passes: int = 4
    steps_per_pass: int = 80
    batch: int = 64
    learning_rate: float = 0.01
    embedding_penalty: float = 0.001
    label_noise: float = 0.01
    seed: int = 0


class _Windows:
    """Sliding windows over texts. A text's last window aligns with its end, and a short text gets one padded window."""

    def __init__(
        self, words: Words, vocabulary: Vocabulary, settings: Settings
    ) -> None:
        distinct_words, word_ids = words.distinct()
        self.inputs: WordInputs = vocabulary.inputs(distinct_words)
        self._numbers = np.append(word_ids, len(distinct_words))
        self._steps = np.arange(settings.window)[:, None]
        last_starts = np.maximum(words.counts - settings.window, 0)
        self.per_text = -(-last_starts // settings.stride) + 1
        self.firsts, self._texts = sizes_to_offsets(self.per_text)[
            :-1
        ], sizes_to_row_indices(self.per_text)
        starts = np.minimum(
            ranges(0, self.per_text) * settings.stride, last_starts[self._texts]
        )
        self._starts, self._ends = (
            words.offsets[self._texts] + starts,
            words.offsets[self._texts + 1],
        )

    def words(self, windows: np.ndarray | slice) -> np.ndarray:
        """Return the index into ``inputs`` at each time step of the given windows."""
        positions = self._starts[windows] + self._steps
        return self._numbers[np.where(positions < self._ends[windows], positions, -1)]

    def logits(self, weights: Weights) -> np.ndarray:
        """Return the network's logit for every window."""
        vectors = self.inputs.vectors(weights)
        return self._measured(
            lambda words: ForwardPass(
                weights, vectors.take(words, axis=0).mT.copy()
            ).logits
        )

    def evidence(self, weights: Weights) -> np.ndarray:
        """Return the sum of each window's embeddings, used to rank windows before the network is trained."""
        sums = self.inputs.vectors(weights).sum(axis=1)
        return self._measured(lambda words: sums[words].sum(axis=0))

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self._texts))[self.firsts]

    def _measured(self, score_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        batches = (
            slice(i, i + _WINDOW_BATCH_SIZE)
            for i in range(0, len(self._starts), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate([score_fn(self.words(batch)) for batch in batches])


def loss_gradients(
    weights: Weights,
    inputs: WordInputs,
    words: np.ndarray,
    labels: np.ndarray,
    noise: float,
) -> Weights:
    """Compute the gradients of the mean cross-entropy for a batch of windows. ``words`` indexes into ``inputs``."""
    unique_words, inverse = np.unique(words, return_inverse=True)
    inputs = inputs.take(unique_words)
    vectors = inputs.vectors(weights)
    forward = ForwardPass(weights, vectors[inverse].mT.copy(), training=True)
    probs = sigmoid(forward.logits)
    soft_labels = (
        labels * sigmoid(forward.logits - math.log(noise)) if noise else labels
    )
    gradients, input_gradients = forward.gradients((probs - soft_labels) / len(labels))
    vector_gradients = np.zeros_like(vectors)
    np.add.at(vector_gradients, inverse, input_gradients.mT)
    return gradients | inputs.gradients(weights, vectors, vector_gradients)


def _train_weights(
    weights: Weights, windows: _Windows, labels: np.ndarray, settings: Settings
) -> Weights:
    """Train on each text's top-scoring window, plus a random one per clean text, whose windows are all negatives."""
    optimiser = Adam(
        weights,
        {"words": settings.embedding_penalty, "grams": settings.embedding_penalty / 10},
    )
    rng = np.random.default_rng(settings.seed)
    negatives = np.flatnonzero(labels == 0)
    targets = np.append(labels, labels[negatives]).astype(np.float32)
    for epoch in range(settings.passes):
        top_windows = windows.worst(
            windows.logits(weights) if epoch else windows.evidence(weights)
        )
        examples = np.append(
            top_windows,
            windows.firsts[negatives] + rng.integers(windows.per_text[negatives]),
        )
        for batch in np.resize(
            rng.permutation(len(examples)), (settings.steps_per_pass, settings.batch)
        ):
            words = windows.words(examples[batch])
            gradients = loss_gradients(
                weights, windows.inputs, words, targets[batch], settings.label_noise
            )
            optimiser.step(
                gradients, settings.learning_rate * (1 - epoch / settings.passes)
            )
    return weights


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, settings: Settings
) -> pa.Table:
    """Sample labelled texts by lowest id hash, giving each class half of the document and byte budgets."""
    texts = select_id_and_text(documents)
    id_hash = xxhash64("doc_id")
    labelled = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    labelled = (
        labelled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    clean, toxic = (
        labelled.filter(col("toxic") == label).orderBy(id_hash) for label in (0, 1)
    )
    candidates = clean.limit(settings.sample_documents // 2).union(
        toxic.limit(settings.sample_documents // 2)
    )
    sample = (
        texts.join(broadcast(candidates), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sample = materialize(sample, "training-sample")

    remaining_bytes = [settings.sample_bytes // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        sample.select(id_hash, "doc_id", "toxic", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return sample.join(broadcast(selected), "doc_id").toArrow().sort_by("doc_id")


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained toxicity classifier. Text is its only input, and its size is bounded by the training sample size."""

    vocabulary: Vocabulary
    weights: Weights
    settings: Settings

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents, joined on ``doc_id`` to ``labels`` with a 0/1 ``toxic`` column.

        Null labels and ids are dropped, documents are deduplicated by id, and conflicting labels resolve to toxic.
        """
        sample = _sample_training_texts(documents, labels, settings)
        return cls.fit_texts(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
        )

    @classmethod
    def fit_texts(
        cls, texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()
    ) -> ToxicityModel:
        """Train on in-memory UTF-8 texts. If either class is missing, the model classifies nothing as toxic."""
        words = Words.of(texts, LOWER_ALPHANUMERIC)
        rng = np.random.default_rng(settings.seed)
        vocabulary = Vocabulary.select(words, labels)
        weights = vocabulary.initial_weights(settings.embedding, rng)
        weights |= recurrent.initial_weights(
            2 * settings.embedding, settings.hidden, rng
        )
        weights["output_bias"] -= 2
        if labels.any() and not labels.all():
            weights = _train_weights(
                weights, _Windows(words, vocabulary, settings), labels, settings
            )
        return cls(vocabulary, weights, settings)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity scores for in-memory UTF-8 texts."""
        words = Words.of(texts, LOWER_ALPHANUMERIC)
        windows = _Windows(words, self.vocabulary, self.settings)
        max_logits = np.maximum.reduceat(windows.logits(self.weights), windows.firsts)
        return np.where(words.counts > 0, sigmoid(max_logits.astype(np.float64)), 0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that each whole text is toxic. Nulls and texts without words score 0."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_values(
            encode_utf8(text),
            lambda texts: pa.array(model_bc.value.score_texts(texts)),
            "double",
            _CHUNK_BYTES,
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, with all columns. Rows are scored independently."""
    return documents.filter(model.score("text") < threshold)
