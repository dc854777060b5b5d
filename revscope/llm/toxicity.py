"""Toxicity scores from a bidirectional gated recurrent network, trained and run in numpy.

Each word enters as a vector of its own plus the mean vector of its letter
trigrams, so that unseen forms get one too. The network reads windows of words in
both directions and weighs its states by attention. Windows overlap and cover the
whole text; the worst one decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.quality import slices, split_words
from revscope.llm.words import TRIMMED

WINDOW = 64
STRIDE = 32
HIDDEN = 12
WIDTH = 16
TRIGRAMS = 4096
#: Words seen no more often in training have only the vectors of their trigrams.
RARE = 7
KEPT_WORDS = 8000
#: Labelled texts that a network learns from at most; fewer, if they have more characters than the driver should hold.
TRAINING_ROWS = 4000
TRAINING_CHARS = 32_000_000
EPOCHS = 6


@dataclass
class Words:
    """The different words of some texts, ready for the network."""

    known: np.ndarray  # row in the table of word vectors
    trigrams: np.ndarray  # of all words in turn
    of: np.ndarray  # the word that each trigram belongs to

    def vectors(self, p: dict[str, np.ndarray]) -> np.ndarray:
        counts = np.maximum(np.bincount(self.of, minlength=len(self.known)), 1)
        letters = np.zeros((len(self.known), p["letters"].shape[1]), "f4")
        if len(self.of):
            starts = np.flatnonzero(np.append(True, np.diff(self.of) > 0))
            letters[self.of[starts]] = np.add.reduceat(p["letters"][self.trigrams], starts)
        return p["words"][self.known] + letters / counts[:, None].astype("f4")


def read_words(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """The text and the number of each word in turn, and what the different words look like."""
    owner, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), TRIMMED)
    edge = pa.scalar(" ", pa.large_string())
    marked = pc.binary_join_element_wise(edge, plain, edge, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(marked.buffers()[1], "i8")[marked.offset :][: len(marked) + 1] if len(marked) else np.zeros(1, "i8")
    letters = np.frombuffer(marked.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]].astype(np.int64)
    hashes = (letters[:-2] * 7919 + letters[1:-1] * 263 + letters[2:] * 31) % TRIGRAMS if len(letters) > 2 else np.zeros(0, np.int64)
    sizes = np.maximum(np.diff(offsets) - 2, 0)
    of = np.repeat(np.arange(len(marked)), sizes)
    within = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = pc.fill_null(pc.index_in(plain, value_set=vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False).astype(np.int64)
    return owner, coded.indices.to_numpy().astype(np.int64), Words(known, hashes[(offsets[:-1] - offsets[0])[of] + within], of)


def windows(owner: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that each window belongs to, and its words; -1 fills up short ones."""
    texts, first, size = np.unique(owner, return_index=True, return_counts=True)
    count = np.maximum(np.ceil((size - WINDOW) / STRIDE).astype(np.int64), 0) + 1
    of = np.repeat(np.arange(len(texts)), count)
    begin = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < size[of][:, None]
    return texts[of], np.where(inside, numbers[np.minimum(first[of][:, None] + at, len(numbers) - 1)], -1) if len(of) else np.zeros((0, WINDOW), np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(p: dict[str, np.ndarray], vectors: np.ndarray, seen: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, tuple]:
    """Log odds of each window. steps, if given, gets what the backward pass needs."""
    n, h = len(seen), p["turn"].shape[1]
    inputs = (np.append(vectors, np.zeros((1, vectors.shape[1]), "f4"), axis=0) @ p["enter"] + p["shift"]).reshape(-1, 2, 3 * h)
    state, states = np.zeros((2, n, h), p["turn"].dtype), np.zeros((WINDOW, n, 2 * h), p["turn"].dtype)
    for t in range(WINDOW):
        ahead, back = seen[:, t], seen[:, WINDOW - 1 - t]
        there = np.stack([ahead >= 0, back >= 0])[:, :, None]
        new = np.stack([inputs[ahead, 0], inputs[back, 1]])
        own = state @ p["turn"]
        gates = _sigmoid(new[..., : 2 * h] + own[..., : 2 * h])
        update, reset = gates[..., :h], gates[..., h:]
        fresh = np.tanh(new[..., 2 * h :] + reset * own[..., 2 * h :])
        if steps is not None:
            steps.append((state, there, update, reset, own[..., 2 * h :], fresh))
        state = state + there * update * (fresh - state)
        states[t, :, :h], states[WINDOW - 1 - t, :, h:] = state
    energy = np.where(seen.T >= 0, states @ p["look"], -1e9)
    weight = np.exp(energy - energy.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ p["out"] + p["bias"][0], (states, weight, pooled)


def gradients(p: dict[str, np.ndarray], words: Words, seen: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss by all parameters."""
    h, steps, vectors = p["turn"].shape[1], [], words.vectors(p)
    odds, (states, weight, pooled) = forward(p, vectors, seen, steps)
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(states.dtype)
    g = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * p["out"]
    to_weight = np.einsum("tnh,nh->tn", states, to_pooled)
    to_energy = weight * (to_weight - (weight * to_weight).sum(axis=0))
    g["look"] = np.einsum("tn,tnh->h", to_energy, states)
    to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * p["look"]
    to_inputs = np.zeros((WINDOW, len(seen), 2, 3 * h), states.dtype)
    g["turn"], down = np.zeros_like(p["turn"]), np.zeros((2, len(seen), h), states.dtype)
    for t in range(WINDOW - 1, -1, -1):
        state, there, update, reset, own, fresh = steps[t]
        down = down + np.stack([to_states[t, :, :h], to_states[WINDOW - 1 - t, :, h:]])
        to_fresh = down * there * update * (1 - fresh**2)
        to_update = down * there * (fresh - state) * update * (1 - update)
        to_reset = to_fresh * own * reset * (1 - reset)
        to_own = np.concatenate([to_update, to_reset, to_fresh * reset], axis=2)
        g["turn"] += state.transpose(0, 2, 1) @ to_own
        down = down * (1 - there * update) + to_own @ p["turn"].transpose(0, 2, 1)
        new = np.concatenate([to_update, to_reset, to_fresh], axis=2)
        to_inputs[t, :, 0], to_inputs[WINDOW - 1 - t, :, 1] = new
    real = (seen.T >= 0).ravel()
    to_inputs, who = to_inputs.reshape(-1, 6 * h)[real], seen.T.ravel()[real]
    g["enter"], g["shift"] = vectors[who].T @ to_inputs, to_inputs.sum(axis=0)
    gather = lambda at, values, n: np.stack([np.bincount(at, column, n) for column in values.T], axis=1)
    to_vectors = gather(who, to_inputs @ p["enter"].T, len(vectors))
    g["words"] = gather(words.known, to_vectors, len(p["words"]))
    share = to_vectors / np.maximum(np.bincount(words.of, minlength=len(vectors)), 1)[:, None]
    g["letters"] = gather(words.trigrams, share[words.of], len(p["letters"]))
    return g


def start(words: int, seed: int = 1, dtype: str = "f4") -> dict[str, np.ndarray]:
    """Random parameters for a vocabulary of this size."""
    draw = np.random.default_rng(seed)
    sizes = {"words": (words + 1, WIDTH), "letters": (TRIGRAMS, WIDTH), "enter": (WIDTH, 6 * HIDDEN), "turn": (2, HIDDEN, 3 * HIDDEN), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
    p = {k: draw.normal(0, 0.3, size).astype(dtype) for k, size in sizes.items()}
    return p | {"shift": np.zeros(6 * HIDDEN, dtype), "bias": np.array([-2.0], dtype)}


def fit(texts: pa.Array, groups: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 256, rate: float = 5e-3) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """Train on windows (texts of at most WINDOW words) of labelled documents (groups).

    One toxic phrase marks a whole document, so after the first epoch only its
    worst window stands for it; windows of clean documents all count.
    """
    _, words = split_words(texts)
    counts = pc.value_counts(pc.utf8_trim(pc.utf8_lower(words), TRIMMED))
    common = sorted(((-x["counts"], x["values"]) for x in counts.to_pylist() if x["counts"] > RARE))[:KEPT_WORDS]
    vocabulary = pa.array([w for _, w in common], pa.large_string())
    owner, numbers, shapes = read_words(texts, vocabulary)
    of, seen = windows(owner, numbers)
    groups, labels = groups[of], labels[of].astype("f4")
    p, draw = start(len(vocabulary)), np.random.default_rng(0)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in (0, 1))
    step = 0
    use = np.arange(len(seen))
    for epoch in range(epochs):
        if epoch:
            vectors = shapes.vectors(p)
            odds = np.concatenate([forward(p, vectors, seen[i : i + 2048])[0] for i in range(0, len(seen), 2048)]) if len(seen) else np.zeros(0)
            order = np.lexsort((-odds, groups))
            worst = order[np.append(True, np.diff(groups[order]) != 0)] if len(order) else order
            use = np.union1d(np.flatnonzero(labels == 0), worst[labels[worst] == 1])
        for at in np.array_split(draw.permutation(use), max(1, len(use) // batch)):
            if not len(at):
                continue
            step += 1
            needed, local = np.unique(seen[at], return_inverse=True)
            pad = int(needed[0] == -1)
            needed, local = needed[pad:], local.reshape(seen[at].shape) - pad
            low, high = np.searchsorted(shapes.of, needed), np.searchsorted(shapes.of, needed, side="right")
            size = high - low
            part = np.repeat(np.arange(len(needed)), size)
            picked = np.repeat(low - np.cumsum(size) + size, size) + np.arange(len(part))
            g = gradients(p, Words(shapes.known[needed], shapes.trigrams[picked], part), local, labels[at])
            for k in p:
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.01 * (g[k] ** 2 - second[k])
                p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(p[k].dtype)
    return vocabulary, p


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, text: str = "text", key: str = "doc_id", label: str = "toxic", *, rows: int = TRAINING_ROWS) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """Learn from about `rows` labelled texts, drawn by a hash of their keys.

    All windows of each drawn text come to the driver, as any of them may be what
    its label is about. Of long texts fewer are drawn. Rows without text or label
    teach nothing; without any the scores mean nothing.
    """
    usable = labels.where(F.col(label).isNotNull() & (F.lit(True) if learn is None else learn)).select(key, F.col(label).cast("int").alias("_label"))
    parts = 1_000_000
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(parts))
    limit = min(parts, math.ceil(parts * rows / max(usable.count(), 1)))
    texts = docs.where(F.col(text).isNotNull())
    chars = texts.join(F.broadcast(usable.where(drawn < limit)), key).agg(F.sum(F.length(text))).first()[0] or 0
    kept = usable.where(drawn < math.ceil(limit * min(1, TRAINING_CHARS / max(chars, 1))))
    sample = texts.join(F.broadcast(kept), key).select(key, "_label", F.split(text, r"[\x20\x09-\x0D]+").alias("_words"))
    cut = F.transform(F.sequence(F.lit(0), F.size("_words") - 1, F.lit(WINDOW)), lambda i: F.array_join(F.slice("_words", i + 1, F.lit(WINDOW)), " "))
    found = sample.select(F.col(key).alias("doc"), "_label", F.explode(cut).alias("text")).toArrow().sort_by([("doc", "ascending"), ("text", "ascending")])
    return fit(found["text"].combine_chunks(), found["doc"].to_numpy(), found["_label"].to_numpy())


def score_toxicity(docs: DataFrame, model: tuple[pa.Array, dict[str, np.ndarray]], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text by its worst window.

    Returns key, score (0 to 1) and n_windows. Null texts and those without words
    have no window and score 0. Every input row gives a row; other columns are left
    out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, p = shared.value
        for whole in batches:
            for batch in slices(whole, 1):
                owner, numbers, words = read_words(batch.column(1), vocabulary)
                of, seen = windows(owner, numbers)
                worst, vectors = np.full(batch.num_rows, -np.inf), words.vectors(p)
                for at in range(0, len(seen), 2048):
                    np.maximum.at(worst, of[at : at + 2048], forward(p, vectors, seen[at : at + 2048])[0])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(worst)), pa.array(np.bincount(of, minlength=batch.num_rows))], names=[key, "score", "n_windows"])

    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(run, f"`{key}` {kind}, score double, n_windows bigint")
