"""Toxicity scores from a small recurrent network that reads words and their characters.

A word enters as the mean of learned vectors of the word itself and of its three-character pieces.
A bidirectional gated recurrent network reads windows of words, attention pools its states, and one
logistic unit scores the window.  Labels are known for whole documents only, so training first
takes every window of a toxic document as toxic and then only those that the network itself finds
most toxic.  A document's score comes from the highest of all its overlapping windows.
"""

from __future__ import annotations

import itertools
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.llm.texts import TextWork, held_out, labelled_sample, log_odds, map_texts

PER_CLASS = 1000
WINDOW, STEP = 32, 16  # half a window, so that a passage of up to 17 words stands whole in one
WORD_ROWS, PIECE_ROWS = 1 << 15, 1 << 13
WIDTH, STATES = 16, 8
BATCH = 512
PASSES, FIRST_BATCHES = 6, (100, 200)  # over all windows before the first choice of toxic ones, and its limits in batches
NEXT_BATCHES = (50, 50)  # after each choice
REMEMBERED_WORDS = 400_000

_BLANKS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case."""
    return text.lower().translate(_BLANKS).split()


@dataclass
class Parts:
    """Rows of the vector table for many words: one for each word and one for each three-character piece."""

    word: np.ndarray
    piece: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Parts:
        text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.ones(len(text), bool)
        end = np.cumsum(size + 2)
        inside[end - 1] = inside[end - 2] = False
        code = (text[:-2] << 16 | text[1:-1] << 8 | text[2:])[inside[:-2]] * np.uint32(2654435761)
        rows = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_ROWS
        return cls(rows, WORD_ROWS + (code >> 19).astype(np.int64), size)

    def vectors(self, table: np.ndarray) -> np.ndarray:
        first = np.cumsum(self.size) - self.size
        return (table[self.word] + np.add.reduceat(table[self.piece], first)) / (self.size + 1).astype(np.float32)[:, None]

    def only(self, chosen: np.ndarray) -> Parts:
        first, size = (np.cumsum(self.size) - self.size)[chosen], self.size[chosen]
        at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
        return Parts(self.word[chosen], self.piece[at], size)


def _sum_by(index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in ``index`` and the sum of the rows of ``values`` that belong to each."""
    order = np.argsort(index, kind="stable")
    own = index[order]
    first = np.r_[0, np.nonzero(own[1:] != own[:-1])[0] + 1]
    return own[first], np.add.reduceat(values[order], first)


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _start(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"w": (2, WIDTH, 3 * STATES), "u": (2, STATES, 3 * STATES), "b": (2, 3 * STATES), "look": (2 * STATES,), "out": (2 * STATES,), "bias": (1,)}
    weights = {k: (rng.normal(size=s) * 0.3).astype(np.float32) for k, s in shapes.items()}
    weights["b"][:] = weights["bias"][:] = 0
    weights["table"] = (rng.normal(size=(WORD_ROWS + PIECE_ROWS, WIDTH)) * 0.3).astype(np.float32)
    weights["table"][:WORD_ROWS] = 0
    return weights


def forward(p: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, keep: bool = False):
    """Scores (before the logistic function) of windows ``x`` (place, window, width); ``real`` marks true words."""
    places, n, _ = x.shape
    states, saved = np.empty((places, n, 2 * STATES), x.dtype), []
    for d in (0, 1):
        own = slice(d * STATES, (d + 1) * STATES)
        into, h = x @ p["w"][d] + p["b"][d], np.zeros((n, STATES), x.dtype)
        for t in range(places) if d == 0 else range(places - 1, -1, -1):
            back = h @ p["u"][d]
            gates = _sigmoid(into[t, :, : 2 * STATES] + back[:, : 2 * STATES])
            z, r = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(into[t, :, 2 * STATES :] + r * back[:, 2 * STATES :])
            if keep:
                saved.append((d, t, h, z, r, new, back[:, 2 * STATES :]))
            h = new + z * (h - new)
            states[t, :, own] = h
    look = np.where(real, states @ p["look"], -1e9).astype(x.dtype)
    share = np.exp(look - look.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    score = pooled @ p["out"] + p["bias"][0]
    return (score, (states, share, pooled, saved)) if keep else score


def gradients(p: dict[str, np.ndarray], x: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of all weights but the table, and of the inputs, from the error of each score."""
    states, share, pooled, saved = kept
    g = {k: np.zeros_like(v) for k, v in p.items() if k != "table"}
    g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
    down = error[:, None] * p["out"]
    pull = np.einsum("tnh,nh->tn", states, down)
    pull = share * (pull - (share * pull).sum(0))
    g["look"] = np.einsum("tn,tnh->h", pull, states)
    to_states = share[..., None] * down + pull[..., None] * p["look"]
    to_x, carry, last = np.zeros_like(x), 0.0, None
    for d, t, h, z, r, new, back in reversed(saved):
        if d != last:
            carry, last = 0.0, d
        dh = to_states[t, :, d * STATES : (d + 1) * STATES] + carry
        dz, dn = dh * (h - new) * z * (1 - z), dh * (1 - z) * (1 - new**2)
        dr = dn * back * r * (1 - r)
        into, behind = np.concatenate([dz, dr, dn], 1), np.concatenate([dz, dr, dn * r], 1)
        g["w"][d] += x[t].T @ into
        g["u"][d] += h.T @ behind
        g["b"][d] += into.sum(0)
        to_x[t] += into @ p["w"][d].T
        carry = dh * z + behind @ p["u"][d].T
    return g, to_x


def _cut(numbers: list[np.ndarray], step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts given as word numbers (-1 fills the last one), and each text's first window."""
    counts = [max(1, -(-(len(n) - WINDOW) // step) + 1) for n in numbers]
    out = np.full((sum(counts), WINDOW), -1, np.int64)
    at = 0
    for own, k in zip(numbers, counts, strict=True):
        padded = np.full((k - 1) * step + WINDOW, -1, np.int64)
        padded[: len(own)] = own
        out[at : at + k] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]
        at += k
    return out, np.r_[0, np.cumsum(counts)[:-1]].astype(np.int64), np.array(counts)


def _scores(p: dict[str, np.ndarray], windows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores of windows; the last row of ``vectors`` is the filler's."""
    parts = []
    for at in range(0, len(windows), 2048):
        own = windows[at : at + 2048].T
        real = own >= 0
        real[0] = True
        parts.append(forward(p, vectors[own], real))
    return np.concatenate(parts)


@dataclass
class ToxicityModel:
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def scorer(self):
        """A function from whole texts to probabilities; it remembers the vectors of words."""
        number = Numbers()
        vectors = np.zeros((1, WIDTH), np.float32)

        def score(texts: list[bytes]) -> np.ndarray:
            nonlocal vectors
            if len(number) > REMEMBERED_WORDS:
                number.clear()
                vectors = np.zeros((1, WIDTH), np.float32)
            known = len(number)
            numbers = [number.of(words_of(t)) for t in texts]
            if len(number) > known:
                fresh = Parts.of(list(itertools.islice(number, known, None)))
                vectors = np.concatenate([vectors[:-1], fresh.vectors(self.weights["table"]), vectors[-1:]])
            windows, first, _ = _cut(numbers, STEP)
            most = np.maximum.reduceat(_scores(self.weights, windows, vectors), first)
            return _sigmoid(self.slope * most.astype(float) + self.shift)

        return score


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the network and the logistic scale of document scores to whole labelled texts of both classes."""
    rng, p = np.random.default_rng(seed), _start(seed)
    number = Numbers()
    numbers = [number.of(words_of(t)) for t in texts]
    parts = Parts.of(list(number)) if number else None
    windows, first, counts = _cut(numbers, STEP)
    owner = np.repeat(np.arange(len(texts)), counts)
    label = toxic[owner].astype(np.float32)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items() if k != "table"}
    squares, turn = np.full(len(p["table"]), 1e-4, np.float32), 0
    negative, positive = np.nonzero(label == 0)[0], np.nonzero(label)[0]
    filler = np.zeros((1, WIDTH), np.float32)

    def scores(chosen: np.ndarray) -> np.ndarray:
        vectors = np.concatenate([parts.vectors(p["table"]), filler]) if parts else filler
        return _scores(p, windows[chosen], vectors)

    # More passes over a small sample would only learn its innocent words by heart.
    opening = min(max(PASSES * len(windows) // BATCH, FIRST_BATCHES[0]), FIRST_BATCHES[1])
    for stage, batches in enumerate((opening, *NEXT_BATCHES)):
        if stage:  # of toxic texts, only the windows that look toxic, the highest one in any case
            all_ = np.nonzero(label)[0]
            score = np.full(len(windows), -np.inf, np.float32)
            score[all_] = scores(all_)
            positive = all_[(score >= np.maximum.reduceat(score, first)[owner])[all_] | (score[all_] > 0)]
        for _ in range(batches):
            drawn = np.r_[rng.choice(positive, BATCH // 2), rng.choice(negative, BATCH // 2)]
            own = windows[drawn].T
            used, where = np.unique(own, return_inverse=True)
            where, real = where.reshape(own.shape), own >= 0
            real[0] = True
            blank = int(used[0] < 0)
            batch = parts.only(used[blank:]) if parts and len(used) > blank else None
            vectors = np.concatenate([filler[:blank], batch.vectors(p["table"])]) if batch else filler
            x = vectors[where]
            score, kept = forward(p, x, real, keep=True)
            g, to_x = gradients(p, x, kept, ((_sigmoid(score) - label[drawn]) / len(score)).astype(np.float32))
            turn += 1
            for k, (m, v) in moment.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                p[k] -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
            if batch:
                to_word = _sum_by(where.ravel(), to_x.reshape(-1, WIDTH))[1][blank:] / (batch.size + 1).astype(np.float32)[:, None]
                rows, change = _sum_by(np.r_[batch.word, batch.piece], np.concatenate([to_word, np.repeat(to_word, batch.size, 0)]))
                squares[rows] += (change**2).mean(1)
                p["table"][rows] -= 0.1 * change / np.sqrt(squares[rows])[:, None]
    most = np.maximum.reduceat(scores(np.arange(len(windows))), first).astype(float)
    return ToxicityModel(p, *_logistic_scale(most, toxic))


def _logistic_scale(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn document scores into probabilities, with a slight pull to no slope."""
    slope, shift = 1.0, 0.0
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(slope * score + shift, -30, 30)))
        w = q * (1 - q) + 1e-6
        step = np.linalg.solve(
            [[(w * score**2).sum() + 1, (w * score).sum()], [(w * score).sum(), w.sum() + 1e-3]], [((q - label) * score).sum() + slope, (q - label).sum()]
        )
        slope, shift = slope - float(np.clip(step[0], -1, 1)), shift - float(np.clip(step[1], -2, 2))
    return slope, shift


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted``, one row per row.

    Training takes at most ``per_class`` whole labelled documents of each class, never held-out ones.
    If one class is missing among them, every text gets the class that is there (0 without labels).
    Null and empty texts are scored as a window without words.
    """
    few = labelled_sample(docs, labels, "toxic", doc_id, text, per_class).select("_id", "label", "text").collect()
    few.sort(key=lambda r: (r._id, r.text))
    toxic = np.array([r.label for r in few])
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if len(set(toxic.tolist())) < 2:
        scored = rows.select("doc_id", F.lit(float(toxic[0]) if few else 0.0).alias("score"))
    else:
        trained = train([r.text.encode() for r in few], toxic)
        # The sample holds more toxic texts than the labels do; the scores allow for that.
        trained.shift += log_odds(labels, "toxic", doc_id) - float(np.log(toxic.mean() / (1 - toxic.mean())))
        model = docs.sparkSession.sparkContext.broadcast(trained)

        def start() -> TextWork:
            score = model.value.scorer()
            return lambda texts: [score(texts).tolist()]

        scored = map_texts(rows, ["doc_id"], "text", start, {"score": "double"})
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
