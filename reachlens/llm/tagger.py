"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are read as coarse classes, since the shape of personal data matters and the letters don't. All
windows of a batch advance together, one character at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Classes of characters: each sign of this string by itself, then digits, small and capital letters, other white space, the rest.
SIGNS = "@.-+() _%:/=\"'#,[]"
DIGIT, SMALL, CAPITAL, SPACE, REST = range(len(SIGNS), len(SIGNS) + 5)
CLASSES = len(SIGNS) + 5


def _class_table() -> np.ndarray:
    table = np.full(128, REST, np.uint8)
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = i
    table[48:58], table[65:91], table[97:123], table[9:14] = DIGIT, CAPITAL, SMALL, SPACE
    return table


_TABLE = _class_table()


def classes(text: str) -> np.ndarray:
    """One class for each code point; letters beyond ASCII count as small ones."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], np.uint8(SMALL))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name: for each direction d in 0, 1 the input x{d}, recurrence h{d}; then out, bias, and step between tags."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(tags: int, width: int, seed: int) -> Tagger:
        pick = np.random.default_rng(seed)
        draw = lambda *shape: pick.normal(0, 0.25, shape).astype(np.float32)
        weights = {f"x{d}": draw(CLASSES, 4 * width) for d in (0, 1)} | {f"h{d}": draw(width, 4 * width) for d in (0, 1)}
        for d in (0, 1):
            weights[f"x{d}"][:, width: 2 * width] += 1  # remember at first
        return Tagger(weights | {"out": draw(2 * width, tags), "bias": np.zeros(tags, np.float32), "step": np.zeros((tags, tags), np.float32)})

    def _read(self, x: np.ndarray, d: int, keep: bool) -> tuple[np.ndarray, list]:
        """States after each character, (length, windows, width), reading on (d = 0) or back (d = 1)."""
        wx, wh = self.weights[f"x{d}"], self.weights[f"h{d}"]
        width, (count, length) = wh.shape[0], x.shape
        h = c = np.zeros((count, width), np.float32)
        out, kept = np.empty((length, count, width), np.float32), []
        for t in range(length) if d == 0 else range(length - 1, -1, -1):
            z = wx[x[:, t]] + h @ wh
            gates = _sigmoid(z[:, : 3 * width])
            new = np.tanh(z[:, 3 * width:])
            i, f, o = gates[:, :width], gates[:, width: 2 * width], gates[:, 2 * width:]
            before, c = c, f * c + i * new
            top = np.tanh(c)
            if keep:
                kept.append((t, h, before, i, f, o, new, top))
            h = o * top
            out[t] = h
        return out, kept

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores of each tag, (length, windows, tags)."""
        states = np.concatenate([self._read(x, d, False)[0] for d in (0, 1)], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each window (windows, length), and how much each is better there than tag 0."""
        scores = self.emissions(x)
        step, length = self.weights["step"], len(scores)
        total, back = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, length):
            ways = total[:, :, None] + step
            back[t] = ways.argmax(1)
            total = ways.max(1) + scores[t]
        tags = np.empty((length, x.shape[0]), np.int64)
        tags[-1], rows = total.argmax(1), np.arange(x.shape[0])
        for t in range(length - 1, 0, -1):
            tags[t - 1] = back[t, rows, tags[t]]
        better = np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0]
        return tags.T, better.T

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags ``y`` per character."""
        w, (count, length) = self.weights, x.shape
        read = [self._read(x, d, True) for d in (0, 1)]
        states = np.concatenate([r[0] for r in read], axis=2)
        scores, step = states @ w["out"] + w["bias"], w["step"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        tags = np.arange(scores.shape[2])
        true = (y.T[:, :, None] == tags).astype(np.float32)
        pull = (np.exp(ahead + behind - whole[:, None]) - true) / (count * length)
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None])
        out = {"step": (pairs.sum((0, 1)) - np.einsum("tni,tnj->ij", true[:-1], true[1:])) / (count * length),
               "out": np.einsum("tni,tnj->ij", states, pull), "bias": pull.sum((0, 1))}
        to_states, width = pull @ w["out"].T, w["h0"].shape[0]
        for d in (0, 1):
            wh, gx, gh = w[f"h{d}"], np.zeros_like(w[f"x{d}"]), np.zeros_like(w[f"h{d}"])
            dh = dc = np.zeros((count, width), np.float32)
            for t, h, before, i, f, o, new, top in reversed(read[d][1]):
                dh = dh + to_states[t, :, d * width: (d + 1) * width]
                dc = dc + dh * o * (1 - top ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                gh += h.T @ dz
                np.add.at(gx, x[:, t], dz)
                dh, dc = dz @ wh.T, dc * f
            out |= {f"x{d}": gx, f"h{d}": gh}
        return out


def train(x: np.ndarray, y: np.ndarray, tags: int, width: int = 12, rounds: int = 500, batch: int = 96, rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit a tagger to windows ``x`` of character classes and their tags ``y`` by Adam."""
    model, pick = Tagger.fresh(tags, width, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for n in range(1, rounds + 1):
        own = pick.integers(0, len(x), batch)
        speed = rate * min(1.0, 2 * (1 - n / (rounds + 1)))
        for k, g in model.gradients(x[own], y[own]).items():
            g = np.clip(g, -0.05, 0.05)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            step = speed * mean[k] / (1 - 0.9 ** n) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)
            model.weights[k] = (model.weights[k] - step).astype(np.float32)
    return model
