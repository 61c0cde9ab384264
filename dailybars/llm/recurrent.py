"""A small gated recurrent network over word ids, in numpy: forward, truncated backpropagation and scoring.

The output is factored: first the class of the next word, then the word within its class. Ids ascend by
rarity and a class is a run of ids, so a step costs two short softmaxes instead of one over all words.
The id after the last word stands for all rarer words together and is a class by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words in a class.
CLASS_WORDS = 32


@dataclass(frozen=True)
class Shape:
    """Sizes of a network: words with an id of their own, and numbers in the state."""

    words: int
    hidden: int = 16

    @property
    def classes(self) -> int:
        return -(-self.words // CLASS_WORDS)

    def arrays(self) -> dict[str, tuple[int, ...]]:
        h, c = self.hidden, self.classes
        return {"embed": (self.words + 1, h), "enter": (h, 3 * h), "bias": (3 * h,), "turn": (h, 3 * h),
                "to_class": (h, c + 1), "class_bias": (c + 1,), "to_word": (c, h, CLASS_WORDS), "word_bias": (c, CLASS_WORDS)}

    def unpack(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The named arrays of a network as views of its one long vector."""
        out, at = {}, 0
        for name, shape in self.arrays().items():
            size = int(np.prod(shape))
            out[name] = flat[at:at + size].reshape(shape)
            at += size
        return out


def start_network(shape: Shape, share: np.ndarray) -> np.ndarray:
    """A network that gives every id its ``share`` of all tokens (the last is that of all rarer words), whatever came before."""
    random = np.random.default_rng(11)
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.arrays().values()), np.float32)
    net = shape.unpack(flat)
    for name in ("embed", "enter", "turn"):
        net[name][:] = random.standard_normal(net[name].shape) * (0.3 if name == "embed" else 1 / np.sqrt(shape.hidden))
    padded = np.zeros(shape.classes * CLASS_WORDS)
    padded[:shape.words] = share[:-1]
    by_class = padded.reshape(shape.classes, CLASS_WORDS)
    net["class_bias"][:] = np.log(np.append(by_class.sum(axis=1), share[-1]).clip(1e-9))
    net["word_bias"][:] = np.where(by_class > 0, np.log(by_class.clip(1e-30)), -1e4)
    return flat


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _step(entered: np.ndarray, state: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for many texts: the new state and what backpropagation needs."""
    h = state.shape[1]
    turned = state @ turn
    gates = _sigmoid(entered[:, :2 * h] + turned[:, :2 * h])
    keep, reset = gates[:, :h], gates[:, h:]
    fresh = np.tanh(entered[:, 2 * h:] + reset * turned[:, 2 * h:])
    return fresh + keep * (state - fresh), gates, fresh, turned[:, 2 * h:]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))
    return x


def _runs(groups: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that brings equal groups together, and each group's value, start and end in it."""
    order = np.argsort(groups, kind="stable")
    values, starts = np.unique(groups[order], return_index=True)
    return order, list(zip(values.tolist(), starts.tolist(), [*starts[1:].tolist(), len(groups)], strict=True))


def log_probabilities(net: dict[str, np.ndarray], shape: Shape, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The natural log probability of each target id after its state."""
    group = targets // CLASS_WORDS if shape.words else np.zeros_like(targets)
    group = np.where(targets == shape.words, shape.classes, group)
    out = _log_softmax(states @ net["to_class"] + net["class_bias"])[np.arange(len(targets)), group].astype(np.float64)
    order, runs = _runs(group)
    for c, a, b in runs:
        if c < shape.classes:
            rows = order[a:b]
            within = _log_softmax(states[rows] @ net["to_word"][c] + net["word_bias"][c])
            out[rows] += within[np.arange(b - a), targets[rows] % CLASS_WORDS]
    return out


def score_texts(flat: np.ndarray, shape: Shape, ids: np.ndarray, starts: np.ndarray, end: int, block: int = 8192) -> np.ndarray:
    """The natural log probability of each text ``ids[starts[i]:starts[i + 1]]``, whose last id is ``end``.

    All texts advance together, the longest first, and each keeps its state from its first to its last token.
    """
    net, sizes = shape.unpack(flat), np.diff(starts)
    entered = net["embed"] @ net["enter"] + net["bias"]
    order = np.argsort(-sizes, kind="stable")
    begins, total = starts[:-1][order], np.zeros(len(sizes))
    active = len(sizes) - np.searchsorted(sizes[order][::-1], np.arange(int(sizes.max(initial=0))), side="right")
    state, before = np.zeros((len(sizes), shape.hidden), np.float32), np.full(len(sizes), end)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for t, n in enumerate(active.tolist()):
        state = _step(entered[before[:n]], state[:n], net["turn"])[0]
        before = ids[begins[:n] + t]
        waiting.append((state, before))
        held += n
        if held >= block or t + 1 == len(active):
            found = log_probabilities(net, shape, np.concatenate([s for s, _ in waiting]), np.concatenate([i for _, i in waiting]))
            total += np.bincount(np.concatenate([np.arange(len(i)) for _, i in waiting]), found, len(sizes))
            waiting, held = [], 0
    out = np.empty(len(sizes))
    out[order] = total
    return out


class Learner:
    """Truncated backpropagation with step sizes of their own for every parameter, shrinking with its past gradients."""

    def __init__(self, flat: np.ndarray, shape: Shape, rate: float = 0.2):
        self.flat, self.shape, self.rate = flat.copy(), shape, rate
        self.net, self.past = shape.unpack(self.flat), shape.unpack(np.full_like(self.flat, 1e-2))

    def _move(self, name: str, gradient: np.ndarray, at=...) -> None:
        past = self.past[name][at] + gradient * gradient
        self.past[name][at] = past
        self.net[name][at] -= self.rate * gradient / np.sqrt(past)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, fresh_start: np.ndarray, state: np.ndarray):
        """Loss and gradients over a window ``[step, lane]``, and the state after it.

        The state is cleared where a text begins. Gradients of embeddings and word weights come as (rows, gradient) pairs.
        """
        net, shape, h = self.net, self.shape, self.shape.hidden
        steps, lanes = inputs.shape
        count = steps * lanes
        entered = (net["embed"][inputs.ravel()] @ net["enter"] + net["bias"]).reshape(steps, lanes, 3 * h)
        befores, trail = np.empty((steps, lanes, h), np.float32), []
        states = np.empty((steps, lanes, h), np.float32)
        for t in range(steps):
            befores[t] = state * ~fresh_start[t][:, None]
            state, *rest = _step(entered[t], befores[t], net["turn"])
            trail.append(rest)
            states[t] = state
        flat_states, flat_targets = states.reshape(count, h), targets.ravel()
        group = np.where(flat_targets == shape.words, shape.classes, flat_targets // CLASS_WORDS)
        of_class = _log_softmax(flat_states @ net["to_class"] + net["class_bias"])
        loss = -float(of_class[np.arange(count), group].sum())
        error = np.exp(of_class)
        error[np.arange(count), group] -= 1
        error /= lanes
        found = {"to_class": flat_states.T @ error, "class_bias": error.sum(axis=0)}
        back = error @ net["to_class"].T
        order, runs = _runs(group)
        words = []
        for c, a, b in runs:
            if c == shape.classes:
                continue
            rows = order[a:b]
            own, place = flat_states[rows], flat_targets[rows] % CLASS_WORDS
            within = _log_softmax(own @ net["to_word"][c] + net["word_bias"][c])
            loss -= float(within[np.arange(b - a), place].sum())
            error = np.exp(within)
            error[np.arange(b - a), place] -= 1
            error /= lanes
            words.append((c, own.T @ error, error.sum(axis=0)))
            back[rows] += error @ net["to_word"][c].T
        back = back.reshape(steps, lanes, h)
        into, turned = np.empty((steps, lanes, 3 * h), np.float32), np.empty((steps, lanes, 3 * h), np.float32)
        later = np.zeros((lanes, h), np.float32)
        for t in range(steps - 1, -1, -1):
            later += back[t]
            gates, fresh, part = trail[t]
            keep, reset = gates[:, :h], gates[:, h:]
            d_fresh = later * (1 - keep) * (1 - fresh * fresh)
            into[t, :, :h] = later * (befores[t] - fresh) * keep * (1 - keep)
            into[t, :, h:2 * h] = d_fresh * part * reset * (1 - reset)
            into[t, :, 2 * h:] = d_fresh
            turned[t, :, :2 * h], turned[t, :, 2 * h:] = into[t, :, :2 * h], d_fresh * reset
            later = (later * keep + turned[t] @ net["turn"].T) * ~fresh_start[t][:, None]
        into, turned, seen = into.reshape(count, 3 * h), turned.reshape(count, 3 * h), inputs.ravel()
        found |= {"turn": befores.reshape(count, h).T @ turned, "bias": into.sum(axis=0), "enter": net["embed"][seen].T @ into}
        order = np.argsort(seen, kind="stable")
        rows, firsts = np.unique(seen[order], return_index=True)
        found["embed"] = (rows, np.add.reduceat((into @ net["enter"].T)[order], firsts, axis=0))
        return loss, found, words, state

    def learn(self, ids: np.ndarray, end: int, steps: int = 32) -> float:
        """One pass over texts laid end to end, each closed by ``end``, in lanes side by side; the mean loss of a token."""
        lanes = int(np.clip(len(ids) // 4096, 1, 128))
        length = len(ids) // lanes
        grid = ids[:lanes * length].reshape(lanes, length).T
        before = np.vstack([np.full((1, lanes), end, grid.dtype), grid[:-1]])
        state, total = np.zeros((lanes, self.shape.hidden), np.float32), 0.0
        for t in range(0, length, steps):
            inputs = before[t:t + steps]
            loss, found, words, state = self.gradients(inputs, grid[t:t + steps], inputs == end, state)
            total += loss
            rows, gradient = found.pop("embed")
            self._move("embed", gradient, rows)
            for name, gradient in found.items():
                self._move(name, gradient)
            for c, weights, bias in words:
                self._move("to_word", weights, c)
                self._move("word_bias", bias, c)
        if lanes * length < len(ids):  # fewer tokens than lanes are left over
            total += self.learn(ids[lanes * length:], end) * (len(ids) - lanes * length)
        return total / max(1, len(ids))
