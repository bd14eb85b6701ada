"""A causal self-attention model over classes of subwords, in numpy.

One head reads the classes before each place and predicts the next. Common
subwords are classes of their own; rare ones share a class and are told apart
by counts.
"""

from __future__ import annotations

import numpy as np

CLASSES = 64
WIDTH = 16
#: A window scores this many subwords, each from at least as many before it.
STRIDE = 16
#: Windows that are scored at a time.
MOST = 64


def classes_of(counts: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Class of each subword id, and its log10 probability within the class.
    All but a quarter of the classes hold one common subword."""
    own = classes * 3 // 4
    order = np.argsort(-counts, kind="stable")
    group = np.empty(len(counts), np.int64)
    group[order[:own]] = np.arange(min(own, len(order)))
    rest = order[own:]
    weight = np.cumsum(counts[rest] + 1.0)
    if len(rest):
        group[rest] = own + np.minimum((weight / weight[-1] * (classes - own)).astype(np.int64), classes - own - 1)
    smooth = counts + 1.0
    return group, np.log10(smooth / np.bincount(group, smooth, classes)[group])


class Shares:
    """log10 probability of a subword id within its class, given the one before it
    in its word.

    ``pairs`` are ``before * size + id`` in order, seen ``counts`` times; ``before``
    is ``size`` where a word starts. Half a count is taken from each pair and shared
    among all ids of the class by how common they are, so no id is impossible.
    """

    def __init__(self, group: np.ndarray, inner: np.ndarray, pairs: np.ndarray, counts: np.ndarray, classes: int = CLASSES):
        self.group, self.inner, self.pairs, self.classes, size = group, inner, pairs, classes, len(group)
        at = pairs // size * classes + group[pairs % size]
        total, kinds = (np.bincount(at, w, (size + 1) * classes) for w in (counts, None))
        left = np.divide(kinds / 2, total, out=np.ones(len(total)), where=total > 0)
        self.left = np.log10(left).astype(np.float32)
        self.value = np.log10((counts - 0.5) / total[at] + left[at] * 10 ** inner[pairs % size]).astype(np.float32)

    def log10(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        unseen = self.left[before * self.classes + self.group[ids]] + self.inner[ids]
        if not len(self.pairs):
            return unseen
        pair = before * len(self.group) + ids
        near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[near] == pair, self.value[near], unseen)


def new_model(classes: int = CLASSES, width: int = WIDTH, seed: int = 7) -> dict[str, np.ndarray]:
    """Small random weights. Class number ``classes`` starts a text."""
    r = np.random.default_rng(seed)
    shapes = {"embed": (classes + 1, width), "place": (2 * STRIDE, width), "query": (width, width), "key": (width, width),
              "value": (width, width), "out": (2 * width, classes), "bias": (classes,)}
    return {k: (r.standard_normal(s) * (0 if k == "bias" else 0.3)).astype(np.float32) for k, s in shapes.items()}


def windows(ids: np.ndarray, start: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(inputs, targets) of overlapping windows over each text; -1 pads. The
    targets lie in the second half of a window, each in exactly one. ``at`` names
    where each text starts in ``ids`` and where the last ends; by default all is one."""
    at = np.array([0, len(ids)]) if at is None else at
    size = np.diff(at)
    rows = -(-size // STRIDE)
    first = np.cumsum(rows) - rows
    text, place = np.repeat(np.arange(len(size)), rows), np.arange(len(ids))
    targets = np.full((rows.sum(), STRIDE), -1, np.int64)
    targets.ravel()[place + np.repeat(first * STRIDE - at[:-1], size)] = ids
    # before each text's windows stands one more half: padding, and the start at its end
    halves = np.full((len(targets) + len(size) + 1, STRIDE), -1, np.int64)
    begin = (first + np.arange(len(size))) * STRIDE
    halves.ravel()[place + np.repeat(begin + STRIDE + 1 - at[:-1], size)] = ids
    halves.ravel()[begin + STRIDE] = start
    halves.ravel()[begin] = -1
    own = np.arange(len(targets)) + text
    return np.concatenate((halves[own], halves[own + 1]), axis=1), targets


#: Whether the scored position i may look at place j of its window.
CAUSAL = (np.arange(2 * STRIDE)[None, :] <= (np.arange(STRIDE) + STRIDE)[:, None]).astype(np.float32)


def _joined(m: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The weights as they act together: from what stands at a place to what it
    looks for, and from what stands there and what it reads (and a one) to the classes."""
    width = m["embed"].shape[1]
    return (m["query"] @ m["key"].T / np.float32(np.sqrt(width)),
            np.concatenate((m["out"][:width], m["value"] @ m["out"][width:], m["bias"][None])))


class Scorer:
    """Probabilities under a fitted model. What depends on a class and its place
    alone is worked out once; each subword then looks it up."""

    def __init__(self, m: dict[str, np.ndarray]):
        classes, width = m["out"].shape[1], m["embed"].shape[1]
        seek, out = _joined(m)
        # a column of ones sums the weights; padding has none
        x = np.zeros((2 * STRIDE, classes + 2, width + 1), np.float32)  # place, class, width
        x[:, :-1, :width], x[:, :-1, width] = m["embed"][None] + m["place"][:, None], 1
        last = x[STRIDE:, :, :width]
        flat = lambda t: np.ascontiguousarray(t.reshape(-1, t.shape[2]), np.float32)
        self.rows, self.x, self.query = classes + 2, flat(x), flat(last @ seek)
        self.direct, self.out, self.ones = flat(last @ out[:width] + out[-1]), out[width:-1], np.ones(classes, np.float32)
        size = lambda t: float(np.sqrt((t * t).sum(axis=-1)).max())
        self.steep = size(self.query) * size(self.x[:, :-1]) > 60 or abs(self.direct).max() + size(self.x[:, :-1]) * size(self.out.T) > 60

        # kept from call to call: fresh memory costs as much as the arithmetic
        empty = lambda *shape: np.empty(shape, np.float32)
        self.held = (empty(MOST, STRIDE, width), empty(MOST, 2 * STRIDE, width + 1), empty(MOST, STRIDE, 2 * STRIDE),
                     empty(MOST, STRIDE, width + 1), empty(MOST, STRIDE, width), empty(MOST, STRIDE, classes), empty(MOST, STRIDE, classes))

    def log10(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log10 probability of every target; 0 for padding."""
        found = np.zeros(targets.shape)
        for i in range(0, len(inputs), MOST):
            found[i:i + MOST] = self._some(inputs[i:i + MOST], targets[i:i + MOST])
        return np.where(targets >= 0, found / np.log(10), 0)

    def _some(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        query, x, weight, read, mean, logits, more = (held[:len(inputs)] for held in self.held)
        at = inputs + PLACES * self.rows
        at[inputs < 0] = self.rows - 1
        late = np.maximum(at[:, STRIDE:] - STRIDE * self.rows, 0)
        for table, rows, out in ((self.query, late, query), (self.x, at, x), (self.direct, late, logits)):
            table.take(rows, axis=0, out=out, mode="clip")
        np.matmul(query, x[..., :-1].transpose(0, 2, 1), out=weight)
        if self.steep:  # beyond this, exp would leave float32
            np.clip(weight, -30, 30, out=weight)
        np.exp(weight, out=weight)
        weight *= CAUSAL
        np.matmul(weight, x, out=read)
        np.divide(read[..., :-1], np.maximum(read[..., -1:], 1e-20), out=mean)
        logits, more = logits.reshape(-1, logits.shape[2]), more.reshape(-1, logits.shape[2])
        np.matmul(mean.reshape(-1, mean.shape[2]), self.out, out=more)
        logits += more
        if self.steep:
            logits -= logits.max(axis=1, keepdims=True)
        own = logits.ravel().take(np.arange(len(logits)) * logits.shape[1] + np.maximum(targets, 0).ravel())
        return (own - np.log(np.exp(logits, out=more) @ self.ones)).reshape(targets.shape)


#: Each place of a window.
PLACES = np.arange(2 * STRIDE)


def log10_probability(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """log10 probability of every target; 0 for padding."""
    return Scorer(m).log10(inputs, targets)


class Slopes:
    """Gradients of the mean loss over the targets of up to ``most`` windows. The
    arrays are kept from call to call."""

    def __init__(self, m: dict[str, np.ndarray], most: int):
        classes, width = m["out"].shape[1], m["embed"].shape[1]
        empty = lambda *shape: np.zeros(shape, np.float32)
        # x has a column of ones, which sums the weights; hidden has one for the bias
        self.held = (empty(most, 2 * STRIDE, width + 1), empty(most, STRIDE, 2 * width + 1), empty(most, 2 * STRIDE, 2 * STRIDE),
                     empty(most, 2 * STRIDE, width + 1), empty(most, STRIDE, width + 1), empty(most, STRIDE, classes), empty(most, 2 * STRIDE, width))
        self.held[1][..., -1] = 1

    def __call__(self, m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        x, hidden, both, ahead, read, d, d_x = (held[:len(inputs)] for held in self.held)
        width, classes = m["embed"].shape[1], m["out"].shape[1]
        flat = lambda t: t.reshape(-1, t.shape[-1])
        seek, out = _joined(m)
        padding, wanted = np.flatnonzero(inputs.ravel() < 0), targets.ravel()
        np.concatenate((m["embed"], np.ones((classes + 1, 1), np.float32)), axis=1).take(inputs, axis=0, out=x, mode="wrap")
        x += np.concatenate((m["place"], np.zeros((2 * STRIDE, 1), np.float32)), axis=1)
        flat(x)[padding] = 0

        # forward: how much each place weighs, what is read there, and the classes' chances
        hidden[..., :width] = x[:, STRIDE:, :width]
        last, query = flat(hidden)[:, :width], ahead[:, STRIDE:, :width]
        query[:] = (last @ seek).reshape(query.shape)
        weight, d_score = both[:, :STRIDE], both[:, STRIDE:]
        for steep in (False, True):
            np.matmul(query, x[..., :width].transpose(0, 2, 1), out=weight)
            if steep:  # beyond this, exp would leave float32
                np.clip(weight, -30, 30, out=weight)
            with np.errstate(over="ignore", invalid="ignore"):
                np.exp(weight, out=weight)
                weight *= CAUSAL
                np.matmul(weight, x, out=read)
            total = np.ascontiguousarray(read[..., width:])
            if total.size and 1e-12 < total.min() and total.max() < 1e13:
                break
        total = np.maximum(total, 1e-20)
        mean = hidden[..., width:-1]
        np.divide(read[..., :width], total, out=mean)
        chance = flat(d)
        np.matmul(flat(hidden), out, out=chance)
        if chance.size and max(chance.max(), -chance.min()) > 60:  # beyond this, exp would leave float32
            chance -= chance.max(axis=1, keepdims=True)
        np.exp(chance, out=chance)

        # backward
        scale = (wanted >= 0).astype(np.float32) / np.float32(max(1, (wanted >= 0).sum()))
        chance *= (scale / (chance @ np.ones(classes, np.float32)))[:, None]
        chance.ravel()[np.arange(len(wanted)) * classes + np.maximum(wanted, 0)] -= scale
        back = (chance @ out[:-1].T).reshape(*hidden.shape[:2], -1)
        d_mean = ahead[:, :STRIDE]
        np.divide(back[..., width:], total, out=d_mean[..., :width])
        np.negative(np.einsum("nij,nij->ni", d_mean[..., :width], mean), out=d_mean[..., width])
        np.matmul(d_mean, x.transpose(0, 2, 1), out=d_score)
        d_score *= weight
        d_query = flat(d_score @ x[..., :width])
        np.matmul(both.transpose(0, 2, 1), ahead[..., :width], out=d_x)
        d_x[:, STRIDE:] += back[..., :width] + (d_query @ seek.T).reshape(*hidden.shape[:2], width)
        flat(d_x)[padding] = 0
        d_out, d_seek = (chance.T @ flat(hidden)).T, last.T @ d_query / np.float32(np.sqrt(width))
        # sums by class: much faster in order
        stands = np.where(inputs < 0, classes, inputs).ravel().astype(np.int16)
        often, d_embed = np.bincount(stands, minlength=classes + 1), np.zeros_like(m["embed"])
        d_embed[often > 0] = np.add.reduceat(flat(d_x).take(np.argsort(stands, kind="stable"), axis=0), (np.cumsum(often) - often)[often > 0], axis=0)
        return {"embed": d_embed, "place": d_x.sum(axis=0), "query": d_seek @ m["key"], "key": d_seek.T @ m["query"],
                "value": d_out[width:-1] @ m["out"][width:].T, "out": np.concatenate((d_out[:width], m["value"].T @ d_out[width:-1])), "bias": d_out[-1]}


def gradient(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over the targets."""
    return Slopes(m, len(inputs))(m, inputs, targets)


def average(counts: np.ndarray, group: np.ndarray, classes: int = CLASSES) -> dict[str, np.ndarray]:
    """A new model that knows how common each class is."""
    m, often = new_model(classes), np.bincount(group, counts, classes) + 1.0
    return m | {"bias": np.log(often / often.sum()).astype(np.float32)}


def train(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, rate: float, batch: int = 64, seed: int = 7) -> dict[str, np.ndarray]:
    """``m`` after one pass of Adam over the windows in random order."""
    order, slopes = np.random.default_rng(seed).permutation(len(inputs)), Slopes(m, batch)
    # all weights lie in one array, of which the model's are views
    whole = np.concatenate([w.ravel() for w in m.values()])
    parts = np.split(whole, np.cumsum([w.size for w in m.values()])[:-1])
    m = {k: part.reshape(w.shape) for (k, w), part in zip(m.items(), parts)}
    first, second = np.zeros_like(whole), np.zeros_like(whole)
    for step, at in enumerate(range(0, len(order), batch), 1):
        rows = order[at:at + batch]
        found = slopes(m, inputs[rows], targets[rows])
        g = np.concatenate([found[k].ravel() for k in m])
        first += np.float32(0.1) * (g - first)
        second += np.float32(0.01) * (g * g - second)
        whole -= np.float32(rate / (1 - 0.9 ** step)) * first / (np.sqrt(second / np.float32(1 - 0.99 ** step)) + np.float32(1e-8))
    return m
