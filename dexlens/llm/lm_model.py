"""A small causal self-attention model over subword ids, trained and run in numpy.

The model predicts the next id in three steps: the group of its class and the class within the group, both from
the ids before it, and the id within its class from corpus counts.  Together these are a proper distribution over
ids.  Classes hold ids of like frequency.  Ids that open something new (they begin a word, or end the text) have
groups of their own, so the chance that a word is complete is the chance of those groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import sqrt

import numpy as np

WINDOW = 32
#: A later window repeats the last ids of the one before as context and scores the rest.
STRIDE = 16
WIDTH = 16
#: Groups of classes, those of them for opening ids, and classes in each.
GROUPS = 16
OPENING = 10
MEMBERS = 16
CLASSES = GROUPS * MEMBERS
HIDDEN = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)
#: Scores of groups and of a group's members stand in one row.  ``BESIDE`` sums each kind for all of its places;
#: ``SUMS`` gives the sums of all groups, of the opening ones and of the members.
KINDS = np.repeat([0, 1], [GROUPS, MEMBERS])
BESIDE = (KINDS[:, None] == KINDS).astype(np.float32)
SUMS = np.stack([KINDS == 0, np.arange(GROUPS + MEMBERS) < OPENING, KINDS == 1], axis=1).astype(np.float32)
#: The starting score of a class without ids, whose probability stays next to nothing.
ABSENT = -40.0


@dataclass
class Attention:
    """``weights`` by name; ``classes`` and ``log_share`` (log10 of its share of the class) by id."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    log_share: np.ndarray

    @property
    def end(self) -> int:
        """The id that ends a text, and that stands before its first one."""
        return len(self.classes) - 1


def id_classes(counts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id and the log10 of its share of the class.

    Three quarters of the classes of either kind hold one frequent id each, the others ids of falling
    frequency, in ever larger numbers.
    """
    classes = np.empty(len(counts), dtype=np.int64)
    for first, size, ids in ((0, OPENING * MEMBERS, np.flatnonzero(opens)), (OPENING * MEMBERS, CLASSES - OPENING * MEMBERS, np.flatnonzero(~opens))):
        single, place = size * 3 // 4, np.arange(len(ids))
        cuts = np.geomspace(single, max(len(ids), single + 1), size - single + 1)[1:]
        number = np.minimum(place, single + np.searchsorted(cuts, place, side="right"))
        classes[ids[np.argsort(-counts[ids], kind="stable")]] = first + np.minimum(number, size - 1)
    smooth = counts + 0.1
    return classes, np.log10(smooth / np.bincount(classes, weights=smooth, minlength=CLASSES)[classes])


def fresh_model(counts: np.ndarray, opens: np.ndarray, spread: float = 0.2) -> Attention:
    """A model that knows the corpus counts of all ids and has random weights; with ``spread`` 0, the counts alone."""
    classes, log_share = id_classes(counts, opens)
    rng = np.random.default_rng(0)
    shapes = {"ids": (len(counts), WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "group": (WIDTH, GROUPS), "member": (WIDTH, CLASSES)}
    w = {k: rng.normal(scale=spread, size=s).astype(np.float32) for k, s in shapes.items()}
    mass = np.bincount(classes, weights=counts + 0.1, minlength=CLASSES)
    for name, m in (("group_bias", mass.reshape(GROUPS, MEMBERS).sum(axis=1)), ("member_bias", mass)):
        w[name] = np.where(m > 0, np.log(np.maximum(m, 0.1) / mass.sum()), ABSENT).astype(np.float32)
    return Attention(w, classes, log_share)


def attended(w: dict[str, np.ndarray], x: np.ndarray, skipped: int = 0) -> tuple[np.ndarray, ...]:
    """What attention makes of each place after the skipped ones, and the steps on the way there.

    The states behind the scores are ``x`` itself: query and key act as one matrix, and values are taken from the
    sum over places.  So only sums as wide as a state are divided by the total, not the weights of all places.
    """
    match = w["query"] @ w["key"].T / sqrt(WIDTH)
    own = x[:, skipped:].reshape(-1, WIDTH)
    asked = (own @ match).reshape(len(x), -1, WIDTH)
    chances = asked @ x.transpose(0, 2, 1)
    # Scores beyond 80 either way count as 80, which keeps every sum finite and above 0.
    np.clip(chances, -80, 80, out=chances)
    chances += HIDDEN[skipped:]
    np.exp(chances, out=chances)
    total = chances.reshape(-1, WINDOW) @ np.ones((WINDOW, 1), dtype=x.dtype)
    read = (chances @ x).reshape(-1, WIDTH)
    read /= total
    h = read @ w["value"]
    h += own
    return h, match, asked, chances, total, read


class ClassScores:
    """Scores of all groups, and of the classes in the group of each row's own class.

    The rows of ``h`` are taken in the ``order`` of their classes, so those of a group stand together.
    """

    def __init__(self, w: dict[str, np.ndarray], h: np.ndarray, order: np.ndarray, classes: np.ndarray):
        self.h = np.ones((len(order), WIDTH + 1), dtype=h.dtype)
        self.h[:, :-1] = h.take(order, axis=0)
        self.weights = np.empty((GROUPS, WIDTH + 1, GROUPS + MEMBERS), dtype=h.dtype)
        self.weights[..., :GROUPS] = np.vstack([w["group"], w["group_bias"]])
        self.weights[..., GROUPS:] = np.vstack([w["member"], w["member_bias"]]).reshape(-1, GROUPS, MEMBERS).transpose(1, 0, 2)
        cuts = np.searchsorted(classes, np.arange(GROUPS + 1) * MEMBERS).tolist()
        self.parts = [(g, slice(a, b)) for g, (a, b) in enumerate(pairwise(cuts)) if a < b]
        self.scores = np.empty((len(order), GROUPS + MEMBERS), dtype=h.dtype)
        for g, at in self.parts:
            np.matmul(self.h[at], self.weights[g], out=self.scores[at])
        np.clip(self.scores, -80, 80, out=self.scores)
        group, member = np.divmod(classes, MEMBERS)
        start = np.arange(len(order)) * (GROUPS + MEMBERS)
        #: Where the scores of each row's own group and class stand.
        self.own = start + group, start + GROUPS + member

    def gradients(self, d_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the rows, of the groups' weights and of the classes' weights, both with the bias last."""
        d_h, d_weights = np.empty((len(d_scores), WIDTH), dtype=d_scores.dtype), np.zeros_like(self.weights)
        for g, at in self.parts:
            np.matmul(d_scores[at], self.weights[g, :-1].T, out=d_h[at])
            np.matmul(self.h[at].T, d_scores[at], out=d_weights[g])
        return d_h, d_weights[..., :GROUPS].sum(axis=0), d_weights[..., GROUPS:].transpose(1, 0, 2).reshape(-1, CLASSES)


def loss_and_gradients(w: dict[str, np.ndarray], given: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the wanted classes, (batch, WINDOW), and its gradient for each weight."""
    x = w["ids"].take(given, axis=0)
    x += w["places"]
    flat = x.reshape(-1, WIDTH)
    h, match, asked, chances, total, read = attended(w, x)
    # In the order of their classes: only the classes of the wanted group play a part.
    order = np.argsort(wanted.astype(np.uint8), axis=None, kind="stable")
    found = ClassScores(w, h, order, wanted.take(order))
    shares = np.exp(found.scores, out=found.scores)
    shares /= shares @ BESIDE.astype(x.dtype, copy=False)
    group, member = found.own
    loss = -np.log(shares.take(group) * shares.take(member) + 1e-24).sum() / wanted.size
    shares.ravel()[group] -= 1
    shares.ravel()[member] -= 1
    shares /= wanted.size
    d_sorted, d_group, d_member = found.gradients(shares)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    d_h = d_sorted.take(back, axis=0)
    d_read = d_h @ w["value"].T
    d_read /= total
    d_scores = d_read.reshape(x.shape) @ x.transpose(0, 2, 1)
    d_scores -= ((d_read * read) @ np.ones((WIDTH, 1), dtype=x.dtype)).reshape(*given.shape, 1)
    d_scores *= chances
    d_asked = (d_scores @ x).reshape(-1, WIDTH)
    d_match = flat.T @ d_asked / sqrt(WIDTH)
    d_x = chances.transpose(0, 2, 1) @ d_read.reshape(x.shape)
    d_x += d_scores.transpose(0, 2, 1) @ asked
    d_flat = d_x.reshape(-1, WIDTH)
    d_flat += d_asked @ match.T
    d_flat += d_h
    return loss, {
        "ids": sums_by_id(given, d_flat, len(w["ids"])),
        "places": d_x.sum(axis=0),
        "query": d_match @ w["key"],
        "key": d_match.T @ w["query"],
        "value": read.T @ d_h,
        "group": d_group[:-1],
        "group_bias": d_group[-1],
        "member": d_member[:-1],
        "member_bias": d_member[-1],
    }


def sums_by_id(given: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each id."""
    order = np.argsort(given.astype(np.min_scalar_type(size)), axis=None, kind="stable")
    counts = np.bincount(given.ravel(), minlength=size)
    used = np.flatnonzero(counts)
    sums = np.zeros((size, WIDTH), dtype=rows.dtype)
    sums[used] = np.add.reduceat(rows.take(order, axis=0), (np.cumsum(counts) - counts)[used])
    return sums


def shuffled_batches(count: int, batch: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Endless batches of row numbers; every row comes once before any comes again."""
    left = np.empty(0, dtype=np.int64)
    while True:
        while len(left) < batch:
            left = np.concatenate([left, rng.permutation(count)])
        yield left[:batch]
        left = left[batch:]


def train(model: Attention, windows: np.ndarray, steps: int = 1_200, batch: int = 128, rate: float = 0.01) -> Attention:
    """A model fitted further by Adam on rows of ``WINDOW`` + 1 ids.

    The rows take turns, so that enough steps read each of them.  A step changes the vectors of the ids it
    read only.  Without windows nothing changes.
    """
    # The weights, their mean gradients and their mean squared gradients.
    rows = as_rows(model.weights)
    state = np.stack([rows, np.zeros_like(rows), np.zeros_like(rows)])
    size, classes = len(model.classes), model.classes.astype(np.uint8)
    others, number, read = np.arange(size, len(rows)), np.empty(size, dtype=np.int64), np.zeros(size, dtype=bool)
    batches = shuffled_batches(len(windows), batch, np.random.default_rng(0))
    for step in range(1, steps + 1 if len(windows) else 1):
        ids = windows.take(next(batches), axis=0)
        given = ids[:, :-1]
        read[given] = True
        used = np.flatnonzero(read)
        read[used] = False
        number[used] = np.arange(len(used))
        at = np.concatenate([used, others])
        now, mean, square = seen = state.take(at, axis=1)
        like = model.weights | {"ids": now[: len(used)]}
        _, gradients = loss_and_gradients(from_rows(now, like), number.take(given), classes.take(ids[:, 1:]))
        g = as_rows({k: gradients[k] for k in like})
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        spread = sqrt(1 - 0.99**step)
        mean += 0.1 * (g - mean)
        g *= g
        square += 0.01 * (g - square)
        now -= pace * spread / (1 - 0.9**step) * mean / (np.sqrt(square) + 1e-8 * spread)
        state[:, at] = seen
    return replace(model, weights=from_rows(state[0], model.weights))


def as_rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of ``WIDTH`` numbers, those of the ids first."""
    return np.concatenate([w.reshape(-1, WIDTH) for w in weights.values()])


def from_rows(rows: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size // WIDTH for w in like.values()])[:-1]
    return {k: part.reshape(w.shape).astype(np.float32, copy=False) for (k, w), part in zip(like.items(), np.split(rows, cuts))}


class Scorer:
    """Scores texts with a trained model."""

    def __init__(self, model: Attention):
        self.model = model
        self.classes = model.classes.astype(np.uint8)

    def score(self, ids: np.ndarray, lengths: np.ndarray, batch: int = 192) -> tuple[np.ndarray, np.ndarray]:
        """Of each id its log10 probability, and that of any opening id in its place.

        ``ids`` holds texts one after another, each with its end.  Windows of ``WINDOW`` ids overlap, and every
        id is scored in one of them: all of a text's first window, the last ``STRIDE`` of later ones.
        """
        counts = 1 + -(-np.maximum(lengths - WINDOW, 0) // STRIDE)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts) + number * STRIDE
        left = np.repeat(lengths, counts) - number * STRIDE
        before = np.concatenate([[self.model.end], ids[:-1]])
        classes = self.classes[ids]
        logs, opening = np.zeros(len(ids)), np.zeros(len(ids))
        span = np.arange(WINDOW)
        for skipped, chosen in ((0, np.flatnonzero(number == 0)), (WINDOW - STRIDE, np.flatnonzero(number))):
            for i in range(0, len(chosen), batch):
                part = chosen[i : i + batch]
                at = np.minimum(starts[part, None] + span, len(ids) - 1)
                scored = span[skipped:] < left[part, None]
                found = at[:, skipped:][scored]
                logs[found], opening[found] = self._log_chances(before[at], classes[found], scored, skipped)
        return logs / np.log(10) + self.model.log_share[ids], opening / np.log(10)

    def _log_chances(self, given: np.ndarray, classes: np.ndarray, scored: np.ndarray, skipped: int) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms for the scored places, which come after the skipped ones."""
        w = self.model.weights
        x = w["ids"].take(given, axis=0)
        x += w["places"]
        # In the order of their classes, as the members of a group are scored together.
        order = np.argsort(classes, kind="stable")
        h = attended(w, x, skipped)[0]
        found = ClassScores(w, h, np.flatnonzero(scored).take(order), classes.take(order))
        group, member = (found.scores.take(own) for own in found.own)
        groups, opening, members = np.log(np.exp(found.scores, out=found.scores) @ SUMS).T
        logs = np.empty((2, len(order)), dtype=h.dtype)
        logs[:, order] = group - groups + member - members, opening - groups
        return logs[0], logs[1]
