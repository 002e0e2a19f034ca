"""A hierarchical Pitman-Yor model of bytes, seated by sampling.

Every context, the last few bytes, is a restaurant whose dishes are the next
bytes. A customer who opens a table is a customer of the parent restaurant, the
context without its first byte, so contexts share what they have in common. Text
is scored with the predictive probabilities averaged over several seatings.

Every context that the training texts hold is open, so the model grows with them.
A gram is a context and its next byte, packed into an integer: the next byte is
its lowest byte, the one before it the second lowest. Grams that end alike form
subtrees, and ``fit`` seats a range of context lengths for any set of whole
subtrees, given the probabilities of the contexts above them.
"""

from __future__ import annotations

import numpy as np

MAX_CONTEXT = 6  # bytes
DISCOUNT, STRENGTH = 0.4, 1.0
SWEEPS, AVERAGED = 4, 2  # sweeps over all restaurants, and how many of the last are averaged
FIRST_SWEEPS = 2  # when only the tables matter, not the probabilities
EXACT = 128  # customers of a dish whose tables are drawn at once, a power of two

END = b"\n"


def grams(texts: list[bytes]) -> np.ndarray:
    """Gram of every byte of ``texts`` and of the end of each; before a text stand ends only."""
    padded = [END * 7 + t + END for t in texts]
    data = b"".join(padded)
    sizes = np.array([len(p) for p in padded], np.int64)
    packed = np.ndarray(max(len(data) - 7, 0), ">i8", data, strides=(1,)) if data else np.zeros(0, np.int64)
    predicted = np.ones(len(packed), bool)
    later = (np.cumsum(sizes) - sizes)[1:]
    for i in range(7):
        predicted[later + i - 7] = False
    return packed[predicted].astype(np.int64) & shorter(MAX_CONTEXT)


def shorter(length: int) -> int:
    """Mask that cuts the context of a gram to ``length`` bytes."""
    return 256 ** (length + 1) - 1


def _arrangements(customers: int) -> np.ndarray:
    """Log weight of all ways to seat 1, 2, ... customers at 1, 2, ... tables: generalised Stirling numbers."""
    found = np.full((customers + 1, customers + 1), -np.inf)
    found[1, 1] = 0
    tables = np.arange(1, customers + 1)
    for n in range(1, customers):
        joining = np.log(np.maximum(n - DISCOUNT * tables, 1e-300))
        found[n + 1, 1:] = np.logaddexp(found[n, :-1], joining + found[n, 1:])
    return found


ARRANGEMENTS = _arrangements(EXACT)


def _seat(customers: np.ndarray, others: np.ndarray, above: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Take the customers of each dish out and seat them again, given all others: the tables that they take.

    ``others`` has the tables of the restaurant's other dishes, ``above`` the dish's
    probability in the parent. Up to ``EXACT`` customers, the number of tables is drawn
    from its distribution given the rest of the restaurant. More are seated one after
    another, which comes close for a dish that has many tables; those who join a table
    are skipped, and the next to open one is drawn at once.
    """
    tables = np.minimum(customers, 1)
    most = 2
    while most <= EXACT:
        dishes = np.flatnonzero((customers > most // 2) & (customers <= most))
        opening = np.log(STRENGTH + DISCOUNT * (others[dishes, None] + np.arange(most))) + np.log(above[dishes, None])
        weight = ARRANGEMENTS[customers[dishes], 1 : most + 1] + np.cumsum(opening, axis=1)
        weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[dishes] = 1 + (weight < random.random(len(dishes))[:, None] * weight[:, -1:]).sum(axis=1)
        most *= 2
    left = np.flatnonzero(customers > EXACT)
    seated = np.ones(len(left), np.int64)
    while len(left):
        opening = (STRENGTH + DISCOUNT * (others[left] + tables[left])) * above[left]
        chance = np.maximum(random.beta(opening, seated - DISCOUNT * tables[left]), 1e-15)
        seated += np.minimum(random.geometric(chance), customers[left])
        opens = seated <= customers[left]
        left, seated = left[opens], seated[opens]
        tables[left] += 1
    return tables


def fit(cells: np.ndarray, customers: np.ndarray, first: int, last: int, above: tuple[np.ndarray, np.ndarray], seed: int, sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seat the contexts of ``first`` to ``last`` bytes.

    ``cells`` has distinct grams with contexts of ``last`` bytes, ``customers``
    their customers. ``above`` has sorted grams with contexts one byte shorter than
    ``first``, and their probabilities. Returns the probability of every cell, and
    the customers sent to each gram above.
    """
    random = np.random.default_rng(seed)
    levels = []  # restaurant and parent's cell of each cell, from the longest contexts on
    for length in range(last, first - 1, -1):
        restaurant = np.unique(cells >> 8, return_inverse=True)[1]
        cells, parent = np.unique(cells & (shorter(length - 1)), return_inverse=True)
        levels.append((restaurant, parent))
    top = above[1][np.searchsorted(above[0], cells)]

    added = lambda index, values: np.bincount(index, values).astype(np.int64)
    seated, arriving = [], customers
    for _, parent in levels:
        seated.append((arriving, np.minimum(arriving, 1)))
        arriving = added(parent, seated[-1][1])

    mean = np.zeros(len(customers))
    for sweep in range(sweeps + 1):
        # Predict from the shortest context on: each falls back on its parent.
        backed, predicted = [], top
        for (restaurant, parent), (guests, tables) in zip(reversed(levels), reversed(seated), strict=True):
            backed.append(predicted[parent])
            back = STRENGTH + DISCOUNT * np.bincount(restaurant, tables)
            total = STRENGTH + np.bincount(restaurant, guests)
            predicted = (guests - DISCOUNT * tables + back[restaurant] * backed[-1]) / total[restaurant]
        if sweep > sweeps - AVERAGED:
            mean += predicted / AVERAGED
        if sweep == sweeps:
            break
        # Seat the longest contexts first: their tables are the parents' customers.
        arriving = customers
        for i, (restaurant, parent) in enumerate(levels):
            before = seated[i][1]
            others = np.bincount(restaurant, before)[restaurant] - before
            seated[i] = arriving, _seat(arriving, others, backed[-1 - i], random)
            arriving = added(parent, seated[i][1])
    return mean, cells, arriving
