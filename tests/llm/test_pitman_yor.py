"""Seating in restaurants against a plain sampler that moves one customer at a time."""

import random

import numpy as np

from marketlens.llm import pitman_yor as py


def plain_gibbs(customers, above, sweeps):
    """Mean number of tables of each dish when single customers leave their tables and sit down again."""
    draw, tables, total = random.Random(1), [[n] for n in customers], np.zeros(len(customers))
    for _ in range(sweeps):
        for dish, n in enumerate(customers):
            for _ in range(n):
                sizes = tables[dish]
                at = draw.choices(range(len(sizes)), sizes)[0]
                sizes[at] -= 1
                if not sizes[at]:
                    del sizes[at]
                new = (py.STRENGTH + py.DISCOUNT * sum(map(len, tables))) * above[dish]
                at = draw.choices(range(len(sizes) + 1), [*(s - py.DISCOUNT for s in sizes), new])[0]
                if at == len(sizes):
                    sizes.append(0)
                sizes[at] += 1
        total += [len(t) for t in tables]
    return total / sweeps


def test_tables_are_distributed_as_by_a_plain_sampler():
    customers, above = np.array([1, 2, 5, 17, 40]), np.array([0.1, 0.3, 0.2, 0.3, 0.1])
    generator, tables, total = np.random.default_rng(1), np.ones(5, np.int64), np.zeros(5)
    for _ in range(4000):
        for dish in range(5):  # one by one, as the plain sampler does
            others = np.array([tables.sum() - tables[dish]])
            tables[dish] = py._seat(customers[[dish]], others, above[[dish]], generator)[0]
        total += tables
    assert np.allclose(total / 4000, plain_gibbs(customers.tolist(), above, 4000), rtol=0.05)


def test_probabilities_of_each_context_sum_to_one():
    text = b"the cat and the hat " * 20
    seen = np.unique(py.grams([text]), return_counts=True)
    contexts = np.unique(seen[0] >> 8)
    cells = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = np.zeros(len(cells), np.int64)
    counts[np.searchsorted(cells, seen[0])] = seen[1]
    found = py.fit(cells, counts, 0, py.MAX_CONTEXT, (np.zeros(1, np.int64), np.full(1, 1 / 256)), 0)[0]
    assert np.allclose(found.reshape(-1, 256).sum(axis=1), 1)
    assert (found > 0).all() and found[counts > 5].min() > 0.3
