"""The cheapest one-to-one matching of two small sets, by auction."""

from __future__ import annotations

import numpy as np


def cheapest_matching(costs: np.ndarray) -> np.ndarray:
    """For each row the column it is matched with, or -1, so that the sum of costs is least.

    Every column serves one row at most, and as many rows as possible are
    matched.  All free rows bid at once for the column they gain most from, and
    raise its price by what they would lose with their second choice (Bertsekas,
    "The Auction Algorithm", 1988).  Costs become whole numbers of about 13
    digits, for which the result is exact once bids rise by 1.
    """
    rows, columns = costs.shape
    size = max(rows, columns)
    if min(rows, columns) == 0:
        return np.full(rows, -1)
    digits = min(2**44, 2**61 // (size + 1) ** 2) / max(float(np.abs(costs).max()), 1.0)
    gains = np.zeros((size, size), np.int64)  # added rows or columns cost the same everywhere
    gains[:rows, :columns] = -np.rint(costs * digits).astype(np.int64)
    gains *= size + 1
    prices, raise_by = np.zeros(size, np.int64), max(1, int(np.ptp(gains)) // 4)
    while True:
        owner, partner = np.full(size, -1), np.full(size, -1)
        while len(free := np.flatnonzero(partner < 0)):
            worth = gains[free] - prices
            wanted = worth.argmax(axis=1)
            here = np.arange(len(free)), wanted
            most = worth[here]
            worth[here] = np.iinfo(np.int64).min
            second = worth.max(axis=1) if size > 1 else most
            bids = prices[wanted] + most - second + raise_by
            order = np.argsort(bids, kind="stable")  # of several bids for a column the last, highest one stays
            winner = np.full(size, -1)
            winner[wanted[order]] = free[order]
            prices[wanted[order]] = bids[order]
            sold = np.flatnonzero(winner >= 0)
            outbid = owner[sold]
            partner[outbid[outbid >= 0]] = -1
            owner[sold] = winner[sold]
            partner[winner[sold]] = sold
        if raise_by == 1:
            return np.where(partner[:rows] < columns, partner[:rows], -1)
        raise_by = max(1, raise_by // 6)
