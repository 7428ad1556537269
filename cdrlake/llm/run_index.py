"""A run-length index (r-index) of many short strings, and matching statistics against it.

The index keeps the runs of the strings' Burrows-Wheeler transform, and the
text position of the first and last suffix of each run. Repetitive strings have
few runs. All queries are streamed at once, one byte of each per step, from
right to left.
"""

from __future__ import annotations

import numpy as np

END = 255  # ends a string; no byte of UTF-8 text has this value
SMALLER = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and each key's rank among the different ones."""
    order = np.argsort(keys)
    new = np.empty(len(keys), np.int64)
    new[:1] = 0
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


class RunLengthIndex:
    """``rows`` holds one string per row, filled up with END; at least one END in each."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, depth: int):
        n, width = rows.shape
        self.width, self.sizes = width, sizes
        padded = np.pad(rows, ((0, 0), (0, 8)), constant_values=END)
        keys = np.lib.stride_tricks.sliding_window_view(padded, 8, 1)[:, :width]
        used = np.arange(width) <= sizes[:, None]
        at = np.flatnonzero(used)
        keys = np.ascontiguousarray(keys.reshape(-1, 8)[at]).view(">u8").ravel().astype(np.uint64)
        order, ranks = _ranks(keys)

        def further(ranks: np.ndarray, step: int) -> np.ndarray:
            """Ranks by two parts: here, and ``step`` bytes on; past the end, all are alike."""
            table = np.full((n, width + step), len(at), np.int64)
            table[:, :width][used] = ranks
            return (ranks << 32) | table[:, step:][used]

        known, exact = 8, {8: ranks}
        while known < width:
            step = min(known, width - known)
            if known < depth <= 2 * known:
                self_same = further(ranks, depth - known)
            order, ranks = _ranks(further(ranks, step))
            known += step
        order = np.argsort((ranks << 32) | np.arange(len(ranks)))  # equal strings in the order of their rows
        self.suffix = at[order]  # row * width + position
        row = self.suffix // width
        # Suffixes that agree in their first ``depth`` bytes lie side by side.
        alike = self_same[order]
        self.group = np.concatenate([[0], np.cumsum(alike[1:] != alike[:-1])]) if len(order) else order
        self.row_of = row

        before = np.where(self.suffix % width > 0, rows.ravel()[self.suffix - 1], END)
        heads = np.flatnonzero(np.diff(before, prepend=-1))
        self.heads, self.letter = heads, before[heads].astype(np.int64)
        self.tails = np.append(heads[1:], len(before)) - 1
        self.run_of = np.repeat(np.arange(len(heads)), self.tails - heads + 1)
        first = np.concatenate([[0], np.cumsum(np.bincount(rows.ravel()[at], minlength=256))])
        by_letter = np.argsort(self.letter, kind="stable")
        lengths = (self.tails - heads + 1)[by_letter]
        total = np.cumsum(lengths) - lengths
        start = np.searchsorted(self.letter[by_letter], np.arange(257))
        base = np.append(total, lengths.sum())[start[self.letter[by_letter]]]
        self.target = np.empty(len(heads), np.int64)  # where a run's first suffix goes, one letter on
        self.target[by_letter] = first[self.letter[by_letter]] + total - base
        self.by_letter, self.start = by_letter, start
        self.head_at, self.tail_at = self.suffix[heads], self.suffix[self.tails]
        flat = np.pad(rows.ravel(), (0, 8), constant_values=END)
        self.words = np.lib.stride_tricks.sliding_window_view(flat, 8).copy().view(">u8").ravel().astype(np.uint64)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common bytes of the suffixes at text positions a and b, ``most`` at most."""
        for at in (a, b):
            most = np.minimum(most, self.sizes[at // self.width] - at % self.width)
        length, live = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(live):
            reach = length[live]
            other = self.words[a[live] + reach] ^ self.words[b[live] + reach]
            length[live] += (other[:, None] < SMALLER).sum(1)  # zero bytes at the front
            live = live[(other == 0) & (length[live] < most[live])]
        return np.minimum(length, most)

    def matches(self, queries: np.ndarray, sizes: np.ndarray):
        """For each position from the last to the first: query numbers, position, suffix rank, match length.

        The rank names a suffix of the index that has the longest match.
        """
        n, width = queries.shape
        rank, length = np.zeros(n, np.int64), np.zeros(n, np.int64)
        place = np.full(n, self.suffix[0] if len(self.suffix) else 0)
        for position in range(int(sizes.max(initial=0)) - 1, -1, -1):
            live = np.flatnonzero(sizes > position)
            letter = queries[live, position].astype(np.int64)
            run = self.run_of[rank[live]]
            stay = self.letter[run] == letter
            on = live[stay]
            rank[on] += self.target[run[stay]] - self.heads[run[stay]]
            place[on] -= 1
            length[on] += 1
            # Otherwise go to the nearest run of this letter above or below, whichever agrees longer.
            off, letter, run = live[~stay], letter[~stay], run[~stay]
            low, high = self.start[letter], self.start[letter + 1]
            if len(off):
                below = self._next_run(letter, run)
                best = np.full(len(off), -1)
                for side, samples, picked in ((-1, self.tail_at, below - 1), (0, self.head_at, below)):
                    fine = (picked >= low) & (picked < high)
                    chosen = self.by_letter[picked[fine]]
                    common = self._common(place[off[fine]], samples[chosen], length[off[fine]])
                    better = common > best[fine]
                    at = np.flatnonzero(fine)[better]
                    best[at] = common[better]
                    run[at] = chosen[better] * 2 + (side == 0)
                found = best >= 0
                chosen, top = run[found] // 2, run[found] % 2 == 1
                at = off[found]
                rank[at] = self.target[chosen] + np.where(top, 0, self.tails[chosen] - self.heads[chosen])
                place[at] = np.where(top, self.head_at[chosen], self.tail_at[chosen]) - 1
                length[at] = best[found] + 1
                length[off[~found]] = 0
            yield live, position, rank[live], length[live]

    def _next_run(self, letter: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Place, among the runs sorted by letter, of the first run of ``letter`` after ``run``."""
        if not hasattr(self, "sorted_runs"):
            self.sorted_runs = self.letter[self.by_letter] * len(self.heads) + self.by_letter
        return np.searchsorted(self.sorted_runs, letter * len(self.heads) + run)
