"""Finding the few close pairs among all pairs of two sets of vectors.

Pairs are scored in single precision, which is several times faster than in
double precision; a search for the best leaves out whole cells of vectors that
are too far away to hold any. Only pairs that may qualify, allowing for the rounding of single
precision, are scored again in double precision; so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: More than single precision can err in the cosine of two vectors.
MARGIN = np.float32(1e-4)
#: Vectors of either side scored at once, and columns in a group.
ROWS, COLUMNS, GROUP = 512, 2048, 16
#: Vectors in a cell, about, and fewest rows a cell that are worth it.
CELL, ROWS_A_CELL = 512, 32
#: Vectors a cell that the centroids are learned from, and passes over them.
SAMPLED, PASSES = 32, 4
#: More than single precision can err in the cosine with a centroid.
ROUNDING = 1e-5
LOWEST = np.finfo(np.float32).min
#: Pairs scored again at once.
PAIRS = 1 << 12


class Vectors:
    """The rows of a matrix with their lengths and, in single precision, their directions."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.lengths = np.sqrt(np.einsum("ij,ij->i", values, values, dtype=np.float64))
        self.units = np.zeros(values.shape, np.float32)
        np.divide(values, self.lengths[:, None], out=self.units, where=self.lengths[:, None] > 0, casting="same_kind")

    def of(self, rows: np.ndarray) -> Vectors:
        """Some of the rows."""
        some = object.__new__(Vectors)
        some.values, some.lengths, some.units = self.values[rows], self.lengths[rows], self.units[rows]
        return some

    def __len__(self) -> int:
        return len(self.values)


def cosines(q: Vectors, a: Vectors, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Cosines of the listed pairs in double precision; 0 when either vector has zero length."""
    out = np.zeros(len(rows))
    for start in range(0, len(rows), PAIRS):
        at = slice(start, start + PAIRS)
        x, y = q.values[rows[at]].astype(np.float64), a.values[columns[at]].astype(np.float64)
        lengths = q.lengths[rows[at]] * a.lengths[columns[at]]
        np.divide(np.einsum("ij,ij->i", x, y), lengths, out=out[at], where=lengths > 0)
    return out


def similar_pairs(q: Vectors, a: Vectors, least: float, digits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and rounded cosines of all pairs with a rounded cosine of at least ``least``, which is above 0."""
    for top in range(0, len(q), ROWS):
        for left in range(0, len(a), COLUMNS):
            scores = q.units[top : top + ROWS] @ a.units[left : left + COLUMNS].T
            rows, columns = np.divmod(np.flatnonzero(scores >= least - MARGIN), scores.shape[1])
            rows, columns = rows + top, columns + left
            cosine = np.round(cosines(q, a, rows, columns), digits)
            close = cosine >= least
            yield rows[close], columns[close], cosine[close]


def _first_copies(values: np.ndarray, day: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that come after ``k`` equal ones of the same day, which can't be among the ``k`` best."""
    rows = np.ascontiguousarray(values)
    same = np.unique(rows.view(f"V{rows.strides[0]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((day, same))
    begins = np.diff(same[order], prepend=-1).astype(bool) | (np.diff(day[order], prepend=0) != 0)
    begins[0] = True
    number = np.arange(len(order))
    return np.sort(order[number - np.maximum.accumulate(np.where(begins, number, 0)) < k])


def _nearest(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroid nearest to each vector."""
    own = np.empty(len(units), np.int64)
    for at in range(0, len(units), COLUMNS):
        own[at : at + COLUMNS] = np.argmax(units[at : at + COLUMNS] @ centroids.T, axis=1)
    return own


def _cells(units: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of at most ``many`` cells of similar vectors, and each vector's cell. None is empty."""
    sample = units[:: max(1, len(units) // (many * SAMPLED))]
    centroids = sample[:: -(-len(sample) // many)]
    for _ in range(PASSES if len(centroids) > 1 else 0):
        own = _nearest(sample, centroids)
        order = np.argsort(own, kind="stable")
        sums = np.add.reduceat(sample[order], np.unique(own[order], return_index=True)[1])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums / np.where(lengths > 0, lengths, np.float32(1))
    filled, own = np.unique(_nearest(units, centroids), return_inverse=True)
    return centroids[filled], own


def _highest(near: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """The most that a cosine with a member of a cell can be, as angles obey the triangle inequality.

    ``near`` has cosines with the centroids, ``fit`` each centroid's lowest cosine with a member.
    """
    near, fit = np.minimum(near + ROUNDING, 1), np.maximum(fit - ROUNDING, -1)
    return np.where(near < fit, near * fit + np.sqrt((1 - near**2) * (1 - fit**2)), 1)


def _may_be_best(
    q: Vectors, a: Vectors, k: int, first: np.ndarray, last: np.ndarray, day: np.ndarray, least: np.ndarray
):
    """Pairs that hold the ``k`` best of each row, as far as they reach ``least``, and few others.

    Columns lie in cells of similar vectors. Rows meet their nearest cells first and
    skip those that can't hold anything better than what they have. In a cell, columns
    lie in groups; the k-th best of all groups' best scores is a bound that the k-th
    best column reaches at least.
    """
    centroids, own = _cells(a.units, max(1, min(len(a) // CELL, len(q) // ROWS_A_CELL)))
    order = np.lexsort((day, own))
    starts = np.searchsorted(own[order], np.arange(len(centroids) + 1))
    units, when = a.units[order], day[order]
    fit = np.minimum.reduceat(np.einsum("ij,ij->i", units, centroids[own[order]]), starts[:-1]).astype(np.float64)
    asked = np.lexsort((last, first, _nearest(q.units, centroids)))
    room = np.empty(min(ROWS, len(q)) * (COLUMNS + GROUP), np.float32)  # new memory for each product takes as long as the product
    for top in range(0, len(q), ROWS):
        rows = asked[top : top + ROWS]
        scored, since, until = q.units[rows], first[rows], last[rows]
        highest = _highest((scored @ centroids.T).astype(np.float64), fit)
        best = np.repeat(least[rows, None].astype(np.float32), k, axis=1)  # in no order but for the lowest, which comes first
        found = []
        for cell in np.argsort(-highest.sum(axis=0)):
            for left in range(starts[cell], starts[cell + 1], COLUMNS):
                days = when[left : min(left + COLUMNS, starts[cell + 1])]
                some = np.flatnonzero((highest[:, cell] >= best[:, 0] - MARGIN) & (days[-1] >= since) & (days[0] <= until))
                if not len(some):
                    continue
                begin, end = np.searchsorted(days, since[some].min()), np.searchsorted(days, until[some].max(), "right")
                days, left, many = days[begin:end], left + begin, end - begin
                if not many:
                    continue
                groups = -(-many // GROUP)  # a group's columns lie this far apart
                scores = room[: len(some) * groups * GROUP].reshape(len(some), -1)
                np.matmul(scored[some], units[left : left + many].T, out=scores[:, :many])
                scores[:, many:] = -np.inf
                if days[0] < since[some].max() or days[-1] > until[some].min():
                    np.copyto(scores[:, :many], -np.inf, where=(days < since[some, None]) | (days > until[some, None]))
                fits = np.flatnonzero(scores.max(axis=1) >= best[some, 0] - MARGIN)
                if not len(fits):
                    continue
                grouped = scores.reshape(len(some), GROUP, groups)
                some, peaks = some[fits], grouped[fits].max(1)
                best[some] = np.partition(np.hstack([best[some], peaks]), groups, axis=1)[:, groups:]
                enough = np.maximum(best[some, 0] - MARGIN, LOWEST)
                row, group = np.nonzero(peaks >= enough[:, None])
                scores = grouped[fits[row], :, group]
                pair, member = np.nonzero(scores >= enough[row, None])
                found.append((some[row[pair]], member * groups + group[pair] + left, scores[pair, member]))
        if found:
            row, column, score = (np.concatenate(x) for x in zip(*found))
            fits = score >= best[row, 0] - MARGIN
            yield rows[row[fits]], order[column[fits]]


def best_pairs(
    q: Vectors, a: Vectors, k: int, first: np.ndarray, last: np.ndarray, day: np.ndarray, least: np.ndarray | None = None
):
    """Rows, columns, cosines and cosines rounded to 9 digits of each row's ``k`` best columns, of equal ones the first.

    Only columns whose day lies between a row's first and last day take part, and
    only pairs whose rounded cosine is at least the row's ``least``.
    """
    least = np.full(len(q), -np.inf) if least is None else least
    found = []
    held = _first_copies(a.values, day, k)
    held = held[np.isfinite(a.lengths[held])]
    if len(held):
        directed = np.flatnonzero(q.lengths > 0)
        near = _may_be_best(q.of(directed), a.of(held), k, first[directed], last[directed], day[held], least[directed])
        found += [(directed[rows], held[columns]) for rows, columns in near]
        for row in np.flatnonzero(q.lengths == 0):  # equally far from all columns
            columns = held[(first[row] <= day[held]) & (day[held] <= last[row])][:k]
            found.append((np.full(len(columns), row), columns))
    rows, columns = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((2, 0), np.int64)
    cosine = cosines(q, a, rows, columns)
    score = np.round(cosine, 9)
    enough = score >= least[rows]
    rows, columns, cosine, score = rows[enough], columns[enough], cosine[enough], score[enough]
    order = np.lexsort((columns, -score, rows))
    starts = np.searchsorted(rows[order], rows[order])
    best = order[np.arange(len(order)) - starts < k]
    return rows[best], columns[best], cosine[best], score[best]
