"""A hierarchical navigable small-world graph over unit vectors, searched many queries at a time."""

from __future__ import annotations

import numpy as np

DEGREE = 24
BUILD_BEAM = 48
EXPANDED = 4  # beam entries whose neighbours are read in one step


def exact_matches(vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ vectors.T >= least)


class SmallWorld:
    """Each layer links a random part of the layer below; the lowest holds all vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        height = np.random.default_rng(seed).exponential(1 / np.log(DEGREE), n).astype(int)
        # Tall vectors come first, so a layer is a prefix and its seeds are in place.
        self.order = np.argsort(-height, kind="stable")
        self.vectors = self.vectors[self.order]
        height = height[self.order]
        self.layers: list[np.ndarray] = []  # from the top down
        for level in range(int(height[0]) if n else 0, -1, -1):
            self._add_layer(int((height >= level).sum()))

    def _add_layer(self, size: int) -> None:
        links = np.full((size, DEGREE), -1, np.int32)
        done = min(size, BUILD_BEAM)
        start = np.arange(done)
        near = self.vectors[:done] @ self.vectors[:done].T
        np.fill_diagonal(near, -np.inf)
        order = np.argsort(-near, axis=1)
        links[:done] = self._choose(start, order, np.take_along_axis(near, order, 1))
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + 1024))
            found, near = self._beam(links, self.vectors[new], self._enter(self.vectors[new]), BUILD_BEAM)
            # The new vectors do not stand in the graph yet, so they also look at each other.
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -np.inf)
            close = np.argsort(-among, axis=1)[:, :DEGREE]
            found = np.concatenate([found, new[close]], axis=1)
            near = np.concatenate([near, np.take_along_axis(among, close, 1)], axis=1)
            order = np.argsort(-near, axis=1)
            links[new] = self._choose(new, np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1))
            self._link_back(links, new)
            done = int(new[-1]) + 1
        # A vector that no other links to would never be found: its closest one takes it up.
        lost = np.setdiff1d(np.arange(size), links)
        lost = lost[links[lost, 0] >= 0]
        links[links[lost, 0], -1] = lost
        self.layers.append(links)

    def _choose(self, own: np.ndarray, found: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of candidates in falling similarity, those closer to the vector than to any chosen one; then the closest."""
        width = found.shape[1]
        points = self.vectors[found]
        between = points @ points.transpose(0, 2, 1)
        usable = np.isfinite(near) & (found >= 0)
        taken = np.zeros(found.shape, bool)
        for i in range(width):
            apart = ~(taken & (between[:, i] > near[:, i, None])).any(axis=1)
            taken[:, i] = usable[:, i] & apart & (taken.sum(axis=1) < DEGREE)
        rank = np.where(taken, 0, np.where(usable, 1, 2)) * width + np.arange(width)
        best = np.argsort(rank, axis=1)[:, :DEGREE]
        out = np.where(np.take_along_axis(usable, best, 1), np.take_along_axis(found, best, 1), -1)
        return np.pad(out, ((0, 0), (0, DEGREE - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, DEGREE), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = (self.vectors[source] * self.vectors[target]).sum(axis=1)
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        row = np.searchsorted(nodes, target)
        fits = place < DEGREE
        added = np.full((len(nodes), DEGREE), -1, np.int32)
        added[row[fits], place[fits]] = source[fits]
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // 1024 + 1):
            both = np.concatenate([links[nodes[part]], added[part]], axis=1)
            near = np.einsum("nkd,nd->nk", self.vectors[both], self.vectors[nodes[part]])
            near[both < 0] = -np.inf
            order = np.argsort(-near, axis=1)
            links[nodes[part]] = self._choose(nodes[part], np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1))

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """The closest vectors of the layers built so far."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            found, near = self._beam(links, queries, entry, 4)
            entry = np.take_along_axis(found, near.argmax(axis=1)[:, None], 1)
        return entry

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best vectors met while always expanding the best unexpanded ones."""
        n = len(queries)
        found = np.full((n, width), -1, np.int64)
        near = np.full((n, width), -np.inf, np.float32)
        found[:, :1] = entry
        near[:, 0] = (queries * self.vectors[entry[:, 0]]).sum(axis=1)
        closed = found < 0
        seen = np.zeros((n, len(links)), bool)
        seen[np.arange(n), entry[:, 0]] = True
        while len(active := np.flatnonzero(~closed.all(axis=1))):
            value = np.where(closed[active], -np.inf, near[active])
            pick = np.argpartition(-value, min(EXPANDED, width) - 1, axis=1)[:, :EXPANDED]
            useful = np.take_along_axis(value, pick, 1) > -np.inf
            closed[active[:, None], pick] = True
            nodes = np.where(useful, np.take_along_axis(found[active], pick, 1), -1)
            near_by = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            near_by = np.sort(near_by, axis=1)
            fresh = near_by >= 0
            fresh[:, 1:] &= near_by[:, 1:] != near_by[:, :-1]
            fresh &= ~seen[active[:, None], near_by]
            rows, columns = np.nonzero(fresh)
            seen[active[rows], near_by[rows, columns]] = True
            score = np.full(near_by.shape, -np.inf, np.float32)
            score[rows, columns] = np.einsum("nd,nd->n", queries[active[rows]], self.vectors[near_by[rows, columns]])
            all_near = np.concatenate([near[active], score], axis=1)
            best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, best, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near_by], axis=1), best, 1)
            closed[active] = np.take_along_axis(np.concatenate([closed[active], ~fresh], axis=1), best, 1)
        return found, near

    def matches(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of similarity ``least`` or more.

        A query whose whole beam matches is searched again with twice the
        beam. Where a beam would read as many neighbours as there are vectors,
        all vectors are read instead.
        """
        if beam * DEGREE >= len(self.vectors):
            row, node = exact_matches(self.vectors, queries, least)
            return row, self.order[node]
        found, near = self._beam(self.layers[-1], queries, self._enter(queries), beam)
        hit = near >= least
        full = hit.all(axis=1)
        row, column = np.nonzero(hit & ~full[:, None])
        node = self.order[found[row, column]]
        if full.any():
            again = np.flatnonzero(full)
            more, others = self.matches(queries[again], least, beam * 2)
            row, node = np.concatenate([row, again[more]]), np.concatenate([node, others])
        return row, node

    def audited_beam(self, queries: np.ndarray, least: float, recall: float, sample: int = 64) -> int:
        """The smallest beam that finds a share of ``recall`` of the sample's true matches."""
        some = queries[np.linspace(0, len(queries) - 1, min(sample, len(queries))).astype(int)]
        true = len(exact_matches(self.vectors, some, least)[0])
        beam = 32
        while beam * DEGREE < len(self.vectors) and len(self.matches(some, least, beam)[0]) < recall * true:
            beam *= 2
        return beam
