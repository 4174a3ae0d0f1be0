"""A hierarchical navigable small-world graph over vectors in memory, built and searched in batches.

Nearness is the largest inner product of unit vectors. Nodes are in random
order and each level holds a beginning of that order, a sixteenth of the level
below. A search starts from the best nodes of the top level and narrows down,
keeping ``width`` nodes in its beam.
"""

from __future__ import annotations

import io

import numpy as np

#: Links of a node, share of a level that the next one has, nodes that a top level may have, queries at a time.
DEGREE, RATIO, TOP, BATCH = 24, 16, 256, 256


class NavigableGraph:
    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]):
        self.vectors, self.links = vectors, links  # links[0] is the whole graph's; -1 fills up

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 48) -> NavigableGraph:
        """The graph of ``vectors`` (unit length, in random order)."""
        vectors = np.ascontiguousarray(vectors, np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(-(-sizes[-1] // RATIO))
        graph = cls(vectors, [])
        for size in reversed(sizes[:-1]):
            graph.links.insert(0, np.full((size, DEGREE), -1, np.int32))
            done = 0
            while done < size:  # a batch is found from the nodes before it and itself
                end = min(size, done + max(64, min(BATCH, done // 8)))
                new = np.arange(done, end)
                near = vectors[new] @ vectors[new].T
                np.fill_diagonal(near, -np.inf)
                best = np.argsort(-near, axis=1)[:, :DEGREE]
                found = new[best]
                if done:
                    found = np.concatenate([found, graph._search(vectors[new], width, done)[0]], axis=1)
                graph._link(new, found)
                done = end
        return graph

    def _chosen(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Of the nodes ``found`` for each of ``nodes``, those to link: near ones in different directions first."""
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[found == nodes[:, None]] = -1
        around = self.vectors[found]
        near = np.where(found < 0, -np.inf, np.einsum("bd,bcd->bc", self.vectors[nodes], around))
        order = np.argsort(-near, axis=1)[:, :2 * DEGREE]
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        around = np.take_along_axis(around, order[:, :, None], 1)
        between = around @ around.transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            kept[:, k] = ~(kept & (between[:, k] > near[:, k, None])).any(1) & (found[:, k] >= 0)
        order = np.argsort(np.where(found < 0, 2, 1 - kept), axis=1, kind="stable")[:, :DEGREE]
        found = np.take_along_axis(found, order, 1)
        return np.pad(found, ((0, 0), (0, DEGREE - found.shape[1])), constant_values=-1)

    def _link(self, nodes: np.ndarray, found: np.ndarray) -> None:
        links = self.links[0]
        links[nodes] = self._chosen(nodes, found)
        back, source = links[nodes].ravel(), np.repeat(nodes, DEGREE)
        back, source = back[back >= 0], source[back >= 0]
        order = np.argsort(back, kind="stable")
        back, source = back[order], source[order]
        targets, first, count = np.unique(back, return_index=True, return_counts=True)
        if len(targets):
            more = np.full((len(targets), count.max()), -1, np.int64)
            more[np.repeat(np.arange(len(targets)), count), np.arange(len(back)) - np.repeat(first, count)] = source
            for k in range(0, len(targets), BATCH):
                part = targets[k:k + BATCH]
                links[part] = self._chosen(part, np.concatenate([links[part], more[k:k + BATCH]], axis=1))

    def _beam(self, queries: np.ndarray, links: np.ndarray, size: int, ids: np.ndarray, width: int) -> tuple:
        """The ``width`` best nodes (-1 fills up) and their nearness that lead on from ``ids``, best first."""
        count, spare = len(queries), max(0, width - ids.shape[1])
        seen = np.zeros((count, size + 1), bool)  # the last column takes the -1
        seen[:, -1] = True
        seen[np.arange(count)[:, None], ids] = True
        near = np.where(ids < 0, -np.inf, np.einsum("bd,bed->be", queries, self.vectors[ids]))
        ids, near = np.pad(ids, ((0, 0), (0, spare)), constant_values=-1), np.pad(near, ((0, 0), (0, spare)), constant_values=-np.inf)
        open_, live = ids >= 0, np.arange(count)
        while len(live):
            rows = np.arange(len(live))[:, None]
            rank = np.where(open_[live], near[live], -np.inf)
            step = min(4, rank.shape[1])
            pick = np.argpartition(-rank, step - 1, axis=1)[:, :step]
            ready = rank[rows, pick] > -np.inf
            go = ready.any(1)
            live, pick, ready = live[go], pick[go], ready[go]
            if not len(live):
                break
            rows = live[:, None]
            open_[rows, pick] = False
            next_ = np.where(ready[:, :, None], links[ids[rows, pick]], -1).reshape(len(live), -1)
            next_ = np.sort(next_, axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            next_[seen[rows, next_]] = -1
            seen[rows, next_] = True
            close = np.where(next_ < 0, -np.inf, np.einsum("bd,bed->be", queries[live], self.vectors[next_]))
            all_near = np.concatenate([near[live], close], axis=1)
            best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[live] = np.take_along_axis(all_near, best, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], next_], axis=1), best, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], next_ >= 0], axis=1), best, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def _search(self, queries: np.ndarray, width: int, size: int) -> tuple:
        top = min(size, len(self.links[-1]) // RATIO + 1 if self.links else size, TOP)
        near = queries @ self.vectors[:top].T
        ids = np.argsort(-near, axis=1)[:, :8]
        for links in self.links[:0:-1]:
            if len(links) <= size:
                ids = self._beam(queries, links, len(links), ids, 8)[0]
        return self._beam(queries, self.links[0], size, ids[:, :width], width)

    def _scan(self, queries: np.ndarray, width: int) -> tuple:
        near = queries @ self.vectors.T
        ids = np.argpartition(-near, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, ids, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nodes near each of ``queries`` (unit length), best first, and their inner products."""
        queries, width = np.ascontiguousarray(queries, np.float32), min(width, len(self.vectors))
        # A beam looks at the links of each node it keeps: where those outnumber the nodes, it is quicker to look at each node.
        scan = not self.links or width * DEGREE >= len(self.vectors)
        size = max(1, BATCH * 50_000 // max(len(self.vectors), 50_000))
        found = [self._scan(queries[k:k + size], width) if scan else self._search(queries[k:k + size], width, len(self.vectors))
                 for k in range(0, len(queries), size)]
        ids, near = zip(*found) if found else ([np.zeros((0, width), np.int64)], [np.zeros((0, width))])
        return np.concatenate(ids), np.concatenate(near)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, self.vectors, *self.links)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> NavigableGraph:
        vectors, *links = np.load(io.BytesIO(data)).values()
        return cls(vectors, links)
