"""A navigable small-world graph over one shard of vectors, in numpy.

Nodes are numbered at random; layer l holds the first nodes, a sixteenth of
the layer below, so upper layers are express lanes for the lower ones.  Each
layer is one flat array of neighbour numbers (``-1``: none).  Nodes are
inserted and queries answered many at a time.  Nearness is the inner product;
for building, vectors get one more component that gives all of them the same
length, so that the nearest by inner product are the nearest by distance.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS, SHRINK, BLOCK = 16, 16, 500


def _search(graph: np.ndarray, nodes: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int):
    """The ``width`` nearest nodes that a best-first walk finds for each query: numbers and products, best first."""
    count, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(graph) + 1), bool)
    seen[:, -1] = True  # number -1: no neighbour
    found = np.full((count, width), -1)
    near = np.full((count, width), -np.inf)
    done = np.ones((count, width), bool)
    found[:, 0], done[:, 0] = entry, False
    near[:, 0] = np.einsum("qd,qd->q", queries, nodes[entry])
    seen[rows, entry] = True
    while len(active := np.flatnonzero(~done.all(axis=1))):
        best = np.where(done[active], -np.inf, near[active]).argmax(axis=1)
        done[active, best] = True
        next_to = graph[found[active, best]]
        fresh = ~seen[active[:, None], next_to]
        seen[active[:, None], next_to] = True
        products = (nodes[next_to] @ queries[active][:, :, None])[:, :, 0]
        products[~fresh] = -np.inf
        everything = np.concatenate([near[active], products], axis=1)
        keep = np.argpartition(-everything, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(everything, keep, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], next_to], axis=1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def _diverse(nodes: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours per row of ``candidates`` (best first, -1: none), skipping those closer to a kept one.

    Skipped candidates fill places that stay free.
    """
    among = (placed := nodes[candidates]) @ placed.transpose(0, 2, 1)
    kept = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        blocked = (np.where(kept, among[:, c], -np.inf) > near[:, c, None]).any(axis=1)
        kept[:, c] = ~blocked & (candidates[:, c] >= 0)
    rank = np.where(candidates < 0, 2, ~kept)
    order = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(candidates, order, 1)


def _connect(graph: np.ndarray, nodes: np.ndarray, first: int, candidates: np.ndarray, near: np.ndarray) -> None:
    """Link nodes ``first``, ``first + 1``, ... to their candidates, and these back to them."""
    most = graph.shape[1]
    chosen = _diverse(nodes, candidates, near, most // 2)
    graph[first:first + len(chosen), :chosen.shape[1]] = chosen
    new, place = np.nonzero(chosen >= 0)
    old, new = chosen[new, place], new + first
    touched = np.unique(old)
    owner, slot = np.nonzero(graph[touched] >= 0)
    owner, other = np.concatenate([touched[owner], old]), np.concatenate([graph[touched][owner, slot], new])
    pairs = np.unique(np.column_stack([owner, other]), axis=0)
    product = np.einsum("pd,pd->p", nodes[pairs[:, 0]], nodes[pairs[:, 1]])
    order = np.lexsort([-product, pairs[:, 0]])
    owner, other, product = pairs[order, 0], pairs[order, 1], product[order]
    row = np.searchsorted(touched, owner)
    rank = np.arange(len(owner)) - np.searchsorted(owner, touched)[row]
    fits = rank < most + NEIGHBOURS
    wanted = np.full((len(touched), most + NEIGHBOURS), -1)
    closeness = np.full((len(touched), most + NEIGHBOURS), -np.inf)
    wanted[row[fits], rank[fits]], closeness[row[fits], rank[fits]] = other[fits], product[fits]
    for at in range(0, len(touched), BLOCK):
        part = slice(at, at + BLOCK)
        graph[touched[part]] = _diverse(nodes, wanted[part], closeness[part], most)


def layer_sizes(count: int) -> list[int]:
    """Nodes in each layer, the lowest first."""
    sizes = [count]
    while sizes[-1] > SHRINK * NEIGHBOURS:
        sizes.append(sizes[-1] // SHRINK)
    return sizes


def build(vectors: np.ndarray, width: int = 40) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the lowest first; row n belongs to ``vectors[n]``.  Vectors come in random order."""
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    nodes = np.column_stack([vectors, np.sqrt(norms.max() - norms)]).astype(np.float32)
    layers: list[np.ndarray] = []
    for size in reversed(layer_sizes(len(vectors))):
        graph = np.full((size, 2 * NEIGHBOURS), -1)
        inserted = len(layers[0]) if layers else size
        for at in range(0, inserted, BLOCK):  # the layer above, or all of the top layer: compared directly
            products = nodes[at:min(at + BLOCK, inserted)] @ nodes[:inserted].T
            products[np.arange(len(products)), np.arange(at, at + len(products))] = -np.inf
            best = np.argsort(-products, axis=1, kind="stable")[:, :min(width, inserted - 1)]
            if best.size:
                _connect(graph, nodes, at, best, np.take_along_axis(products, best, 1))
        while inserted < size:
            batch = nodes[inserted:min(size, inserted + min(BLOCK, inserted))]
            found, near = _search(graph, nodes, batch, _descend(layers, nodes, batch), width)
            own = batch @ batch.T
            np.fill_diagonal(own, -np.inf)
            found = np.concatenate([found, np.tile(np.arange(inserted, inserted + len(batch)), (len(batch), 1))], axis=1)
            near = np.concatenate([near, own], axis=1)
            near[np.arange(len(batch)), width + np.arange(len(batch))] = -np.inf
            best = np.argsort(-near, axis=1, kind="stable")[:, :width]
            near = np.take_along_axis(near, best, 1)
            found = np.where(np.isfinite(near), np.take_along_axis(found, best, 1), -1)
            _connect(graph, nodes, inserted, found, near)
            inserted += len(batch)
        layers.insert(0, graph)
    return layers


def _descend(upper: list[np.ndarray], nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """An entry node for each query: the best node found in the layers above."""
    entry = np.zeros(len(queries), np.int64)
    for graph in reversed(upper):
        entry = _search(graph, nodes, queries, entry, NEIGHBOURS // 2)[0][:, 0]
    return entry


def nearest(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the up to ``width`` vectors found nearest to each query, best first; -1 where there are fewer."""
    nodes, queries = vectors.astype(np.float32), queries.astype(np.float32)
    parts = []
    for at in range(0, len(queries), BLOCK):
        part = queries[at:at + BLOCK]
        found, near = _search(layers[0], nodes, part, _descend(layers[1:], nodes, part), width)
        parts.append(np.where(np.isfinite(near), found, -1))
    return np.concatenate(parts) if parts else np.zeros((0, width), int)
