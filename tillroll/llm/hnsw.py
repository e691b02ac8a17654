"""A hierarchical navigable small-world (HNSW) graph stored in flat arrays.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2016). Nodes are inserted in small batches. All nodes in
a batch search the existing graph in lockstep, so each step is a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_bounds, run_start_mask

NO_NODE = -1

# Nodes in the same batch cannot link to each other, so a batch is capped at this size and at an
# eighth of the current graph.
_INSERT_BATCH_SIZE = 128

# Number of nearest unexpanded nodes that a search expands per step.
_EXPANSIONS_PER_STEP = 4

# Distances are computed in chunks of this many array elements, to fit in the CPU cache.
_CHUNK_SIZE = 2**15

_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. Nodes are numbered from the top layer down, so each layer is a prefix of them.

    Attributes:
        layer_sizes: The node count of each layer, starting with the bottom one, which has all nodes.
        neighbours: The adjacency lists, one row per node, concatenated layer by layer.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` neighbours per query, nearest first, padded with ``NO_NODE``."""
        layers = np.split(self.neighbours, lengths_to_bounds(self.layer_sizes)[1:-1])
        return _search_layers(self.vectors, layers, queries, beam)[0]


def build_graph(vectors: np.ndarray, links: int, candidates: int) -> Graph:
    """Build a graph from shuffled vectors. Each layer is ``1 / links`` the size of the one below.

    Args:
        links: The number of neighbours selected on insertion (M). The maximum degree is twice this.
        candidates: The number of nearest existing nodes to select them from (efConstruction).
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > links:
        layer_sizes.append(layer_sizes[-1] // links)
    layers = []
    for size in reversed(layer_sizes):
        layers.insert(0, _build_layer(vectors[:size], layers, links, candidates))
    return Graph(vectors, np.array(layer_sizes), np.concatenate(layers))


def _build_layer(
    vectors: np.ndarray, upper_layers: list[np.ndarray], links: int, candidates: int
) -> np.ndarray:
    """Link each node to diverse earlier nodes, adding reverse links where capacity allows."""
    neighbours = np.full((len(vectors), 2 * links), NO_NODE, np.int32)
    link_costs = np.full(neighbours.shape, np.inf)
    inserted = 1
    while inserted < len(vectors):
        nodes = np.arange(
            inserted,
            min(inserted + min(inserted // 8 + 1, _INSERT_BATCH_SIZE), len(vectors)),
        )
        # An upper layer can provide entry points once all of its nodes are inserted in this layer.
        layers = [
            neighbours,
            *(layer for layer in upper_layers if len(layer) <= inserted),
        ]
        nearest, distances = _search_layers(vectors, layers, vectors[nodes], candidates)
        selected = _select_diverse_neighbours(
            vectors[nearest] - vectors[nodes, None], distances, links
        )
        row, column = np.nonzero(selected)
        slots = nodes[row], selected.cumsum(axis=1)[selected] - 1
        # Half of a node's selected links are permanent; nearer nodes added later can evict the rest.
        neighbours[slots], link_costs[slots] = nearest[selected], np.where(
            slots[1] < links // 2, -1, distances[selected]
        )
        # Prioritize the reverse link from each node's nearest neighbour to keep the node reachable.
        reverse_costs = distances[row, column] * np.where(run_start_mask(row), 1e-9, 1)
        _add_reverse_links(
            neighbours, link_costs, nearest[selected], nodes[row], reverse_costs
        )
        inserted += len(nodes)
    return neighbours


def _add_reverse_links(
    neighbours: np.ndarray,
    link_costs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    new_costs: np.ndarray,
) -> None:
    """Replace each source's highest-cost link with a link to its target, if that costs less."""
    pending = np.argsort(sources, kind="stable")
    while len(pending):
        is_first = run_start_mask(sources[pending])
        batch = pending[is_first]
        pending = pending[~is_first]
        slots = link_costs[sources[batch]].argmax(axis=1)
        is_cheaper = new_costs[batch] < link_costs[sources[batch], slots]
        batch = batch[is_cheaper]
        slots = slots[is_cheaper]
        neighbours[sources[batch], slots], link_costs[sources[batch], slots] = (
            targets[batch],
            new_costs[batch],
        )


def _select_diverse_neighbours(
    displacements: np.ndarray, distances: np.ndarray, links: int
) -> np.ndarray:
    """Select candidates, nearest first, that are closer to the node than to any already selected.

    Any remaining slots are filled with the nearest pruned candidates. Returns a boolean mask.
    """
    norms = np.einsum("ijk,ijk->ij", displacements, displacements)
    pairwise_distances = (
        norms[:, :, None]
        + norms[:, None, :]
        - 2 * displacements @ displacements.transpose(0, 2, 1)
    )
    selected = np.zeros(distances.shape, bool)
    eligible = np.isfinite(distances)
    rows = np.arange(len(distances))
    for _ in range(links):
        nearest = eligible.argmax(axis=1)
        selected[rows, nearest] |= eligible[rows, nearest]
        eligible &= pairwise_distances[rows, nearest] > distances
        eligible[rows, nearest] = False
    pruned = np.isfinite(distances) & ~selected
    free_slots = links - selected.sum(axis=1, keepdims=True)
    return selected | pruned & (pruned.cumsum(axis=1) <= free_slots)


def _search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search from the top layer down and return the nearest nodes and their squared distances."""
    entry_points = np.zeros((len(queries), 1), np.int64)
    for links in layers[:0:-1]:
        entry_points, _ = _search_layer(
            vectors, links, queries, entry_points, max(beam // 16, 1)
        )
    return _search_layer(vectors, layers[0], queries, entry_points, beam)


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-first search for all queries in lockstep until every node in each beam is expanded.

    Each beam entry is bit-packed into one integer so that beams can be merged with a plain sort:
    the high bits of the distance, then the node id, then an "expanded" flag.
    """
    tag_mask = 2 ** (len(links).bit_length() + 1) - 1
    beam = np.full((len(queries), min(beam_width, len(links))), _EMPTY_SLOT)
    # Each query's visited flags start with a sentinel that is always set, which NO_NODE maps to.
    visited = np.zeros(len(queries) * (len(links) + 1), bool)
    visited[:: len(links) + 1] = True
    active = np.arange(len(queries))
    frontiers = [entry_points]
    while len(active):
        unvisited = []
        for frontier in frontiers:
            flag_indices = frontier + (active * (len(links) + 1) + 1)[:, None]
            unvisited.append(~visited.take(flag_indices))
            visited.put(flag_indices, True)
        unvisited = np.hstack(unvisited)
        frontier = np.hstack(frontiers)
        nodes = frontier[unvisited]
        query_indices = np.repeat(active, unvisited.sum(axis=1))
        new_entries = np.full(frontier.shape, _EMPTY_SLOT)
        new_entries[unvisited] = (
            _squared_distances(vectors, nodes, queries, query_indices).view(np.int64)
            & ~tag_mask
            | nodes << 1
        )
        beam[active] = merged = np.sort(np.hstack([beam[active], new_entries]), axis=1)[
            :, : beam.shape[1]
        ]
        pending = merged & 1 == 0
        active = active[pending.any(axis=1)]
        pending = pending[pending.any(axis=1)]
        frontiers = []
        for _ in range(_EXPANSIONS_PER_STEP):
            nearest = pending.argmax(axis=1)
            pending[np.arange(len(active)), nearest] = False
            beam[active, nearest] |= 1
            frontiers.append(links[(beam[active, nearest] & tag_mask) >> 1])
    is_empty = beam == _EMPTY_SLOT
    distances = np.where(is_empty, np.inf, (beam & ~tag_mask).view(np.float64))
    return np.where(is_empty, NO_NODE, (beam & tag_mask) >> 1), distances


def _squared_distances(
    vectors: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(nodes))
    chunk_rows = _CHUNK_SIZE // vectors.shape[1] + 1
    for start in range(0, len(nodes), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        difference = vectors.take(nodes[chunk], axis=0)
        difference -= queries.take(query_indices[chunk], axis=0)
        distances[chunk] = np.einsum("ij,ij->i", difference, difference)
    return distances
