"""A Burkhard-Keller tree over 64-bit fingerprints, stored as two flat lists so that it fits in a row."""

from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_UINT64_MASK = (1 << 64) - 1
_NUM_DISTANCES = 65


def distance(left: int, right: int) -> int:
    """Return the Hamming distance between two fingerprints, which may be signed or unsigned."""
    return ((left ^ right) & _UINT64_MASK).bit_count()


class BkTree(NamedTuple):
    """A BK-tree: each node has one subtree per distance, holding the descendants at that distance from it.

    Nodes are stored in breadth-first order. ``edges[i]`` is ``65 * parent + distance`` for node ``i``, and
    -1 for the root. The edges are therefore sorted, and children within a distance range are contiguous.
    """

    nodes: list[int]
    edges: list[int]

    @classmethod
    def of(cls, fingerprints: Sequence[int]) -> "BkTree":
        """Build a tree from a non-empty sequence of fingerprints."""
        nodes = []
        edges = []
        queue = deque([(-1, fingerprints)])
        while queue:
            edge, (root, *descendants) = queue.popleft()
            children = defaultdict(list)
            for fingerprint in descendants:
                children[
                    _NUM_DISTANCES * len(nodes) + distance(root, fingerprint)
                ].append(fingerprint)
            nodes.append(root)
            edges.append(edge)
            queue.extend(sorted(children.items()))
        return cls(nodes, edges)

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the fingerprints within Hamming distance ``radius`` of ``query``.

        For a node at distance ``d``, the triangle inequality limits the search to its edges from
        ``d - radius`` to ``d + radius``.
        """
        stack = [0]
        while stack:
            idx = stack.pop()
            dist = distance(self.nodes[idx], query)
            if dist <= radius:
                yield self.nodes[idx]
            start = bisect_left(
                self.edges, _NUM_DISTANCES * idx + max(0, dist - radius)
            )
            stack.extend(
                range(
                    start,
                    bisect_right(
                        self.edges, _NUM_DISTANCES * idx + min(64, dist + radius), start
                    ),
                )
            )
