"""Decision tree structure, grown from the best splits found in each training pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from nextclick.models.settings import BoostingSettings

# Split conditions from the root to a node: ``2 * cut`` if at or below a cut, else ``2 * cut + 1``.
Path = tuple[int, ...]


@dataclass
class Tree:
    """A decision tree stored as parallel lists of split attributes.

    Split ``n`` divides node ``parents[n]`` into children ``2n + 1`` and ``2n + 2`` (above the cut).

    The per-class trees of a multiclass round are stored as subtrees of a single tree, whose first
    splits route each candidate index to its subtree. Depth and leaf limits apply per subtree.

    Attributes:
        number: The tree index, which gives each of a model's trees different random samples.
        parents: The parent node of each split.
        cuts: The cut index of each split.
        gains: The estimated loss reduction of each split when it was chosen.
        values: Each leaf's log-odds contribution, in node order. Empty while the tree grows.
        sizes: The number of leaves in each subtree.
        buds: Frontier nodes to evaluate in the next pass, as (node, subtree, depth).
        offers: Best splits that haven't been applied yet, as (gain, cut, node, subtree, depth).
    """

    number: int
    parents: list[int] = field(default_factory=list)
    cuts: list[int] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    values: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    buds: list[tuple[int, int, int]] = field(default_factory=list)
    offers: list[tuple[float, int, int, int, int]] = field(default_factory=list)

    @classmethod
    def planted(cls, tree_index: int, subtree_cuts: Sequence[int] = ()) -> Tree:
        """Create a tree with one single-leaf subtree per interval of ascending ``subtree_cuts``."""
        tree = cls(tree_index, sizes=[1] * (len(subtree_cuts) + 1))
        queue = [(0, 0, len(subtree_cuts))]
        while queue:
            node, low, high = queue.pop(0)
            if low == high:
                tree.buds.append((node, low, 0))
            else:
                mid = (low + high) // 2
                left, right = tree._split(node, subtree_cuts[mid], 0.0)
                queue += [(left, low, mid), (right, mid + 1, high)]
        return tree

    @property
    def is_grown(self) -> bool:
        """Whether the tree is fully grown, with no frontier nodes or pending splits."""
        return not self.buds and not self.offers

    def paths(self) -> list[Path]:
        """Return the path from the root to each node."""
        paths: list[Path] = [()]
        for parent, cut in zip(self.parents, self.cuts):
            paths += [(*paths[parent], 2 * cut), (*paths[parent], 2 * cut + 1)]
        return paths

    def leaves(self) -> list[int]:
        """Return the leaf node IDs in ascending order."""
        return sorted(set(range(2 * len(self.parents) + 1)).difference(self.parents))

    def leaf_paths(self) -> list[Path]:
        """Return the path to each leaf, in node order."""
        paths = self.paths()
        return [paths[leaf] for leaf in self.leaves()]

    def leaf_branches(self) -> list[int]:
        """Return the root of each leaf's subtree, in leaf node order."""
        n_routing_splits = len(self.sizes) - 1
        subtree_roots = list(range(2 * n_routing_splits + 1))
        for parent in self.parents[n_routing_splits:]:
            subtree_roots += [subtree_roots[parent]] * 2
        return [subtree_roots[leaf] for leaf in self.leaves()]

    def grow(
        self,
        best_splits: Sequence[tuple[float, int] | None],
        settings: BoostingSettings,
    ) -> None:
        """Apply the highest-gain pending splits, given each frontier node's best (gain, cut)."""
        candidates = self.offers + [
            (*split, *leaf) for split, leaf in zip(best_splits, self.buds) if split
        ]
        self.offers, new_leaves, split_counts = [], [], Counter()
        for candidate in sorted(
            candidates, key=lambda candidate: (-candidate[0], candidate[2])
        ):
            gain, cut, node, subtree, depth = candidate
            if self.sizes[subtree] == settings.max_leaves:
                continue
            if split_counts[subtree] == settings.splits_per_pass:
                self.offers.append(candidate)
                continue
            split_counts[subtree] += 1
            self.sizes[subtree] += 1
            new_leaves += [
                (child, subtree, depth + 1) for child in self._split(node, cut, gain)
            ]
        self.buds = [
            (node, subtree, depth)
            for node, subtree, depth in new_leaves
            if depth < settings.max_depth and self.sizes[subtree] < settings.max_leaves
        ]

    def _split(self, node: int, cut: int, gain: float) -> tuple[int, int]:
        self.parents.append(node)
        self.cuts.append(cut)
        self.gains.append(gain)
        return 2 * len(self.parents) - 1, 2 * len(self.parents)
