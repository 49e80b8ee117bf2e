"""Find squares (tandem repeats) and runs in a word sequence with a suffix automaton and link-cut tree.

Each automaton state is coloured with the last end position of its substrings. Appending a word
recolours the suffix-link path from the new state to the root. In a link-cut tree this is a single
*access* operation, and the preferred paths it merges are exactly the segments that shared a colour.
There are amortized O(log n) such segments.

If a segment's deepest state has `length` words, then the `length` words before the previous end
position equal those before the new one. If the two positions are at most `length` apart, they
define a square. Its period is their distance, which is minimal: with a smaller period, the
substring would also have ended between them.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

# As an index, this points to a trailing sentinel slot, so writes to a missing node are harmless.
_NONE = -1


class LinkCutTree:
    """A rooted tree decomposed into preferred paths, each with a single colour.

    Each path is a splay tree ordered by depth. The splay root stores the colour, and its parent
    pointer serves as the path-parent pointer.
    """

    def __init__(self, n_nodes: int):
        self._parent, self._left, self._right, self._colour = (
            array("i", [_NONE]) * (n_nodes + 1) for _ in range(4)
        )

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert `new_node` between `node` and its parent, with the same colour as `node`."""
        self._splay(node)
        left_child = self._left[node]
        self._left[new_node], self._parent[left_child] = left_child, new_node
        self._left[node], self._parent[new_node] = new_node, node

    def add_leaf(self, leaf: int, node: int, new_colour: int) -> list[tuple[int, int]]:
        """Attach `leaf` to `node` and recolour the path from the leaf to the root.

        Returns the deepest node and previous colour of each segment on that path.
        """
        parent = self._parent
        right = self._right
        colour = self._colour
        parent[leaf], child, segments = node, leaf, []
        while node != _NONE:
            self._splay(node)
            segments.append((node, colour[node]))
            colour[right[node]] = colour[node]
            right[node] = child
            child, node = node, parent[node]
        colour[child] = new_colour
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        root = node
        while (is_left := left[parent_node := parent[node]] == node) or right[
            parent_node
        ] == node:
            root = parent[parent_node]
            if left[root] == parent_node:
                self._rotate(parent_node if is_left else node)
            elif right[root] == parent_node:
                self._rotate(node if is_left else parent_node)
            else:
                root = parent_node
            self._rotate(node)
        self._colour[node] = self._colour[root]

    def _rotate(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        parent_node = parent[node]
        grandparent = parent[parent_node]
        if left[parent_node] == node:
            inner_child = left[parent_node] = right[node]
            right[node] = parent_node
        else:
            inner_child = right[parent_node] = left[node]
            left[node] = parent_node
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        parent[inner_child], parent[parent_node], parent[node] = (
            parent_node,
            node,
            grandparent,
        )


class SuffixAutomaton:
    """A suffix automaton built incrementally, one word at a time.

    State `i` represents the prefix of `i` words. Its transition to the next prefix is implicit, so
    a purely periodic text needs only a few integers per word. Cloned states are numbered after the
    prefix states.
    """

    def __init__(self, words: Sequence[int]):
        self._words = words
        self._length = array("i", range(len(words) + 1))
        self._link = array("i", [_NONE]) * (len(words) + 1)
        self._edges: dict[int, dict[int, int]] = defaultdict(dict)
        self._last_ends = LinkCutTree(2 * len(words) + 1)

    def squares(self) -> Iterator[tuple[int, int, int]]:
        """Build the automaton, yielding (run start, period, end) for each primitive square."""
        for end, word in enumerate(self._words, 1):
            self._link[end] = self._longest_repeated_suffix(end, word)
            for state, last_end in self._last_ends.add_leaf(end, self._link[end], end):
                if end - last_end <= self._length[state]:
                    yield last_end - self._length[state], end - last_end, end

    def _longest_repeated_suffix(self, end: int, word: int) -> int:
        """Return the longest repeated suffix's state, adding edges from longer suffixes to `end`."""
        state = self._link[end - 1]
        while state != _NONE:
            if state < end and self._words[state] == word:
                return state + 1
            target = self._edges[state].setdefault(word, end)
            if target != end:
                is_solid_edge = self._length[target] == self._length[state] + 1
                return target if is_solid_edge else self._split(target, state, word)
            state = self._link[state]
        return 0

    def _split(self, target: int, state: int, word: int) -> int:
        """Clone `target` to hold its shorter substrings, those reached from `state`."""
        clone, edges = len(self._length), self._edges
        self._length.append(self._length[state] + 1)
        self._link.append(self._link[target])
        self._link[target] = clone
        self._last_ends.insert_above(target, clone)
        edges[clone] = dict(edges.get(target, ()))
        if target < len(self._words):
            edges[clone][self._words[target]] = target + 1
        while state != _NONE and edges[state].get(word) == target:
            edges[state][word], state = clone, self._link[state]
        return clone


def maximal_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run, sorted by start, then period.

    All squares in a run report the same start and period, and each extends the run by one word.
    """
    ends = {
        (start, period): end for start, period, end in SuffixAutomaton(words).squares()
    }
    return [
        (start, end - start, period) for (start, period), end in sorted(ends.items())
    ]
