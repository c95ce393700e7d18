"""Best-fit-decreasing bin packing over groups of equal-sized items.

The best-fit bin for an item remains the best fit for further items of the same size until they no longer fit.
Those items can therefore be assigned in one step, with the same result as assigning them individually.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# (remaining capacity, bin id)
Bin = tuple[int, int]


class BinAssignment(NamedTuple):
    """Assignment of the next `items` items from the group at index `kind` to `bin`."""

    kind: int
    items: int
    bin: int


class _Node(NamedTuple):
    low: "_Node | None"
    key: Bin
    high: "_Node | None"
    height: int


class BinTree:
    """AVL tree of bins ordered by remaining capacity."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Bin) -> None:
        self._root = _insert(self._root, key)

    def take_tightest(self, size: int) -> Bin | None:
        """Pop the bin with the smallest remaining capacity that fits `size`, breaking ties by lowest bin id."""
        self._root, best_bin = _pop_best_fit(self._root, size)
        return best_bin


def best_fit(
    groups: Iterable[tuple[int, int]], capacity: int
) -> Iterator[BinAssignment]:
    """Assign item groups to bins. `groups` holds (size, count) pairs with positive sizes, largest first.

    An item larger than the capacity gets its own bin. Bins are numbered in the order they are opened.
    """
    bins, num_bins = BinTree(), 0
    for group_id, (size, count) in enumerate(groups):
        while count:
            free_space, bin_id = bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(count, max(1, free_space // size))
            yield BinAssignment(group_id, num_items, bin_id)
            count -= num_items
            if free_space > num_items * size:
                bins.add((free_space - num_items * size, bin_id))


def find_min_capacity(groups: list[tuple[int, int]], num_bins: int) -> int:
    """Find a capacity at which `best_fit` needs at most `num_bins` bins.

    The result is a local minimum, to within one byte or about one part per million, whichever is larger.
    """

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.bin < num_bins for assignment in best_fit(groups, capacity)
        )

    # Items larger than the average bin load get one bin each, and the others share the remaining bins.
    remaining_size = sum(size * count for size, count in groups)
    free_bins = num_bins
    for size, count in groups:
        if size * free_bins > remaining_size:
            remaining_size = remaining_size - size * count
            free_bins = free_bins - count
    lower_bound = max(1, -(-remaining_size // free_bins)) - 1
    step = precision = max(1, lower_bound // 1_000_000)
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        lower_bound += 0 if is_feasible(lower_bound + step) else step
    return lower_bound + step


def rebalance_bins(
    groups: list[tuple[int, int]], assignments: Iterable[BinAssignment], num_bins: int
) -> list[BinAssignment]:
    """Move items to the least-loaded bin until no move can narrow a load gap of more than 0.1%.

    Best fit leaves all spare capacity in its last bins, and with many equal-sized items some bins may stay empty.
    """
    bin_contents = [Counter() for _ in range(num_bins)]
    loads = [0] * num_bins

    def update_bin(group_id: int, count_delta: int, bin_id: int) -> None:
        bin_contents[bin_id][group_id] += count_delta
        loads[bin_id] += count_delta * groups[group_id][0]

    def find_moves() -> Iterator[tuple[int, int, int, int]]:
        target, *sources = sorted(range(num_bins), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            candidates = (
                [
                    group_id
                    for group_id in +bin_contents[source]
                    if groups[group_id][0] < gap
                ]
                if 1000 * gap > loads[source]
                else []
            )
            if candidates:
                group_id = min(
                    candidates, key=lambda group_id: abs(2 * groups[group_id][0] - gap)
                )
                yield group_id, min(
                    bin_contents[source][group_id],
                    max(1, gap // 2 // groups[group_id][0]),
                ), source, target

    for assignment in assignments:
        update_bin(*assignment)
    while move := next(find_moves(), None):
        group_id, num_items, source, target = move
        update_bin(group_id, -num_items, source)
        update_bin(group_id, num_items, target)
    return sorted(
        BinAssignment(group_id, num_items, bin_id)
        for bin_id, counts in enumerate(bin_contents)
        for group_id, num_items in (+counts).items()
    )


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _join_balanced(_insert(node.low, key), node.key, node.high)
    return _join_balanced(node.low, node.key, _insert(node.high, key))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, Bin | None]:
    if node is None:
        return None, None
    if node.key[0] < size:
        high, best_bin = _pop_best_fit(node.high, size)
        return _join_balanced(node.low, node.key, high), best_bin
    low, best_bin = _pop_best_fit(node.low, size)
    if best_bin:
        return _join_balanced(low, node.key, node.high), best_bin
    high, successor = _pop_best_fit(node.high, size)
    return (_join_balanced(low, successor, high) if successor else low), node.key


def _join_balanced(low: _Node | None, key: Bin, high: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, applying a single or double rotation if unbalanced."""
    if _height(low) > _height(high) + 1:
        if _height(low.high) > _height(low.low):
            low = _make_node(
                _make_node(low.low, low.key, low.high.low), low.high.key, low.high.high
            )
        return _make_node(low.low, low.key, _make_node(low.high, key, high))
    if _height(high) > _height(low) + 1:
        if _height(high.low) > _height(high.high):
            high = _make_node(
                high.low.low,
                high.low.key,
                _make_node(high.low.high, high.key, high.high),
            )
        return _make_node(_make_node(low, key, high.low), high.key, high.high)
    return _make_node(low, key, high)


def _make_node(low: _Node | None, key: Bin, high: _Node | None) -> _Node:
    return _Node(low, key, high, 1 + max(_height(low), _height(high)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
