"""Find the minimum-cost repair of a conversation's role sequence using weighted CYK parsing.

The role initials of a valid conversation match `(s?(ua)+)?`. The grammar is in Chomsky normal form. Each nonterminal
is the first and last initial of a contiguous part of a valid conversation, or empty if all its turns are deleted.
Edits are the terminal rules. Each chart cell holds the minimum (cost, edit script) per nonterminal over a span.

For a given span and cost, one edit script is never a proper prefix of another, since the extra edits would be
insertions, which add cost. The lexicographically smallest script of a span is therefore built from those of its parts.
"""

from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from itertools import product

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

# A turn is encoded as its role's initial or `OTHER_ROLE` (uppercase if truncated), or as `UNUSABLE`.
INITIALS = ("s", "u", "a")
OTHER_ROLE, UNUSABLE = "o", "x"

VALID_TRANSITIONS = ("su", "ua", "au")
NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
ACCEPTING_NONTERMINALS = ("", "sa", "ua")
# Binary productions, mapping each valid pair of adjacent nonterminals to its parent nonterminal.
RULES = {
    (left, right): (left + right)[:1] + (left + right)[-1:]
    for left, right in product(NONTERMINALS, repeat=2)
    if not left or not right or left[-1] + right[0] in VALID_TRANSITIONS
}

Cell = dict[str, tuple[int, str]]
INSERTIONS: Cell = {
    "": (0, ""),
    "uu": (COSTS[INSERT], INSERT),
    "aa": (COSTS[INSERT], INSERT),
}


@lru_cache(maxsize=1 << 15)
def parse(turns: str) -> Cell:
    """Fill the CYK chart for a short sequence of turns, trying every split of each span, and return the root cell."""
    chart = {
        (start, start + 1): _build_leaf_cell(turn) for start, turn in enumerate(turns)
    }
    for length in range(2, len(turns) + 1):
        for start, end in enumerate(range(length, len(turns) + 1)):
            chart[start, end] = _combine_splits(
                (chart[start, split], chart[split, end])
                for split in range(start + 1, end)
            )
    return chart[0, len(turns)]


def join_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into one cell by pairwise tree reduction.

    Any part of a valid conversation can be split at any point into two nonterminals. A single split per span is
    therefore enough to find the optimal parse, which avoids cubic-time parsing of long conversations.
    """
    while len(cells) > 1:
        merged = [_combine_splits([pair]) for pair in zip(cells[::2], cells[1::2])]
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0]


def _combine_splits(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    best: Cell = {}
    for left_cell, right_cell in splits:
        for (left, right), parent in RULES.items():
            if left in left_cell and right in right_cell:
                candidate = (
                    left_cell[left][0] + right_cell[right][0],
                    left_cell[left][1] + right_cell[right][1],
                )
                if parent not in best or candidate < best[parent]:
                    best[parent] = candidate
    return best


@cache
def _build_leaf_cell(turn: str) -> Cell:
    """Build a turn's cell, closed under insertions on both sides. This suffices as every insertion adjoins a turn."""
    cell = {"": (COSTS[DELETE], DELETE)}
    initial = turn.lower()
    penalty = TRUNCATION_COST if turn.isupper() else 0
    if turn != UNUSABLE:
        cell |= dict.fromkeys(("uu", "aa"), (COSTS[REROLE] + penalty, REROLE))
    if initial in INITIALS:
        cell[initial * 2] = (COSTS[KEEP] + penalty, KEEP)
    while (
        expanded := _combine_splits([(INSERTIONS, cell), (cell, INSERTIONS)])
    ) != cell:
        cell = expanded
    return cell
