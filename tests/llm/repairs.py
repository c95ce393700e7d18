"""Pure Python reference implementation of conversation repair that works turn by turn, without a grammar."""

import hashlib
from collections import defaultdict
from itertools import pairwise

# Allowed next roles for each role, by initial. The empty string is the start state.
ROLE_TRANSITIONS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def find_min_cost_repair(turns):
    """Return the cost, audit string and lines of the minimum-cost repair of (role, text, fault) turns.

    Uses dynamic programming, keeping the best partial repair for each final role initial.
    """

    def expand_states(states, edits):
        for last_role, (cost, audit, lines) in states.items():
            for edit_cost, edit_code, role, text in edits:
                if edit_code in ("", "D"):
                    yield last_role, (cost + edit_cost, audit + edit_code, lines)
                elif role[:1] in ROLE_TRANSITIONS[last_role]:
                    yield role[0], (
                        cost + edit_cost,
                        audit + edit_code,
                        [*lines, f"{role}:{text}"],
                    )

    insert_edits = [
        (0, "", None, None),
        (3, "I", "user", ""),
        (3, "I", "assistant", ""),
    ]
    steps, states = [insert_edits] * 2, {"": (0, "", [])}
    for role, text, fault in turns:
        penalty = 3 * (fault == "truncated")
        retain_edits = [
            (penalty, "K", role, text),
            (3 + penalty, "R", "user", text),
            (3 + penalty, "R", "assistant", text),
        ]
        steps += [
            [
                (4, "D", None, None),
                *([] if fault in ("blank", "duplicate") else retain_edits),
            ],
            insert_edits,
            insert_edits,
        ]
    for edits in steps:
        states = dict(sorted(expand_states(states, edits), reverse=True))
    return min(states[""], states["a"])


def build_expected_report(rows):
    """Yield the expected report row for each conversation.

    Each row holds the id, the number of missing turns, the blank, duplicate and truncated turn counts, the number
    of invalid role transitions, the repair cost, the audit string and the digest of the repaired turns.
    """
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, seen = [], set()
        for _, _, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            turns.append((role, text, next(filter(fault_flags.get, fault_flags), None)))
            seen.add((role, text))
        turn_numbers = {
            turn for has_turn_number, turn, _, _ in conv_rows if has_turn_number
        }
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, lines = find_min_cost_repair(turns)
        yield conv_id, n_missing, *fault_counts, n_invalid_transitions, cost, audit, hashlib.sha256(
            "\n".join(lines).encode()
        ).hexdigest()
