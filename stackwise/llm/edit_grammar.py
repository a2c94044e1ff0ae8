"""The cheapest edits that give a sequence of chat messages a legal order of roles.

A message is a symbol: what its role is and what is wrong with it. Sequences are compressed by
Re-Pair: the most frequent pair of neighbouring symbols becomes a symbol of its own, again and
again. Each symbol has one min-plus matrix, which tells for every state before and after it
the least cost and the edits that reach it. The matrix of a named pair is the product of its
two symbols' matrices, so what many conversations share is worked out once.

Edits are letters: K keeps a message, R gives it the other role, D deletes it, I inserts an
empty message. Of edits that cost the same, those that come first in ASCII order count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
IMPOSSIBLE = 1 << 50

#: The symbol of a message that has to go, and of one with a role of no known kind. Others are
#: their role's initial. Symbols of messages whose text is cut off are in upper case.
GONE, OTHER = "D", "x"

Rope = str | tuple


def next_speaker(state: int) -> int:
    """Who may speak after this state, apart from an opening system message."""
    return ASSISTANT if state == USER else USER


@dataclass(frozen=True)
class Transfer:
    """Costs and edits from each state to each, at ``4 * before + after``.

    ``ranks`` order the edits of all entries. All of them treat the same messages and end with
    the last one's letter, so none begins another, and ranks of products follow from ranks.
    """

    costs: tuple[int, ...]
    ranks: tuple[int, ...]
    ropes: tuple[Rope, ...]


def _ranked(entries: list[tuple]) -> Transfer:
    """A transfer from (cost, what to order the edits by, rope) of each entry."""
    place = {key: k for k, key in enumerate(sorted({e[1] for e in entries if e[0] < IMPOSSIBLE}))}
    return Transfer(*zip(*((cost, place.get(key, 0), rope) for cost, key, rope in entries)))


@cache
def message_transfer(symbol: str) -> Transfer:
    """One message, with any messages inserted before it."""
    best = [(IMPOSSIBLE, "", "")] * 16
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower(), START)
    stays = TRUNCATED * symbol.isupper()
    for before in STATES:
        state, cost, edits = before, 0, ""
        for _ in range(3):
            moves = [(state, DELETE, "D")]
            if symbol != GONE:
                speaker = next_speaker(state)
                moves.append((speaker, stays + REROLE, "R"))
                if role == speaker or role == SYSTEM and state == START:
                    moves.append((role, stays, "K"))
            for after, price, letter in moves:
                at = 4 * before + after
                best[at] = min(best[at], (cost + price, edits + letter, edits + letter))
            state, cost, edits = next_speaker(state), cost + INSERT, edits + "I"
    return _ranked(best)


def chain(a: Transfer, b: Transfer) -> Transfer:
    """The min-plus product: first a, then b."""
    entries = []
    for before in STATES:
        for after in STATES:
            cost, x, y = min(
                (a.costs[i] + b.costs[j], (a.ranks[i], b.ranks[j]), (i, j))
                for i, j in ((4 * before + k, 4 * k + after) for k in STATES)
            )[:3]
            entries.append((min(cost, IMPOSSIBLE), x, (a.ropes[y[0]], b.ropes[y[1]])))
    return _ranked(entries)


def ending(transfer: Transfer) -> tuple[int, int, str]:
    """The cheapest way from the start to a legal end: cost, last state, edits that close it."""
    closing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    cost, _, state = min((transfer.costs[s] + INSERT * len(closing[s]), transfer.ranks[s], s) for s in STATES)
    return cost, state, closing[state]


def unroll(rope: Rope) -> str:
    """The edits of a rope as text."""
    letters, left = [], [rope]
    while left:
        top = left.pop()
        if isinstance(top, str):
            letters.append(top)
        else:
            left.extend((top[1], top[0]))
    return "".join(letters)


def name_pairs(sequences: list[str]) -> tuple[list[str], dict[str, str]]:
    """Re-Pair: the sequences with frequent pairs named, and the pair that each new symbol names.

    Each round names the most frequent pair and others at least half as frequent that have no
    symbol in common with it or with each other.
    """
    text, rules = "\0".join(sequences), {}
    while len(text) > 1:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        pairs = (codes[:-1] << np.uint64(32) | codes[1:])[(codes[:-1] > 0) & (codes[1:] > 0)]
        values, counts = np.unique(pairs, return_counts=True)
        if not len(counts) or counts.max() < 2:
            break
        often = np.flatnonzero(2 * counts >= max(counts.max(), 4) if counts.max() > 2 else counts == 2)
        used: set[str] = set()
        for k in often[np.argsort(-counts[often], kind="stable")]:
            pair = chr(int(values[k]) >> 32) + chr(int(values[k]) & 0xFFFFFFFF)
            if used.isdisjoint(pair):
                used.update(pair)
                name = chr(256 + len(rules))
                rules[name] = pair
                text = text.replace(pair, name)
    return text.split("\0"), rules


def transfers(sequences: list[str]) -> dict[str, Transfer]:
    """The transfer of every distinct, non-empty sequence of message symbols."""
    distinct = list(dict.fromkeys(sequences))
    named, rules = name_pairs(distinct)
    known: dict[str, Transfer] = {}

    def product(symbols: str) -> Transfer:
        return reduce(chain, (known[s] if s in known else message_transfer(s) for s in symbols))

    for name, pair in rules.items():
        known[name] = product(pair)
    return {sequence: product(symbols) for sequence, symbols in zip(distinct, named)} if distinct else {}
