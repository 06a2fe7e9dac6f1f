"""Byte-pair merges compiled into a lazily determinised finite-state transducer.

Byte-pair encoding of a prefix of a piece ends in exactly one last token, and a token may follow another
only when encoding the two together leaves both as they are.  Reading symbol by symbol, the transducer
keeps every place where a still unfinished token may have begun, with the tokens before it that are not
settled yet.  Tokens on which all these places agree are emitted at once, so the lookahead never exceeds
the longest token.  States and transitions are made when first needed and are then plain dictionary
lookups.
"""

from __future__ import annotations

from collections.abc import Callable

#: Transitions kept before the tables are built anew; bounds the memory of a long-running worker.
MAX_TRANSITIONS = 500_000


class _State:
    __slots__ = ("paths", "rest", "next")

    def __init__(self, paths: tuple):
        self.paths = paths
        self.rest = paths[-1][2]  # tokens still to emit if the piece ends here
        self.next: dict[str, tuple[_State, tuple[int, ...]]] = {}


class BpeTransducer:
    """Encodes one piece (a string of symbols) at a time.

    ``tokens`` maps each token's symbols to its id; ``merge_rank(left, right)`` gives the priority of
    joining two adjacent tokens (lower first), or None where they never join.
    """

    def __init__(self, tokens: dict[str, int], merge_rank: Callable[[str, str], int | None]):
        self.tokens, self.merge_rank = tokens, merge_rank
        self.text = {i: t for t, i in tokens.items()}
        self.unfinished = {t[:n] for t in tokens for n in range(1, len(t))}
        self.follows: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.transitions = 0
        self.start = self._state((("", -1, ()),))

    def _state(self, paths: tuple) -> _State:
        found = self.states.get(paths)
        if found is None:
            found = self.states[paths] = _State(paths)
        return found

    def merge(self, symbols: str) -> list[str]:
        """Plain byte-pair merging: join the adjacent pair of lowest rank until none can be joined."""
        parts = list(symbols)
        while len(parts) > 1:
            ranks = [(r, i) for i in range(len(parts) - 1)
                     if (r := self.merge_rank(parts[i], parts[i + 1])) is not None]
            if not ranks:
                break
            i = min(ranks)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        known = self.follows.get((left, right))
        if known is None:
            want = [self.text[right]] if left < 0 else [self.text[left], self.text[right]]
            if len(self.follows) >= MAX_TRANSITIONS:
                self.follows.clear()
            known = self.follows[left, right] = self.merge("".join(want)) == want
        return known

    def _step(self, state: _State, symbol: str) -> tuple[_State, tuple[int, ...]]:
        paths, ended = [], None
        for begun, last, pending in state.paths:
            grown = begun + symbol
            token = self.tokens.get(grown)
            if ended is None and token is not None and self._may_follow(last, token):
                ended = ("", token, (*pending, token))
            if grown in self.unfinished:
                paths.append((grown, last, pending))
        if ended is None:
            raise ValueError(f"the vocabulary has no token for symbol {symbol!r}")
        paths.append(ended)
        settled = 0
        first = paths[0][2]
        while settled < len(first) and all(p[2][:settled + 1] == first[:settled + 1] for p in paths):
            settled += 1
        step = state.next[symbol] = (self._state(tuple((b, t, p[settled:]) for b, t, p in paths)), first[:settled])
        self.transitions += 1
        return step

    def encode(self, symbols: str) -> list[int]:
        """Token ids of one piece."""
        if self.transitions >= MAX_TRANSITIONS:
            self._reset()
        state, ids = self.start, []
        for symbol in symbols:
            state, settled = state.next.get(symbol) or self._step(state, symbol)
            if settled:
                ids += settled
        ids += state.rest
        return ids
