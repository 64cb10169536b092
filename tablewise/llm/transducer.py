"""A byte-pair tokenizer compiled to a deterministic transducer that counts tokens.

The encoding of a word's prefix grows by one symbol at a time: the last token of the longer
prefix starts at the only earlier position whose own last token may stand before it.  What
can still matter later is therefore bounded by the longest vocabulary entry, so the prefixes
of all words fall into finitely many states.  Each transition carries the number of tokens it
adds (negative when a longer token replaces several).  States are compiled when a text first
reaches them.

A batch of texts is one stream of symbols, cut into chunks of equal length that advance
together.  Each has a map from the state it is entered in to the state it leaves.  Where a word ends
in a chunk, the map is constant.  Only very long words have chunks without an end; their maps are
taken over the states that the symbols before the chunk can lead to, and a parallel prefix scan
composes them into the entry state of every chunk.  Should a state be missing from a map, the chunks
behind it are run again until each is entered as its predecessor was left.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER = range(4)
WORD_END = "</w>"
CONTRACTION_TAILS = ("s", "t", "m", "d", "re", "ve", "ll")
# Compiled states are dropped and built anew beyond this many, which bounds a task's memory.
MAX_STATES = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\p{White_Space}"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = "".join(regex.findall(pattern + "+", every))
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


class CountingTransducer:
    """Token counts of texts under a lower-casing byte-pair vocabulary with word ends."""

    def __init__(self, path: str, max_states: int = MAX_STATES):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.specials = [t["content"] for t in spec["added_tokens"] if t["special"]]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, r) for (a, b), r in reversed(self.rank.items())}
        self.tokens = set(model["vocab"])
        self.starts = {t[:i] for t in self.tokens for i in range(1, len(t)) if not WORD_END.startswith(t[i:])}
        self.longest = max(map(len, self.tokens))
        self.bytes = byte_symbols()
        self.classes = character_classes()
        self.max_states = max_states
        self.follows: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states but the start of a word."""
        self.columns = np.full(512, -1, np.int32)  # symbol -> table column, by first use
        self.symbols: list[int] = []
        self.states = [("", ((0, None, 0),))]
        self.ids = {self.states[0]: 0}
        # A cell holds 256 * next state + tokens added + 128; -1 is not compiled yet.
        self.table = np.full((1024, 128), -1, np.int32)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether no merge joins the end of one token to the start of the next.

        Walks the pieces at the joint back in time: a joint merge wins when its rank comes
        before both pieces are absorbed into their own tokens (ties go to the left pair).
        """
        key = (left, right)
        if key not in self.follows:
            self.follows[key] = not any(
                (r := self.rank.get((a, b))) is not None and r < end_a and r <= end_b
                for a, end_a in self._edge(left, 1) for b, end_b in self._edge(right, 0))
        return self.follows[key]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        pieces, end = [], float("inf")
        while True:
            pieces.append((token, end))
            if token not in self.parts:
                return pieces
            end, token = self.parts[token][2], self.parts[token][side]

    def _compile(self, state: int, column: int) -> int:
        """The cell of one transition.

        A state is the part of the word that a later token may still start in, and for every
        such start: its distance, the token before it, and the tokens counted since.
        """
        tail, history = self.states[state]
        symbol = self.symbols[column]
        ends = symbol >= 256
        text = tail + self.bytes[symbol % 256]
        for back, before, since in history:
            token = text[len(tail) - back:] + (WORD_END if ends else "")
            if token in self.tokens and (before is None or self.may_follow(before, token)):
                break
        else:
            raise ValueError(f"the vocabulary cannot encode {text!r}")
        added = 1 - since
        if ends:
            return 128 + added
        kept = [(b + 1, t, n + added) for b, t, n in history if text[len(tail) - b:] in self.starts]
        kept.append((0, token, 0))
        new = (text[len(text) - kept[0][0]:], tuple(kept))
        if new not in self.ids:
            self.ids[new] = len(self.states)
            self.states.append(new)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        return 256 * self.ids[new] + 128 + added

    def _advance(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cells = self.table[states, columns]
        if cells.min() < 0:
            missing = np.flatnonzero(cells < 0)
            for pair in set(zip(states[missing].tolist(), columns[missing].tolist(), strict=True)):
                cell = self._compile(*pair)  # may replace the table
                self.table[pair] = cell
            cells = self.table[states, columns]
        return cells

    def _stream(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts (byte, plus 256 at a word's end) and where each text ends."""
        forms = [normal_form(t) for t in texts]
        joined = "\n".join([*forms, ""])
        raw = np.frombuffer(joined.encode("utf-8"), np.uint8)
        points = raw if len(raw) == len(joined) else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.classes[points]
        starts = np.ones(len(kinds) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=starts[1:-1])
        starts[:-1] |= kinds == NUMBER
        marks = np.flatnonzero((points == ord("'")) & starts[:-1])
        for i in marks.tolist():
            length = next((len(t) for t in CONTRACTION_TAILS if joined.startswith(t, i + 1)), 0)
            if length:
                starts[i + 1:i + 1 + length] = False
                starts[i + 1 + length] = True
        kept, ends = kinds != SPACE, starts[1:]
        if points is not raw:
            widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            last = np.cumsum(widths) - 1
            ends_by_byte = np.zeros(len(raw), bool)
            ends_by_byte[last] = ends
            kept, ends = np.repeat(kept, widths), ends_by_byte
        symbols = (raw + 256 * ends.astype(np.uint16))[kept]
        lengths = np.fromiter(map(len, forms), np.int64, len(forms)) + 1
        breaks = np.cumsum(lengths) - 1
        if points is not raw:
            breaks = last[breaks]
        return symbols, np.cumsum(kept)[breaks]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of every text; special strings in a text count as one token each."""
        texts, special = list(texts), np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            for s in self.specials:
                if s in text:
                    special[i] += text.count(s)
                    text = text.replace(s, " ")
            texts[i] = text
        symbols, ends = self._stream(texts)
        if not len(symbols):
            return special
        if len(self.states) > self.max_states:
            self.reset()
        new = np.flatnonzero(np.bincount(symbols, minlength=512))
        for s in new[self.columns[new] < 0].tolist():
            self.columns[s] = len(self.symbols)
            self.symbols.append(s)
        if len(self.symbols) > self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, self.table.shape[1])), constant_values=-1)
        added = self._run(self.columns[symbols])
        total = np.concatenate([[0], np.cumsum(added, dtype=np.int64)])[ends]
        return np.diff(total, prepend=0) + special

    def _run(self, columns: np.ndarray) -> np.ndarray:
        """Tokens added at each symbol of the stream."""
        steps = int(np.clip(len(columns) ** 0.5 / 4, 16, 512))
        chunks = -(-len(columns) // steps)
        end = int(self.columns[self.symbols[0]])
        padded = np.full(chunks * steps, end, np.int32)
        padded[:len(columns)] = columns
        lanes = np.ascontiguousarray(padded.reshape(chunks, steps).T)
        word_end = np.array([s >= 256 for s in self.symbols])
        added = np.empty((steps, chunks), np.int8)
        entry, leaves = np.zeros(chunks, np.int32), np.zeros(chunks, np.int32)
        todo, first = np.arange(chunks), True
        while len(todo):
            # After a word's end a chunk goes on as it did before, whatever state it was entered in.
            state, active = entry[todo], todo
            for t in range(steps):
                column = lanes[t, active]
                cells = self._advance(state, column)
                added[t, active] = (cells & 255) - 128
                state = cells >> 8
                if not first:
                    going = ~word_end[column]
                    state, active = state[going], active[going]
                    if not len(active):
                        break
            leaves[active] = state
            todo = 1 + np.flatnonzero(leaves[:-1] != entry[1:])
            entry[todo] = leaves[todo - 1]
            if first:
                endless = np.flatnonzero(~word_end[lanes].any(axis=0))
                if (np.diff(endless) == 1).any():
                    self._compose(padded, steps, endless, entry)
                    todo = np.flatnonzero(entry)
                first = False
        return added.T.reshape(-1)[:len(columns)]

    def _compose(self, columns: np.ndarray, steps: int, chunks: np.ndarray, entry: np.ndarray) -> None:
        """Sets the entry states of chunks in which no word ends, given those that follow another chunk."""
        starts, n = chunks * steps, len(chunks)
        follows = np.diff(chunks, prepend=-2) == 1
        # States that a chunk may be entered in: those reached from a token that starts shortly before.
        # What lies further back than the longest token no longer shows in a state.
        lanes = np.empty(0, np.int64)  # place of the chunk and state, in one number
        for back in range(2 * self.longest, 0, -1):
            at = starts - back
            new = np.flatnonzero(follows & ((at >= 0) & (back > self.longest) | (at == 0)))
            lanes = np.concatenate([lanes, new << 32])
            if back % 8 == 0:
                lanes = np.unique(lanes)
            place = lanes >> 32
            lanes = place << 32 | self._advance(lanes & 0xFFFFFFFF, columns[at[place]]) >> 8
        known = np.flatnonzero(~follows) << 32 | entry[chunks[~follows]]
        lanes = np.unique(np.concatenate([lanes, known]))
        place, state = lanes >> 32, lanes & 0xFFFFFFFF
        for t in range(steps):
            state = self._advance(state, columns[starts[place] + t]) >> 8
        # The maps lead from places in one chunk's list of states to places in the next one's.
        begins = np.searchsorted(place, np.arange(n + 1))
        left = (place + 1) << 32 | state
        found = np.searchsorted(lanes, left)
        met = lanes[np.minimum(found, len(lanes) - 1)] == left
        maps = np.full((n, np.diff(begins).max()), -1)
        maps[place, np.arange(len(lanes)) - begins[place]] = np.where(met, found - begins[place + 1], -1)
        maps[~follows] = maps[~follows, :1]
        reach = 1
        while reach < n:
            before = maps[:-reach]
            maps[reach:] = np.where(before < 0, -1, np.take_along_axis(maps[reach:], np.maximum(before, 0), axis=1))
            reach *= 2
        behind = np.flatnonzero(follows)
        behind = behind[maps[behind - 1, 0] >= 0]
        entry[chunks[behind]] = lanes[begins[behind] + maps[behind - 1, 0]] & 0xFFFFFFFF


def normal_form(text: str) -> str:
    """Canonical composition, then each character in lower case by itself."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
