"""Where the pieces of a giant text begin, found chunk by chunk with a max-plus scan.

A sequence of pieces is what a tokenizer with ranked merges makes of a text exactly if every two
neighbours are what it makes of their own characters.  So its result is the one path through the text
that scores 0 when such neighbours add 0 and all others minus infinity.  What a chunk does to a path
is a matrix: rows are the pieces that may reach into the chunk from the one before it, columns those
that may reach out of it, and an entry is 0 or minus infinity.  Only the entries that are 0 are kept.  The
matrices of a text are combined in turn, which tells the piece at every border, and each chunk is then
encoded on its own between two such pieces.

A piece never goes on past the end of a word.  All paths therefore meet where a word begins, and only the
characters before a chunk's first and after its last such place are searched.
"""

from __future__ import annotations

import re

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Pairs of neighbours remembered by a task.
REMEMBERED = 1 << 19

_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
# A state is a piece that ends at or after a border and begins before it: END times the characters after
# the border, plus those before it.  The start of a text is state 0.
END = 1 << 10


class PiecePaths:
    def __init__(self, model: SentencePieceProcessor):
        numbers = [i for i in range(model.get_piece_size())
                   if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in numbers}
        self.longest = max(map(len, self.scores))
        self.known: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the pair with the best score is merged first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` may come after ``left``, which is empty at the start of a word."""
        pair = left, right
        if pair not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[pair] = self.merged(left + right) == [p for p in pair if p]
        return self.known[pair]

    def _walk(self, text: str, entering: list[tuple[int, int]], stop: int) -> dict[tuple[int, int], int]:
        """Pieces (start, end) that reach ``stop``, each with the set of ``entering`` ones that lead to it, as bits."""
        waiting: dict[int, dict[int, int]] = {}
        for number, (start, end) in enumerate(entering):
            waiting.setdefault(end, {})[start] = 1 << number
        for here in range(min(waiting, default=stop), stop):
            before = [(text[start:here], origins) for start, origins in waiting.pop(here, {}).items()]
            for end in range(here + 1, min(here + self.longest, len(text)) + 1) if before else ():
                piece = text[here:end]
                if end == here + 1 or piece in self.scores:
                    origins = 0
                    for left, bits in before:
                        if self.follows(left, piece):
                            origins |= bits
                    if origins:
                        waiting.setdefault(end, {})[here] = origins
        return {(start, end): origins for end, states in waiting.items() for start, origins in states.items()}

    def matrix(self, before: str, body: str, after: str) -> tuple[list[int], list[int]]:
        """The states before and after ``body`` that a path can join, as two lists of equal length.

        ``before`` and ``after`` are the neighbouring characters, at least ``longest`` of them unless the text
        begins or ends there."""
        text, low = (before + body + after).replace(" ", SPACE), len(before)
        high = low + len(body)
        entering = [(low, low)] if not before else [
            (start, end) for start in range(max(low - self.longest, 0), low)
            for end in range(low, min(start + self.longest, len(text)) + 1) if end == start + 1 or text[start:end] in self.scores]
        words = [m.start() for m in _WORD_START.finditer(text, low, high)]
        if words:
            met = 0
            for origins in self._walk(text, entering, words[0]).values():
                met |= origins
            reached = dict.fromkeys(self._walk(text, [(words[-1], words[-1])], high), met)
        else:
            reached = self._walk(text, entering, high)
        links = [((end - low) * END + low - start, (b - high) * END + high - a)
                 for (a, b), origins in reached.items() for number, (start, end) in enumerate(entering) if origins >> number & 1]
        return [a for a, _ in links], [b for _, b in links]


def borders(matrices: list[tuple[list[int], list[int]]]) -> list[int]:
    """How many characters the piece at each border reaches into the next chunk; the first and last are 0."""
    reached = [{0}]
    for enter, leave in matrices:
        reached.append({b for a, b in zip(enter, leave) if a in reached[-1]})
    state = min(reached[-1])
    found = [state // END]
    for (enter, leave), possible in zip(reversed(matrices), reversed(reached[:-1])):
        state = next(a for a, b in zip(enter, leave) if b == state and a in possible)
        found.append(state // END)
    return found[::-1]
