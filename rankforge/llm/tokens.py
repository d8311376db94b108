"""Token ids of whole texts from a public tokenizer, as packed binary.

Tokenizers of the BPE family never merge across the white space between
words, nor a word with the punctuation after it, and words repeat.
:class:`Encoder` therefore cuts a text at these places and keeps the ids of the
pieces it has seen, so that only new pieces reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import filterfalse

import numpy as np
from tokenizers import Tokenizer

END_ID = 1
#: Pieces remembered by each Python worker, at some 200 bytes each.
REMEMBERED = 500_000

#: A word without the punctuation after it, or all up to the next white space.
_PIECE = re.compile(r"[ \t\n\r]*[^\W_]++(?=[.,;:!?])|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: Next to other white space a cut could split a run that the tokenizer keeps whole, and a capital dotted I ends in a
#: loose dot once it is lower-cased, which joins what follows; the mark is for :class:`Encoder`.
_UNCUT = re.compile(r"[\u0130\x01\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MARK = " \x01"
#: How byte-level tokenizers write a space.
_SPACE_SIGN = "\u0120"


class Encoder(dict):
    """Ids of text pieces as little-endian unsigned 32-bit numbers.

    New pieces of a text go to the tokenizer as one string, which costs half as
    much as a call per piece. A space and a word are told apart from the next ones
    by their ids: only the last id of a word has the tokenizer's end-of-word sign,
    or only the first one its space sign. Other pieces are each followed by a mark.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.mark = self._ids(_MARK)
        ending = self.tokenizer.model.end_of_word_suffix
        #: Whether an id ends (or else starts) a word.
        self.ending, self.bounds = bool(ending), np.zeros(1 + max(self.tokenizer.get_vocab().values()), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.bounds[number] = token.endswith(ending) if ending else token.startswith(_SPACE_SIGN)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_words(self, words: list[str]) -> None:
        ids = self._ids("".join(words))
        cuts = np.flatnonzero(self.bounds[ids])
        # Every word has a sign at least, so none has two if the numbers agree.
        if len(cuts) == len(words):
            data, ends = ids.tobytes(), (4 * (cuts + 1) if self.ending else 4 * np.append(cuts[1:], len(ids))).tolist()
            self.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, pieces: list[str]) -> None:
        words = [piece for piece in pieces if piece[0] == " " and piece[1:].isalpha()]
        if words:
            self._learn_words(words)
            pieces = [piece for piece in pieces if piece not in self]
        # White space decides by what follows it, and a piece without any in front could join the mark before it.
        marked = [piece for piece in pieces if piece[0] in " \t\n\r" and not piece.isspace()]
        ids = self._ids(_MARK.join([*marked, ""]))
        ends = np.flatnonzero(ids == self.mark[-1]) + 1 if len(self.mark) else ids[:0]
        if len(ends) == len(marked):
            data, size = ids.tobytes(), 4 * len(self.mark)
            ends = (4 * ends).tolist()
            self.update(zip(marked, [data[a: b - size] for a, b in zip([0, *ends], ends)]))
        self.update((piece, self._ids(piece).tobytes()) for piece in pieces if piece not in self)

    def encode(self, text: str) -> bytes:
        """The ids of a text, the same as without cutting it; names of special tokens in it give their ids."""
        if _UNCUT.search(text) or any(name in text for name in self.special):
            return self._ids(text).tobytes()
        pieces = _PIECE.findall(text)
        new = list(filterfalse(self.__contains__, set(pieces)))
        if len(self) + len(new) > self.remembered:
            self.clear()
            new = list(set(pieces))
        if new:
            self._learn(new)
        return b"".join(map(self.__getitem__, pieces))


@cache
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The worker's encoder for a tokenizer file; tasks that follow each other share it."""
    return Encoder(path, remembered)
