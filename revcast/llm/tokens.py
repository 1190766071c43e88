"""Token ids of whole texts, from the ``tokenizers`` library.

A byte-level BPE vocabulary never joins the two sides of a single space between two
other characters, so a text's ids are those of its space-separated pieces in a row.
Most pieces of a corpus are words met before: their ids are remembered, and only new
pieces go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

#: Pieces whose ids a Python process remembers; later new ones are encoded each time.
REMEMBERED_PIECES = 900_000

#: How a byte-level vocabulary writes a space.
_SPACE = "\u0120"
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path``, as it is: names of special tokens in a text give their ids."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@functools.cache
def encoder(path: str, spans: bool = False) -> TextEncoder:
    """This process's encoder for the tokenizer in ``path``."""
    return TextEncoder(load_tokenizer(path), spans)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer; with ``spans`` it also keeps each token's place."""

    def __init__(self, tokenizer: Tokenizer, spans: bool = False, remembered: int = REMEMBERED_PIECES):
        self._tokenizer = tokenizer
        self._spans = spans
        self._remembered = remembered // 2 if spans else remembered
        self._after_space: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[number for token, number in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _tokens(self, texts: list[str]) -> list[bytes]:
        if self._spans:
            found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.column_stack([x.ids, np.reshape(x.offsets, (-1, 2))]).astype("<u4").tobytes() for x in found]
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_tokens(self, pieces: list[str]) -> dict[str, bytes]:
        """Tokens of each of ``pieces`` behind a space.

        Pieces without white space at their ends are encoded as one text; each starts at a
        token that has a space in front, and holds no other such token.
        """
        plain = [] if self._spans else [piece for piece in pieces if piece and " " not in piece and not (piece[0].isspace() or piece[-1].isspace())]
        alone = pieces if self._spans else list(set(pieces).difference(plain))
        found = dict(zip(alone, self._tokens([" " + piece for piece in alone]), strict=True))
        for start in range(0, len(plain), 1000):
            part = plain[start : start + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            data, bounds = ids.tobytes(), [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
            found.update(zip(part, [data[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        return found

    def _pieces(self, texts: list[str]) -> Iterator[tuple[list[str], list[bytes]]]:
        """Pieces of each text, all but the first without the space before them, and their tokens."""
        known = self._after_space
        split, missing = [], set()
        for text in texts:
            pieces = text.split(" ")
            tokens = list(map(known.get, pieces))
            tokens[0] = None
            new = [i for i, found in enumerate(tokens) if found is None] if None in tokens[1:] else [0]
            opening = pieces[0][-1:]
            if len(pieces) > 1 and (not opening or opening.isspace() or any(not pieces[i] or pieces[i][0].isspace() or pieces[i][-1].isspace() for i in new[1:])):
                pieces = _LONE_SPACE.split(text)
                tokens = list(map(known.get, pieces))
                new = [0, *(i for i, found in enumerate(tokens) if found is None and i)]
            split.append((pieces, tokens, new))
            missing.update([pieces[i] for i in new[1:]])
        once = self._new_tokens(list(missing))
        openings = self._tokens([pieces[0] for pieces, _, _ in split])
        for opening, (pieces, tokens, new) in zip(openings, split, strict=True):
            for i in new:
                tokens[i] = once[pieces[i]] if i else opening
            yield pieces, tokens
        for piece, tokens in once.items():
            if len(known) >= self._remembered:
                break
            if not (piece[0].isspace() or piece[-1].isspace()):
                known[piece] = tokens

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(tokens) for _, tokens in self._pieces(texts)]

    def encode_spans(self, texts: list[str]) -> list[np.ndarray]:
        """A row for each token of each text: id, first character and the one behind its last."""
        rows = []
        for pieces, tokens in self._pieces(texts):
            found = np.frombuffer(b"".join(tokens), "<u4").reshape(-1, 3).astype(np.int64)
            starts = np.cumsum([0, len(pieces[0]), *(len(piece) + 1 for piece in pieces[1:])])[:-1]
            found[:, 1:] += np.repeat(starts, [len(x) // 12 for x in tokens])[:, None]
            rows.append(found)
        return rows
