"""Token ids of whole texts, as little-endian unsigned 32-bit integers in bytes."""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np

END_ID = 0
END = array("I", [END_ID]).tobytes()
_SPACE = "\u0120"  # how byte-level vocabularies write a space


class TokenEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    The vocabulary's split pattern never joins a visible character with white
    space after it, so a text can be cut before every single space and each
    distinct piece encoded once. Encoded pieces are remembered up to
    ``memo_bytes``; texts with a space after other white space are encoded in one go.

    A text that spells a special token gets that token's id, as is the library's
    default. With ``special_as_text`` it is read as plain text.
    """

    def __init__(self, path: str, memo_bytes: int = 160_000_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self._added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo_bytes = memo_bytes
        vocabulary = self.tokenizer.get_vocab()
        self._led_by_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._led_by_space[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._pieces: dict[str, bytes] = {}
        self._held = 0

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, new: list[str]) -> None:
        """Encode pieces in one go; each begins at a token that begins with a space."""
        if self._held > self.memo_bytes:
            self._pieces.clear()
            self._held = 0
        ids = self._encode(" " + " ".join(new))
        starts = (np.flatnonzero(self._led_by_space[np.frombuffer(ids, np.uint32)]) * 4).tolist()
        self._pieces.update(zip(new, [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]))
        self._held += len(ids) + sum(map(len, new)) + 120 * len(new)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; none for an empty or missing text."""
        if not text:
            return b""
        head, *rest = text.split(" ")
        if not rest or not head or head[-1].isspace() or any(token in text for token in self._added):
            return self._encode(text)
        ids = list(map(self._pieces.get, rest))
        if None in ids:
            new = list(dict.fromkeys(piece for piece, known in zip(rest, ids) if known is None))
            if not all(new) or any(piece[-1].isspace() for piece in new):
                return self._encode(text)
            self._learn(new)
            ids = [known or self._pieces[piece] for piece, known in zip(rest, ids)]
        return b"".join([self._encode(head), *ids])


@functools.cache
def shared_encoder(path: str) -> TokenEncoder:
    """The encoder of this process: a Spark worker keeps what it remembers from task to task."""
    return TokenEncoder(path)
