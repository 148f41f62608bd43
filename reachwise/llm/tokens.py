"""Whole-text token ids, with each distinct word run through the tokenizer once.

Byte-pair vocabularies split a text before they merge, and a split always falls where white
space starts, and between a word and the comma or full stop that ends it.  So a text can be cut
there, the distinct pieces encoded with the ``tokenizers`` library, and the ids of the pieces
joined: the same ids as for the whole text, at a fraction of the cost.  Pieces are looked up
by hash in a table of fixed size, a megabyte of text at a time, without a Python object for
each of them.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reachwise.llm.words import EXACT_BYTES, hashes, text_bytes

END_OF_DOCUMENT = 2
#: Pieces of more ids than this are encoded whenever they occur.
MOST = 8
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: The last two bytes, as one number, of every character that is white space beyond ASCII.
_WIDE_BLANKS = np.zeros(1 << 16, bool)
_WIDE_BLANKS[[int.from_bytes(chr(c).encode()[-2:]) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = True


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer definition ``name`` as text; ``folder`` defaults to ``$TOKENIZER_DIR``.

    Read on Spark's driver and sent to the tasks: a definition is a few megabytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encodes columns of text; the table of known pieces takes 41 bytes for each of ``slots``, a power of two."""

    _shared: dict[tuple[int, int], PieceEncoder] = {}

    def __init__(self, definition: str, slots: int = 1 << 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._blanks_count = self._whole([" a"]) != self._whole(["a"])
        self._case_counts = self._whole(["A"]) != self._whole(["a"])
        self._separator = self._barrier() if self._blanks_count else " \x01 "
        ((self._separator_id,),) = self._whole([self._separator])
        self._keys, self._sizes, self._ids = np.zeros(slots, np.uint64), np.zeros(slots, np.uint8), np.zeros((slots, MOST), np.uint32)
        self._keys[0] = 1  # so that an empty slot matches nothing

    @classmethod
    def shared(cls, definition: str, slots: int = 1 << 21) -> PieceEncoder:
        """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
        key = hash(definition), slots
        if key not in cls._shared:
            cls._shared = {key: cls(definition, slots)}
        return cls._shared[key]

    def encode(self, texts: pa.Array, end: int = END_OF_DOCUMENT) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none), each followed by ``end``, and where each starts and the last one ends."""
        raw, bounds = text_bytes(texts)
        starts = self._cuts(raw, bounds)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        keys = hashes(raw, starts, ends, EXACT_BYTES) if self._case_counts else hashes(raw, starts, ends)
        slots, second = self._slots(keys)
        slots = np.where(self._keys[slots] == keys, slots, second)
        new = np.flatnonzero(self._keys[slots] != keys)
        found, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
        data, first = raw.tobytes(), new[first]
        ids, at, lengths = self._learn([data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])

        sizes = self._sizes[slots].astype(np.int64)
        sizes[new] = lengths[which]
        text = np.searchsorted(bounds, starts, "right") - 1
        place = np.cumsum(sizes) - sizes + text
        out = np.full(int(sizes.sum()) + len(texts), end, np.uint32)
        out[_stretches(place[new], sizes[new])] = ids[_stretches(at[which], sizes[new])]
        known = np.delete(np.arange(len(keys)), new)
        for k in range(MOST):
            known = known[sizes[known] > k]
            out[place[known] + k] = self._ids[slots[known], k]
        self._store(found, ids, at, lengths)
        return out, np.append(0, np.cumsum(np.bincount(text, sizes, minlength=len(texts)).astype(np.int64) + 1))

    def _cuts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces start: at a text's start, where white space starts, and at a comma or full stop that ends a word."""
        first = bounds[:-1][np.diff(bounds) > 0]
        blank = (raw == 32) | (raw == 10)
        cut = np.zeros(len(raw), bool)
        at = np.flatnonzero(blank)
        at = at[at > 1]
        cut[at[(raw[at - 1] > 32) & ~_WIDE_BLANKS[raw[at - 2].astype(np.int64) * 256 + raw[at - 1]]]] = True
        at = np.flatnonzero((raw == 44) | (raw == 46))
        last = np.append(blank, True)
        last[first] = True
        cut[at[last[at + 1] & _LETTER[raw[at - 1]]]] = True
        cut[first] = True
        return np.flatnonzero(cut)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _barrier(self) -> str:
        """The separator of pieces: a control character that no merge involves, so that it leaves its neighbours as they are."""
        ((token, *_),) = self._whole(["\x01"])
        if sum(self._tokenizer.id_to_token(token) in other for other in self._tokenizer.get_vocab()) > 1:
            raise ValueError("the vocabulary merges the control character that separates pieces")
        return "\x01"

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, with the start and length of each piece's."""
        # Beside the separator, a piece without white space before it, or with some at its end, may be split otherwise.
        plain = [(p[0] in " \n" or p[0].isalnum()) and not p[-1].isspace() and "\x01" not in p for p in pieces]
        together, alone = [i for i, x in enumerate(plain) if x], [i for i, x in enumerate(plain) if not x]
        at, lengths, parts, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0
        for k in range(0, len(together), 1000):
            some = together[k : k + 1000]
            flat = np.array(self._whole([self._separator.join([pieces[i] for i in some])])[0], np.uint32)
            stops = np.flatnonzero(flat == self._separator_id)
            if len(stops) != len(some) - 1:
                alone += some
                continue
            starts = np.append(0, stops + 1)
            at[some], lengths[some] = total + starts, np.append(stops, len(flat)) - starts
            parts.append(flat)
            total += len(flat)
        for i, ids in zip(alone, self._whole([pieces[i] for i in alone])):
            at[i], lengths[i] = total, len(ids)
            parts.append(np.array(ids, np.uint32))
            total += len(ids)
        return np.concatenate([np.zeros(0, np.uint32), *parts]), at, lengths

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two places where each piece may stand."""
        most = np.uint64(len(self._keys) - 1)
        return (keys & most).astype(np.int64), (keys >> np.uint64(32) & most).astype(np.int64)

    def _store(self, keys: np.ndarray, ids: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> None:
        short = np.flatnonzero(lengths <= MOST)
        slots, second = self._slots(keys[short])
        slots = np.where(self._keys[slots] == 0, slots, second)
        slots, one = np.unique(slots, return_index=True)  # of several pieces for one slot, one gets it
        short = short[one]
        self._keys[slots], self._sizes[slots] = keys[short], lengths[short]
        for k in range(MOST):
            longer = lengths[short] > k
            self._ids[slots[longer], k] = ids[at[short[longer]] + k]


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several stretches, one stretch after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
