"""Token ids of whole texts with a public tokenizer file.

The tokenizer splits text into pieces before it merges bytes, and some piece
borders depend on the neighbouring characters only: a single space or line break
between visible characters, and a letter followed by ASCII punctuation.  Texts are cut there, but never
within the text of an added token such as ``<|endoftext|>``.  Each distinct part
is encoded once, and the ids are put together again.  The result equals
encoding the whole text without adding special tokens to it."""

from __future__ import annotations

import os
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from aspectra.llm.bytetext import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Distinct parts that one Python worker remembers before it forgets the rare ones.
CACHE_PARTS = 250_000

_BYTES = np.arange(256)
_PRINTABLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = (_BYTES | 32 > 96) & (_BYTES | 32 < 123) & (_BYTES < 128)
_PUNCTUATION = _PRINTABLE & ~_LETTER & ~((_BYTES > 47) & (_BYTES < 58))
#: First bytes of two-byte letters (U+00C0 to U+027F, which but for the signs at U+00D7 and U+00F7 are letters).
_WIDE = (_BYTES > 0xC2) & (_BYTES < 0xCA)
#: One optional space, then letters only: such a part is a single piece for the tokenizer.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9][\x80-\xbf])+")


def tokenizer_path(path: str | None = None) -> str:
    """A tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text, to be sent to the workers with a function."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others from U+0100 on in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


def _cuts(data: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Document borders and positions before which a text can be cut without changing its ids.

    The texts of ``added`` tokens stay whole, with the characters beside them."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        before, wide = _PRINTABLE[data], _WIDE[data]
        after = before | wide
        letter = _LETTER[data]
        second = wide[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
        before[1:] |= second
        letter[1:] |= second
        mid = data[1:-1]
        alone = before[:-2] & after[2:]
        line = alone & (mid == 0x0A)
        cut[1:-2] |= line | alone & (mid == 0x20)
        cut[2:-1] |= line
        cut[1:-1] |= letter[:-1] & _PUNCTUATION[data[1:]]
        text = data.tobytes()
        for token in added:
            at = text.find(token)
            while at >= 0:
                cut[max(at - 1, 0):at + len(token) + 2] = False
                at = text.find(token, at + 1)
        cut[offsets] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes Arrow string columns; remembers the ids of parts it has seen."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the parts that came up again since the last time, and no more than half of the memory."""
        least = max(1, np.sort(self.uses)[-CACHE_PARTS // 2]) if len(self.uses) > CACHE_PARTS // 2 else 1
        often = self.uses > least
        lengths = np.diff(self.starts)[often]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.repeat(self.starts[:-1][often] - starts[:-1], lengths) + np.arange(starts[-1])]
        self.known = {part: i for i, part in enumerate(compress(self.known, often))}
        self.starts, self.uses = starts, np.zeros(len(lengths), np.int32)

    def _encode_part(self, part: bytes) -> list[int]:
        if _WORD.fullmatch(part) and not any(token in part for token in self.added):
            text = part.decode("latin-1")
            text = text.replace(" ", self.letters[0x20]) if text.isascii() else text.translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(text)]
        return self.tokenizer.encode(part.decode(), add_special_tokens=False).ids

    def _numbers(self, parts: list[bytes]) -> np.ndarray:
        """Number of each part in the memory, encoding the new ones."""
        if len(self.known) + len(parts) > CACHE_PARTS:
            self._forget_rare()
        new = [p for p in parts if p not in self.known]
        if new:
            found = [self._encode_part(p) for p in new]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            used = int(self.starts[-1])
            if len(self.ids) < used + len(flat):
                self.ids = np.concatenate([self.ids, np.zeros(used + len(flat), np.uint32)])
            self.ids[used:used + len(flat)] = flat
            self.starts = np.concatenate([self.starts, used + np.cumsum(lengths)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        numbers = np.fromiter((self.known[p] for p in parts), np.int64, len(parts))
        self.uses[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array):
        """Yield ``(first row, last row, ids, offsets)`` for runs of whole texts."""
        for row, end, part in slices(texts):
            cuts = _cuts(part.data, part.offsets, self.added)
            raw = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(part.data)])
            coded = raw.dictionary_encode()
            numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            lengths = self.starts[numbers + 1] - self.starts[numbers]
            before = np.zeros(len(numbers) + 1, np.int64)
            np.cumsum(lengths, out=before[1:])
            ids = self.ids[np.repeat(self.starts[numbers] - before[:-1], lengths) + np.arange(before[-1])]
            yield row, end, ids, before[np.searchsorted(cuts, part.offsets)]


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Add one end id behind each document's ids."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))
