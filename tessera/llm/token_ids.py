"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from tessera.llm.hashing import LOWER_ASCII, chunks, release_memory, text_bytes

CHUNK_BYTES = 2 << 20  # a worker holds some thirty times that while it encodes a chunk
KNOWN_PIECES = 600_000  # encoded pieces a task remembers, about 100 MB

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = ~_LETTER[33:127]


class TokenEncoder:
    """Ids of many texts with a byte-pair tokenizer file, the same as encoding every text whole.

    Texts are cut before a space or line feed that follows a letter, digit or other
    ASCII sign, and before such a sign that follows a letter.  Tokenizers that first
    split text into words never join text over such a place, so the pieces' ids one
    after another are the text's ids.  Most pieces are words seen before, and those
    come from memory.  Texts that hold one of the file's added tokens, such as an
    end mark, are encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content.encode()) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added), re.IGNORECASE) if added else None
        #: Bytes that an id takes.
        self.width = 2 if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self._end = np.uint32(end_id).tobytes()
        self._known: dict[bytes, bytes] = {}
        plain = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._ignores_case = plain("A QUICK FOX") == plain("a quick fox")

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        found = list(map(self._known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(self._known) > KNOWN_PIECES:
                self._known.clear()
            encoded = self._tokenizer.encode_batch_fast([pieces[i].decode("utf-8", "replace") for i in missing],
                                                        add_special_tokens=False)
            for i, one in zip(missing, encoded):
                found[i] = self._known[pieces[i]] = np.array(one.ids, np.uint32).tobytes()
        return found

    def encode(self, texts: pa.Array):
        """Yield ``(lo, hi, ids, bounds)`` for runs of texts: all their ids, each text closed by the end id."""
        data, offsets = text_bytes(texts)
        for lo, hi in chunks(offsets, CHUNK_BYTES):
            own = offsets[lo:hi + 1] - offsets[lo]
            part = data[offsets[lo]:offsets[hi]]
            yield lo, hi, *self._with_added(part, own, *self._ids(part, own))

    def forget(self) -> None:
        """Free what was learned from texts, so that a worker process that waits for its next task holds little memory."""
        self._known.clear()
        release_memory()

    def _with_added(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same ids, but those of texts that hold an added token come from the whole text."""
        found = [m.start() for m in self._added.finditer(data)] if self._added and len(data) else []
        if not found:
            return ids, bounds
        parts, sizes, at = [], np.diff(bounds), 0
        for i in np.unique(np.searchsorted(offsets, found, "right") - 1).tolist():
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
            whole = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            parts += [ids[at:bounds[i]], whole, np.frombuffer(self._end, np.uint32)]
            sizes[i], at = len(whole) + 1, bounds[i + 1]
        return np.concatenate([*parts, ids[at:]]), np.concatenate(([0], np.cumsum(sizes)))

    def _ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._ignores_case:
            data = LOWER_ASCII.take(data)
        letter, sign = _LETTER.take(data), _SIGN.take(data)
        # C3 begins the letters of Latin-1 and two signs, which are left out.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.zeros(len(data), bool)
        cut[1:] = (letter[:-1] | sign[:-1]) & ((data[1:] == 32) | (data[1:] == 10)) | letter[:-1] & sign[1:]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        ends = np.append(start, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        found = [*self._encode(coded.dictionary.to_pylist()), self._end]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)

        # Every piece's ids are copied from where they stand in ``flat``; the end id is a piece after each text.
        which = coded.indices.to_numpy(zero_copy_only=False)
        last = np.searchsorted(start, offsets[1:])
        closed = last + np.arange(len(last))
        order = np.full(len(which) + len(last), len(found) - 1, np.int32)
        piece = np.ones(len(order), bool)
        piece[closed] = False
        order[piece] = which
        size = sizes.take(order)
        to = np.concatenate(([0], np.cumsum(size)))
        kind = np.int32 if to[-1] < 2**31 and len(flat) < 2**31 else np.int64
        shift = ((np.cumsum(sizes) - sizes).take(order) - to[:-1]).astype(kind)
        ids = flat.take(np.arange(to[-1], dtype=kind) + np.repeat(shift, size))
        return ids, np.concatenate(([0], to[closed + 1]))


_encoders: dict[tuple[str, int], TokenEncoder] = {}


def encoder(path: str, end_id: int) -> TokenEncoder:
    """This process's encoder for a tokenizer file; tasks call ``forget`` when they end."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = TokenEncoder(path, end_id)
    return _encoders[path, end_id]
