"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

The library's splitting rules never join a word to the text before the space
in front of it, so a text's ids are those of its space-led chunks in a row.
Each distinct chunk is encoded once per worker process and remembered, which
matters because most chunks are frequent words.
"""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
from tokenizers import Tokenizer

# A chunk ends before a space that is followed by something else than white space.
_CHUNKS = re.compile(r"(?= \S)")
# Marks after a letter or digit are tokens of their own, so a word is encoded once for all
# marks that may follow it.
_MARKS = ".,;:!?#*$%&|)"
_ODD_SPACE = re.compile(r"\s\s|\s\Z|\A\s")


class Encoder:
    """Ids of texts, without added special tokens; special strings in a text follow the file's rules."""

    _loaded: dict[str, Encoder] = {}

    def __init__(self, path: str, remember: int = 400_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.remember = remember
        self.known: dict[str, array] = {}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The encoder of a file, loaded once per process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    @classmethod
    def forget(cls) -> None:
        """Free what encoding left in this process; Spark gives its workers other tasks afterwards."""
        cls._loaded.clear()

    def _encode(self, texts: list[str]) -> list[array]:
        return [array("i", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, text: str) -> list[str]:
        if self._special(text):
            return [text]
        if _ODD_SPACE.search(text):
            return _CHUNKS.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def _parts(self, chunk: str) -> tuple[str, ...]:
        word = chunk.rstrip(_MARKS)
        return (word, chunk[len(word) :]) if len(word) < len(chunk) and word[-1:].isalnum() and not self._special(chunk) else (chunk,)

    def _special(self, text: str) -> bool:
        return bool(self.special and self.special.search(text))

    def encode(self, texts: list[str | None]) -> list[array]:
        """The ids of every text; none for a null or empty one."""
        out = []
        for text in texts:
            chunks = self._chunks(text) if text else []
            parts = {c: self._parts(c) for c in dict.fromkeys(chunks) if c not in self.known}
            new = [p for p in dict.fromkeys(p for both in parts.values() for p in both) if p not in self.known]
            fresh = dict(zip(new, self._encode(new))) if new else {}
            for chunk, both in parts.items():
                if len(both) > 1:
                    fresh[chunk] = array("i", [i for p in both for i in (self.known.get(p) or fresh[p])])
            ids = array("i")
            for chunk in chunks:
                ids += self.known.get(chunk) or fresh.get(chunk) or array("i")
            if len(self.known) + len(fresh) <= self.remember:
                self.known.update((c, i) for c, i in fresh.items() if len(c) <= 64)
            out.append(ids)
        return out


def id_lists(rows: list[array]) -> pa.ListArray:
    """Id arrays as one Arrow column, without a Python object per id."""
    offsets, flat = array("i", [0]), array("i")
    for ids in rows:
        flat += ids
        offsets.append(len(flat))
    return pa.ListArray.from_arrays(
        pa.Array.from_buffers(pa.int32(), len(offsets), [None, pa.py_buffer(offsets)]),
        pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)]),
    )
