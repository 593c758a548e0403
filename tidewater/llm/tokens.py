"""Token ids of whole texts by a published tokenizer, with a cache of word ids per worker."""

from __future__ import annotations

import os
import string
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np

#: Marks that end a word without forming a contraction with it.
_TRAILING = string.punctuation.replace("'", "")
#: Seconds after its last use until a process lets go of its tokenizer.
IDLE_SECONDS = 2.0


def tokenizer_definition(path: str | None = None) -> str:
    """JSON text of a tokenizer; by default the word BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Ids of texts under a word-level BPE whose words end at white space.

    Such a tokenizer encodes each word on its own, so ids of words seen before come from a
    cache.  The result equals encoding the whole text.  A full cache keeps the words that came first,
    among which are the frequent ones.
    """

    def __init__(self, definition: str, words: int = 500_000, suffix: str = "</w>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for word, i in vocabulary.items() if word.endswith(suffix)]] = True
        self._limit, self._ids = words, {"": b""}

    def _learn(self, words: set[str]) -> None:
        ids, marked, parts, odd = self._ids, [], set(), set()
        for word in words:
            if word.isalpha():
                parts.add(word)
            elif (core := word.rstrip(_TRAILING)).isalpha():
                marked.append((word, core, word[len(core) :]))
                parts.add(core)
                odd.add(word[len(core) :])
            else:
                odd.add(word)
        plain = [w for w in parts if w not in ids]
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        lines = self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for part, line in zip(groups, lines, strict=True):
            found = np.array(line.ids, "<u4")
            ends = (np.flatnonzero(self._last[found]) + 1) * 4
            if len(ends) == len(part):
                packed, start = found.tobytes(), 0
                for word, end in zip(part, ends.tolist(), strict=True):
                    ids[word], start = packed[start:end], end
            else:
                odd.update(part)
        self._encode([w for w in odd if w not in ids])
        for word, core, marks in marked:
            ids[word] = ids[core] + ids[marks]

    def _encode(self, texts: list[str]) -> None:
        for text, found in zip(texts, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self._ids[text] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null counts as empty."""
        while len(self._ids) > self._limit:
            self._ids.popitem()
        split = []
        for text in texts:
            text = text or ""
            if "<|" in text:  # may hold a special token, which only the text as it stands shows
                split.append([text])
            else:
                split.append(text.encode("utf-8", "replace").lower().decode().replace("\n", " ").split(" "))
        self._learn(set().union(*split) - self._ids.keys())
        for words in split:
            yield b"".join(map(self._ids.__getitem__, words))


_shared: dict[str, WordTokenizer] = {}
_release = threading.Timer(0, _shared.clear)


@contextmanager
def word_tokenizer(definition: str) -> Iterator[WordTokenizer]:
    """The tokenizer of this process, so that the tasks of one worker share the words it has learnt.

    It is let go soon after the last task, because the worker may go on to other work that needs
    the memory."""
    global _release
    _release.cancel()
    tokenizer = _shared.get(definition) or WordTokenizer(definition)
    _shared.clear()
    _shared[definition] = tokenizer
    try:
        yield tokenizer
    finally:
        _release = threading.Timer(IDLE_SECONDS, _shared.clear)
        _release.daemon = True
        _release.start()
