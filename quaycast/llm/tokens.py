"""Token ids of whole texts, encoded word by word with a cache.

Both vocabularies split a text before they merge, and never across the gaps used here, so the ids of
a text are the ids of its parts in a row. Most parts repeat, so each is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from itertools import accumulate, chain, pairwise

import numpy as np

#: Parts kept by a worker. When half of them are new, those not used since the last such time are dropped.
CACHE_PARTS = 500_000
#: Longer parts are encoded but not kept.
CACHE_CHARS = 64

_GAP = re.compile(r" (?=\S)")
_RUN = re.compile(r" \s")

_ENCODERS: dict[tuple[str, bool], "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``keeps_spaces``: the vocabulary encodes a space together with the word after it; otherwise white
    space leaves no ids and upper case counts as lower case.
    """

    def __init__(self, path: str, keeps_spaces: bool, parts: int = CACHE_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lead = " " if keeps_spaces else ""
        self.parts = parts
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if not self.lead:
            if "<|" not in text:  # special tokens are found before the vocabulary's own lower-casing
                text = text.encode().lower().decode()
            return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        # White space in a row is encoded together, up to the space that goes with the next word.
        return _GAP.split(text) if _RUN.search(text) else text.split(" ")

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate((4 * len(x) for x in found), initial=0))
        return [data[start:end] for start, end in pairwise(ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.cache) > self.parts // 2:
            self.older, self.cache = self.cache, {}
        lead, cache, older = self.lead, self.cache, self.older
        split = [self._split(text) for text in texts]
        # The first part has no space before it, so it is encoded apart from the kept ones.
        first = self._encode([parts.pop(0) for parts in split]) if lead else [b""] * len(split)
        missing = set().union(*split).difference(cache)
        cache.update((part, older[part]) for part in missing.intersection(older))
        unseen = list(missing.difference(older))
        ids = self._encode([lead + part for part in unseen]) if unseen else []
        cache.update(zip(unseen, ids))
        out = [head + b"".join(map(cache.__getitem__, parts)) for head, parts in zip(first, split)]
        for part in unseen:
            if len(part) > CACHE_CHARS:
                del cache[part]
        return out


def encoder(path: str, keeps_spaces: bool, parts: int = CACHE_PARTS) -> TextEncoder:
    """The worker's encoder for a vocabulary file, loaded once. ``parts`` bounds its cache."""
    key = (path, keeps_spaces)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(path, keeps_spaces, parts)
    return _ENCODERS[key]


def slices(texts: list[str | None], max_chars: int = 2_000_000):
    """(start, texts) of runs of texts with a bounded total length; null texts become empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size > max_chars:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
