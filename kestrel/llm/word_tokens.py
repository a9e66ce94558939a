"""Token ids of whole Arrow text columns for tokenizers that never join across white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kestrel.llm.words import lower_words

#: Most words whose ids are remembered, and new ones tokenized at once.
CACHED_WORDS, ENCODED_WORDS = 1_000_000, 4_096


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``pool`` that begin at ``starts``, one after the other."""
    heads = np.cumsum(lengths) - lengths
    return pool[np.arange(lengths.sum()) + np.repeat(starts - heads, lengths)]


class WordTokens:
    """Token ids of texts.  Words are tokenized once and remembered; texts are put together from them.

    Only for tokenizers that drop white space and ignore the case of A-Z.  ``mark`` is one of the
    tokenizer's special tokens; it separates the words that are tokenized at once.
    """

    def __init__(self, path: str, mark: str = "<|endoftext|>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark, self.mark_id = mark, self.tokenizer.token_to_id(mark)
        self.places: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Forget the words that were used once since the last time, which most never are again."""
        keep = self.uses > 1
        lengths = np.diff(self.ends)[keep]
        self.ids, self.ends = gather(self.ids, self.ends[:-1][keep], lengths), np.r_[0, np.cumsum(lengths)]
        self.places = {w: k for k, w in enumerate(w for w, kept in zip(self.places, keep) if kept)}
        self.uses = np.zeros(len(self.places), np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        learned, ends = [self.ids], [self.ends]
        for low in range(0, len(words), ENCODED_WORDS):
            part = words[low:low + ENCODED_WORDS]
            ids = self._encode((self.mark.encode().join(part) + self.mark.encode()).decode())
            marks = np.flatnonzero(ids == self.mark_id)
            learned.append(ids[ids != self.mark_id])
            ends.append(ends[-1][-1] + marks - np.arange(len(marks)))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids, self.ends = np.concatenate(learned), np.concatenate(ends)
        self.uses = np.r_[self.uses, np.zeros(len(words), np.int64)]

    def of(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and len + 1 offsets.  Null is an empty text;
        ``end_id`` follows each text."""
        if len(self.places) > CACHED_WORDS:
            self._forget()
        # a special token's name counts only as it is written, which lower-cased words don't show
        named = pc.fill_null(pc.match_substring(texts, "<|"), False)
        codes, distinct, rows = lower_words(pc.if_else(named, pa.scalar("", texts.type), texts))
        distinct, known = distinct.to_pylist(), self.places
        places = np.array([known.get(w, -1) for w in distinct], np.int64)
        new = np.flatnonzero(places < 0)
        places[new] = np.arange(len(known), len(known) + len(new))
        self._learn([distinct[k] for k in new])
        self.uses[places] += 1
        places = places[codes]
        lengths = self.ends[places + 1] - self.ends[places]
        ids = gather(self.ids, self.ends[places], lengths)
        sizes = np.bincount(rows, lengths, len(texts)).astype(np.int64)

        special = np.flatnonzero(named.to_numpy(zero_copy_only=False))
        if len(special):
            found = [self._encode(t) for t in texts.take(pa.array(special)).to_pylist()]
            added = np.array([len(x) for x in found])
            at = np.repeat((np.cumsum(sizes) - sizes)[special], added)
            ids = np.insert(ids, at, np.concatenate(found))
            sizes[special] = added
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes += 1
        return ids, np.r_[0, np.cumsum(sizes)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer's words as this process remembers them, kept from task to task."""
    return WordTokens(path)
