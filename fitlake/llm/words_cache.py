"""Fast tokenizing of whole texts by remembering words.

No token crosses the start of a space that separates two words, so a text's
tokens are its words' tokens one after another.  A batch of texts is split
and its distinct words are found by Arrow; only words not met before go to
the tokenizer, many at a time, and NumPy gathers the ids of all texts.
Texts whose white space does not allow the split are tokenized whole.  The
result is that of the tokenizer on the whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

#: New words in one text for the tokenizer, and such texts in one call.
WORDS, TEXTS = 64, 64
#: Longer words are not remembered.
LONG = 64
_SPACE, _NOTHING = (pa.scalar(t, pa.large_string()) for t in (" ", ""))


class Ids(NamedTuple):
    """The ids of several texts: those of text k are
    ``values[offsets[k]:offsets[k + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, k: int) -> np.ndarray:
        return self.values[self.offsets[k] : self.offsets[k + 1]]


def runs_of(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[start : start + length]`` of each run, one after another."""
    ends = np.cumsum(lengths)
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(len(places))
    return pool[places]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def joined(parts: list[Ids]) -> Ids:
    """The texts of all ``parts`` in order."""
    return Ids(np.concatenate([p.values for p in parts]), offsets_of(np.concatenate([np.diff(p.offsets) for p in parts])))


def picked(ids: Ids, places: np.ndarray) -> Ids:
    """The texts at ``places``, in that order."""
    lengths = np.diff(ids.offsets)[places]
    return Ids(runs_of(ids.values, ids.offsets[places], lengths), offsets_of(lengths))


class RememberedWords:
    """Encodes batches of texts as ``tokenizer`` does, without adding special
    tokens.

    ``whole`` (an RE2 pattern) finds texts that must not be split.  New words
    are encoded many at a time, joined by ``between``; ``opens`` tells of
    each id whether it begins a word there, and ``alone`` (likewise a
    pattern) finds words that must not be joined.  ``first_apart``: a text's
    first word has other ids than the same word later on.  ``mark``: the
    opening ids belong to ``between``, not to the word.

    ``encode_new`` replaces the encoding of new words.  At most about
    ``entries`` words are remembered; beyond that, words that
    were met only once are forgotten.  Special tokens written in a text get
    their own ids unless the tokenizer says otherwise
    (``encode_special_tokens``)."""

    def __init__(
        self, tokenizer: Tokenizer, whole: str, alone: str, opens: np.ndarray, between: str = " ", lead: str = "",
        first_apart: bool = False, mark: bool = False, entries: int = 600_000, encode_new: Callable[[pa.Array], Ids] | None = None,
    ):
        # Spark already runs a task on every core, so idle encoder threads
        # only cost time and memory.
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        self.tokenizer, self.alone, self.opens, self.between, self.lead = tokenizer, alone, opens, between, lead
        self.first_apart, self.mark, self.entries = first_apart, mark, entries
        self.encode_new = encode_new or self._encoded
        added = {} if tokenizer.encode_special_tokens else tokenizer.get_added_tokens_decoder()
        special = [re.escape(t.content) for t in added.values()]
        self.whole = "|".join([*([whole] if whole else []), *special])
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts, self.lengths, self.uses = (np.zeros(0, t) for t in (np.uint32, np.int64, np.int64, np.int64))

    def __call__(self, texts: pa.Array) -> Ids:
        """The ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.whole) if self.whole else pa.array(np.zeros(len(texts), bool))
        alone = whole.to_numpy(zero_copy_only=False)
        if not alone.any():
            return self._split(texts)
        both = joined([self._split(texts.filter(pc.invert(whole))), self._plain(texts.filter(whole).to_pylist())])
        return picked(both, np.argsort(np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)]), kind="stable"))

    def _plain(self, texts: list[str]) -> Ids:
        ids = []
        for at in range(0, len(texts), TEXTS):
            some = self.tokenizer.encode_batch_fast(texts[at : at + TEXTS], add_special_tokens=False)
            ids += [np.array(e.ids, np.uint32) for e in some]
        return Ids(np.concatenate([np.zeros(0, np.uint32), *ids]), offsets_of(np.array([len(i) for i in ids], np.int64)))

    def _split(self, texts: pa.Array) -> Ids:
        if not len(texts):
            return self._plain([])
        split = pc.split_pattern(texts, " ")
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        kinds, which = words.dictionary, words.indices.to_numpy()
        if self.first_apart:
            # No split word holds a space, so one at the end marks first words.
            firsts = pc.binary_join_element_wise(kinds.take(pa.array(which[at[:-1]])), _SPACE, _NOTHING).dictionary_encode()
            which = which.copy()
            which[at[:-1]] = firsts.indices.to_numpy() + len(kinds)
            kinds = pa.concat_arrays([kinds, firsts.dictionary])
        known = self._known(kinds)
        self.uses += np.bincount(known[which], minlength=len(self.uses))
        place = known[which]
        lengths = self.lengths[place]
        out = Ids(runs_of(self.ids, self.starts[place], lengths), offsets_of(lengths)[at])
        if len(self.words) > self.entries:
            self._keep_common()
        return out

    def _known(self, kinds: pa.Array) -> np.ndarray:
        """The number under which each of the ``kinds`` is remembered."""
        found = pc.index_in(kinds, value_set=self.words)
        new = kinds.filter(pc.is_null(found))
        if not len(new):
            return found.to_numpy()
        ids = self.encode_new(new)
        number = found.to_numpy(zero_copy_only=False)
        missing = np.isnan(number) if number.dtype.kind == "f" else np.zeros(len(number), bool)
        known = np.where(missing, 0, number).astype(np.int64)
        known[missing] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.starts = np.concatenate([self.starts, ids.offsets[:-1] + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, np.diff(ids.offsets)])
        self.ids = np.concatenate([self.ids, ids.values])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        return known

    def _encoded(self, words: pa.Array) -> Ids:
        """The ids of each word, most of them encoded many at a time."""
        apart = pc.match_substring_regex(words, self.alone)
        first = pc.ends_with(words, " ") if self.first_apart else pa.array(np.zeros(len(words), bool))
        apart, first = (x.to_numpy(zero_copy_only=False) for x in (apart, first))
        apart, joint = apart & ~first, "" if self.mark else self.lead
        plain = [w[:-1] for w in words.filter(pa.array(first)).to_pylist()] + [joint + w for w in words.filter(pa.array(apart)).to_pylist()]
        together = self._together(words.filter(pa.array(~first & ~apart)).to_pylist())
        both = joined([self._plain(plain), together]) if plain else together
        order = np.concatenate([np.flatnonzero(first), np.flatnonzero(apart), np.flatnonzero(~first & ~apart)])
        return picked(both, np.argsort(order, kind="stable"))

    def _together(self, words: list[str]) -> Ids:
        texts = [self.lead + self.between.join(words[at : at + WORDS]) for at in range(0, len(words), WORDS)]
        ids = self._plain(texts).values
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) != len(words):
            raise ValueError("the tokenizer does not keep words apart")
        ends = np.append(cuts[1:], len(ids))
        starts = cuts + self.mark
        return Ids(runs_of(ids, starts, ends - starts), offsets_of(ends - starts))

    def _keep_common(self) -> None:
        short = pc.binary_length(self.words).to_numpy() <= LONG
        kept = np.flatnonzero((self.uses > 1) & short)
        if 2 * len(kept) > self.entries:
            kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[: self.entries // 2]])
        self.words = self.words.take(pa.array(kept))
        self.ids, offsets = picked(Ids(self.ids, offsets_of(self.lengths)), kept)
        self.starts, self.lengths = offsets[:-1], np.diff(offsets)
        self.uses = np.ones(len(kept), np.int64)


#: White space, as any of the libraries understands it.
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def byte_level(tokenizer: Tokenizer) -> RememberedWords:
    """Remembered words for a byte-level BPE tokenizer that keeps a space
    with the word behind it (and writes it as \u0120).  White space before a
    space, or a space that ends the text, may join it."""
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    opens[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True
    return RememberedWords(tokenizer, f"{WHITE} (?:{WHITE}|$)", f"^$|^{WHITE}|{WHITE}$", opens, lead=" ", first_apart=True)


def word_level(tokenizer: Tokenizer, mark: str = "\u00b2") -> RememberedWords:
    """Remembered words for a BPE tokenizer that drops white space and keeps
    letters apart from punctuation.

    New words are first cut at line ends and where punctuation follows a
    letter, which leaves far fewer different ones.  ``mark``, a character
    that is a token of its own, stands between them."""
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    opens[tokenizer.encode(mark, add_special_tokens=False).ids] = True
    parts = RememberedWords(tokenizer, "", f"^$|{mark}", opens, f" {mark} ", f"{mark} ", mark=True)

    def cut(words: pa.Array) -> Ids:
        lines = pc.replace_substring(words, "\n", " ")
        return parts(pc.replace_substring_regex(lines, r"(\pL)([.,;:!?])", r"\1 \2"))

    return RememberedWords(tokenizer, "", "", opens, encode_new=cut)
