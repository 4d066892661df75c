"""Token ids of whole texts from public tokenizer files.

Both tokenizers here never join characters across a single space, so a text's
ids are those of its space-separated words, one after the other. Each word of
a block of texts is encoded once by the library and its ids are put in place
with array operations; a text that the rule does not cover is encoded whole.
"""

from __future__ import annotations

import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is encoded at a time.
ENCODED_BYTES = 1 << 21
#: Words whose ids a process keeps; beyond that it starts anew.
KEPT_WORDS = 200_000


class Encoded(NamedTuple):
    """Ids of many texts one after the other; ``bounds`` cuts them into texts."""

    ids: np.ndarray
    bounds: np.ndarray


class WordwiseEncoder:
    """Encodes texts word by word; subclasses call the library."""

    #: Texts that match are encoded whole.
    whole: str
    #: The name of what gives the ids, for stored results.
    path: str

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _words(self, texts: pa.Array) -> pa.Array:
        return pc.split_pattern(texts, " ")

    def _ids_of(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known = {}
        kind = "H" if self.narrow else "I"
        for k, ids in zip(new, self._encode([words[k] for k in new]), strict=True):
            found[k] = self._known[words[k]] = array(kind, ids).tobytes()
        return found

    narrow = True

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of each text; NULL counts as empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        apart = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        split = self._words(pc.if_else(pa.array(apart), "", texts))
        encoded = split.values[split.offsets[0].as_py() : split.offsets[-1].as_py()].dictionary_encode()
        ids = self._ids_of(encoded.dictionary.to_pylist())
        kind = np.uint16 if self.narrow else np.uint32
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // kind().itemsize
        flat = np.frombuffer(b"".join(ids), kind)
        word = encoded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[word])])
        shift = (np.cumsum(size) - size)[word] - ends[:-1]
        out = flat[np.repeat(shift, size[word]) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        if not apart.any():
            return Encoded(out, bounds)
        parts = [out[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        at = np.flatnonzero(apart)
        for i, own in zip(at, self._encode(texts.take(pa.array(at)).to_pylist()), strict=True):
            parts[i] = np.array(own, kind)
        return Encoded(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))


class PieceEncoder(WordwiseEncoder):
    """A SentencePiece model.

    Runs of spaces form pieces of their own, and U+2581 is what the model turns
    a space into, so texts with either are encoded whole.
    """

    whole = "^ |  | $|\u2581"

    def __init__(self, path: str) -> None:
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.narrow = self.model.get_piece_size() <= 2**16

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class WordBpeEncoder(WordwiseEncoder):
    """A BPE with word ends that lower-cases and drops white space.

    Line feeds count as spaces, and a letter followed by a full stop or comma
    ends a word. A word of the letters a-z goes to the BPE model directly, as
    normalising would not change it.
    """

    whole = r"<\|"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.narrow = self.tokenizer.get_vocab_size() <= 2**16

    def _words(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        return pc.split_pattern(pc.replace_substring_regex(texts, r"([a-z])([.,])", r"\1 \2"), " ")

    def _encode(self, texts: list[str]) -> list[list[int]]:
        plain = [text.isascii() and text.isalpha() and text.islower() for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(t)] if p else next(others).ids for t, p in zip(texts, plain, strict=True)]


def tokenizer_path(name: str) -> str:
    """Path of the tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_held: dict[tuple[type[WordwiseEncoder], str], WordwiseEncoder] = {}


def _encoder(kind: type[WordwiseEncoder], path: str) -> WordwiseEncoder:
    """A process keeps one encoder with the words it knows, and frees it before it loads another."""
    if (kind, path) not in _held:
        _held.clear()
        _held[kind, path] = kind(path)
    return _held[kind, path]


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a SentencePiece model, loaded once for a stage's tasks."""
    return _encoder(PieceEncoder, path)


def word_encoder(path: str) -> WordBpeEncoder:
    """The encoder of a word-end BPE, loaded once for a stage's tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _encoder(WordBpeEncoder, path)
