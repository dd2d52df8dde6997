"""Encode texts as token ids with a pretrained tokenizer."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from lendmill.llm.text import Texts

REMEMBERED_WORDS = 3_000_000
_WORDS_PER_CALL = 256
_MAX_CHUNKS = 200
_SEPARATOR = "\n"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer config: a ``tokenizers`` file present on every node, and the end-of-text token id.

    ``wordwise`` may be enabled if the tokenizer drops whitespace and splits letters from trailing
    punctuation. Each worker then encodes a word once and caches the result, which produces the
    same ids several times faster.
    """

    path: str
    end_id: int
    wordwise: bool = False

    @property
    def vocabulary(self) -> int:
        """The vocabulary size, i.e. the maximum token id plus one."""
        return _get_encoder(self).vocabulary

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets.

        The ids use the smallest unsigned dtype that can hold ``vocabulary``.
        """
        encoder = _get_encoder(self)
        encoded = encoder.by_word(texts) if self.wordwise else encoder.whole(texts)
        offsets = encoded.offsets // encoder.id_type.itemsize
        ids = np.insert(encoded.data.view(encoder.id_type), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))


class _Encoder:
    """A wrapper around a loaded tokenizer that returns each text's token ids as bytes."""

    def __init__(self, encoding: Encoding):
        self._tokenizer = Tokenizer.from_file(encoding.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab_size(), encoding.end_id + 1)
        self.id_type = np.min_scalar_type(self.vocabulary)
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        if encoding.wordwise:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def whole(self, texts: Texts) -> Texts:
        return Texts.of(
            pa.array([self._ids(text).tobytes() for text in texts], pa.large_binary())
        )

    def by_word(self, texts: Texts) -> Texts:
        words = _detach_punctuation(texts).words()
        vocab_idx = pc.index_in(self._known["word"], value_set=words.vocabulary)
        cached = vocab_idx.drop_null().to_numpy()
        uncached = np.flatnonzero(
            np.bincount(cached, minlength=len(words.vocabulary)) == 0
        )

        ids = self._known["ids"].filter(vocab_idx.is_valid()).chunks
        ids = pa.concat_arrays([*ids, self._learn(words.vocabulary.take(uncached))])
        encoded = Texts.of(
            ids.take(np.argsort(np.concatenate((cached, uncached)))[words.ids])
        )
        return Texts(encoded.data, encoded.offsets[words.offsets])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode new words in separator-delimited batches and add them to the cache."""
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        texts = [b"", *(_SEPARATOR.encode().join([*batch, b""]) for batch in batches)]
        ids = np.concatenate([self._ids(text) for text in texts])
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        offsets = (
            np.concatenate(([0], separators - np.arange(len(words)))) * ids.itemsize
        )
        encoded = Texts(np.delete(ids, separators).view(np.uint8), offsets).to_arrow()

        # Evict the newest entries, since the words seen first tend to be the most frequent.
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._known[: REMEMBERED_WORDS // 2]
        new_entries = pa.table({"word": words, "ids": encoded})
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return encoded

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoded,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoded.ids, self.id_type)


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    # Spark runs one task per core, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(encoding)


def _detach_punctuation(texts: Texts) -> Texts:
    positions = np.flatnonzero(_IS_PUNCTUATION[texts.data])
    positions = positions[_IS_LETTER[texts.data[positions - 1]]]
    offsets = texts.offsets + positions.searchsorted(texts.offsets)
    return Texts(np.insert(texts.data, positions, ord(" ")), offsets)
