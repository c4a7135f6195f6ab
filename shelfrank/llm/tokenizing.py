"""Encode text as packed token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Word cache capacity, roughly 80 MB per Python worker.
_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 128
# Separator for words encoded in a single call. It is rare in text and is one token in byte-level vocabularies.
_MARKER = "\x7f"
# Latin-1 letters, which normalization only lowercases, and punctuation that does not appear in any special token.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_PUNCTUATION = '!"#$%&()*,.:;?'


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its encoding options. The file only needs to exist on the driver.

    Set ``wordwise`` only if the tokenizer lowercases, drops whitespace, and ends a token at the end of each run of
    letters. A text's ids are then the concatenated ids of its words, so each word is encoded only once regardless of
    case or trailing punctuation.

    Special token strings within a document are encoded as special tokens, matching the library's behavior, unless
    ``specials_as_text`` is set.
    """

    path: str
    end_id: int
    wordwise: bool = False
    specials_as_text: bool = False


class Encoder:
    """Encodes texts without truncation. The end token is the only special token added."""

    def __init__(self, definition: str, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        max_token_id = max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end = np.array(vocabulary.end_id, self.dtype).tobytes()
        self._wordwise = vocabulary.wordwise
        self._marker_ids = self._ids(_MARKER)
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end token, packed as ``dtype``."""
        if not self._wordwise:
            return [self._ids(text).tobytes() + self._end for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stem_ids, punctuation_ids = map(
            self._packed, _split_stems_and_punctuation(words.dictionary)
        )
        word_ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")
        text_ids = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids.take(words.indices)),
            b"",
        )
        return [ids + self._end for ids in text_ids.to_pylist()]

    def _packed(self, words: pa.Array) -> pa.Array:
        distinct = words.dictionary_encode()
        word_ids = self._look_up(
            distinct.dictionary.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return pa.array(word_ids, pa.binary()).take(distinct.indices)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the most recently added words, which tend to be the rarest.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        word_ids = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(word_ids) if ids is None], _WORDS_PER_CALL
        ):
            for i, ids in zip(
                miss_indices,
                self._encode_apart([words[i].decode() for i in miss_indices]),
            ):
                word_ids[i] = self._known[words[i]] = ids
        return word_ids

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word. One batched call takes half the time of one call per word."""
        if len(self._marker_ids) == 1:
            ids = self._ids(f" {_MARKER} ".join(words))
            marker_indices = np.flatnonzero(ids == self._marker_ids[0])
            if len(marker_indices) == len(words) - 1:
                packed = ids.tobytes()
                id_bytes = self.dtype.itemsize
                boundaries = [
                    -id_bytes,
                    *(marker_indices * id_bytes).tolist(),
                    len(packed),
                ]
                return [
                    packed[start + id_bytes : end]
                    for start, end in pairwise(boundaries)
                ]
        return [self._ids(word).tobytes() for word in words]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.dtype,
        )


def _split_stems_and_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain Latin-1 words into a lowercase stem and trailing punctuation. Other words are unchanged stems."""
    stems = pc.ascii_rtrim(words, _PLAIN_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PLAIN_PUNCTUATION), "")
    return pc.if_else(is_plain, pc.utf8_lower(stems), words), pc.if_else(
        is_plain, suffixes, ""
    )
