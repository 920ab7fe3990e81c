"""Produce the same token ids as the ``tokenizers`` library with far fewer tokenizer calls."""

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayline.llm.arrays import flatten_lists, to_python_list
from quayline.llm.word_cache import WordCache

_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


class TextEncoder:
    """Encodes text without adding special tokens.

    If the tokenizer discards whitespace, encodings are cached per distinct word. Otherwise each text is
    encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        reserved = set("".join(added_tokens))
        self._words = None
        if self._split("a b \n. .") == ["a", "b", ".", "."] and reserved.isdisjoint(
            " \n"
        ):
            delimiters = [
                char
                for char in set(string.punctuation) - reserved
                if self._split(f"a{char}") == ["a", char]
            ]
            self._words = WordCache(self._encode_words, "".join(delimiters))

        # Map each letter to its normalized form, unless an added token could occur inside an all-letter word.
        self._spellings = {}
        for letter in [] if any(map(str.isalpha, added_tokens)) else _LATIN_LETTERS:
            normalized = "".join(self._split(letter))
            if self._split(f"a{letter}a") == [f"a{normalized}a"]:
                self._spellings[ord(letter)] = normalized
        self._letters = set(map(chr, self._spellings))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._words is None:
            return flatten_lists(self._encode_each(to_python_list(texts)))
        return self._words.encode(pc.replace_substring(texts, "\n", " "))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, passing those with only known letters directly to the model, which is four times as fast."""
        stripped = to_python_list(pc.ascii_ltrim(words, " "))
        fallback_words = [
            word for word in stripped if not self._letters.issuperset(word)
        ]
        encoded = dict(zip(fallback_words, self._encode_each(fallback_words)))
        return flatten_lists(
            [
                encoded[word] if word in encoded else self._encode_letters(word)
                for word in stripped
            ]
        )

    def _encode_letters(self, word: str) -> list[int]:
        return [
            token.id for token in self._model.tokenize(word.translate(self._spellings))
        ]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batched(texts, 256)
            for encoding in encode(batch, add_special_tokens=False)
        ]

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, returning the words the tokenizer would pass to its model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
