"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair encoders spend nearly all of their time on words they have seen
before. For a tokenizer that drops white space, ignores ASCII case and never
joins two words, the ids of a text are the ids of its words one after the
other. So a worker keeps the ids of the words it has met and only encodes new
ones, many at a time. Texts for any other tokenizer are encoded whole.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words that a worker keeps; about 50 MB. Beyond, it forgets the newer half, as frequent words come early.
MAX_WORDS = 250_000
#: Texts whose new words are encoded together.
TOGETHER = 200
#: What a byte is for the split: a (letter or digit), "." (stop or comma), space, p (other sign), u (unsure).
SHAPES = bytes(
    ord("." if c in ".," else " " if c in string.whitespace else "a" if c.isalnum() else "p")
    if (c := chr(byte)).isascii()
    else ord("a" if 0x80 <= byte < 0xC0 and byte not in (0x97, 0xB7) or byte == 0xC3 else "p" if byte < 0xC0 else "u")
    for byte in range(256)
)
ASCII_PIECES = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
ENDS = ((b", ", b" , "), (b". ", b" . "), (b".\n", b" .\n"), (b",\n", b" ,\n"))


def words_of(text: bytes) -> list[bytes]:
    """Split a text where the tokenizer splits it too; stops and commas stand alone if that's sure."""
    # Special tokens, and accents that combine with a letter, depend on its case.
    if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
        text = text.lower()
        shape = text.translate(SHAPES)
        if b"u" not in shape and b"p. " not in shape and b".. " not in shape:
            for end, apart in ENDS:
                text = text.replace(end, apart)
    return text.split()


def pieces(word: str) -> list[str]:
    """Cut a word where the tokenizer cuts it too; a word for which that is uncertain stays whole."""
    if "<|" in word or "'" in word:
        return [word]
    if word.isascii():
        return ASCII_PIECES.findall(word.lower())
    stem = word.rstrip(string.punctuation)
    return [stem, word[len(stem) :]] if stem != word and stem[-1:].isalpha() else [word]


class TokenIds:
    """Ids of texts as bytes: little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = self._for_letters()
        parts = map(self._encode, ("two", "words", ",", "here"))
        self.by_word = self._encode("Two wOrds,\n here") == b"".join(parts)

    def of(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        texts = iter(texts)
        while some := [*islice(texts, TOGETHER)]:
            if not self.by_word:
                yield from (self._encode(text.decode()) for text in some)
                continue
            if len(self.words) > MAX_WORDS:
                self.words = dict(islice(self.words.items(), MAX_WORDS // 2))
            split = [words_of(text) for text in some]
            if new := set().union(*split).difference(self.words):
                self._learn(new)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))

    def _for_letters(self) -> Tokenizer:
        """A tokenizer for lower-case words of letters, which need neither rewriting nor a search for their ends."""
        steps = self.tokenizer.pre_tokenizer
        if not isinstance(steps, pre_tokenizers.Sequence) or not isinstance(steps[0], pre_tokenizers.Split):
            return self.tokenizer
        plain, (_, *rest) = Tokenizer(self.tokenizer.model), steps
        plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), *rest])
        return plain

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        simple, other, cut = set(), set(), {}

        def sort_out(words: list[bytes]) -> Iterator[tuple[bytes, str]]:
            """Put words of letters into `simple` or `other`; the rest comes back with its text."""
            joined = b" ".join(words).decode()  # no word has a space, and none changes its neighbours
            rewritten = unicodedata.normalize("NFC", joined).lower()
            for word, text, plain in zip(words, joined.split(" "), rewritten.split(" ")):
                if not text.isalpha():
                    yield word, text
                elif text == plain:
                    simple.add(word)
                else:
                    other.add(word)

        for word, text in sort_out([*new]):
            cut[word] = [part.encode() for part in pieces(text)]
        for part, text in sort_out([*set().union(*cut.values()).difference(self.words)]):
            self.words[part] = self._encode(text)
        self._learn_letters([*simple], self.letters)
        self._learn_letters([*other], self.tokenizer)
        for word, found in cut.items():
            self.words[word] = b"".join([self.words[part] for part in found])

    def _learn_letters(self, words: list[bytes], tokenizer: Tokenizer) -> None:
        """Encode words of letters alone in one call, and tell their ids apart."""
        [encoded] = tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        starts = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])[:-1]
        if len(starts) != len(words):  # a letter that the tokenizer takes apart
            self.words.update((word, self._encode(word.decode())) for word in words)
            return
        data = ids.tobytes()
        bounds = [*(4 * starts).tolist(), len(data)]
        self.words.update(zip(words, [data[a:b] for a, b in zip(bounds, bounds[1:])]))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The worker's own table of ids; it lasts from one task to the next."""
    return TokenIds(path)
