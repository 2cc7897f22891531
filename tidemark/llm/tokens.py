"""Token ids of whole texts, with each distinct word tokenised once per worker.

The vocabulary lower-cases, drops white space and never joins characters
across it, so the ids of a text are the ids of its words in order.  Real text
repeats its words, which makes a word table several times as fast as
tokenising every text from start to end.
"""

from __future__ import annotations

from tokenizers import Tokenizer, pre_tokenizers

#: Words remembered per worker; a full table is emptied, which costs time and changes no result.
WORD_TABLE_SIZE = 2_000_000
#: Signs that form a token group of their own after a word; an apostrophe may belong to the word.
CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Up to here, every letter is one code point with one lower-case form.
LAST_SIMPLE_LETTER = "\u024f"


class _WordTable(dict):
    """Ids of words (unsigned 16-bit, little-endian), worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._encode, self._tokenize = tokenizer.encode, tokenizer.model.tokenize
        self._bytes_of = [i.to_bytes(2, "little") for i in range(tokenizer.get_vocab_size())]
        as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(ord("a"), ord(LAST_SIMPLE_LETTER) + 1) if chr(c).isalpha()]
        self._symbols = {ord(c): as_symbols.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._ids(word)
        return ids

    def _ids(self, word: bytes) -> bytes:
        letters = word.decode("utf-8", "replace").lower()
        if letters.isalpha():
            if letters.isascii():
                return b"".join([self._bytes_of[t.id] for t in self._tokenize(letters)])
            if max(letters) <= LAST_SIMPLE_LETTER:
                return b"".join([self._bytes_of[t.id] for t in self._tokenize(letters.translate(self._symbols))])
        stem = word.rstrip(CLOSING)
        if stem != word and stem.decode("utf-8", "replace").lower().isalpha():
            return self[stem] + self[word[len(stem):]]
        return b"".join([self._bytes_of[i] for i in self._encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids])


class WordTokenizer:
    """Ids of texts under a word-wise vocabulary file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path}: ids do not fit 16 bits")
        self._special = [t.content.encode().lower()
                         for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known = _WordTable(self._tokenizer)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text (unsigned 16-bit, little-endian); without words, no bytes."""
        if len(self._known) > WORD_TABLE_SIZE:
            self._known.clear()
        lowered = text.lower()  # unless that could spell a special token
        words = (text if any(s in lowered for s in self._special) else lowered).split()
        return b"".join(map(self._known.__getitem__, words))
