"""Encoding texts word by word with stored tokenizer files, each distinct word once.

White space never takes part in a token of the tokenizers served here, so a text's tokens are those of its words in
turn. A Python worker keeps the encodings of the words it has met, up to ``MOST_WORDS``, over all its tasks.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array

import numpy as np

MOST_WORDS = 300_000

#: Printable ASCII and the Latin letters up to U+00FF: normal form C, lower case and letter classes are plain for them.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")


def _little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def read_file(path: str) -> bytes:
    """A tokenizer file, read once where the job is planned and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


class WordEncoder(dict):
    """Word (UTF-8 without ASCII white space) to its ids as little-endian unsigned 32-bit integers.

    For ``tokenizers`` files whose pre-tokenizer drops white space. Plain words are cut by the file's own split
    pattern and their pieces go straight to its BPE model; all others go through the whole tokenizer.
    """

    def __init__(self, model: bytes) -> None:
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        config = json.loads(model)
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = config["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError("the tokenizer keeps white space; words can't be encoded one by one")
        self.pieces_of = regex.compile(split["pattern"]["Regex"]).findall
        added = [re.escape(t["content"].encode()) for t in config["added_tokens"]]
        self.has_added = re.compile(b"|".join(added) or b"(?!)").search
        self.tokenize = self.tokenizer.model.tokenize
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.pieces: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def library(self, text: str) -> bytes:
        return _little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            seen = piece if piece.isascii() else self.to_bytes(piece)[0][0]
            ids = _little_endian([t.id for t in self.tokenize(seen)])
            self.pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():  # ASCII letters only
            ids = self._piece(text.lower())
        elif _PLAIN.fullmatch(text) and not self.has_added(word):
            ids = b"".join([self._piece(p) for p in self.pieces_of(text.lower())])
        else:
            ids = self.library(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if len(self) > MOST_WORDS:
            self.clear()
        if len(self.pieces) > MOST_WORDS:
            self.pieces.clear()
        lower = text.lower()  # fewer distinct words; only ASCII letters change
        if lower != text and self.has_added(lower):
            lower = text
        return b"".join([self[word] for word in lower.split()])

    def decode(self, ids: bytes) -> bytes:
        """The text of ids as the tokenizer gives it: without a decoder of its own, the tokens with blanks between."""
        names = self.names
        return b" ".join([names[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


class PieceCounter(dict):
    """Word (a text's part between blanks) to its number of tokens, for ``sentencepiece`` models.

    A blank becomes the mark U+2581 of the word after it. If no piece has the mark after another character, and the
    model changes no text beforehand, words have tokens of their own. Texts for which that doesn't hold go to the
    library whole.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in p.lstrip("▁") for p in names)
        probe = " a  b \nÅﬁ "
        self.by_word &= self.model.normalize(probe) == "▁" + probe.replace(" ", "▁")

    def __missing__(self, word: bytes) -> int:
        # A blank at a text's end is a mark without a word; alone, the library would take it for an empty text.
        n = len(self.model.encode(word.decode() or "a ")) - (0 if word else len(self.model.encode("a")))
        self[word] = n
        return n

    def count(self, text: bytes) -> int:
        if not text:
            return 0
        if not self.by_word or b"\xe2\x96\x81" in text:
            return len(self.model.encode(text.decode()))
        if len(self) > MOST_WORDS:
            self.clear()
        if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
            # Of a run of blanks, one is the mark that the library itself puts before a text.
            return sum([self[w[1:]] for w in re.findall(rb" +[^ ]*", b" " + text)])
        return sum([self[word] for word in text.split(b" ")])


@functools.lru_cache(maxsize=2)
def word_encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


@functools.lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


@functools.lru_cache(maxsize=2)
def token_counter(model: bytes, kind: str):
    """A function from a text's bytes to its number of tokens, for a file of the given kind (``json`` or ``model``)."""
    if kind == "model":
        return piece_counter(model).count
    try:
        encoder = word_encoder(model)
        return lambda text: len(encoder.encode(text)) // 4
    except (KeyError, TypeError, ValueError):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text.decode(), add_special_tokens=False).ids)
