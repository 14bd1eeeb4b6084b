"""Token ids of whole texts, encoded inside tasks exactly as the ``tokenizers`` library would.

The merges of a tokenizer file are run by ``tiktoken``, which is several times faster. Where the
vocabulary marks word ends, white space never reaches the model and each stretch between
white space is encoded on its own, so ``TextEncoder`` also keeps the ids of stretches it has met.
Texts in which any of this might not hold are handed to the library whole: those with
added tokens, with characters that Python and the library normalise or split differently, or with
characters so new that the two may compose them differently.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import regex
import tiktoken

#: Entries a generation of the cache may hold; a bound on memory, not on results.
CACHE_ENTRIES = 400_000
WORDS_PER_CALL = 1000
#: White space to ``str.split`` but not to the tokenizers' patterns.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
#: Stands for the end of a word; texts that hold it are encoded whole.
WORD_END = "\x01"
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
#: Longer stretches of white space may exhaust the stack of that pattern.
LONG_SPACE = re.compile(r"\s{5000}")

_loaded: dict[tuple[type, str], TextEncoder | ByteEncoder] = {}


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable characters of
    Latin-1 for themselves, those from U+0100 on for the other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerFile:
    """A tokenizer file: the library's tokenizer and, where ids follow the order of the merges, the
    bytes of each id, by which ``tiktoken`` finds the same ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.layout = json.load(file)
        model = self.layout["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = [token["content"] for token in self.layout["added_tokens"]]
        self.vocabulary = {t: i for t, i in model["vocab"].items() if t not in self.added}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair)
                  for pair in model["merges"]]
        if self.suffix:
            merged = [token.replace(self.suffix, "", token.count(self.suffix) - 1) for token in merged]
        ids = [self.vocabulary.get(token, -1) for token in merged]
        units = len(self.vocabulary) - len(set(ids))
        self.in_merge_order = all(a < b for a, b in zip([units - 1, *ids], ids, strict=False))

    def token_bytes(self, end: bytes = b"") -> dict[bytes, int]:
        """The ids by their bytes, with ``end`` for the mark of a word's end."""
        byte = byte_of_character()
        return {bytes(byte[c] for c in t.removesuffix(self.suffix))
                + (end if self.suffix and t.endswith(self.suffix) else b""): i
                for t, i in self.vocabulary.items()}


class KnownParts:
    """The ids of parts of texts met before; when there are too many, those still in use stay."""

    def __init__(self):
        self.ids: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def missing(self, parts: list[str]) -> list[str]:
        """Which of the parts are new; all others are in ``ids``."""
        if len(self.ids) > CACHE_ENTRIES:
            self.ids, self._older = {}, self.ids
        new = set(parts).difference(self.ids)
        if self._older:
            again = {part: self._older[part] for part in new if part in self._older}
            self.ids.update(again)
            new.difference_update(again)
        return list(new)


class TextEncoder:
    def __init__(self, path: str):
        file = TokenizerFile(path)
        self._tokenizer = file.tokenizer
        highest = max(self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if highest < 2**16 else "<u4")
        self._whole_only = [*file.added, *SEPARATOR_CONTROLS, WORD_END]
        self._by_word = bool(file.suffix) and file.in_merge_order
        if self._by_word:
            pattern = file.layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self._word_pattern = regex.compile(pattern)
            self._merges = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]*{WORD_END}",
                                             mergeable_ranks=file.token_bytes(WORD_END.encode()),
                                             special_tokens={})
            self._ends_word = np.zeros(highest + 1, bool)
            self._ends_word[[i for t, i in file.vocabulary.items() if t.endswith(file.suffix)]] = True
            self._known = KnownParts()
            self._usual: set[str] = set(map(chr, range(128)))
            self._unusual: set[str] = set()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned integers of ``dtype``; null is empty."""
        if not text:
            return b""
        if (not self._by_word or any(mark in text for mark in self._whole_only)
                or not (text.isascii() or self._all_usual(set(text)))):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, self.dtype).tobytes()
        parts = lowered(text).split()
        if missing := self._known.missing(parts):
            self._learn(missing)
        return b"".join(map(self._known.ids.__getitem__, parts))

    def _all_usual(self, characters: set[str]) -> bool:
        for character in characters - self._usual - self._unusual:
            (self._usual if self._is_usual(character) else self._unusual).add(character)
        return self._unusual.isdisjoint(characters)

    def _is_usual(self, character: str) -> bool:
        """Whether the library treats the character as this class does, whatever stands beside it.

        How characters compose never changes once Unicode has them, and symbols don't compose.
        """
        if (unicodedata.ucd_3_2_0.category(character) == "Cn"
                and unicodedata.category(character) not in ("So", "Sk")):
            return False
        for beside in "a1!":
            text = beside + character + beside
            normal = self._tokenizer.normalizer.normalize_str(text)
            words = [normal[start:end] for _, (start, end) in
                     self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
            if (normal.split() != lowered(text).split()
                    or words != [w for part in normal.split() for w in self._word_pattern.findall(part)]):
                return False
        return True

    def _learn(self, new: list[str]) -> None:
        for at in range(0, len(new), WORDS_PER_CALL):
            some = new[at:at + WORDS_PER_CALL]
            text = " ".join(some)
            if text.isascii() and text.replace(" ", "").isalpha():
                words, ends_part = some, range(1, len(some) + 1)
            else:
                split = [[part] if part.isalpha() else self._word_pattern.findall(part) for part in some]
                words, ends_part = [w for part in split for w in part], np.cumsum([*map(len, split)])
            ids = np.array(self._merges.encode_ordinary(WORD_END.join([*words, ""])), self.dtype)
            ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
            cuts = (ends[[0, *ends_part]] * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            self._known.ids.update({part: data[start:end] for part, start, end in
                                zip(some, cuts, cuts[1:], strict=False)})


def lowered(text: str) -> str:
    """The text composed and in lower case, character by character, so sigma has no final form."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class ByteEncoder:
    """A byte-level tokenizer without special tokens: their strings in a text are plain text."""

    def __init__(self, path: str):
        file = TokenizerFile(path)
        self._tokenizer = file.tokenizer
        self._tokenizer.encode_special_tokens = True
        ids = file.token_bytes()
        #: The bytes of each id.
        self.token_bytes = {i: token for token, i in ids.items()}
        self._merges = file.in_merge_order and tiktoken.Encoding(
            "bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids; their bytes, one after another, are those of the text."""
        if not self._merges or LONG_SPACE.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._merges.encode_ordinary(text), np.uint32)


def encoder(path: str, kind: type = TextEncoder) -> TextEncoder | ByteEncoder:
    """The encoder of a tokenizer file, loaded once for each worker process."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]
