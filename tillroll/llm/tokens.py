"""Exact tokenization of large corpora with vocabulary files of the ``tokenizers`` library.

A text is cut into units where a space or line break follows another character, and after single line breaks.
No pre-token crosses such a point, so the ids of a text are the ids of its units in order.  Units
repeat a lot: each worker encodes a unit once, with the library's own normalizer, pre-tokenizer and
model, and remembers its ids as bytes.
"""

from __future__ import annotations

import array
import functools
import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A worker forgets its units beyond this many, and never remembers one longer than this.
REMEMBERED_UNITS = 500_000
LONGEST_REMEMBERED = 64
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20
# So many new units go through the pre-tokenizer in one call.
LEARNED_AT_ONCE = 500

# Letters up to this one are spelled for the model here, all others by the pre-tokenizer.
LAST_LATIN = "\u024f"

_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_is_word = re.compile(r" ?\S{1,%d}" % LONGEST_REMEMBERED).fullmatch


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON text, to be handed to :func:`encoder` inside tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> "UnitEncoder":
    """One encoder for each vocabulary and worker process."""
    return UnitEncoder(vocabulary)


def _marked(text: str) -> str:
    """The text with a null character at each place where it can be cut."""
    words = text.split()
    spaces = len(text) - len("".join(words))
    # Only single spaces and line breaks, each between two words, can be marked by plain replacement.
    if spaces != len(words) - 1 or spaces != text.count(" ") + text.count("\n"):
        return "\0".join(_SAFE_CUT.split(text))
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0")


def units_of(texts: list[str]) -> pa.ListArray:
    """Each text in pieces that can be encoded apart; joined, they are the text."""
    if any("\0" in text for text in texts):
        return pa.array([_SAFE_CUT.split(text) for text in texts], pa.list_(pa.large_string()))
    return pc.split_pattern(pa.array(map(_marked, texts), pa.large_string()), "\0")


def _only_lowers(normalizer: dict | None) -> bool:
    """Whether all that the normalizer does to a word of Latin letters and ASCII marks is to lower its case."""
    steps = (normalizer or {}).get("normalizers", [normalizer or {}])
    return {"type": "Lowercase"} in steps and all(
        step in ({"type": "Lowercase"}, {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}) for step in steps)


class _PreTokens(dict):
    """The ids of each pre-token met so far; the model runs when a new one is looked up."""

    def __init__(self, model):
        self.tokenize = model.tokenize

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = _pack([token.id for token in self.tokenize(part)])
        return ids


def _pack(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


def _joined(ids: list[bytes], units: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of each text, whose units are numbers of ``ids`` and lie between two of the ``ends``."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    table, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
    counts = sizes[units]
    stops = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(stops[-1]) + np.repeat(starts[units] - stops[:-1], counts)
    joined, cuts = memoryview(table[places]).cast("B"), (4 * stops[ends]).tolist()
    return [bytes(joined[a:b]) for a, b in zip(cuts, cuts[1:])]


class UnitEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``Tokenizer.encode`` gives them without special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.normalizer = self.tokenizer.normalizer
        settings = json.loads(vocabulary)
        self.special = [t["content"] for t in settings.get("added_tokens", [])]
        self.lowers = _only_lowers(settings.get("normalizer"))
        # How the pre-tokenizer writes the space before a word.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How it writes Latin letters, and the marks that it always parts from a word before them.
        self.letters = {ord(c): pre_tokenize("a" + c)[0][0][1:] for c in map(chr, range(0x80, ord(LAST_LATIN) + 1)) if c.isalpha()}
        self.marks = "".join(c for c in string.punctuation if len(pre_tokenize("a" + c)) == 2)
        self.known: dict[str, bytes] = {}
        self.known_marks: dict[str, bytes] = {}
        self.pre_tokens = _PreTokens(self.tokenizer.model)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(text or "")
            if size >= GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > REMEMBERED_UNITS:
            known.clear()
            self.known_marks.clear()
            self.pre_tokens.clear()
        pieces = units_of(texts)
        coded = pieces.flatten().dictionary_encode()
        units = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(units).difference(known)
        apart = {unit for unit in new if not _is_word(unit)}
        if any(special in text for special in self.special for text in texts):
            apart.update(unit for unit in new if any(special in unit for special in self.special))
        new = list(new - apart)
        for i in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[i:i + LEARNED_AT_ONCE])
        once = {unit: self._whole(unit) for unit in apart}
        return _joined([once[u] if u in once else known[u] for u in units], coded.indices.to_numpy(), pieces.offsets.to_numpy())

    def _whole(self, unit: str) -> bytes:
        return _pack(self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def _ids_of_marks(self, marks: str) -> bytes:
        if marks not in self.known_marks:
            self.known_marks[marks] = b"".join([self.pre_tokens[part] for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(marks)])
        return self.known_marks[marks]

    def _learn(self, units: list[str]) -> None:
        """Normalize and pre-tokenize the new units together; the model runs once for each new pre-token."""
        plain, text = units, "\n".join(units)
        if self.lowers and (text.isascii() or max(text) <= LAST_LATIN):
            plain = text.lower().split("\n")
        elif self.normalizer is not None:
            plain = self.normalizer.normalize_str(text).split()
            if len(plain) != len(units):  # the normalizer made or removed white space
                plain = [self.normalizer.normalize_str(unit) for unit in units]
        rest = []
        for unit, text in zip(units, plain):
            word = text.removeprefix(" ")
            letters = word.rstrip(self.marks)
            if letters.isalpha() and (letters.isascii() or max(letters) <= LAST_LATIN):  # one pre-token, and marks behind it
                spelled = letters if letters.isascii() else letters.translate(self.letters)
                ids = self.pre_tokens[spelled if word is text else self.space + spelled]
                self.known[unit] = ids if letters == word else ids + self._ids_of_marks(word[len(letters):])
            else:
                rest.append((unit, text))
        if not rest:
            return
        ends = np.cumsum([len(text) + 1 for _, text in rest])
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str("\n".join([text for _, text in rest]))
        starts = np.array([span[0] for _, span in parts], "int64")
        unit_of = np.searchsorted(ends, starts, side="right")
        ids = [self.pre_tokens[part] for part, _ in parts]
        for i in np.flatnonzero(starts == ends[unit_of] - 1):
            ids[i] = b""  # the line break between two units
        cuts = np.searchsorted(unit_of, np.arange(len(rest) + 1)).tolist()
        self.known.update({unit: b"".join(ids[a:b]) for (unit, _), a, b in zip(rest, cuts, cuts[1:])})
