"""How a word vocabulary file cuts text into pieces before any pair is merged.

The file names the rules: special tokens are taken as they are; the rest is
composed (NFC), lower-cased letter by letter and cut by a pattern that drops
white space.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from dataclasses import dataclass

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

# White space of the Unicode standard.  Python's str.split() also cuts at
# U+001C to U+001F, which the vocabulary's pattern treats as ordinary signs.
_SPACE = r"\t-\r \x85\xa0  -     　"
_CHUNK = regex.compile(f"[^{_SPACE}]+")
# A sign after a word, for which the pattern need not run.
_STOPS = ".,;:!?"
# Chunks, and pieces of them, whose ids a worker remembers; all are forgotten
# when there are more.
REMEMBERED_CHUNKS, REMEMBERED_PIECES = 500_000, 400_000
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


@dataclass
class Vocabulary:
    """A parsed vocabulary file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    pattern: regex.Pattern
    suffix: str
    folder: normalizers.Normalizer
    cutter: pre_tokenizers.PreTokenizer

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read the JSON form of a tokenizer; rules it does not know raise ``ValueError``."""
        spec = json.loads(text)
        model, cutter = spec["model"], spec["pre_tokenizer"]
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or cutter["type"] != "Sequence":
            raise ValueError("the vocabulary file is not a lower-case word vocabulary with byte-pair merges")
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        pattern = cutter["pretokenizers"][0]["pattern"]["Regex"]
        return cls(
            ids=model["vocab"],
            merges=merges,
            special={token["content"]: token["id"] for token in spec["added_tokens"]},
            pattern=regex.compile(pattern),
            suffix=model["end_of_word_suffix"] or "",
            folder=normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            cutter=pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
        )

    def pieces(self, chunk: str) -> list[str]:
        """The pieces of a chunk without white space and special tokens."""
        if not chunk.isprintable() and any(unicodedata.category(letter) == "Cn" for letter in chunk):
            # Letters newer than Python's tables, which the tokenizers library may know.
            return [piece for piece, _ in self.cutter.pre_tokenize_str(self.folder.normalize_str(chunk))]
        folded = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        # Letter by letter: the final form of sigma is a rule for whole words.
        folded = folded.replace("Σ", "σ").lower()
        if folded.isalpha():
            return [folded]
        if folded[-1] in _STOPS and folded[:-1].isalpha():
            return [folded[:-1], folded[-1]]
        return self.pattern.findall(folded)


def chunks(text: str) -> list[str]:
    """Runs of characters other than white space."""
    return _CHUNK.findall(text) if _SEPARATORS.search(text) else text.split()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in plain else next(spare)) for byte in range(256)}


class ChunkEncoder(dict):
    """Maps a chunk without white space to its ids, packed as unsigned 32-bit integers.

    A subclass says how a piece becomes ids.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.special = {token: array("I", [n]).tobytes() for token, n in vocabulary.special.items()}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def spelled(self, piece: str) -> str:
        """The piece with a letter for each of its bytes, as the vocabulary spells it."""
        return piece.encode().decode("latin-1").translate(self.letters)

    def piece(self, piece: str) -> list[int]:
        """The ids of one piece."""
        raise NotImplementedError

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        if len(self.known) >= REMEMBERED_PIECES:
            self.known.clear()
        found = b""
        for piece in self.vocabulary.pieces(chunk):
            if (ids := self.known.get(piece)) is None:
                ids = self.known[piece] = array("I", self.piece(piece)).tobytes()
            found += ids
        self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self.splitter is None or not self.splitter.search(text):
            return b"".join(map(self.__getitem__, chunks(text)))
        parts = self.splitter.split(text)
        plain = [b"".join(map(self.__getitem__, chunks(part))) for part in parts[::2]]
        marks = [self.special[part] for part in parts[1::2]] + [b""]
        return b"".join(x for pair in zip(plain, marks, strict=True) for x in pair)


def share_file(spark: SparkSession, path: str) -> Broadcast[str]:
    """The text of a vocabulary file on the driver, sent to the executors.

    Executors need no copy of the file; its size is that of the vocabulary.
    """
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
