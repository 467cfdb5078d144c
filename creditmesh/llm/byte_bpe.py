"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary gives the model, nothing is trained: each token's bytes are mapped to one
printable character per byte, and the piece gets minus its rank as score, so that
sentencepiece merges in rank order. Normalisation is the identity. A text is cut into
pre-tokens by the vocabulary's split pattern and each pre-token is encoded alone;
decoding maps ids back to their bytes.

Encoding and decoding are Arrow-batched functions of one row's text, so memory is
bounded by the batch, a lost executor costs its own tasks, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept with their ids by each Python worker, and the longest word kept. They bound
#: memory only: a word that is not kept is encoded again.
CACHED_WORDS, CACHED_LENGTH = 200_000, 48
#: Words kept with their number of ids, which need less memory than ids.
CACHED_COUNTS = 600_000
#: Rows of an Arrow batch that are Python objects at a time.
SLICE_ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_alphabet() -> str:
    """256 characters, one for each byte value: the byte's own character where that is
    printable in Latin-1, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n >= 0x80:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One protocol buffer field; the value's type chooses the wire type."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    Field numbers are those of sentencepiece's public model format. Ranks must run from
    0 without a gap. The unknown piece that the format asks for follows the last rank;
    every byte has a piece, so it is never produced.
    """
    alphabet = byte_alphabet()
    by_rank = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in by_rank] != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2, ... without a gap")
    pieces = [
        _field(1, "".join(alphabet[b] for b in token)) + _field(2, float(-rank)) + _field(3, 1)
        for rank, token in enumerate(by_rank)
    ]
    pieces.append(_field(1, "⁇") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(ranks))
    trainer += b"".join(_field(special, -1) for special in (41, 42, 43))
    normalizer = _field(1, "identity") + b"".join(_field(flag, 0) for flag in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def _groups(texts: list[str], at_once: int = 500_000) -> Iterator[list[str]]:
    """The texts in groups of about ``at_once`` characters."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= at_once:
            yield group
            group, size = [], 0
    yield group


class _Words(dict):
    """Packed ids of words, encoded many at a time."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        return self.encode([word])[0]

    def learn(self, words: list[str]) -> None:
        """Encode and keep the new words; long ones are encoded when they are asked for."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [w for w in set(words) if w not in self and len(w) <= CACHED_LENGTH]
        self.update(zip(new, self.encode(new), strict=True))


class ByteBpe:
    """Encodes text to packed ids (little-endian unsigned 32-bit) and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.to_characters = dict(enumerate(byte_alphabet()))
        self.split = regex.compile(pattern).findall
        self.uneven = regex.compile(r"\s\s").search
        self.first = _Words(self.pieces)
        self.spaced = _Words(lambda words: self.pieces([" " + w for w in words]))
        self.counts: dict[str, int] = {}

    @cached_property
    def model(self):
        """The sentencepiece processor; only encoding needs it."""
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))

    def pieces(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, every pre-token encoded alone.

        A pre-token that is itself in the vocabulary is one token, whether or not merges
        lead to it.
        """
        cut = [[p.encode() for p in self.split(text)] for text in texts]
        rest = [
            p.decode("latin-1").translate(self.to_characters) for pre in cut for p in pre if p not in self.ranks
        ]
        # A call for a list starts a thread, which only pays for many pieces.
        merged = iter(self.model.encode(rest, num_threads=1) if len(rest) > 100 else map(self.model.encode, rest))
        out = []
        for pre in cut:
            ids: list[int] = []
            for p in pre:
                whole = self.ranks.get(p)
                ids += next(merged) if whole is None else (whole,)
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts; new words of neighbouring texts are learnt together."""
        return [ids for group in _groups(texts) for ids in self._encode_group(group)]

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        """The ids of a few whole texts.

        Where no two white-space characters touch, every pre-token ends before a space
        or at a line feed, so words between them can be looked up instead of split again.
        """
        cut = [None if self.uneven(text) else [line.split(" ") for line in text.split("\n")] for text in texts]
        even = [line for lines in cut if lines is not None for line in lines]
        self.first.learn(["\n", *(line[0] for line in even)])
        self.spaced.learn([w for line in even for w in line[1:]])
        return [
            self.pieces([text])[0] if lines is None else self._look_up(lines)
            for text, lines in zip(texts, cut, strict=True)
        ]

    def _look_up(self, lines: list[list[str]]) -> bytes:
        parts = []
        for i, (first, *rest) in enumerate(lines):
            if i:
                parts.append(self.first["\n"])
            parts.append(self.first[first])
            parts += map(self.spaced.__getitem__, rest)
        return b"".join(parts)

    def count_all(self, texts: list[str]) -> list[int]:
        """The number of ids of whole texts."""
        return [n for group in _groups(texts) for n in self._count_group(group)]

    def _count_group(self, texts: list[str]) -> list[int]:
        """As for ids, words between spaces are looked up where no two white-space characters touch."""
        known = self.counts
        if len(known) > CACHED_COUNTS:
            known.clear()
        cut = [None if self.uneven(text) else text.split(" ") for text in texts]
        new = [w for w in {w for words in cut if words for w in words[1:]} if w not in known]
        known.update(zip(new, self._counts([" " + w for w in new]), strict=True))
        firsts = self._counts([text if words is None else words[0] for text, words in zip(texts, cut, strict=True)])
        out = [n + sum(map(known.__getitem__, (words or [])[1:])) for n, words in zip(firsts, cut, strict=True)]
        for w in new:
            if len(w) > CACHED_LENGTH:
                del known[w]
        return out

    def _counts(self, texts: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.pieces(texts)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=2)
def _coder(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(path), pattern)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _convert(values: pa.Array, convert: Callable[[list], list], kind: pa.DataType = pa.binary()) -> pa.Array:
    """Apply ``convert`` to an Arrow array, one slice of rows after the other."""
    slices = range(0, len(values), SLICE_ROWS)
    parts = [pa.array(convert(values.slice(i, SLICE_ROWS).to_pylist()), kind) for i in slices]
    return pa.concat_arrays([pa.array([], kind), *parts])


def encode_column(text: str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids (binary) of a text column; null counts as an empty text."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path, pattern)
        for texts in batches:
            yield _convert(texts, lambda rows: coder.encode_all([t or "" for t in rows]))

    return encode(F.col(text))


def count_column(text: str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The exact number of token ids (long) of a text column; null counts as an empty text."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path, pattern)
        for texts in batches:
            yield _convert(texts, lambda rows: coder.count_all([t or "" for t in rows]), pa.int64())

    return count(F.col(text))


def decode_column(ids: str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes (binary) that packed token ids stand for; null counts as no ids."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path, pattern)
        for packed in batches:
            yield _convert(packed, lambda rows: [coder.decode(x or b"") for x in rows])

    return decode(F.col(ids))


def round_trip_column(text: str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of a text's packed ``token_ids`` and the ``decoded`` bytes of these ids.

    One Python worker does both, which halves the workers' memory on an executor.
    """

    @F.arrow_udf("struct<token_ids: binary, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path, pattern)
        for texts in batches:
            ids = _convert(texts, lambda rows: coder.encode_all([t or "" for t in rows]))
            decoded = _convert(ids, lambda rows: list(map(coder.decode, rows)))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return both(F.col(text))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed ids of every whole text and their number, ``n_tokens``.

    The rank file must lie at ``ranks_path`` on every machine. A null text has no ids.
    Input columns named like the new ones are replaced; rows are neither dropped nor
    merged, and an empty table gives an empty table.
    """
    encoded = df.withColumn(ids, encode_column(text, ranks_path))
    return encoded.withColumn("n_tokens", (F.octet_length(ids) / 4).cast("long"))


def decode_texts(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes behind the packed ids; for ids of a whole text, its UTF-8 bytes."""
    return df.withColumn(decoded, decode_column(ids, ranks_path))
