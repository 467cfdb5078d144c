"""Exact token counts with overlap resynchronisation for huge documents.

A tokenizer library needs many times a text's size in memory, so a huge document is not
encoded whole. It is encoded in overlapping chunks with offsets, and the chunks are
spliced where both agree that a word starts. Such a boundary is proven stable:

* up to it, the left chunk saw what the whole text has there, and text beyond it, so
  its words end where they do in the whole text;
* from it on, the tokens depend on the text that follows only, because words are
  matched from left to right and are encoded one by one.

If an overlap holds no common boundary, it is widened until one appears, at most to the
rest of the document, so the count is exact for any text. Other documents are
the sum of their parts between ASCII white space, which no token spans; counts of
frequent parts are kept by each Python worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.llm.columns import utf8_size

#: Parts kept with their counts by each Python worker, and the longest part kept; they
#: bound memory only.
CACHED_PARTS, CACHED_LENGTH = 600_000, 48


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` file gives for whole texts.

    Texts of more than ``chunk`` characters are encoded in chunks of that length, which
    overlap by ``overlap`` characters at first.
    """

    def __init__(self, path: str, chunk: int = 32_768, overlap: int = 512):
        from tokenizers import Tokenizer

        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        #: A boundary this close to a chunk's end may be cut out of a special string.
        self.margin = max([len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()], default=0) + 2
        self.parts: dict[bytes, int] = {}

    def word_starts(self, text: str) -> dict[int, int]:
        """Offsets at which a word starts, each with the number of tokens before it."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts: dict[int, int] = {}
        last = (None, None)
        for i, (word, (start, end)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
            if word is None or (word, None) != last:
                starts.setdefault(start, i)
            last = (word, None)
        starts[len(text)] = len(encoding.ids)
        return starts

    def count_huge(self, text: str) -> int:
        """The number of tokens of a text, from overlapping chunks."""
        total, begin = 0, 0
        end = min(self.chunk, len(text))
        left = self.word_starts(text[:end])
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(end - overlap, begin + 1)
                stop = min(start + max(self.chunk, 2 * overlap), len(text))
                right = self.word_starts(text[start:stop])
                common = [at for at in right if at + start - begin in left and 0 < at < end - start - self.margin]
                if common:
                    break
                if start == begin + 1:  # the overlap is as wide as the chunk: encode a longer one instead
                    end = min(begin + 2 * (end - begin), len(text))
                    left = self.word_starts(text[begin:end])
                    if end == len(text):
                        return total + left[len(text) - begin]
                overlap *= 2
            at = common[-1]
            total += left[at + start - begin]
            before = right[at]
            left = {k - at: n - before for k, n in right.items() if k >= at}
            begin, end = start + at, stop
        return total + left[len(text) - begin]

    def count_parts(self, text: str) -> int:
        """The number of tokens of a text, as the sum over its parts between white space."""
        words, known = text.encode().split(), self.parts
        total = sum(map(known.get, words)) if known.keys() >= (found := set(words)) else None
        if total is not None:
            return total
        new = [w for w in found if w not in known]
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        counts = {w: len(e) for w, e in zip(new, encodings, strict=True)}
        total = sum(counts[w] if w in counts else known[w] for w in words)
        if len(known) + len(counts) > CACHED_PARTS:
            known.clear()
        known.update((w, n) for w, n in counts.items() if len(w) <= CACHED_LENGTH)
        return total

    def count(self, text: str) -> int:
        return self.count_huge(text) if len(text) > self.chunk else self.count_parts(text)


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(path, chunk, overlap)


def count_tokens(
    df: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 2048, chunk: int = 32_768, overlap: int = 512
) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    The tokenizer file must lie at ``tokenizer_path`` on every machine. A null text has
    no tokens. Input columns of these names are replaced; every row stays, repeated rows
    included.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path, chunk, overlap)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    counted = df.withColumn("n_tokens", tokens(F.col(text)))
    return counted.withColumns({"n_bytes": utf8_size(F.col(text)), "over_limit": F.col("n_tokens") > limit})
