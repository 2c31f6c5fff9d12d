"""Byte-level BPE encoding and decoding of texts of any length, by tree concatenation.

The merge rules come from a tokenizer file (JSON of the ``tokenizers`` library). A long
text is halved until its parts are short; the leaves are encoded in parallel and joined
pairwise up the tree. At a join only the tokens next to it can differ from those of the
whole text, so a window of tokens around it is encoded again and grows until its outermost
tokens are the ones both sides already have. In byte-level BPE a sequence whose
neighbouring tokens are each other's encoding is the encoding of the whole, so the result is exact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import slices

# How the tokenizer cuts text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_CHARS = 16_384


class TreeEncoder:
    """Encodes and decodes single texts with the rules of one tokenizer file."""

    def __init__(self, rules: str, leaf_chars: int = LEAF_CHARS):
        spec = json.loads(rules)
        # Printable stand-ins: visible Latin-1 characters stand for themselves, other bytes for U+0100 onwards.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.core = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = special
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return np.array(self.core.encode(text, allowed_special="all"), np.int32)
        parts = self.at_special.split(text) if self.at_special else [text]
        ids = [[self.special[p]] if i % 2 else self._tree(p) for i, p in enumerate(parts)]
        return np.concatenate([np.asarray(x, np.int32) for x in ids])

    def decode(self, ids: np.ndarray) -> str:
        return self.core.decode(ids.tolist())

    def _tree(self, text: str) -> list[int]:
        n = max(1, -(-len(text) // self.leaf_chars))
        level = self.core.encode_ordinary_batch([text[i * len(text) // n : (i + 1) * len(text) // n] for i in range(n)], num_threads=2)
        while len(level) > 1:
            level = [self._join(level[i], level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 8
        while left and right:
            a, b = left[-size:], right[:size]
            raw = self.core.decode_bytes(a + b)
            try:
                middle = self.core.encode_ordinary(raw.decode("utf-8"))
            except UnicodeDecodeError:  # the window cuts a character in two; a larger one may not
                middle = []
            first = size >= len(left) or middle[:2] == a[:2]
            last = size >= len(right) or middle[-2:] == b[-2:]
            if middle and first and last:
                return left[: -len(a)] + middle + right[len(b) :]
            size *= 2
        return left or right


@lru_cache(maxsize=2)
def _encoder(rules: str, leaf_chars: int) -> TreeEncoder:
    return TreeEncoder(rules, leaf_chars)


def with_tokens(df: DataFrame, tokenizer: str, text: str = "text", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``df`` with ``token_ids`` (array of int) and ``decoded``, the text those tokens give back.

    ``tokenizer`` is the path of the tokenizer file, read on the driver. Strings of special
    tokens in a text become those tokens. A null text counts as empty and has no tokens.
    Columns of these two names that ``df`` has already are replaced; all others stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("token_ids array<int>, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(rules.value, leaf_chars)
        for texts in slices(batches):
            ids = [encoder.encode(t or "") for t in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    # The generator keeps the optimizer from running the function once per output column.
    cell = F.explode(F.array(encoded(F.coalesce(F.col(text), F.lit("")))))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("token_ids", "decoded")]
    return df.select(*kept, cell.alias("_encoded")).select(*kept, "_encoded.token_ids", "_encoded.decoded")
