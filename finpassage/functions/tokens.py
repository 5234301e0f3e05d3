"""Tokenizers as column expressions.

A tokenizer is a parameter of every job that counts or encodes tokens. Two are provided:

* ``RegexTokenizer`` -- maximal runs of Unicode letters and digits, plus every other single
  character that is not white space. Counting and encoding are built-in expressions, so
  they stay in the JVM and in whole-stage code generation where Spark allows.
* ``SentencePieceTokenizer`` -- real subword ids from a SentencePiece model file, run in
  Arrow-batched pandas UDFs with the model loaded once per Python worker.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from finpassage.functions.text import col_of

# Maximal runs of letters and digits, or one character that is neither those nor white space.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{IsWhite_Space}]"


class RegexTokenizer:
    """Counts and ids from a regular expression; ids hash token text into ``vocab_size``."""

    name = "regex"

    def __init__(self, pattern: str = TOKEN_PATTERN, vocab_size: int = 32000, first_id: int = 8):
        self.pattern = pattern
        self.vocab_size = vocab_size
        self.first_id = first_id

    def count(self, c) -> Column:
        """Token count of a string; null gives 0."""
        return F.coalesce(F.regexp_count(col_of(c), F.lit(self.pattern)).cast("bigint"), F.lit(0).cast("bigint"))

    def count_words(self, words) -> Column:
        """Token count of every element of an array of strings."""
        pattern = F.lit(self.pattern)
        return F.transform(col_of(words), lambda w: F.regexp_count(w, pattern))

    def count_space_split(self, text) -> Column:
        """Token counts of the words of ``split(text, ' ')``, from one pass over the text.

        Every token becomes one marker character and everything but markers and spaces is
        removed, so each word's length is its token count. Tokens never contain a space,
        so this equals counting word by word.
        """
        marked = F.regexp_replace(col_of(text), self.pattern, "\u0001")
        kept = F.regexp_replace(marked, "[^\u0001 ]", "")
        return F.transform(F.split(kept, " "), lambda w: F.length(w))

    def encode(self, c) -> Column:
        """Token ids of a string with no special tokens; null gives null."""
        span = self.vocab_size - self.first_id
        tokens = F.regexp_extract_all(col_of(c), F.lit(self.pattern), 0)
        return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(span)) + self.first_id).cast("int"))


@functools.lru_cache(maxsize=4)
def _load_sentencepiece(model_path: str):
    import sentencepiece as spm

    return spm.SentencePieceProcessor(model_file=model_path)


class SentencePieceTokenizer:
    """Subword tokenizer backed by a SentencePiece model file readable on every executor."""

    name = "sentencepiece"

    def __init__(self, model_path: str):
        self.model_path = model_path
        path = model_path

        @pandas_udf(ArrayType(IntegerType()))
        def _encode(texts: pd.Series) -> pd.Series:
            sp = _load_sentencepiece(path)
            present = texts.notna().tolist()
            encoded = iter(sp.encode(texts[texts.notna()].tolist()) if any(present) else [])
            return pd.Series([np.asarray(next(encoded), dtype=np.int32) if p else None for p in present],
                             index=texts.index, dtype=object)

        @pandas_udf(ArrayType(IntegerType()))
        def _count_words(words: pd.Series) -> pd.Series:
            sp = _load_sentencepiece(path)

            def counts(ws):
                if ws is None:
                    return None
                return np.asarray([len(x) for x in sp.encode([str(w) for w in ws])], dtype=np.int32)

            return words.map(counts)

        self._encode = _encode
        self._count_words = _count_words

    def count(self, c) -> Column:
        return F.coalesce(F.size(self._encode(col_of(c))).cast("bigint"), F.lit(0).cast("bigint"))

    def count_words(self, words) -> Column:
        return self._count_words(col_of(words))

    def encode(self, c) -> Column:
        return self._encode(col_of(c))


DEFAULT_TOKENIZER = RegexTokenizer()
