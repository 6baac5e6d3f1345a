"""Byte-pair encoding and decoding of whole texts with public tokenizer files.

No token spans the start of white space that follows other text, or the end of
a run of letters, so a text is encoded word by word and a task encodes each
different word once.  A text
longer than a piece, with or without white space, is encoded as a tree of
halves: tasks encode the halves in parallel, and at each join a growing window
around it is encoded again until the tokens at both ends of the window agree
with those of the halves.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from aerofuel.llm.common import runs
from aerofuel.llm.pair_merges import LETTERS, PairMerges, byte_of_character

# Unicode white space, as the tokenizers' patterns know it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters end where something else of ASCII follows, and a line feed before a letter stands alone.
WORD = re.compile(rf" ?[{LETTERS}]++(?![^\x00-\x7f])|\n(?=[{LETTERS}])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The same for tokenizers that drop white space.
WORD_ALONE = re.compile(rf"[{LETTERS}]++(?![^\x00-\x7f])|[^{SPACE}]+")
PLAIN = re.compile(rf" ?[{LETTERS}]+")
# The longest plain word that is merged in arrays together with others.
PLAIN_CHARS = 64
# A worker forgets its words when it knows more than so many, or more than so many characters of them.
KEPT_WORDS, KEPT_CHARS = 500_000, 10_000_000
# Tokens that must be the same at either end of a window around a join.
AGREE = 4


class Encoder:
    """A tokenizer file with a memory of the words that it has encoded."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = PairMerges(self.tokenizer)
        self.word = WORD_ALONE if self.merges.drops_space else WORD
        self._forget()

    def _forget(self) -> None:
        """Start with an empty memory."""
        # Words are numbered as they come; their ids lie in one array, from ``starts`` on.
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)
        self.chars = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The library's own results are many times larger than the ids, so few are held at once.
        return [np.array(e.ids, "<u4") for i in range(0, len(texts), 2_000)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + 2_000], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of the words numbered last."""
        is_plain = np.fromiter((len(w) <= PLAIN_CHARS and PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        ids, starts, sizes = self.merges.encode(list(compress(words, is_plain)))
        others = self._ids(list(compress(words, ~is_plain)))
        other_sizes = np.fromiter(map(len, others), np.int64, len(others))
        new_starts, new_sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        new_starts[is_plain], new_sizes[is_plain] = starts, sizes
        new_starts[~is_plain], new_sizes[~is_plain] = len(ids) + np.cumsum(other_sizes) - other_sizes, other_sizes
        self.starts = np.concatenate([self.starts, len(self.ids) + new_starts])
        self.sizes = np.concatenate([self.sizes, new_sizes])
        self.ids = np.concatenate([self.ids, ids, *others])
        self.chars += sum(map(len, words))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for _, some in runs(list(texts)):
            if len(self.numbers) > KEPT_WORDS or self.chars > KEPT_CHARS:
                self._forget()
            words = [self.word.findall(t) for t in some]
            n_words, known = np.fromiter(map(len, words), np.int64, len(words)), len(self.numbers)
            numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
            del words
            self._learn(list(islice(self.numbers, known, None)))
            sizes = self.sizes[numbers]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())]
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_words)])].tolist()
            out += [ids[start:end].tobytes() for start, end in pairwise(bounds)]
        return out


class Decoder:
    """Texts of id sequences, for tokenizers whose tokens are bytes."""

    def __init__(self, path: str):
        byte = byte_of_character()
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(map(byte.__getitem__, token))

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode(self, ids: bytes) -> str:
        return self.decode_bytes(np.frombuffer(ids, "<u4")).decode("utf-8", "replace")


def join_halves(left: np.ndarray, right: np.ndarray, encoder: Encoder, decoder: Decoder) -> np.ndarray:
    """Ids of the text whose two parts have the ids given."""
    reach = 2 * AGREE
    while True:
        i, j = max(0, len(left) - reach), min(len(right), reach)
        while i > 0 and decoder.tokens[left[i]][0] & 0xC0 == 0x80:  # not inside a character
            i -= 1
        while j < len(right) and decoder.tokens[right[j]][0] & 0xC0 == 0x80:
            j += 1
        window = decoder.decode_bytes(np.concatenate([left[i:], right[:j]])).decode("utf-8")
        middle = np.frombuffer(encoder.encode([window])[0], "<u4")
        if ((i == 0 or np.array_equal(middle[:AGREE], left[i:i + AGREE]))
                and (j == len(right) or np.array_equal(middle[-AGREE:], right[j - AGREE:j]))):
            return np.concatenate([left[:i], middle, right[j:]])
        reach *= 2


def join_pieces(pieces: list[np.ndarray], encoder: Encoder, decoder: Decoder) -> np.ndarray:
    """Ids of a whole text from those of its consecutive pieces, joined as a tree."""
    while len(pieces) > 1:
        pieces = [join_halves(*pieces[i:i + 2], encoder, decoder) if i + 1 < len(pieces) else pieces[i]
                  for i in range(0, len(pieces), 2)]
    return pieces[0]


_HELD: dict[tuple[type, str], object] = {}


def shared(kind: type, path: str):
    """The encoder or decoder of this worker process."""
    if (kind, path) not in _HELD:
        _HELD[kind, path] = kind(path)
    return _HELD[kind, path]


def _with_field(fields: list[T.StructField], name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*fields, T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer_path: str, text_column: str = "text", ids_column: str = "ids",
           piece_chars: int = 32_768) -> DataFrame:
    """``docs`` with the token ids of each whole text in place of the text.

    Ids are binary, little-endian unsigned 32-bit integers, exactly those that
    the tokenizers library gives without special tokens added.  A null text
    counts as empty.  ``tokenizer_path`` is a byte-level tokenizer file that
    every worker can read; another column named ``ids_column`` is replaced.
    """
    kept = docs if ids_column == text_column else docs.drop(ids_column)
    others = [f for f in kept.schema if f.name != text_column]

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for start, texts in runs([t or "" for t in f.pop(text_column)]):
                yield f.iloc[start:start + len(texts)].assign(**{ids_column: shared(Encoder, tokenizer_path).encode(texts)})

    @F.pandas_udf(T.BinaryType())
    def piece_ids(texts: pd.Series) -> pd.Series:
        return pd.Series(shared(Encoder, tokenizer_path).encode(texts))

    @F.pandas_udf(T.BinaryType())
    def joined(pieces: pd.Series) -> pd.Series:
        tools = shared(Encoder, tokenizer_path), shared(Decoder, tokenizer_path)
        return pd.Series([join_pieces([np.frombuffer(x, "<u4") for x in p], *tools).tobytes() for p in pieces])

    length = F.coalesce(F.length(text_column), F.lit(0))
    short = kept.where(length <= piece_chars).mapInPandas(whole, _with_field(others, ids_column, T.BinaryType()))
    numbered = kept.where(length > piece_chars).select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{text_column}`").alias("text"),
        F.struct(F.lit(0), *[F.col(f"`{f.name}`") for f in others]).alias("others"))
    cut = numbered.select("row", "others", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0))).alias("part", "piece"))
    long = (cut.select("row", "part", "piece", F.when(F.col("part") == 0, F.col("others")).alias("others"))
            .repartition("row", "part")  # one long text keeps many tasks busy
            .select("row", "part", "others", piece_ids("piece").alias("ids"))
            .groupBy("row").agg(F.first("others", ignorenulls=True).alias("others"),
                                F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("pieces"))
            .select(*[F.col(f"others.`{f.name}`") for f in others], joined("pieces.ids").alias(ids_column)))
    return short.unionByName(long)


def decode(encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of each id sequence in place of the ids; null ids count as none."""
    kept = encoded if ids_column == text_column else encoded.drop(text_column)
    others = [f for f in kept.schema if f.name != ids_column]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            decoder = shared(Decoder, tokenizer_path)
            for start, ids in runs([x or b"" for x in f.pop(ids_column)]):
                yield f.iloc[start:start + len(ids)].assign(**{text_column: list(map(decoder.decode, ids))})

    return kept.mapInPandas(run, _with_field(others, text_column, T.StringType()))
