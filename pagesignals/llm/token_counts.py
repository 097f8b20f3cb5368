"""Numbers of tokens of whole texts, without encoding most of them.

Byte-level BPE first cuts a text into pieces (a word with its space, a run of digits,
of signs or of blanks) and merges each piece for itself. For most pieces of ordinary text
the result is a single token. :func:`whole_tokens` finds out once, on the driver,
which vocabulary strings are such pieces, by encoding each of them. A piece that is
among them counts 1; only the others are merged.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesignals.llm import chunks

#: How byte-level BPE cuts a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose classes (letter, number, blank) are the same in all Unicode versions in use.
SETTLED = regex.compile(r"[\x00-ԯ‐-‧‰-⁞、-ヿ一-龥가-힣]*+")
#: Blanks beyond ASCII, next to which a text isn't cut into chunks.
OTHER_BLANKS = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
#: Most counts that a task remembers of each kind.
REMEMBERED = 1 << 18


def load(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary strings that stay one piece and become one token."""
    from tokenizers.decoders import ByteLevel

    vocabulary, decoder = tokenizer.get_vocab(), ByteLevel()
    texts = [decoder.decode([token]) for token in vocabulary]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e, k in zip(texts, encoded, vocabulary.values(), strict=True) if e.ids == [k] and PIECE.findall(t) == [t])


class Counting:
    """Counts the tokens of texts; ``whole`` are the strings known to be one token."""

    def __init__(self, tokenizer, whole: frozenset[str]) -> None:
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.whole = whole
        self.merged = functools.lru_cache(REMEMBERED)(lambda piece: len(tokenizer.encode(piece, add_special_tokens=False).ids))
        self.encoded = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        self.seen: dict[bytes, int] = {}

    def text(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._part, parts))

    def _part(self, text: str) -> int:
        if not SETTLED.fullmatch(text):
            return self.encoded(text)
        pieces = Counter(m.group() for m in PIECE.finditer(text)) if len(text) > 1000 else Counter(PIECE.findall(text))
        return sum(n if p in self.whole else n * self.merged(p) for p, n in pieces.items())

    def chunk(self, chunk: bytes) -> int:
        n = self.seen.get(chunk)
        if n is None:
            n = self.text(chunk.decode())
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            if len(chunk) <= 64:
                self.seen[chunk] = n
        return n

    def rows(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; nulls have none."""
        odd = pc.fill_null(pc.match_substring_regex(texts, OTHER_BLANKS), False)
        out = np.zeros(len(texts), dtype=np.int64)
        for row, end, distinct, places, first in chunks.blocks(pc.if_else(odd, pa.scalar("", texts.type), texts)):
            counts = np.fromiter(map(self.chunk, distinct.to_pylist()), np.int64, len(distinct))
            total = np.concatenate([[0], np.cumsum(counts[places])])
            out[row:end] = np.diff(total[first])
        for k in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            out[k] = self.text(texts[int(k)].as_py())
        return out


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """The input rows as column ``row``, with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` defines a byte-level BPE in JSON, without a normaliser. Counts are those of
    its library without begin or end tokens; special strings inside texts are one token each.
    Null and empty texts count 0 and 0; repeated rows stay. Texts are read whole.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((definition, whole_tokens(load(definition))))  # a vocabulary: a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = sent.value
        counting = Counting(load(definition), whole)
        for batch in batches:
            texts = batch.column(1)
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(counting.rows(texts))], names=["row", "n_bytes", "n_tokens"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[text_col].alias("_text"))
    return rows.mapInArrow(count, T.StructType().add("row", docs.schema).add("n_bytes", "long").add("n_tokens", "long"))
