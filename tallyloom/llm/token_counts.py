"""Token counts of a byte-level BPE vocabulary, merged by rank in numpy arrays.

The pre-tokens of many texts lie end to end in one array.  Each round merges, in every
pre-token at once, the pair with the lowest rank there, until no pair is left to merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.tables import read_table

# The published split pattern of byte-level BPE vocabularies of this kind.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A pre-token always starts at such a space, so a long text may be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
PIECE = 1 << 20
# Pre-tokens whose counts a task remembers.
REMEMBERED = 400_000
_NONE = np.int32(2**31 - 1)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Merges:
    """Merge ranks of a vocabulary file as sorted arrays, and its special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab = data["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.special = [t["content"] for t in data.get("added_tokens", [])]
        self.first = np.array([vocab[letter] for _, letter in sorted(byte_letters().items())], dtype=np.int32)
        self.size = np.int64(len(vocab) + len(self.special))
        keys = np.array([vocab[a] * int(self.size) + vocab[b] for a, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Symbols that are left of each (non-empty) word when no merge applies any more."""
        lengths = np.array([len(w) for w in words])
        result = lengths.copy()
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), _NONE)  # of each symbol with the next of its word
        fresh = np.flatnonzero(word[:-1] == word[1:])
        while True:
            ranks[fresh] = self.rank(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
            if not len(starts):
                return result
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            result[word[starts]] = lengths
            open_ = np.repeat(lowest != _NONE, lengths)
            lowest = np.repeat(lowest, lengths)[open_]
            symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
            hit = ranks == lowest
            # In "aaa" both pairs have the lowest rank; from the left, every other one is merged.
            at = np.flatnonzero(hit)
            new_run = np.append(True, (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]])) if len(at) else hit[:0]
            run_start = at[np.flatnonzero(new_run)][np.cumsum(new_run) - 1] if len(at) else at
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            moved = at - np.arange(len(at))  # the merged symbols' places among the kept ones
            symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
            ranks[moved] = _NONE
            near = np.zeros(len(word) + 1, dtype=bool)
            near[moved] = near[moved - 1] = True  # place 0 has no symbol before it and marks the spare last place
            near = np.flatnonzero(near[: len(word) - 1])
            fresh = near[word[near] == word[near + 1]]


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PIECE and (cut := CUT.search(text, at + PIECE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def _split(texts: list[str | None], special: re.Pattern) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Pre-tokens of about PIECE characters at a time, with the row each list belongs to.

    Special strings are left out; they part the text and are counted by the caller.
    """
    rows, found, held = [], [], 0
    for row, text in enumerate(texts):
        for part in (p for x in special.split(text or "") for p in _pieces(x)):
            rows.append(row)
            found.append(SPLIT.findall(part))
            held += len(part)
            if held >= PIECE:
                yield rows, found
                rows, found, held = [], [], 0
    if rows:
        yield rows, found


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text under a byte-level BPE file.

    Counts equal those of the vocabulary's own library without added tokens: a special
    string inside a text is one token.  A null or empty text has 0 tokens.  A column of
    ``docs`` named ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(Merges(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = shared.value
        special = re.compile("|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            texts = batch.column("text").to_pylist()
            totals = np.array([len(special.findall(t)) if t else 0 for t in texts], dtype=np.int64)
            for rows, split in _split(texts, special):
                new = list(set().union(*split).difference(known))
                if new:
                    found = merges.counts([w.encode("utf-8", "surrogatepass") for w in new])
                    known.update(zip(new, found.tolist(), strict=True))
                np.add.at(totals, rows, [sum(map(known.__getitem__, words)) for words in split])
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())],
                                             schema=pa.schema([*batch.schema, ("n_tokens", pa.int64())]))

    return docs.mapInArrow(count, docs.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    out = token_counts(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
