"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
UNDETERMINED = "und"
# Characters that are scored at once; n-grams don't reach across such a piece's end.
PIECE = 1 << 20
_SPACE = 32


@lru_cache(1)
def _folded() -> np.ndarray:
    """Code point to lower-case letter; everything that is no letter becomes a space."""
    return np.array([ord(x) if (c := chr(i)).isalpha() and len(x := c.lower()) == 1 else i if c.isalpha() else _SPACE
                     for i in range(0x110000)], dtype=np.uint32)


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Runs of text pieces of about PIECE characters, with the row each piece belongs to."""
    rows, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            part = text[at : at + PIECE]
            rows.append(i)
            parts.append(part)
            held += len(part)
            if held >= PIECE:
                yield np.array(rows), parts
                rows, parts, held = [], [], 0
    if rows:
        yield np.array(rows), parts


def hashed_ngrams(parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: bucket by position, positions that leave their text, first positions.

    Each text starts and ends at a space; runs of other characters than letters count as one space.
    """
    joined = " " + " ".join(parts)
    chars = _folded()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])  # of the space before each text
    kept = np.ones(len(chars), dtype=bool)
    kept[1:] = (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)
    kept[starts[:-1]] = True
    at = np.concatenate([[0], np.cumsum(kept)])[starts[:-1]]
    chars = np.append(chars[kept], np.uint32(_SPACE))
    ends = np.append(at[1:], len(chars) - 1)
    mixed = np.zeros(len(chars), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        mixed[: len(chars) - order + 1] = (mixed[: len(chars) - order + 1] + chars[order - 1 :]) * np.uint32(0x9E3779B1)
        if order in ORDERS:
            # An n-gram may end at the space after its text, the next text's first.
            out = np.concatenate([np.maximum(ends - k, at) for k in range(1, order - 1)] or [ends[:0]])
            yield ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))[: len(chars) - 1], out, at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for rows, parts in _pieces(batch.column("text").to_pylist()):
            for lang in set(langs[rows]):
                own = [p for p, r in zip(parts, rows, strict=True) if langs[r] == lang]
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[BUCKETS] += len(own)
                for ids, out, _ in hashed_ngrams(own):
                    total[:BUCKETS] += np.bincount(ids, minlength=BUCKETS) - np.bincount(ids[out], minlength=BUCKETS)
    for lang, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                          pa.array(total[found])], ["lang", "bucket", "n"])


def train(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages and their matrix of log probabilities, BUCKETS + 1 by languages.

    ``labelled`` has ``text, lang``; rows with a null in either don't count.  All whole texts
    are counted where they lie, so the driver gets one number for each bucket and language.
    The matrix's last line holds the languages' log shares of the texts.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (rows.mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((BUCKETS + 1, len(langs)))
    place = {lang: i for i, lang in enumerate(langs)}
    table[counts.column("bucket").to_numpy(), [place[x] for x in counts.column("lang").to_pylist()]] = counts.column("n").to_numpy()
    grams, texts = table[:BUCKETS] + smoothing, table[BUCKETS:]
    return langs, np.log(np.vstack([grams / grams.sum(axis=0), texts / max(texts.sum(), 1)]))


def predict(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's posterior probability.

    Only the text counts.  A null text or one without a letter gives ``und`` and 0, and so
    does a model without languages; a tie goes to the first language by name.  Columns of
    ``docs`` with one of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast((langs, np.ascontiguousarray(matrix.T)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, weights = model.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            total = np.zeros((len(texts), len(langs)))
            letters = np.zeros(len(texts), dtype=np.int64)
            for rows, parts in _pieces(texts if langs else []):
                for ids, out, at in hashed_ngrams(parts):
                    for k, line in enumerate(weights):
                        each = line[ids]
                        each[out] = 0
                        np.add.at(total[:, k], rows, np.add.reduceat(each, at))
                np.add.at(letters, rows, [any(map(str.isalpha, p)) for p in parts])
            known = letters > 0
            names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known.any():
                total += weights[:, -1]
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                top = odds.argmax(axis=1)
                names = [langs[t] if k else UNDETERMINED for t, k in zip(top, known, strict=True)]
                best = np.where(known, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(best)],
                schema=pa.schema([*batch.schema, ("lang_pred", pa.string()), ("score", pa.float64())]))

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train(docs.where(part != 2))
    out = predict(docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text"), *model)
    return out.drop("text")
