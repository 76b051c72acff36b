"""Scoring documents with a Katz backoff model of word pairs.

A word's probability after another is a discounted pair count if the pair was seen, and else
the backoff weight of the first word times the single probability of the second.  One extra
event for each first word keeps some mass for unseen successors, and the backoff weights make
each distribution sum to 1.

Words, pairs and backoff weights grow with the corpus, so they live in hash partitions and
never in one place.  Texts are taken in blocks.  A block sends each distinct word and pair to
its partition once, with the times it adds to the training, and gets the total back.  However
common a pair is, its partition hears of it once for each block.  One block among those that
trained a pair, its owner, adds the pair to what the backoff weight of its first word needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import frees_memory, mix, slices, words
from tallyloom.sources.tables import read_table

# Stands for a text's end, and for what comes before its first word.
END = np.uint64(0)
# Bytes of text that ask for their counts together: the more, the fewer keys travel.  A longer text is taken whole.
BLOCK = 1 << 23
# Bytes of text whose words and pairs one partition of the counts receives, on average.
BUCKET = 1 << 24
DISCOUNTED = 5
_PAIR = np.uint64(0x9E3779B97F4A7C15)

ASKED = ("bucket int, base long, kind string, keys binary, counts binary, "
         "ids array<long>, held array<boolean>, lengths array<int>, tokens binary")
SUMMED = ("bucket int, base long, kind string, keys binary, sums binary, totals array<double>, "
          "ids array<long>, held array<boolean>, lengths array<int>, known array<int>, base_logs array<double>, "
          "logs array<double>, times array<int>, unseen_docs binary, unseen_after binary")
WEIGHED = "bucket int, base long, weights binary"


def _types(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: high bytes are much alike, so they stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))  # they ascend


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The part of ascending keys in each bucket; a bucket is a range of keys."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    starts = np.append(np.searchsorted(keys, edges), len(keys))
    for b in np.flatnonzero(np.diff(starts)):
        yield int(b), slice(starts[b], starts[b + 1])


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, words with an end after each text, and their number in each text."""
    start, size, found, lengths = 0, 0, [], []
    for row, data, bounds in slices(column):
        hashes, first = words(data, bounds)
        found.append(np.insert(hashes, first[1:], END))
        lengths.append(np.diff(first) + 1)
        size += len(data)
        if size >= BLOCK or row + len(bounds) > len(column):
            yield start, np.concatenate(found), np.concatenate(lengths)
            start, size, found, lengths = row + len(bounds) - 1, 0, [], []


def _pairs(hashes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of each distinct pair, its key, and the pair that each token ends."""
    before = np.append(0, tokens[:-1])  # a text starts after the last one's end
    pairs, event = np.unique(before * len(hashes) + tokens, return_inverse=True)
    first, second = np.divmod(pairs, len(hashes))
    return first, second, mix(hashes[first] * _PAIR + hashes[second]), event


def ask(batch: pa.RecordBatch, buckets: int) -> Iterator[list[dict]]:
    """For each block its texts as numbers, and its distinct words and pairs for each bucket."""
    train = np.array(batch.column("train").to_pylist(), dtype=bool)
    for row, found, lengths in _blocks(batch.column("text")):
        n = len(lengths)
        base = batch.column("row")[row].as_py()
        hashes, tokens = np.unique(found, return_inverse=True)
        trained = np.repeat(train[row : row + n], lengths)
        rows = [{"bucket": int(mix(np.array([base], np.uint64))[0] % np.uint64(buckets)), "base": base, "kind": "text",
                 **{c: batch.column(c).slice(row, n).to_pylist() for c in ("ids", "held")},
                 "lengths": lengths, "tokens": _packed(tokens.astype(np.uint32))}]
        *_, pairs, event = _pairs(hashes, tokens)
        for kind, keys, at in (("word", hashes, tokens), ("pair", pairs, event)):
            times, order = np.bincount(at, trained, len(keys)).astype(np.uint32), np.argsort(keys)
            for b, part in _by_bucket(keys[order], buckets):
                rows.append({"bucket": b, "base": base, "kind": kind, "keys": _packed_keys(keys[order[part]]), "counts": _packed(times[order[part]])})
        yield rows


def _count(table: pa.Table) -> Iterator[dict]:
    """Answer each block's keys with their total in training, which is negative for the key's owner."""
    rows = sorted(table.to_pylist(), key=lambda r: r["base"])  # the same owners if a task runs again
    yield from (r for r in rows if r["kind"] == "text")
    for kind in ("word", "pair"):
        some = [r for r in rows if r["kind"] == kind]
        if not some:
            continue
        parts = [_unpacked_keys(r["keys"]) for r in some]
        keys, times = np.concatenate(parts), np.concatenate([_unpacked(r["counts"], np.uint32) for r in some])
        types, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, times, len(types)).astype(np.int64)
        answer = total[at]
        trained = np.flatnonzero(times)
        owners = trained[np.unique(at[trained], return_index=True)[1]]
        answer[owners] *= -1
        for r, own in zip(some, np.split(answer, np.cumsum([len(p) for p in parts])[:-1]), strict=True):
            yield {"bucket": r["bucket"], "base": r["base"], "kind": kind, "keys": r["keys"] if kind == "word" else None, "counts": _packed(own)}


def _in_order(rows: list[dict], kind: str) -> list[dict]:
    return sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["bucket"])


def _sum(rows: list[dict], buckets: int) -> Iterator[dict]:
    """Sums for each text of a block, and for each first word what its backoff weight needs."""
    own = next(r for r in rows if r["kind"] == "text")
    hashes = np.concatenate([_unpacked_keys(r["keys"]) for r in _in_order(rows, "word")])
    tokens = _unpacked(own["tokens"], np.uint32).astype(np.int64)
    before, word, pairs, event = _pairs(hashes, tokens)
    counts = [np.concatenate([_unpacked(r["counts"], np.int64) for r in _in_order(rows, kind)]) for kind in ("word", "pair")]
    counts[1][np.argsort(pairs)] = counts[1].copy()
    (single, count), (own_word, own_pair) = map(np.abs, counts), (c < 0 for c in counts)

    n = len(own["lengths"])
    doc = np.repeat(np.arange(n), own["lengths"])
    low = np.log10(single + 0.5)
    logs = np.where(count > 0, np.log10(np.maximum(count, 1) / (single[before] + 1)), low[word])
    unseen = np.flatnonzero(count[event] == 0)
    after = before[event[unseen]]

    firsts = np.unique(np.concatenate([before[own_pair], after]))
    first, k = before[own_pair], count[own_pair]
    sums = np.stack([single, *(np.bincount(first, x, len(hashes)) for x in (
        *(k == i for i in range(1, DISCOUNTED + 1)), k * (k > DISCOUNTED), single[word[own_pair]] + 0.5))])[:, firsts].astype(float)
    for b, part in _by_bucket(hashes[firsts], buckets):
        yield {"bucket": b, "base": own["base"], "kind": "first", "keys": _packed_keys(hashes[firsts[part]]), "sums": _packed(sums[:, part].ravel())}
    yield {"base": own["base"], "kind": "text", **{c: own[c] for c in ("ids", "held", "lengths")},
           "totals": [single[own_word].sum(), own_word.sum(), *((k == i).sum() for i in range(1, DISCOUNTED + 2))],
           "known": np.bincount(doc, single[tokens] > 0, n).astype(int), "base_logs": np.bincount(doc, low[tokens], n),
           "logs": np.bincount(doc, logs[event], n),
           "times": np.stack([np.bincount(doc, count[event] == i, n) for i in range(DISCOUNTED + 1)], axis=1).ravel().astype(int),
           "unseen_docs": _packed(doc[unseen].astype(np.uint32)), "unseen_after": _packed(np.searchsorted(firsts, after).astype(np.uint32))}


def discounts(types: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors of the counts 1 to 5 from the number of pairs seen 1 to 6 times.

    Where the corpus is too small for the rule, half a count is taken off instead.
    """
    k = np.arange(1, DISCOUNTED + 1)
    half = (k - 0.5) / k
    if not types.all():
        return half
    last = (DISCOUNTED + 1) * types[DISCOUNTED] / types[0]
    factors = ((k + 1) * types[1:] / (k * types[:-1]) - last) / (1 - last) if last != 1 else half
    return np.where((factors > 0) & (factors < 1), factors, half)


def _weigh(rows: list[dict], factors: np.ndarray, total: float) -> Iterator[dict]:
    """Answer each block's first words with the logarithm of their backoff weights."""
    rows = sorted(rows, key=lambda r: r["base"])
    types, at = np.unique(np.concatenate([_unpacked_keys(r["keys"]) for r in rows]), return_inverse=True)
    sums = [_unpacked(r["sums"], float).reshape(DISCOUNTED + 3, -1) for r in rows]
    ends, parts = np.cumsum([x.shape[1] for x in sums]), np.concatenate(sums, axis=1)
    single = np.zeros(len(types))
    single[at] = parts[0]
    sums = np.stack([np.bincount(at, x, len(types)) for x in parts[1:]])
    taken = (factors * np.arange(1, DISCOUNTED + 1)) @ sums[:DISCOUNTED] + sums[DISCOUNTED]
    weights = (1 - taken / (single + 1)) / np.maximum(1 - sums[DISCOUNTED + 1] / total, 1e-12)
    logs = np.log10(np.maximum(weights, 1e-300))[at]
    for r, own in zip(rows, np.split(logs, ends[:-1]), strict=True):
        yield {"bucket": r["bucket"], "base": r["base"], "weights": _packed(own)}


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, from a table of ``doc_id, text, held_out, train``.

    The model learns from rows with ``train``.  Tokens are a text's words and one end; a null
    text is empty.  ``base_score`` is the score under single counts plus 0.5.  Repeated rows are
    rows of their own; an empty table gives an empty result.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET
    asked, summed, weighed = map(_types, (ASKED, SUMMED, WEIGHED))

    @frees_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in ask(batch, buckets):
                yield pa.RecordBatch.from_pylist(rows, asked)

    def count(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_count(table)), asked)

    def add(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_sum(table.to_pylist(), buckets)), summed)

    rows = docs.select("text", F.col("doc_id").alias("ids"), F.col("held_out").alias("held"), "train",
                       F.monotonically_increasing_id().alias("row"))
    found = stored(rows.mapInArrow(send, ASKED).groupBy("bucket").applyInArrow(count, ASKED)
                   .groupBy("base").applyInArrow(add, SUMMED), "katz-sums")
    texts = found.where("kind = 'text'")
    tokens, types, *seen = (x or 0 for x in texts.agg(*[F.sum(F.col("totals")[i]) for i in range(DISCOUNTED + 3)]).first())
    total, factors = tokens + 0.5 * (types + 1), discounts(np.array(seen))

    def weigh(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_weigh(table.to_pylist(), factors, total)), weighed)

    def finish(texts: pa.Table, weights: pa.Table) -> pa.Table:
        own = texts.to_pylist()[0]
        n, n_tokens = len(own["lengths"]), np.array(own["lengths"], dtype=np.int64)
        answers = sorted(weights.to_pylist(), key=lambda r: r["bucket"])
        backoff = np.concatenate([np.zeros(0), *(_unpacked(r["weights"], float) for r in answers)])[_unpacked(own["unseen_after"], np.uint32)]
        score = (np.array(own["logs"]) + np.array(own["times"]).reshape(n, -1) @ np.append(-np.log10(total), np.log10(factors))
                 + np.bincount(_unpacked(own["unseen_docs"], np.uint32), backoff, n))
        return pa.table({"doc_id": pa.array(own["ids"], pa.int64()), "held_out": pa.array(own["held"], pa.bool_()),
                         "n_tokens": n_tokens, "n_known": np.array(own["known"], dtype=np.int64),
                         "train_tokens": np.full(n, tokens, dtype=np.int64),
                         "base_score": np.array(own["base_logs"]) - n_tokens * np.log10(total), "score": score})

    weights = found.where("kind = 'first'").select("bucket", "base", "keys", "sums").groupBy("bucket").applyInArrow(weigh, WEIGHED)
    return texts.groupBy("base").cogroup(weights.groupBy("base")).applyInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and base scores of every document; a fifth of the ids is held out of the training."""
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_documents(read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(part == 1, F.lit(False)).alias("held_out"), F.coalesce(part != 1, F.lit(False)).alias("train")))
