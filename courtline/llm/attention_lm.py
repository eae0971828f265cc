"""Language-model scores: a small causal self-attention model over subword ids.

The model is one attention layer with relative positions. It predicts the class of the next
subword; inside a class, subwords follow their frequency in the whole corpus. Tasks train it
with numpy on all training texts, in rounds: each round takes its part of the texts, every task
starts from the same parameters and learns from its own texts, and Spark averages what the tasks
have learnt. A text is cut into blocks; each block's queries see the block before as well, so
context windows overlap while every subword is scored once, with masked attention batched over
many blocks.

The probability of a word is mixed from its subwords' and from the word's frequency in the
whole training corpus, which Spark counts.
"""

from __future__ import annotations

import base64
import copy
import functools
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.texts import encoded, saved
from courtline.sources.tables import read_table

#: File of byte-level subword ranks, and the pattern that splits words for it.
RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROUNDS = 3  # each reads its share of the training texts
MIN_BLOCKS = 15_000  # a slice of text with fewer blocks is gone over again, up to MAX_PASSES times
MAX_PASSES = 10
BATCH = 384  # blocks of one step of training
TASK_BYTES = 10 << 20  # text that one task learns from
#: Weights of a word's frequency beside its subwords, of which the likeliest is taken.
MIXES = [0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9]
FREQUENT_WORDS = 200_000  # words whose counts go to every task; the others' are joined
BLOCK = 8  # subwords scored together; each sees up to 2 * BLOCK before it
SLICE_BYTES = 1 << 20  # text handled at once in a task

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return encoded(text).translate(_LOWER).split()


class Subwords:
    """Subword ids of words; `end` closes a text."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.end = len(self.ranks)
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self._opens = np.zeros(self.end, bool)  # subwords that begin with a space, which is where a word begins
        self._opens[[i for b, i in self.ranks.items() if b[:1] == b" "]] = True

    def flat(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each has."""
        line = b"".join(b" " + w for w in words).decode("utf-8", "replace")
        found = np.array(self._encoding.encode_ordinary(line), np.int64)
        first = np.flatnonzero(self._opens[found])
        if len(first) == len(words):
            return found, np.diff(first, append=len(found))
        # Unusual white space at the edge of a word has run into the next word's.
        ids = [self._encoding.encode_ordinary(" " + w.decode("utf-8", "replace")) for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.int64, int(sizes.sum())), sizes


@functools.cache
def subwords_of(path: str) -> Subwords:
    """The subwords of a file, read once in a process."""
    return Subwords(path)


class Vocabulary:
    """Turns texts into subwords, with those of frequent words at hand."""

    def __init__(self, path: str, words: list[bytes]):
        self.path, self.size, self._line = path, len(words), b"\n".join(words)
        self.ids, self.sizes = subwords_of(path).flat(words)

    @functools.cached_property
    def index(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self._line.split(b"\n"))} if self.size else {}

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """The texts' words in a row, an end after each text: their numbers (an end has `size`,
        words that are not frequent have more), where their subwords start, all subwords, and the
        words that are not frequent."""
        flat = [w for t in texts for w in t]
        at = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        unlisted = np.flatnonzero(at < 0)
        names = [flat[i] for i in unlisted.tolist()]
        rare: dict[bytes, int] = {}
        at[unlisted] = [self.size + 1 + rare.setdefault(w, len(rare)) for w in names]
        subwords = subwords_of(self.path)
        ids, sizes = subwords.flat(list(rare))
        pool, sizes = np.concatenate([self.ids, [subwords.end], ids]), np.concatenate([self.sizes, [1], sizes])
        at = np.insert(at, np.cumsum([len(t) for t in texts]), self.size)
        own = sizes[at]
        first = np.cumsum(own) - own
        return at, first, pool[np.repeat((np.cumsum(sizes) - sizes)[at] - first, own) + np.arange(own.sum())], names


def _sums(at: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of `values`, of an even length, that share a number in `at`."""
    at = at.ravel().astype(np.uint16)
    order = np.argsort(at, kind="stable")
    at = at.take(order)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    out = np.zeros((rows, values.shape[-1]), np.float32)
    pairs = values.reshape(len(at), -1).take(order, 0).view(np.complex64)  # adds two columns at once
    out[at[first]] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
    return out


class AttentionModel:
    """p(next subword) = p(class | attention over the subwords before) * p(subword | class).

    `counts` tells how often the corpus has each subword; `end` closes a text."""

    def __init__(self, counts: np.ndarray, end: int, terms: int = 2048, classes: int = 128, width: int = 15, seed: int = 0):
        self.terms, self.classes, self.width, self.seed = terms, classes, width, seed
        self.counts = counts.astype(np.float64)
        common = np.argsort(-self.counts, kind="stable")[:terms - 1]
        self.term = np.zeros(len(counts), np.int32)  # term 0 stands for all rarer subwords
        self.term[common] = np.arange(1, terms)
        self.pad = terms  # fills blocks; nothing attends to it
        self.end = int(self.term[end])

    def classify(self, follows: np.ndarray) -> AttentionModel:
        """Gives each term a class: the commonest have their own, the others are grouped by what
        they follow. `follows` counts each term (row) after each other one (column)."""
        single = min(self.classes // 2, self.terms - 1)
        rows = np.sqrt(follows / np.maximum(1, follows.sum(1, keepdims=True))).astype(np.float32)
        of = np.zeros(self.terms, np.int64)
        of[1:single + 1] = np.arange(1, single + 1)
        rest = np.arange(single + 1, self.terms)
        centres = rows[rest[:self.classes - single - 1]]
        for _ in range(8):
            nearest = np.argmax(rows[rest] @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
            for c in np.unique(nearest):
                centres[c] = rows[rest[nearest == c]].mean(0)
        of[rest] = single + 1 + nearest
        self.class_of = of[self.term].astype(np.int32)
        mass = self.counts + 0.1
        share = np.bincount(self.class_of, mass, self.classes)
        self.inside = np.log(mass / share[self.class_of]).astype(np.float32)

        rng, n = np.random.default_rng(self.seed), self.terms + 1
        p = {k: rng.normal(0, 0.3, (n, self.width)).astype(np.float32) for k in ("query", "key", "value", "self")}
        p["out"] = rng.normal(0, 0.3, (self.width, self.classes)).astype(np.float32)
        p["bias"] = np.log((share + 1) / (share + 1).sum()).astype(np.float32)
        p["near"] = np.zeros(2 * BLOCK, np.float32)
        self.p = p
        self._prepare()
        return self

    def learn(self, slices: Iterator[list[np.ndarray]], rate: float) -> np.ndarray:
        """Learns from slices of texts, given as subword ids closed by an end. Returns how many
        subwords each parameter, in the order of `flat`, has learnt from."""
        flat, steps, seen = self.flat(), 0, np.zeros(self.terms + 1)
        self.p = p = self._parts(flat)  # one step changes all parameters in place
        mean, square, step = np.zeros_like(flat), np.zeros_like(flat), np.empty_like(flat)
        rng = np.random.default_rng(self.seed)
        for texts in slices:
            inputs, before, targets = self._blocks(texts)
            seen += np.bincount(inputs.ravel(), minlength=len(seen))
            passes = min(MAX_PASSES, -(-MIN_BLOCKS // len(inputs)))
            order = np.concatenate([rng.permutation(len(inputs)) for _ in range(passes)])
            for part in np.array_split(order, max(1, len(order) // BATCH)):
                steps += 1
                found = self._gradients(inputs[part], before[part], targets[part])
                slope = np.concatenate([found[k].ravel() for k in p])
                mean += np.multiply(np.subtract(slope, mean, out=step), 0.1, out=step)
                slope *= slope
                square += np.multiply(np.subtract(slope, square, out=step), 0.01, out=step)
                np.sqrt(np.divide(square, 1 - 0.99 ** steps, out=slope), out=slope)
                slope += 1e-6
                np.divide(mean, 1 - 0.9 ** steps, out=step)
                step *= rate
                step /= slope
                flat -= step
                self._prepare()
        seen[self.pad] = 0
        return np.concatenate([np.repeat(seen, self.width) if len(x) == len(seen) else np.full(x.size, seen.sum())
                               for x in p.values()])

    def flat(self) -> np.ndarray:
        """All parameters in a row."""
        return np.concatenate([x.ravel() for x in self.p.values()])

    def replace(self, at: np.ndarray, values: np.ndarray) -> None:
        """Sets the parameters at these places of `flat`."""
        flat = self.flat()
        flat[at] = values
        self.p = self._parts(flat)
        self._prepare()

    def _parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parameters by name, as views of all in a row."""
        cuts = np.cumsum([x.size for x in self.p.values()])[:-1]
        return {k: part.reshape(x.shape) for (k, x), part in zip(self.p.items(), np.split(flat, cuts))}

    def _prepare(self) -> None:
        """The additive mask: relative position, and no sight of what comes later."""
        distance = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
        self._distance = np.maximum(distance, 0)
        self._mask = np.where(distance >= 0, self.p["near"][self._distance], -1e9).astype(np.float32)
        self._unseen = np.zeros(self.terms + 1, np.float32)
        self._unseen[self.pad] = -1e9

    def _blocks(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms read, terms of the block before, and ids to predict (-1: none), by block."""
        sizes = np.array([len(t) for t in texts])
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        at = np.arange(sizes.sum()) + np.repeat(first * BLOCK - (np.cumsum(sizes) - sizes), sizes)
        targets = np.full(blocks.sum() * BLOCK, -1, np.int64)
        targets[at] = np.concatenate(texts)
        inputs = np.full(len(targets) + 1, self.pad, np.int32)
        inputs[at + 1] = self.term[targets[at]]
        inputs = inputs[:-1]
        inputs[first * BLOCK] = self.end
        inputs = inputs.reshape(-1, BLOCK)
        before = np.vstack([np.full((1, BLOCK), self.pad, np.int32), inputs[:-1]])
        before[first] = self.pad
        return inputs, before, targets.reshape(-1, BLOCK)

    def _gradients(self, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        p, d, seen = self.p, self.width, np.hstack([before, inputs])
        query = p["query"].take(inputs, 0) * np.float32(d ** -0.5)
        key, value = p["key"].take(seen, 0), p["value"].take(seen, 0)
        weights = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        weights += self._mask
        weights += self._unseen[seen][:, None, :]
        np.minimum(weights, 60, out=weights)
        np.exp(weights, out=weights)
        weights /= weights.sum(2, keepdims=True)
        hidden = np.ones((inputs.size, d + 1), np.float32)  # the last column is for the bias
        hidden[:, :d] = (weights @ value).reshape(-1, d)
        hidden[:, :d] += p["self"].take(inputs.ravel(), 0)

        error = hidden @ np.vstack([p["out"], p["bias"]])
        np.clip(error, -60, 60, out=error)
        np.exp(error, out=error)
        flat = targets.ravel()
        real = np.flatnonzero(flat >= 0)
        share = np.float32(1 / max(1, len(real)))
        error *= ((flat >= 0) * share / (error @ np.ones(self.classes, np.float32)))[:, None]
        error[real, self.class_of[flat[real]]] -= share
        out = hidden.T @ error
        back = (error @ np.ascontiguousarray(p["out"].T)).reshape(*inputs.shape, d)
        spread = back @ np.ascontiguousarray(value.transpose(0, 2, 1))
        spread -= (spread * weights).sum(2, keepdims=True)
        spread *= weights
        near = np.bincount(self._distance.ravel(), spread.sum(0).ravel(), 2 * BLOCK).astype(np.float32)
        turned, weights = (np.ascontiguousarray(x.transpose(0, 2, 1)) for x in (spread, weights))
        own = _sums(inputs, np.concatenate([back, spread @ key * np.float32(d ** -0.5)], 2), self.terms + 1)
        other = _sums(seen, np.concatenate([turned @ query, weights @ back], 2), self.terms + 1)
        return {"out": out[:d], "bias": out[d], "near": near, "self": own[:, :d], "query": own[:, d:],
                "key": other[:, :d], "value": other[:, d:]}

    def _ready(self) -> tuple[np.ndarray, ...]:
        """Tables for scoring. Values carry a 1, so that one product gives both the weighted sum
        and the weights' own sum; padding is all 0 and drops out of either."""
        if not hasattr(self, "_tables"):
            p = self.p
            value = np.hstack([p["value"], np.ones((self.terms + 1, 1), np.float32)])
            value[self.pad] = 0
            bound = 6.0 * self.width ** 0.25  # keeps every exponent in range
            query, key = (x * np.minimum(1, bound / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6))
                          for x in (p["query"], p["key"]))
            self._tables = (query * np.float32(self.width ** -0.5), key, value, np.exp(np.minimum(self._mask, 20)))
        return self._tables

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each subword's probability, all texts in a row."""
        query, key, value, mask = self._ready()
        inputs, before, targets = self._blocks(texts)
        seen = np.hstack([before, inputs]).astype(np.int64)
        inputs = inputs.astype(np.int64)
        found = np.empty(targets.shape, np.float32)
        ones = np.ones(self.classes, np.float32)
        for at in range(0, len(inputs), 256):  # arrays of this size stay in the processor's cache
            part = slice(at, at + 256)
            keys = np.ascontiguousarray(key.take(seen[part], 0).transpose(0, 2, 1))
            weights = query.take(inputs[part], 0) @ keys
            np.exp(weights, out=weights)
            weights *= mask
            hidden = (weights @ value.take(seen[part], 0)).reshape(-1, self.width + 1)
            hidden = hidden[:, :-1] / hidden[:, -1:]
            hidden += self.p["self"].take(inputs[part].ravel(), 0)
            logits = hidden @ self.p["out"]
            logits += self.p["bias"]
            wanted = targets[part].ravel()
            chosen = logits[np.arange(len(wanted)), self.class_of[wanted]] + self.inside[wanted]
            np.minimum(logits, 80, out=logits)
            found[part] = (chosen - np.log(np.exp(logits, out=logits) @ ones)).reshape(-1, BLOCK)
        return found[targets >= 0]


class WordScorer:
    """Scores whole texts; holds the model and the frequent words' counts."""

    def __init__(self, model: AttentionModel, vocabulary: Vocabulary, counts: np.ndarray, total: int, distinct: int, ends: int):
        self.model, self.vocabulary = model, vocabulary
        counts = np.append(counts, [ends, 0])  # of the frequent words, of ends and of what is joined later
        self.share = counts / max(1, total)
        self.elsewhere = np.maximum(counts - 1, 0) / max(1, total)
        self.base = np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1)))
        self.base[-1] = 0

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]], list[np.ndarray]]:
        """Per text, of its frequent words and end: the base score, the score under each of MIXES, and the
        same as if the text were not part of the counts; then its other words and their log
        probabilities by subwords."""
        at, first, stream, names = self.vocabulary.read(texts)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        logs = self.model.log_probabilities(np.split(stream, first[starts[1:]]))
        logs = np.maximum(np.add.reduceat(logs, first), -600.0, dtype=np.float64)
        other = at > self.vocabulary.size
        at = np.minimum(at, self.vocabulary.size + 1)
        chance = np.exp(logs)
        found = np.empty((2, len(MIXES), len(texts)))
        for row, share in zip(found, (self.share[at], self.elsewhere[at])):
            for i, mix in enumerate(MIXES):
                mixed = np.log(mix * share + (1 - mix) * chance)
                mixed[other] = 0
                row[i] = np.add.reduceat(mixed, starts)
        cuts = np.cumsum(np.add.reduceat(other.astype(np.int64), starts)).tolist()
        return (np.add.reduceat(self.base[at], starts), found[0].T / np.log(10), found[1].T / np.log(10),
                [names[a:b] for a, b in zip([0, *cuts], cuts)], np.split(logs[other], cuts[:-1]))


def _slices(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for t in texts:
        part.append(words_of(t))
        size += len(t or "")
        if size > SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_words(docs: DataFrame) -> DataFrame:
    """word, n over all texts. Each batch is counted before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pc.ascii_split_whitespace(pc.ascii_lower(b["text"])).flatten().value_counts()
            words, n = found.flatten()
            yield pa.record_batch([words.cast(pa.binary()), n], names=["word", "n"]).filter(pc.not_equal(words, ""))

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words with the highest counts, `most` at the most, without a sort: ties at the
    edge are left out together."""
    least, room = 1, most
    for r in counts.filter("n > 1").groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if r["count"] > room:
            least = r["n"] + 1
            break
        room -= r["count"]
        least = r["n"]
    return counts.filter((F.col("n") >= least) & (F.col("n") > 1))


def _count_subwords(counts: DataFrame, ends: int, path: str) -> np.ndarray:
    """How often the corpus has each subword, from the counts of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(path)
        for b in batches:
            ids, sizes = subwords.flat(b["word"].to_pylist())
            n = np.bincount(ids, np.repeat(b["n"].to_numpy(), sizes))
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array(at), pa.array(n[at].astype(np.int64))], names=["id", "n"])

    found = counts.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    end = subwords_of(path).end
    out = np.zeros(end + 1)
    out[found["id"].to_numpy()] = found["n"].to_numpy()
    out[end] = ends
    return out


def _dealt(texts: DataFrame) -> DataFrame:
    """The texts, spread over as many tasks as their size asks for."""
    return texts.repartition(1 + (texts.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)


def _streams(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[list[np.ndarray]]:
    """The texts' subwords in slices of bounded size."""
    part, size = [], 0
    for b in batches:
        for x, n in zip(b["subwords"], b["size"].to_pylist()):
            part.append(np.frombuffer(x.as_buffer(), kind))
            size += n
            if size > SLICE_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def fit_attention(texts: DataFrame, counts: np.ndarray, path: str, rate: float = 0.02, vocabulary: Vocabulary | None = None) -> AttentionModel:
    """Trains on all of texts(slice, text), one slice a round; there are ROUNDS slices. The parameters of a term are averaged over
    the tasks by how often each has met it; those that no task has met stay."""
    spark = texts.sparkSession
    model = AttentionModel(counts, len(counts) - 1)
    term, terms = model.term, model.terms
    known, kind = spark.sparkContext.broadcast(vocabulary or Vocabulary(path, [])), np.min_scalar_type(len(counts) - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in _slices(b["text"].to_pylist()):
                words, first, stream, _ = known.value.read(part)
                ends = first[np.flatnonzero(words == known.value.size)[:-1]] + 1
                yield pa.record_batch([b["slice"].slice(at, len(part)), b["size"].slice(at, len(part)),
                                       pa.array([x.tobytes() for x in np.split(stream.astype(kind), ends)], pa.binary())],
                                      names=["slice", "size", "subwords"])
                at += len(part)

    # Each text is cut into subwords once, for what follows here and for all rounds.
    texts = saved(texts.select(F.col("slice").cast("int"), F.octet_length("text").cast("long").alias("size"), "text")
                  .mapInArrow(read, "slice int, size long, subwords binary"), "subwords")

    def successions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(terms * terms, np.int64)
        for part in _streams(batches, kind):
            stream = term[np.concatenate(part)].astype(np.int64)
            n += np.bincount(stream[1:] * terms + stream[:-1], minlength=len(n))
        pairs = np.flatnonzero(n)
        yield pa.record_batch([pa.array(pairs), pa.array(n[pairs])], names=["pair", "n"])

    found = (texts.select("size", "subwords").mapInArrow(successions, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())  # at most terms ** 2 rows
    follows = np.zeros(terms * terms, np.float32)
    follows[found["pair"].to_numpy()] = found["n"].to_numpy()
    model.classify(follows.reshape(terms, terms))

    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(start.value)
            weights = own.learn(_streams(batches, kind), rate * 0.5 ** turn)
            at = np.flatnonzero(weights)
            yield pa.record_batch([pa.array(at), pa.array(weights[at]), pa.array(own.flat()[at].astype(np.float64))],
                                  names=["at", "weight", "value"])

        learnt = (_dealt(texts.filter(F.col("slice") == turn).select("size", "subwords"))
                  .mapInArrow(learn, "at long, weight double, value double").groupBy("at")
                  .agg((F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("value")).toArrow())
        model.replace(learnt["at"].to_numpy(), learnt["value"].to_numpy())
    return model


def _likeliest(listed: DataFrame, others: DataFrame, total: int) -> int:
    """The place in MIXES of the weight of word frequencies beside subwords under which all training texts are likeliest. Each
    word is judged by how often the corpus has it elsewhere, since new texts are not part of the counts."""
    share = F.greatest(F.lit(0), F.col("n") - 1) / F.lit(max(1, total))
    found = [listed.agg(*[F.sum(F.col("left_out")[i]) for i in range(len(MIXES))]).first(),
             others.agg(*[F.sum(F.log10(mix * share + (1 - mix) * F.exp("log"))) for mix in MIXES]).first()]
    return int(np.argmax(np.sum([[x or 0.0 for x in row] for row in found], axis=0)))


def score_texts(docs: DataFrame, learn: Column, tokenizer_dir: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for docs(doc_id, text).

    Words and one end for each text are its tokens. `learn`, a condition on doc_id, names the
    documents that everything is learnt from: word counts, the attention layer and the weight of
    word frequencies beside it. base_score is the smoothed word-frequency log10 probability, score the model's.
    NULL and empty texts have the end alone; repeated rows count and are scored each; an
    empty or untrained corpus leaves uniform probabilities.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    known = docs.filter("learnt")
    counts = saved(count_words(known), "word-counts")
    ends = known.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = saved(_frequent(counts, FREQUENT_WORDS), "frequent-words").toArrow().sort_by([("n", "descending"), ("word", "ascending")])

    path = os.path.join(tokenizer_dir, RANKS)
    vocabulary = Vocabulary(path, frequent["word"].to_pylist())
    texts = known.filter("text is not null").select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).alias("slice"), "text")
    model = fit_attention(texts, _count_subwords(counts, ends, path), path, vocabulary=vocabulary)
    scorer = docs.sparkSession.sparkContext.broadcast(
        WordScorer(model, vocabulary, frequent["n"].to_numpy().astype(float), total, distinct, ends))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in _slices(b["text"].to_pylist()):
                base, listed, left_out, others, logs = scorer.value.score(part)
                yield pa.record_batch(
                    [b["doc_id"].slice(at, len(part)), b["learnt"].slice(at, len(part)), pa.array([len(t) + 1 for t in part], pa.int64()),
                     pa.array(base), pa.array(list(listed), pa.list_(pa.float64())), pa.array(list(left_out), pa.list_(pa.float64())),
                     pa.array(others, pa.list_(pa.binary())), pa.array(logs, pa.list_(pa.float64()))],
                    names=["doc_id", "learnt", "n_tokens", "frequent_score", "listed", "left_out", "others", "logs"])
                at += len(part)

    scored = saved(docs.mapInArrow(run, "doc_id long, learnt boolean, n_tokens long, frequent_score double, listed array<double>, "
                                   "left_out array<double>, others array<binary>, logs array<double>")
                   .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    other = saved(scored.select("row", "learnt", F.explode(F.arrays_zip("others", "logs")).alias("o"))
                  .select("row", "learnt", F.col("o.others").alias("word"), F.col("o.logs").alias("log"))
                  .join(counts, "word", "left").drop("word"), "other-words")
    chosen = _likeliest(scored.filter("learnt"), other.filter("learnt"), total)
    mix, count = MIXES[chosen], F.coalesce("n", F.lit(0))
    sums = other.groupBy("row").agg(
        F.count("n").alias("found"), F.sum(F.log10((count + 0.1) / F.lit(total + 0.1 * (distinct + 1)))).alias("rest"),
        F.sum(F.log10(F.lit(mix) * count / F.lit(max(1, total)) + F.lit(1 - mix) * F.exp("log"))).alias("rest_score"))
    end_known = F.lit(int(ends > 0))
    return (scored.join(sums, "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_tokens") - 1 - F.size("others") + F.coalesce("found", F.lit(0)) + end_known).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("frequent_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
                    (F.col("listed")[chosen] + F.coalesce("rest_score", F.lit(0.0))).alias("score")))


def run_text_scores(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them. The tokenizer files are
    sought in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(read_table(spark, root, "documents"), ~held_out, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
