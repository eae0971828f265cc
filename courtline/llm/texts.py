"""What the corpus operators share: words, shared-folder tables and n-gram hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.tables import Scratch, output_path

#: A word is a run of anything but space and the control characters tab to carriage return;
#: `bytes.split()` cuts at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


_open: list[Scratch] = []


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end what `saved` writes inside the `with` block, but for tables that last."""
    with Scratch(spark) as scratch:
        _open.append(scratch)
        try:
            yield
        finally:
            _open.remove(scratch)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """`df` written to a new table in the session's shared folder and read back: later
    steps read files that outlive a lost executor, and the planner knows their size."""
    name = f"{name}-{uuid.uuid4().hex}"
    if _open and not lasting:
        return _open[-1].save(df, name)
    path = output_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame) -> str:
    """A column name that `df` does not use, for helper columns beside those of a caller."""
    name = "_"
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return name


#: Rows of a few numbers each, or numbers in arrays, that may go to every task: some 20 MB.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, numbers: Column | None = None) -> DataFrame:
    """Marks a saved, narrow table for broadcast after counting it, so that a join with
    whole texts need not shuffle them; a larger table stays as it is. Where rows hold
    arrays, `numbers` is the length of a row's."""
    size = df.agg(F.count("*") if numbers is None else F.sum(numbers + 1)).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's and its inverse's powers 0..n modulo 2**64, grown as texts ask for it."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit finaliser: spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class WordHashes:
    """Polynomial hashes of any run of a text's words, in time independent of its length."""

    def __init__(self, words: list[bytes]):
        line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.n = len(words)
        if not self.n:
            return
        powers, self._inverse = _power_tables(len(line))
        self._sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum(line.astype(np.uint64) * powers[:len(line)], out=self._sums[1:])
        self._ends = np.flatnonzero(line == 32) + 1
        self._starts = np.concatenate(([0], self._ends[:-1]))

    def ngrams(self, n: int) -> np.ndarray:
        """One hash for each run of `n` consecutive words, in order; empty if fewer."""
        if self.n < n or not self.n:
            return np.zeros(0, np.uint64)
        first, last = self._starts[:self.n - n + 1], self._ends[n - 1:]
        return mixed((self._sums[last] - self._sums[first]) * self._inverse[first])


#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))


def plain_text(text: str | None) -> bytes:
    """UTF-8 text of the same length with only lower-case letters, digits and spaces in its
    ASCII part; `split()` gives its words."""
    return encoded(text).translate(_PLAIN)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with columns added, or replaced in place where the name is taken."""
    out = dict(zip(batch.schema.names, batch.columns)) | columns
    return pa.RecordBatch.from_arrays(list(out.values()), names=list(out))
