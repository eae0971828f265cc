"""Secret scans: fixed credential patterns, and passwords told apart by their guess cost.

The patterns find assignments, access keys and long hexadecimal strings. Values that stand in
a credential context ("login pw is ...") have no fixed form, so each is judged by how many
guesses it would take: the cheapest way to write it as words, dates, repeats, keyboard walks
and brute-force spans, found by dynamic programming. Words are those of the scanned texts
themselves, ranked by how many documents use them, so ordinary prose costs little in any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.texts import encoded, plain_text, with_columns
from courtline.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "password")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: A credential's name, a separator or "is", and the value up to a quote or white space.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_-]?key|auth)["']?"""
                     r"""(?:\x20*(?:=>|:=|[:=])\x20*|\x20is\x20)["']?(?:(?:bearer|basic)\x20)?([^\s"'<>]+)""",
                     re.ASCII | re.IGNORECASE)
SENTENCE_ENDS = ".,;:!?)"  # behind a value these belong to the sentence; they say nothing of its strength
#: Lower-case parts of which every match of the two patterns above holds one.
NAMES = ("pass", "pwd", "secret", "token", "credential", "api", "auth")

#: Words that people put into passwords, commonest first.
COMMON_WORDS = """password qwerty admin welcome login letmein secret monkey dragon master hello freedom
sunshine princess football baseball shadow superman batman trustno iloveyou starwars summer winter spring
autumn change changeme default example test user guest root love pass word access server system office
company internet computer database private public temp demo sample""".split()
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
MAX_UNIT = 8  # characters of the longest unit whose repetition counts as one
#: Look-alikes that stand for letters.
LEET = str.maketrans("@4301$57", "aaeoisst")

#: Words that a guesser tries, and in how many documents a word must stand to be one. Rarer ones would cost
#: about as much as trying all letters.
DICTIONARY_WORDS, LEAST_DOCUMENTS = 200_000, 3
LONGEST_WORD = 24


def word_costs(words: list[str]) -> dict[str, float]:
    """log10 of the guesses for each word: the usual password words first, then `words` in their order."""
    return {w: math.log10(i + 2) for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *words]))}


_COMMON = word_costs([])
_NEIGHBOURS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def guess_cost(value: str, words: dict[str, float] = _COMMON) -> float:
    """log10 of the guesses that the cheapest segmentation of `value` takes; 0 if empty. `words` has
    those for each dictionary word."""
    lower, n = value.lower(), len(value)
    if len(lower) != n:  # a few letters change their length
        lower = value
    plain = lower.translate(LEET)
    best = [0.0] + [math.inf] * n
    walk = 0  # end of the keyboard walk that covers the current place
    alike = [0] * (MAX_UNIT + 1)  # by unit length: up to here each character equals the one a unit before
    for i, c in enumerate(value):
        cost = best[i]

        def reach(end: int, more: float) -> None:
            best[end] = min(best[end], cost + more)

        reach(i + 1, _character_cost(c))
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = words.get(plain[i:end])
            if rank is not None:
                reach(end, rank + 0.3 * (value[i:end] != plain[i:end]))
        if c.isdigit() and (m := DATE.match(value, i)):
            reach(m.end(), math.log10(365 * 100))
        if walk <= i + 1:
            walk = i + 1
            while walk < n and lower[walk - 1:walk + 1] in _NEIGHBOURS:
                walk += 1
        if walk - i >= 3:
            reach(walk, math.log10(4 * 47 * (walk - i)))
        for unit in range(1, min(MAX_UNIT, (n - i) // 2) + 1):
            if alike[unit] < i + unit:
                end = i + unit
                while end < n and value[end] == value[end - unit]:
                    end += 1
                alike[unit] = end
            times = (alike[unit] - i) // unit
            if times >= 2:  # the shortest unit is the cheapest
                if times * unit >= 3:
                    reach(i + times * unit, sum(map(_character_cost, value[i:i + unit])) + math.log10(times))
                break
    return best[n]


def find_secrets(text: str | None, min_cost: float = 10.0, words: dict[str, float] = _COMMON) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by kind. Matches of one kind do not overlap."""
    found: list[tuple[int, int, int]] = []
    if not text:
        return []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1].rstrip(SENTENCE_ENDS), words) >= min_cost]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"0" * 24 in encoded(text).translate(_HEX_DIGITS):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


#: Turns lower-case hexadecimal digits into 0 and all else into 1, to spot long runs quickly.
_HEX_DIGITS = bytes(48 if chr(c) in "0123456789abcdef" else 49 for c in range(256))

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                  T.StructField("kind", T.StringType())]))


def dictionary(docs: DataFrame) -> list[str]:
    """The words of letters that most of docs(text) use, most used first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts: Counter[bytes] = Counter()
            for text in b["text"].to_pylist():
                counts.update(w for w in set(plain_text(text).split()) if 3 <= len(w) <= LONGEST_WORD and w.isalpha())
            yield pa.record_batch([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    used = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in used.filter(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]


def scan_secrets(docs: DataFrame, min_cost: float = 10.0) -> DataFrame:
    """docs with `secrets`, an array of (start, end, kind) found in the whole `text`.

    `password` spans are values in a credential context that take 10**min_cost guesses or
    more; they may lie inside an `assign` span, which also covers the name. NULL and empty
    texts hold none; a column named secrets is replaced.
    """
    words = word_costs(dictionary(docs))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t, min_cost, words)]
                    for t in batch["text"].to_pylist()]
            yield with_columns(batch, secrets=pa.array(rows, kind))

    docs = docs.drop("secrets")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("secrets", SPANS)]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "password")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
