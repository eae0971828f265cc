"""Licence texts and notices in documents, by matching marked-up templates.

A template is a licence's wording with the markup that SPDX uses for it: text between
`<<beginOptional>>` and `<<endOptional>>` may be missing, and `<<var;name="x";match="...">>` stands
for words that each user fills in. It compiles into an automaton over words. A text
holds the licence where the automaton accepts: all mandatory words are there, in order, and
nothing else is but optional and replaceable parts. Case, punctuation and white space don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.license_texts import NOTICES, PHRASES
from courtline.llm.texts import plain_text
from courtline.sources.tables import read_table

LONGEST_REGION = 100  # words that a replaceable region takes unless its markup names a limit

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;(.*?))?>>", re.S)
_MATCH = re.compile(r'match="(.*?)"', re.S)
_LIMIT = re.compile(r"\{\d*,(\d+)\}")


class TemplateAutomaton:
    """Steps that a text's words take one by one.

    ("word", w) takes the word w, or any word if w is None; ("words", n) takes up to n of any;
    ("skip", to) leaves an optional part out. Past the last step the text is accepted.
    """

    def __init__(self, template: str):
        self.steps: list[tuple[str, bytes | int | None]] = []
        opened: list[int] = []
        at = 0
        for mark in _MARKUP.finditer(template):
            self._words(template[at:mark.start()])
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.steps))
                self.steps.append(("skip", None))
            elif mark[1] == "endOptional":
                if not opened:
                    raise ValueError("a template ends an optional part that it does not begin")
                self.steps[opened.pop()] = ("skip", len(self.steps))
            else:
                self._region(mark[2] or "")
        if opened:
            raise ValueError("a template begins an optional part that it does not end")
        self._words(template[at:])
        self.opening = []  # the mandatory words it begins with, by which places are found
        for kind, word in self.steps:
            if kind != "word" or word is None:
                break
            self.opening.append(word)
        if not self.opening:
            raise ValueError("a template must begin with mandatory words")

    def _words(self, text: str) -> None:
        self.steps += [("word", w) for w in plain_text(text).split()]

    def _region(self, attributes: str) -> None:
        match = _MATCH.search(attributes)
        pattern = match[1] if match else ".+"
        limit = _LIMIT.search(pattern)
        most = int(limit[1]) if limit else LONGEST_REGION
        if not re.fullmatch(pattern, ""):
            self.steps.append(("word", None))
            most -= 1
        self.steps.append(("words", most))

    def _enter(self, places: dict[int, int], at: int, left: int | None = None) -> None:
        """Adds a step, and those that follow it without a word; `left` words may still fill it."""
        kind, value = self.steps[at] if at < len(self.steps) else ("end", 0)
        new = value if left is None and kind == "words" else left or 0
        if places.get(at, -1) >= new:
            return
        places[at] = new
        if kind == "skip":
            self._enter(places, value)
        if kind in ("skip", "words"):
            self._enter(places, at + 1)

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted run of words from `start` ends, if one is accepted."""
        places: dict[int, int] = {}
        self._enter(places, 0)
        accepted = None
        for i in range(start, len(words) + 1):
            if len(self.steps) in places:
                accepted = i
            if i == len(words):
                break
            following: dict[int, int] = {}
            for at, left in places.items():
                kind, value = self.steps[at] if at < len(self.steps) else ("end", None)
                if kind == "word" and value in (None, words[i]):
                    self._enter(following, at + 1)
                elif kind == "words" and left:
                    self._enter(following, at, left - 1)
            if not following:
                break
            places = following
        return accepted


def places_of(line: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which the phrase stands in a line of words, each followed by one space."""
    phrase, line = b" " + phrase + b" ", b" " + line
    at, counted, word = line.find(phrase), 0, 0
    while at >= 0:
        word += line.count(b" ", counted, at)
        counted = at
        yield word
        at = line.find(phrase, at + 1)


def license_matches(words: list[bytes], line: bytes, automata: list[tuple[str, TemplateAutomaton]]) -> list[tuple[int, int, str]]:
    """(start, end, label) of accepted runs of words; those of one template do not overlap."""
    found = []
    for label, automaton in automata:
        free = 0
        for start in places_of(line, b" ".join(automaton.opening)):
            end = automaton.end(words, start) if start >= free else None
            if end:
                found.append((start, end, label))
                free = end
    return sorted(found)


def covered(spans: list[tuple[int, int]]) -> int:
    """Words inside any of the spans, which are sorted."""
    total = reached = 0
    for start, end in spans:
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """What licences each row of docs(doc_id, text) names or holds.

    n_base, first_word and last_word count and bound the places of `phrases`, and base_labels are
    theirs; `labels` adds those of the templates in `notices` that accept part of the text, each
    of which is in `matches` with its first word and the one after its last. `score` is the
    share of all words that stand in such a phrase or part: 1 for a bare licence. NULL, empty
    and wordless texts have no places and score 0; repeated rows are scanned each.
    """
    automata = [(label, TemplateAutomaton(text)) for label, text in notices]
    listed = [(phrase.encode(), len(phrase.split()), label) for phrase, label in phrases.items()]
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, matches array<struct<label: string, start: long, end: long>>")
    match = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(text: str | None) -> tuple:
        words = plain_text(text).split()
        line = b" ".join(words) + b" "
        base = sorted((at, at + n, label) for phrase, n, label in listed for at in places_of(line, phrase))
        found = license_matches(words, line, automata)
        names = {label for *_, label in base}
        share = covered(sorted((s, e) for s, e, _ in base + found)) / max(1, len(words))
        return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None, ",".join(sorted(names)),
                ",".join(sorted(names | {label for *_, label in found})), share,
                [{"label": label, "start": s, "end": e} for s, e, label in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), match]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
        for b in batches:
            columns = list(zip(*map(scan, b["text"].to_pylist()))) or [()] * len(names)
            yield pa.record_batch([b["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
