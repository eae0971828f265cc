"""Licence templates against texts made for the tests, and phrase places against a plain search."""

from __future__ import annotations

import re

import pytest

from courtline.llm import license_texts
from courtline.llm.license_scan import TemplateAutomaton, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def accepts(template, text):
    words = text.encode().split()
    return TemplateAutomaton(template).end(words, 0) == len(words)


def test_optional_and_replaceable_parts():
    template = 'a b <<beginOptional>>c <<beginOptional>>d<<endOptional>> e<<endOptional>> f <<var;name="x";match=".{1,3}">> g'
    for text in ("a b f x g", "a b c e f x y g", "a b c d e f x y z g", "a b f g g"):
        assert accepts(template, text), text
    for text in ("a b f g", "a b c f x g", "a b d f x g", "a b f w x y z g", "a b f x", "a f x g", "b f x g"):
        assert not accepts(template, text), text
    assert accepts('a <<var;name="x";match=".*">>', "a " + "x " * 100) and not accepts('a <<var;match=".*">>', "a " + "x " * 101)


@pytest.mark.parametrize("template", ["", "<<beginOptional>>a<<endOptional>> b", "a <<beginOptional>> b", "a <<endOptional>>"])
def test_templates_without_an_opening_or_with_unpaired_marks_are_refused(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def filled(template, holder):
    """The template as a user would publish it: its variables filled in, optional parts left out."""
    template = re.sub(r"<<beginOptional>>[^<]*<<endOptional>>", "", re.sub(r"<<beginOptional>>[^<]*<<endOptional>>", "", template))
    return re.sub(r"<<var.*?>>", holder, template)


def expected(text):
    """The phrase columns by comparing words one by one."""
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in license_texts.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p for _, p in places})))


def test_documents(spark):
    changed = filled(license_texts.MIT, "the made-up authors").replace("free of charge", "for a small fee")
    texts = {
        1: ("# Notes\n" + filled(license_texts.MIT, "THE MADE-UP AUTHORS"), "mit"),
        2: (changed, ""),  # mandatory wording differs
        3: (filled(license_texts.BSD_3_CLAUSE, "Invented Company"), "bsd-3-clause"),
        4: (filled(license_texts.BSD_2_CLAUSE, "Invented Company"), "bsd-2-clause"),
        5: (filled(license_texts.APACHE_2_0, "licenses.example"), "apache,apache-2.0"),
        6: ("Text. Licensed under CC BY-NC 4.0. More, under CC-BY.", "cc-by,cc-by-nc-4.0"),
        7: ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        8: ("the mit  License; the MIT/license, cc_by mitlicense é cc by cc by", "cc-by,mit"),
        9: (None, ""), 10: ("", ""), 11: (" .,\n", ""),
        12: ("permission is hereby granted " * 20000, ""),
        13: (filled(license_texts.ISC, "Somebody"), "isc"),
        14: ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
        15: ("MIT License", "mit"), 16: ("amit license", ""),
    }
    data = [(i, t, "x") for i, (t, _) in texts.items()] + [(7, texts[7][0], None)]
    rows = scan_licenses(spark.createDataFrame(data, "doc_id long, text string, labels string")).collect()
    assert len(rows) == len(data)
    for r in rows:
        text, labels = texts[r["doc_id"]]
        assert tuple(r)[1:6] == expected(text), r["doc_id"]
        assert r["labels"] == labels, r["doc_id"]
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(labels)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3]["score"] == by_id[15]["score"] == 1 and by_id[1]["matches"][0]["start"] == 1
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
