"""Passwords beside ordinary prose. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from courtline.llm.password_cost import run_secret_scan, scan_secrets

PROSE = ["Good communication is mandatory for authentication.", "Is communication or authentication mandatory?",
         "We value communication; authentication stays mandatory."]
SENTENCES = ["The secret is communication.", "a password is mandatory", "auth: authentication"]
STRONG = ["The secret is xK9#vQ2!mz", "a password is tzqwvkjhxpl.", "auth: Zr8-kkQw-71Lm"]


def test_prose_is_no_password(spark):
    docs = [*enumerate(PROSE + SENTENCES + STRONG), (90, None), (91, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in scan_secrets(table).collect()}
    flagged = {i for i, kinds in got.items() if "password" in kinds}
    assert flagged == set(range(len(PROSE + SENTENCES), len(PROSE + SENTENCES + STRONG)))
    assert scan_secrets(table.limit(0)).count() == 0


def plain_spans(text):
    """The fixed patterns, written out once more."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], s, e) for s, k, e in sorted(found)]


def test_pattern_columns_match_a_plain_search(spark, tmp_path):
    texts = ["é token = 'abcdef' Secret:abc12 AKIA" + "Z9" * 8 + " " + "0af" * 8, "password=" + "ab" * 13, None, "", "apikey:ABCDEFG api_key:x"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = run_secret_scan(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]] or "")
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for k, *_ in spans) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and set(listed.split(",")) - {""} <= set(r["spans"].split(","))
