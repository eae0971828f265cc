"""Boilerplate lines on pages that consist mostly of them."""

from courtline.llm.line_spread import drop_widespread_lines


def test_pages_with_little_text_of_their_own_are_cleaned(spark):
    shared = "\n".join(f"a long line {i} that every site prints at its foot" for i in range(5))
    docs = [(i, f"own {i}\n{shared}", f"s{i}") for i in range(12)] + [(20, f"{shared}\n ", "s1")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_widespread_lines(table).collect()}
    assert all(got[i] == (f"own {i}", 6, 5) for i in range(12))
    assert got[20] == (f"{shared}\n ", 6, 0)  # nothing but shared lines: a copy
