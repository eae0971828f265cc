"""Word counts behind the scores."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import attention_lm


def test_scores_use_the_counts_of_all_words(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices([f"word{k}" for k in range(400)], k=rng.randint(0, 60)))) for i in range(60)] + [(90, None), (91, "unseen")]
    table = spark.createDataFrame(docs, "doc_id long, text string")

    def scores():
        found = attention_lm.score_texts(table, F.col("doc_id") < 90, os.environ["TOKENIZER_DIR"]).collect()
        return {r.doc_id: (r.n_known, r.base_score, r.score) for r in found}

    every = scores()
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 20)
    for doc, few in scores().items():
        assert few == pytest.approx(every[doc], rel=1e-5)


def test_training_text_grows_with_the_corpus_and_helps(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], attention_lm.RANKS)
    subwords = attention_lm.Subwords(path)
    cycle = [f"{a} {b}" for a, b in zip("red green blue white black".split(), "one two three four five".split())]
    texts = [" ".join(cycle[(i + k) % 5] for k in range(60)) for i in range(400)]  # made up: every word foretells the next
    streams = [np.append(subwords.flat(attention_lm.words_of(t))[0], subwords.end) for t in texts]
    counts = np.bincount(np.concatenate(streams), minlength=subwords.end + 1)
    table = spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], "slice int, text string")
    monkeypatch.setattr(attention_lm, "TASK_BYTES", 20_000)  # several tasks in each round
    mean = lambda sample: attention_lm.fit_attention(sample, counts, path).log_probabilities(streams[:20]).mean()
    assert mean(table) > -0.5 > -2 > mean(table.limit(0))


def test_every_training_text_is_learnt_from_once(spark, monkeypatch):
    seen = []
    fit = attention_lm.fit_attention

    def counted(texts, *args, **more):
        seen.append(texts.filter(F.col("slice").between(0, attention_lm.ROUNDS - 1)).count())
        return fit(texts, *args, **more)

    monkeypatch.setattr(attention_lm, "fit_attention", counted)
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(200)], "doc_id long, text string")
    attention_lm.score_texts(docs, F.col("doc_id") >= 20, os.environ["TOKENIZER_DIR"])
    assert seen == [180]


class NotedVocabulary(attention_lm.Vocabulary):
    """Notes each text that is cut into subwords in the file `log`."""

    def read(self, texts):
        with open(self.log, "a") as f:
            f.write("x" * len(texts))
        return super().read(texts)


def test_training_cuts_each_text_into_subwords_once(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], attention_lm.RANKS)
    vocabulary = NotedVocabulary(path, [])
    vocabulary.log = str(tmp_path / "log")
    table = spark.createDataFrame([(i % 3, f"text number {i}") for i in range(50)], "slice int, text string")
    attention_lm.fit_attention(table, np.ones(attention_lm.subwords_of(path).end + 1), path, vocabulary=vocabulary)
    assert len((tmp_path / "log").read_text()) == 50


def test_subwords_do_not_depend_on_the_words_beside():
    subwords = attention_lm.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], attention_lm.RANKS))
    # Made up: white space beyond ASCII at the edges of words, marks, digits and bytes that are no UTF-8.
    words = [w.encode() for w in ["it's", "\u00a0a\u00a0", "\u3000", "\u00a0b", "\x1c", "\x1cq\x1f", "é", "12a", "!!"]] + [b"\xff\xe2", b"\x82z"]
    for some in (words, words[:1] + words[6:], words[::-1], []):
        ids, sizes = subwords.flat(some)
        alone = [subwords.flat([w])[0].tolist() for w in some]
        assert sizes.tolist() == [len(x) for x in alone] and ids.tolist() == [i for x in alone for i in x]


def test_words_are_counted_in_lower_case_between_ascii_white_space(spark):
    table = spark.createDataFrame([(" A b\t\x0ba \n",), ("É\u00a0x a",), ("",), (None,), (" ",)], "text string")
    assert {bytes(r.word).decode(): r.n for r in attention_lm.count_words(table).collect()} == {"a": 3, "b": 1, "É\u00a0x": 1}
