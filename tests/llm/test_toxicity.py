"""Terms that matter only in pairs."""

import random

import numpy as np

from courtline.llm.toxicity import FactorizationMachine, hashed_terms


def test_a_label_that_needs_exactly_one_of_two_terms_is_learnt():
    rng = random.Random(4)
    docs, labels = [], []
    for _ in range(4000):  # made up: neither term tells anything alone
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices([f"w{k}" for k in range(300)], k=30) + ["vex"] * first + ["group"] * second
        docs.append(np.array(hashed_terms(" ".join(words))))
        labels.append(float(first != second))
    model = FactorizationMachine().fit(docs[:3000], np.array(labels[:3000]))
    assert set(hashed_terms("vex group")) <= set(model.index)
    right = (model.predict([d.tolist() for d in docs[3000:]]) >= 0.5) == np.array(labels[3000:], bool)
    assert right.mean() > 0.9
