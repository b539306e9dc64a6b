"""Language prediction: held-out accuracy, the automaton and the greedy parse."""

from __future__ import annotations

import os
import random

import numpy as np

from ledgerframe.llm import language


def test_held_out_accuracy(spark, sf_mid):
    got = language.run_language_predictions(spark, sf_mid).toPandas()
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang").toPandas()
    both = got.merge(docs, on="doc_id")
    assert len(both) == len(docs)
    test = both[both.held_out]
    assert (test.lang_pred == test.lang).mean() > 0.97
    assert both.score.between(0, 1).all()


def test_greedy_parse_equals_substring_search():
    rng = random.Random(2)
    sample = [rng.randrange(1, 4) for _ in range(300)]
    table = language.parsing_table(language.suffix_automaton(sample, 5))
    as_text = "".join(map(str, sample))
    texts = [[rng.randrange(0, 5) for _ in range(rng.randrange(1, 60))] for _ in range(80)]
    texts.sort(key=lambda t: -len(t))
    grid = np.zeros((len(texts[0]), len(texts)), dtype=np.uint8)
    for k, text in enumerate(texts):
        grid[:len(text), k] = text
    got = language.phrase_counts(grid, np.array([len(t) for t in texts]), table, 5)
    for text, count in zip(texts, got):
        phrases, at = 0, 0
        digits = "".join(map(str, text))
        while at < len(digits):
            end = at + 1
            while end < len(digits) and digits[at:end + 1] in as_text:
                end += 1
            phrases, at = phrases + 1, end
        assert count == phrases


def test_languages_with_many_letters(spark):
    rng = random.Random(4)
    scripts = {f"few{k}": [chr(0x430 + 12 * k + i) for i in range(12)] for k in range(2)}
    scripts |= {f"many{k}": [chr(0x4E00 + 1500 * k + i) for i in range(1500)] for k in range(2)}  # made up for the test
    words = {name: ["".join(rng.choices(letters, k=3)) for _ in range(600)] for name, letters in scripts.items()}
    rows = [(i, " ".join(rng.choices(words[name], k=60)), name) for i, name in enumerate(list(scripts) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 160"), "doc_id", "text", "lang")
    got = language.identify(docs.where("doc_id >= 160"), "text", model).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got)


def test_odd_texts_and_clashing_columns(spark):
    rows = [(i, " ".join(["the cat and the dog ran to the house"] * 4), "en", 1) for i in range(8)]
    rows += [(i, " ".join(["der hund und die katze gehen in das haus"] * 4), "de", 1) for i in range(8, 16)]
    rows += [(20, None, "en", 1), (21, "12 %", "en", 1), (22, "", None, 1), (None, "THE HOUSE" * 9000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.learn(docs, "doc_id", "text", "lang")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, "text", model).collect()}
    assert got[3][0] == "en" and got[9][0] == "de" and got[None][0] == "en"
    assert got[20] == got[21] == got[22] == ("und", 0.0)
    nothing = language.learn(docs.where("false"), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language.identify(docs, "text", nothing).collect()} == {"und"}
