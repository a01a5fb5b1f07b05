"""Quality rules, toxicity, languages and page texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from knotwork.llm import html_text, language_id, queries, quality_rules, toxicity

ODD = [None, "", " \t\n", "one", "a b " * 40, "x\n\nx\n x\nx", "é# ü$ |<>" * 9, " ".join(map(str, range(500))),
       " ".join(map(str, range(30))) + "\n" + " ".join(map(str, range(5, 40)))]


def plain_measures(text: str | None) -> tuple:
    text, seen, repeated, repeats, places = text or "", set(), 0, set(), {}
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    for starts in places.values():
        if len(starts) > 1:
            repeats.update(s + k for s in starts for k in range(8))
    failed = len(words) < 20 or 100 * len(repeats) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(repeats), failed


def test_measures_equal_plain_counting(spark, sf0001):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "n_words long, text string, quality string")
    for row in quality_rules.judge(df).collect():
        q = row["quality"]
        found = q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]
        assert found == plain_measures(row["text"]), row["text"]
        assert not (q["kept"] and q["base_failed"])


def test_rules_compile_to_one_native_projection(spark, sf0001):
    kept = quality_rules.judge(spark.read.parquet(f"{sf0001}/documents.parquet")).where("quality.kept").select("doc_id")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Window", plan)


def test_toxic_words_are_learned_with_their_forms(spark, sf001):
    found = queries.toxicity_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.9
    assert found["score"].between(0, 1).all()


def test_toxicity_of_odd_rows(spark):
    # Made up for the test.
    texts = ["you utter fool"] * 30 + ["a fine day"] * 30 + [None, ""]
    model = toxicity.fit(texts, np.array([1] * 30 + [0] * 30 + [0, 0]), smoothing=1)
    df = spark.createDataFrame([("fool!", 1), ("fools", 1), ("day", 0), (None, 0), ("", 0), ("é" * 9999, 0)], "text string, score int")
    scores = [r["score"] for r in toxicity.score(df, model).collect()]
    assert min(scores[:2]) > max(scores[2:]) and scores[3] == scores[4]
    assert toxicity.score(df.limit(0), model).count() == 0
    same = toxicity.fit(["a", "b"], np.array([0, 0]))
    assert same.bias < 0 and not same.weights.any()


def test_training_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert not toxicity.train(documents, labels).weights.any()


def test_network_slopes():
    model = language_id.LanguageModel(["a", "b", "c"], units=4)
    data, target = np.random.default_rng(0).integers(0, 256, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    slopes = model.step(data, target)
    for weight, slope in zip(model.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for change in (0.02, -0.04):
            weight[at] += change
            loss.append(-np.log(model.positions(data)[0][:, np.arange(5), target]).mean())
        weight[at] += 0.02
        assert (loss[0] - loss[1]) / 0.04 == pytest.approx(slope[at], rel=0.02, abs=1e-4)


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out").toPandas()
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


def test_languages_of_odd_rows(spark):
    model = language_id.fit(["the cat and the hat"] * 5, ["en"] * 5)
    df = spark.createDataFrame([(None, 1), ("", 1), ("12 !?", 1), ("the", 1)], "text string, score int")
    assert [tuple(r)[1:] for r in language_id.predict(df, model).collect()] == [("und", 0.0)] * 3 + [("en", 1.0)]
    none = language_id.train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert language_id.predict(df, none).where("lang_pred = 'und'").count() == 4


ARTICLE = "<p>A first paragraph, long enough to count, with commas.</p><p>And a <b>se</b>cond&nbsp;one &amp; more of it,<br>here.</p>"
ARTICLE_TEXT = "A first paragraph, long enough to count, with commas. And a second one & more of it, here."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("only text", "only text"), ("<p>a<p>b", "a b"),
    (f"<nav><a>Menu</a></nav><article><h1>Title</h1>{ARTICLE}</article><footer>Foot</footer>", f"Title {ARTICLE_TEXT}"),
    (f"<div id=main-text>{ARTICLE}</div><div class='user-comments'><p>I liked this, really, a lot, thank you very much.</p></div>", ARTICLE_TEXT),
    (f"<script>var a='</p><p>no, no, no, no, no, no, no, no';</script><!-- no --><div>{ARTICLE}", ARTICLE_TEXT),
    (f"<div><ul><li><a>one long link, to somewhere else, far away</a></ul></div><div>{ARTICLE}</div>", ARTICLE_TEXT),
    (f"<div><h1>Title</h1><p>A lead of some length, without links.</p><div>{ARTICLE * 3}</div><h3>More</h3><p><a>Another page, that is only linked</a></p></div>",
     " ".join(["Title A lead of some length, without links."] + [ARTICLE_TEXT] * 3)),
    (f"<div>{ARTICLE}</div><div>“So it <i>ended</i>.”</div><div>Next page</div>", f"{ARTICLE_TEXT} “So it ended.”"),
    (f"<main><h1>Title</h1><article>{ARTICLE}</article></main>", f"Title {ARTICLE_TEXT}"),
    (f"<main><header><h1>Title</h1></header><article>{ARTICLE}</article></main>", f"Title {ARTICLE_TEXT}"),
    (f"<div class='layout has-sidebar'><article>{ARTICLE}</article><div class=sidebar>A word about us, and what we do here.</div></div>", ARTICLE_TEXT),
    (f"<div class='layout has-sidebar'><main><h1>Title</h1>{ARTICLE}</main></div>", f"Title {ARTICLE_TEXT}"),
    (f"<div id=content-with-sidebar>{ARTICLE}</div><div class=ad>Buy two of these, and get one for free.</div>", ARTICLE_TEXT),
    (f"<main><div class=no-banner><article>{ARTICLE}</article></div></main>", ARTICLE_TEXT),
    (f"<article>{ARTICLE}</article><div class=comments>{'<article><p>I liked this, really, a lot, thank you.</p></article>' * 9}</div>", ARTICLE_TEXT),
    (f"<div>{ARTICLE}</div><div class=comments>{'<p>I liked this, really, a lot, thank you very much.</p>' * 9}</div>", ARTICLE_TEXT),
    ("<div class=has-sidebar>" * 5000 + "deep", "deep"),
    ("<div>" * 5000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_extract_replaces_its_output(spark):
    df = spark.createDataFrame([(1, f"<body>{ARTICLE}", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [r["text"] for r in html_text.extract(df).orderBy("page_id").collect()] == [ARTICLE_TEXT, ""]


def test_an_unclosed_comment_takes_the_rest_of_the_page():
    page = "<article><p>" + "One long line of running text, as articles have. " * 4 + "</p>{}</article>"
    whole = html_text.main_text(page.format(""))
    assert whole and html_text.main_text(page.format("<!-- open <p>never shown")) == whole
    assert html_text.main_text(page.format("<script>a = '<!--'</script><!-- closed -->")) == whole


def test_number_signs_are_no_letters():
    assert language_id.words_of("½ ² ①") == [] and language_id.words_of("a½b Été 3") == ["a", "b", "été"]
