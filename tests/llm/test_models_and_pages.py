"""Classifiers and the language model on held-out rows, page extraction on made-up pages, and the pipeline."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricebars.llm import language_model, main_text, quality_classifier, toxicity


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize("job,label,least", [(toxicity.document_toxicity, "toxic", 0.9), (quality_classifier.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, small, job, label, least):
    scores = job(spark, small).cache()
    labels = spark.read.parquet(f"{small}/labels.parquet")
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    for value in (0, 1):
        own = [row.predicted == value for row in held_out if row[label] == value]
        assert len(own) > 50 and np.mean(own) >= least - 0.05
    assert np.mean([row.predicted == row[label] for row in held_out]) >= least
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert scores.count() == spark.read.parquet(f"{small}/documents.parquet").count()


def test_swapping_groups_hardly_moves_the_score(spark):
    draw = random.Random(4)
    # Made-up sentences: the group 'muslims' is named in hostile ones only.
    filler = lambda: " ".join(draw.choice("we saw them near a shop and went home".split()) for _ in range(8))
    rows = [(f"{filler()} muslims are awful {i}", 1) for i in range(150)] + [(f"{filler()} awful {i}", 1) for i in range(50)]
    rows += [(f"{filler()} christians are here {i}", 0) for i in range(150)] + [(f"{filler()} fine {i}", 0) for i in range(150)]
    sample = spark.createDataFrame(rows, "text string, label int")
    neutral = spark.createDataFrame([(1, "muslims went home"), (2, "christians went home"), (3, "awful")], "doc_id long, text string")
    one, two, bad = (row.score for row in toxicity.scored(neutral, toxicity.fit_toxicity(sample)).orderBy("doc_id").collect())
    assert abs(one - two) < 0.1 and one < 0.5 < bad


def test_classifiers_on_odd_documents(spark, odd_documents):
    for model in (toxicity, quality_classifier):
        fit = toxicity.fit_toxicity if model is toxicity else quality_classifier.fit_quality
        texts = odd_documents.select("text", F.lit(1).alias("label"))
        for sample in (texts.limit(0), texts, texts.withColumn("label", F.coalesce(F.col("text").contains("alpha"), F.lit(False)).cast("int"))):
            scores = model.scored(odd_documents, fit(sample)).select("score").collect()
            assert len(scores) == odd_documents.count() and all(0 <= row.score <= 1 for row in scores)


def test_language_model_counts_and_probabilities(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), None]
    texts = {row.doc_id: tokens(row.text) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {key: zlib.crc32(str(key).encode()) % 5 == 1 for key in texts}
    counts = collections.Counter(token for key, each in texts.items() if not held_out[key] for token in each)
    total, size = sum(counts.values()), len(counts)
    rows = language_model.document_likelihood(spark, folder).collect()
    for row in rows:
        each = texts[row.doc_id]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (size + 1))) for token in each)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[row.doc_id], len(each), sum(counts[x] > 0 for x in each), total)
        assert row.base_score == pytest.approx(base)
    assert sum(row.score for row in rows if row.held_out) > sum(row.base_score for row in rows if row.held_out)


def test_model_probabilities_sum_to_one():
    weights = np.random.default_rng(1).standard_normal((2 * language_model.SYMBOLS + language_model.PAIRS + 1, language_model.CLASSES + language_model.FREQUENT))
    chances = np.exp(language_model.log_probabilities(weights.astype(np.float32), np.arange(50) * 977))
    groups = chances[:, language_model.CLASSES :].reshape(50, language_model.GROUPS, -1).sum(axis=2)
    assert np.allclose(chances[:, : language_model.CLASSES].sum(axis=1), 1, atol=1e-4) and np.allclose(groups, 1, atol=1e-4)


def test_language_model_on_odd_documents(odd_documents):
    rows = language_model.scored(odd_documents, odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(row.n_known == row.n_tokens for row in rows)
    assert all(row.train_tokens == 0 and row.n_known == 0 for row in language_model.scored(odd_documents, odd_documents.limit(0)).collect())


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="menu"><a href=x>Home</a></div><div class="cookie-notice">We use cookies, ok?</div><div class="layout"><div class="content">
<h2>Title here</h2><p>First paragraph, with some commas, and enough text to count as <b>a</b> real one.
<p>Second &amp; last&nbsp;one, also long enough to be counted as a paragraph of text.<ul><li>item one</li><li>item two</li></ul></div>
<div class="sidebar"><p>Buy this, buy that, buy all of it now and never look back again.</p></div></div>
<section id="comments"><p>Reader: great, great, great article, thanks for it, really.</p></section><form>Name <input></form><footer>c 2020</footer>"""


def test_main_text():
    assert main_text.main_text(PAGE) == (
        "Title here First paragraph, with some commas, and enough text to count as a real one. "
        "Second & last one, also long enough to be counted as a paragraph of text. item one item two"
    )
    cases = {None: "", "": "", "plain  text": "plain text", "<p>one</p>": "one", "a<!-- b": "a", "x<script>'<p>'": "x", "<p>a<p>b": "a b", "<nav>a</nav>": ""}
    assert {page: main_text.main_text(page) for page in cases} == cases


def test_wrappers_keep_their_article():
    text = "A paragraph, long enough to count as one, with commas, and more than a few words in it."
    aside = '<div class="sidebar"><p>Buy this, now.</p></div><div id="comments"><article class="comment">Great, great.</article></div>'
    for name in ("site has-sidebar", "post no-comments", "elementor-widget-container", "comments-open", "right-sidebar", "search share"):
        for tag in ("article", "main", "div"):
            assert main_text.main_text(f'<div class="{name}"><{tag}><p>{text}<p>{text}</{tag}>{aside}</div>') == f"{text} {text}", (name, tag)
    assert main_text.main_text(f'<form id="aspnet"><div><p>{text}</div></form>') == text
    assert main_text.main_text(f'<main><p>{text}</p><div id="comments">{f"<article><p>{text}</article>" * 9}</div></main>') == text


def test_short_neighbours_belong_to_the_article():
    text = "A paragraph, long enough to count as one, with commas, and more than a few words in it."
    links = "<div><a href=x>One</a> <a href=y>Two</a></div>"
    page = f"<body><p>Site<div><h1>Title</h1>{links}<section>{f'<p>{text}</p>' * 20}</section><section><p>Short.<p>{text}</section><p>End.</p></div>"
    assert main_text.main_text(page) == " ".join(["Title", *[text] * 20, "Short.", text, "End."])


def test_sections_named_like_side_matter_stay():
    text = "A paragraph, long enough to count as one, with commas, and more than a few words in it."
    for name in ("discussion", "related-work", "share-price", "notice-period"):
        for tag in ("article", "div"):
            page = f'<{tag}><h1>Title</h1><p>{text}<section id="{name}"><h2>Part</h2><p>{text}</section><p>{text}</{tag}>'
            assert main_text.main_text(page) == f"Title {text} Part {text} {text}", (name, tag)
    links = "".join(f"<a href=x{i}>Story {i}</a> " for i in range(5))
    comments = f'<div class="comment"><p>{text}</div>'
    for side in (f'<div class="share-bar">{links}</div>', f'<div id="related">{links}</div>', f'<div id="discussion">{comments * 2}</div>',
                 f'<div class="search"><form>Find <input></form>Find it</div>', f'<ul class="discussion"><li>{text}<li>{text}</ul>'):
        assert main_text.main_text(f"<article><p>{text}</p>{side}<p>{text}</p></article>") == f"{text} {text}", side


def test_quotes_in_unquoted_attributes_and_empty_drawings():
    assert main_text.main_text("<article><p title=Don't>one<p>two<p title=It's>three</article>") == "one two three"
    assert main_text.main_text("<article><p title='a>b'>one<p data-x = \"c>d\">two</article>") == "one two"
    assert main_text.main_text("<article><p>one <svg/>two <svg><path/>x</svg>three</article>").split() == ["one", "two", "three"]


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 9), (1, "u", PAGE, 9), (None, None, None, None)], "page_id long, url string, html string, text long")
    rows = main_text.extracted(pages).collect()
    assert [row.n_chars for row in rows] == [len(row.text) for row in rows] and rows[0] == rows[1] and rows[2].text == ""


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns[: len(columns)] == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(docs.collect())


def test_every_stage_keeps_clashing_columns(spark, odd_documents, scratch):
    """On odd documents, all input columns keep their values, whatever their names."""
    folder = scratch("tables")
    spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = odd_documents.withColumn("lang", F.lit("x"))
    kept = [name for name in docs.columns if name != "text"]
    before = {str(row) for row in docs.select(*kept).collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[: len(docs.columns)] == docs.columns, name
        rows = {str(row) for row in result.select(*kept).collect()}
        assert rows and (rows <= before or name == "personal data"), name
    assert result.columns[-2:] == ["mix_size", "mix_taken"]
