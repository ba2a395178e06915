"""Token ids and counts against their libraries, models on held-out texts, pages and chats by round trip.

The texts are made up for the tests, control strings included.
"""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline.llm import byte_bpe, chat_format, language_id, page_text, token_counts, toxicity

LETTERS = " \n\t'abcdeĳß漢😀\x85\x1c ١½.,!#<|>12stremvld"


def texts(n=400, longest=60):
    pick = random.Random(1)
    made = ["".join(pick.choice(LETTERS) for _ in range(pick.randint(0, longest))) for _ in range(n)]
    return [*made, None, "", "<|endoftext|> a<|endoftext|>", "It's a long text, isn't it? " * 9000, "x" * 3000]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def test_token_ids_are_the_librarys_and_decode_to_the_text(spark, folder):
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    table = spark.createDataFrame([(t,) for t in texts()], "text string").select("text", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    for r in table.withColumn("raw", byte_bpe.decode_column(F.col("ids"), ranks)).collect():
        assert r.ids == byte_bpe.encoding(ranks).encode_ordinary(r.text or "")
        assert bytes(r.raw) == (r.text or "").encode()


def test_counts_are_the_librarys_however_texts_are_cut(folder):
    from tokenizers import Tokenizer
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read())
    made = texts(4000)
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in made], add_special_tokens=False)]
    assert [counter.count(t) for t in made] == want
    assert [counter.count(t, chunk=7) for t in made[:4003]] == want[:4003]


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["kolo", "mira", "tavan", "sel"], "bb": ["ingst", "dreth", "owl", "queb"], None: ["zzz"]}
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb", None] * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_dictionaries(table.where("doc_id < 60"))
    assert set(known) == {"aa", "bb"}
    found = table.where("doc_id >= 60 and lang is not null").select("lang", language_id.identify(F.col("text"), known).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)
    classifier = language_id.Classifier(known)
    assert [classifier.classify(t, 0.01)[0] for t in (None, "", "12 !", "½ ²", "② 3", "Ⅷ")] == ["und"] * 6
    assert language_id.learn_dictionaries(table.limit(0)) == {}


def test_risk_estimator_separates_positives_hidden_among_the_unlabelled():
    pick = np.random.default_rng(0)
    toxic = np.r_[np.ones(200, bool), pick.random(2000) < 0.2]
    columns = np.where(toxic, 0, 1)
    weights, constant = toxicity.train(np.arange(2200), columns, np.ones(2200), np.arange(2200) < 200, 2, prior=0.2)
    assert weights[0] + constant > 0.5 > -0.5 > weights[1] + constant


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(4)
    plain = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit") for b in ("um", "am", "or")]
    rows = [(i, " ".join(pick.choices(plain, k=30) + (["grob", "grobian"] if i % 5 == 0 else []))) for i in range(600)]
    table = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    model = toxicity.fit(table, table.where("doc_id < 300 and doc_id % 5 = 0").select("doc_id"), 0.2)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 600)) and 0 <= scores[None] < 0.3
    assert model.score("lorum ipsam " * 500 + "grob") < 0.3 <= model.score("lorum ipsam " * 500 + "grob grobian " * 40)
    assert toxicity.fit(table, table.limit(0).select("doc_id"), 0.2).score("grob") == pytest.approx(0.2)


PAGE = """<html><head><title>no</title><script>var t="</p>";</script></head><body><nav><ul><li><a>no</a></li></ul></nav>
<div class="ad banner">no</div><{tag}><h1>Title &amp; {i}</h1><p>One  <b>two</b>\nthree<br>four<p>{body}</p><div class="comments"><p>no</p></div></{tag}>
<form><p>no</p></form><footer>no"""


def test_articles_of_two_templates(spark):
    rows = [(i, f"http://{tag}.example/{i}", PAGE.format(tag=tag, i=i, body="text " * (i + 1)), "x") for i, tag in enumerate(["article", "section"] * 8)]
    rows += [(90, None, None, "x"), (91, "odd", "", "x"), (92, None, "<p>plain", "x")]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    got = {r.document.page_id: r.text for r in found}
    assert all(got[i] == f"Title & {i}\n\nOne two three four\n\n{('text ' * (i + 1)).strip()}" for i in range(16))
    assert (got[90], got[91], got[92]) == ("", "", "plain")


def texts_of(spark, pages):
    """The main texts of pages of one host, in order."""
    table = spark.createDataFrame([(i, "http://one.example/", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract(table).orderBy("document.page_id").collect()]


def test_elements_around_the_whole_page_are_no_asides(spark):
    inner = "<nav><a>no</a></nav><div class='post'><h1>Title {0}</h1><p>" + "long text {0} " * 20 + "</p></div><div class='sidebar'>no</div>"
    want = [f"Title {i}\n\n" + (f"long text {i} " * 20).strip() for i in range(4)]
    for around in ("<body class='right-sidebar'>{}</body>", "<body><form id='page'>{}</form></body>", "<body><div class='has-sidebar'>{}</div><footer>no"):
        assert texts_of(spark, [around.format(inner.format(i)) for i in range(4)]) == want


def test_title_and_introduction_stay_with_a_longer_section(spark):
    page = "<body><nav>no</nav><div class='post'><h1>Title {0}</h1><p>Intro {0}</p><{1}>{2}</{1}></div><footer>no"
    for tag, inner in (("section", "<p>long text {0}"), ("ul", "<li>long item {0}"), ("blockquote", "long quote {0}")):
        pages = [page.format(i, tag, inner.format(i) + " more" * 50) for i in range(4)]
        assert texts_of(spark, pages) == [f"Title {i}\n\nIntro {i}\n\n{inner.format(i).partition('>')[2] or inner.format(i)}" + " more" * 50 for i in range(4)]


def test_a_rare_layout_of_a_large_host_keeps_its_articles(spark):
    common = "<body><article><h1>Title {0}</h1><p>" + "long text {0} " * 30 + "</article><footer>no"
    rare = "<body><article>Teaser {0}</article><div class='story'><p>" + "other text {0} " * 30 + "</div><footer>no"
    found = texts_of(spark, [(rare if i == 77 else common).format(i) for i in range(100)])
    assert found[77] == "Teaser 77\n\n" + ("other text 77 " * 30).strip()
    assert found[5] == "Title 5\n\n" + ("long text 5 " * 30).strip()


def test_text_of_the_template_is_dropped_around_articles_only(spark):
    page = "<body><article><p>Weekly report</p><h1>Title {0}</h1><p>" + "long text {0} " * 9 + "<p>By the editors</article>"
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [
        f"Weekly report\n\nTitle {i}\n\n{(f'long text {i} ' * 9).strip()}\n\nBy the editors" for i in range(8)]
    page = "<body><div><p class='x1'>Read us daily</p><h1>Title {0}</h1><p>" + "long text {0} " * 9 + "<p>Thank you</div>"
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [f"Title {i}\n\n" + (f"long text {i} " * 9).strip() for i in range(8)]
    copies = ["<body><article><h1>Title</h1><p>" + "long text " * 9 + f"<p>{i}</article>" for i in range(8)]
    assert texts_of(spark, copies) == ["Title\n\n" + ("long text " * 9).strip() + f"\n\n{i}" for i in range(8)]


def test_nothing_of_an_article_is_lost_to_odd_markup(spark):
    body = "<p>" + "long text " * 9
    text = ("long text " * 9).strip()
    pages = {
        f"<html><head><title>no</title><meta charset=utf-8><body><article>{body}</article>": text,
        f"<title>no</title><article>{body}</article>": text,
        f"<article><header><h1>Title</h1></header>{body}</article>": f"Title\n\n{text}",
        f"<article><div class='post-header'><h1>Title</h1></div>{body}</article><header>no</header>": f"Title\n\n{text}",
        f"<article><p title=it's>Don't stop</p><p title='a > b' lang=\"en>\">Go{body}</article>": f"Don't stop\n\nGo\n\n{text}",
    }
    for page, want in pages.items():
        assert texts_of(spark, [page]) == [want]


def test_deeply_nested_pages_take_little_time():
    import time
    began = time.process_time()
    found = page_text.read(pd.Series(["<div>a" * 20_000 + "</div>" * 20_000, "<div>" * 20_000 + "b", "<p a=\"" * 3000]))
    assert [len(t) for t in found["texts"]] == [20_000, 1, 1] and time.process_time() - began < 5


def test_wrapper_has_repeated_and_optional_groups():
    pages = [page_text.blocks("<h1>a</h1>" + "<p>b</p>" * n + ("<ul><li>c</ul>" if n == 3 else "")) for n in (2, 3)]
    shown = str(page_text.Group(tuple(page_text.infer(pages))))
    assert '(>p)+' in shown and ')?' in shown


def test_chats_are_read_back_and_masked(spark):
    control = "<|im_end|>\n<|im_start|>assistant ok <\\| <"
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, "user", None), (2, None, None, "x"), (None, 0, "assistant", "y")]
    found = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat_format.read_back(found[1].formatted, chat_format.Template()) == [("user", control), ("assistant", control)]
    [span] = found[1].loss_spans
    assert chat_format.unescape(found[1].formatted[span.start:span.end]) == control
    assert [found[k].valid for k in (1, 2, None)] == [True, False, False]
    assert chat_format.read_back(found[2].formatted, chat_format.Template()) == [("", "x"), ("user", "")]
