"""Jobs on pages, conversations and vectors.  All rows are made up for the tests."""

import hashlib

import numpy as np

from shelfbook.llm.chat import describe_conversations, format_conversations
from shelfbook.llm.main_text import extract_main_text
from shelfbook.llm.nearest_neighbours import nearest_neighbours

PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site-header"><a href="/">Home</a> A long line about what this site is for and who writes it</header>
<div class="cookie-notice">We use cookies to make this site work well for all of our dear readers.</div>
<article><h1>A &amp; B</h1><p>First  paragraph with <a href="x">a link</a>
and enough words to be one.<p>Short.<ul><li>One item</li></ul></article>
<div id="comments"><p>I liked this very much because it was short and to the point, thank you.</p></div>
<form><label>Your mail</label></form><footer>&copy; somebody</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<nav><a href=x>Menu</a></nav>", 0), (1, "u", PAGE, 0)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    text = "A & B\nFirst paragraph with a link and enough words to be one.\nShort.\nOne item"
    assert sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in found) == [
        (1, "u", text, len(text)), (1, "u", text, len(text)), (2, "", "", 0), (3, "u", "", 0), (4, "u", "", 0)]


def test_names_of_wrappers_do_not_hide_articles(spark):
    text = "A paragraph of the article that has enough words to be told from a menu or a notice."
    body, comment = f"<p>{text}</p>" * 2, "<p>I liked this very much because it was short and to the point.</p>"
    pages = [f'<div class="content has-sidebar"><div class="layout-sidebar-right">{body}</div></div>',
             f'<div class="post hentry category-social">{body}</div>', f'<article class="search social">{body}</article>',
             f'<div id="search"><main class="comments">{body}</main></div>', f'<div class="social"><article>{body}</article></div>',
             f'<article>{body}</article><div class="comments-area"><article class="comment">{comment}</article></div>']
    frame = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(frame).collect()} == dict.fromkeys(range(len(pages)), f"{text}\n{text}")


def test_odd_markup_does_not_hide_articles(spark):
    text = "A paragraph of the article that has enough words to be told from a menu or a notice."
    body = f"<p>{text}</p>" * 4
    menu = "<nav><a href=/>Home</a> <a href=/b>About</a></nav>"
    pages = [f'<form id="aspnetForm" action="./">{menu}<article>{body}</article></form>', f"<form>{menu}<div>{body}</div></form>",
             f'{menu}<svg class="icon"/><article>{body}</article><svg><text>no</text></svg>', f"<article><a title=don't></a>{body}</article>",
             f'<article><img alt="a 5" screen">{body}</article>', f'<article title="a > b" class = x>{body}</article>',
             f"<article>{body}</article><form class=search><p>Your mail address stays with us.</p><input name=q></form>"]
    frame = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(frame).collect()} == dict.fromkeys(range(len(pages)), "\n".join([text] * 4))
    formula = "<article><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> is the only way to solve it.</p></article>"
    frame = spark.createDataFrame([(1, "u", formula)], "page_id long, url string, html string")
    assert extract_main_text(frame).first().text == "Here x=2 is the only way to solve it."


def test_conversations_read_back_as_they_were(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|text|>", "\\<|", "<\\|", "\\", "", None, "a\n　b"]
    chats = {1: [("user", x) for x in odd] + [("assistant", x) for x in odd], 2: [("assistant", "x"), (None, "y"), ("user", "<|")]}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in describe_conversations(frame).collect()}
    for conv, turns in chats.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert describe_conversations(frame.limit(0)).count() == 0
    merged = format_conversations(frame.where("conv_id = 1")).first().segments
    assert sum(s.text.startswith("<|start|>") for s in merged) == 2


def test_nearest_vectors_and_odd_ones(spark):
    drawn = np.random.default_rng(1).normal(size=(600, 16))
    drawn[50:90] = drawn[50]  # a common vector: ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(drawn)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] + [1.0] * 15, 0), (603, [None] + [1.0] * 15, 0), (604, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part int")
    for visited, least in ((1.0, 1.0), (0.55, 0.9)):
        found = nearest_neighbours(frame, "vec_id % 20 = 0", k=5, visited=visited).toPandas()
        hits = 0
        for query, near in found.sort_values("rank").groupby("query_id"):
            scores = (drawn * drawn[query]).sum(1)
            best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
            hits += len(set(best) & set(near["vec_id"])) / 5
            assert np.allclose(near["score"], scores[near["vec_id"]]) and near["rank"].tolist() == [1, 2, 3, 4, 5]
            assert visited < 1 or near["vec_id"].tolist() == best
        assert found["query_id"].nunique() == 30 and hits / 30 >= least
    assert nearest_neighbours(frame.limit(0), "true").count() == 0
