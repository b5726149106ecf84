"""Page, chat and embedding operators on small rows, odd ones included."""

from __future__ import annotations

import itertools
import random

import numpy as np

from kerbside.llm.chats import BLOCK, FAR, NEXT, ROLES, START, format_chats, render
from kerbside.llm.pages import extract_main_text, main_text
from kerbside.llm.vectors import near_duplicate_vectors


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><a href=/>Site</a> and its slogan</header>
      <div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>Short.<p>A <a href=x>link</a> in
      a text<br>that goes on</p><div class="comments"><p>A reader's long remark about all of this.</p></div></article>
      <aside>Related</aside><form>Name <input></form><footer>&copy;</footer>"""
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<arti", "x")], "page_id bigint, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    text = "Title & more\n\nShort.\n\nA link in a text that goes on"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}
    assert extract_main_text(rows.limit(0)).count() == 0


def test_wrappers_around_the_article_are_no_furniture():
    text = "A long first sentence of the article stands here.\n\nAnd a second one that says some more about it."
    body = "".join(f"<p>{p}</p>" for p in text.split("\n\n"))
    comments = '<div id="comments" class="comments-area"><ol class="comment-list"><li><p>A reader has a long remark about all of this.</p></ol></div>'
    aside = '<div class="sidebar"><article><p>Another story in a few words.</p></article></div>'
    menu = '<div class="site-header"><p>The slogan of this site is here.</p></div><ul class="main-nav"><li><a href=/>Home</a></ul>'
    for page in (f'<form id="aspnetForm">{menu}<article>{body}{comments}</article>{aside}</form>',
                 f'<form id="aspnetForm">{menu}<table><tr><td>{body}</table></form>',
                 f'{menu}<div class="no-sidebar"><div>{body}</div>{comments}</div>',
                 f'{menu}<div class="page sidebar"><main>{body}</main>{comments}</div>',
                 f'{menu}<main><div class="widget"><article>{body}</article></div>{comments}</main>{aside}',
                 f'{menu}<article><div class="elementor-widget-container">{body}</div>{comments}</article>{aside}'):
        assert main_text(f"<html><body>{page}</body></html>") == text, page


def test_unclosed_hidden_elements_end_at_the_next_block():
    text = "A long first sentence of the article stands here.\n\nAnd a second one that says some more about it."
    first, second = (f"<p>{p}</p>" for p in text.split("\n\n"))
    for page in (f"<head><title>T</title><script>'<p>'</script><meta charset=utf-8><body><article>{first}{second}</article>",
                 f"<head><title>T</title><article>{first}{second}</article>",
                 f"<article>{first}<button>Buy{second}<button>Sell</button></article>",
                 f"<article>{first}<select><option>a<option>b{second}</article>",
                 f"<article>{first}<svg class=x/>{second}<svg><text>drawn</text></svg></article>",
                 f"<article>{first}<noscript><p>Switch scripts on.</p><svg><svg></svg></svg></noscript>{second}</article>",
                 f"<article>{first}{second}</article><script>var a = '<p>This is no text of the page at all.</p>'"):
        assert main_text(f"<!DOCTYPE html><html>{page}") == text, page


def test_stray_quotes_leave_the_text_whole():
    text = "A long first sentence of the article stands here.\n\nAnd a second one's words say some more about it."
    first, second = text.split("\n\n")
    for tag in ("<p data-n=it's>", '<p data-n=5">', '<p title="a > b" data-n=\'x > y\'>', "<p title = 'it is \"so\"'>", '<p "">'):
        assert main_text(f"<article><p>{first}</p>{tag}{second}</p></article><footer>It's ours</footer>") == text, tag


def test_articles_keep_links_and_lose_marked_paragraphs():
    text = ["A long first sentence of the article stands here.", "Read the full report", "First source", "Second source", "The end of it has a few more words."]
    body = (f"<p>{text[0]}</p><p class=advertisement>Buy now, pay later, and think of it next year.</p><p><a href=x>{text[1]}</a></p>"
            f"<ul><li><a href=x>{text[2]}</a><li class='comment'>A reader's remark<p>that is rather long.</p><li><a href=y>{text[3]}</a></ul>"
            f"<div style='color:red; display: none'>Nobody sees this sentence of several words.</div><p hidden>Nor does anyone see this one.</p><p>{text[4]}</p>")
    comments = '<section id="reader-comments"><p>Another reader has a long remark about all of this.</p></section>'
    assert main_text(f"<article>{body}{comments}</article>") == "\n\n".join(text)


def turns_of(text: str) -> list[str]:
    return [part.split("\n", 1)[0] for part in text.split("<|im_start|>")[1:]]


def test_chat_repair_is_legal_and_cheapest(spark):
    def cheapest(roles, state=START):
        if not roles:
            return 0
        best = FAR
        for to, name in enumerate(ROLES):
            label = 0 if roles[0] == name else 3 if roles[0] in ROLES else 1
            ways = [label] * (to in NEXT[state]) + [1 + label] * (to == state) + [2 + label] * any(to in NEXT[b] for b in NEXT[state])
            if ways:
                best = min(best, min(ways) + cheapest(roles[1:], to))
        return best

    for roles in itertools.product([*ROLES, None], repeat=3):
        text, count, cost = render([(r, "t") for r in roles])
        legal = turns_of(text)
        assert cost == cheapest(roles) and count == len(legal)
        for before, after in itertools.pairwise(["start", *legal]):
            assert ROLES.index(after) in NEXT[START if before == "start" else ROLES.index(before)]


def test_long_chats_are_cut_and_join_again(spark):
    # Made-up turns; one conversation is longer than a part.
    pick = random.Random(1)
    rows = [(7, i, pick.choice(["user", "assistant", "User ", None]), f"t{i}") for i in range(2 * BLOCK + 5)]
    rows += [(8, 0, "user", "hi <|im_end|>"), (8, 0, "user", "hi <|im_end|>"), (None, None, None, None)]
    got = format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("conv_id", "part").collect()
    long = [r for r in got if r.conv_id == 7]
    whole = render([(r and r.strip().lower(), t) for _, _, r, t in rows[:2 * BLOCK + 5]])
    assert len(long) > 2 and sum(r.cost for r in long) == whole[2]
    assert [f"t{i}" for i in range(2 * BLOCK + 5)] == [w for w in "".join(r.text for r in long).replace("<|im_end|>", "").split() if w[0] == "t"]
    assert "".join(r.text for r in got if r.conv_id == 8) == "<|im_start|>user\nhi <| im_end|><|im_end|>\n"


def test_equal_turns_without_a_number_all_stay(spark):
    # Made-up chat turns.
    rows = [(1, None, "user", "again"), (1, None, "user", "again"), (2, 5, "user", "once"), (2, 5, "user", "once")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r.text for r in format_chats(turns).collect()}
    assert got == {1: "<|im_start|>user\nagain\nagain<|im_end|>\n", 2: "<|im_start|>user\nonce<|im_end|>\n"}
    assert format_chats(turns.limit(0)).count() == 0


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rng.standard_normal(16) * 0.05 * (i % 5)).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (60, rows[0][1]), (61, None), (62, [0.0] * 16), (63, [float("nan")] * 16), (64, []), (65, [1.0, 2.0]), (None, rows[1][1])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    x = np.array([v if v and len(v) == 16 and np.isfinite(v).all() else [0.0] * 16 for _, v in rows])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    links = (x @ x.T >= 0.95).sum(axis=1) - (np.abs(x).sum(axis=1) > 0)
    expected = sum(links)
    assert len(got) == len(rows) and all(r.n_links == 0 for r in got if r.vec_id in {61, 62, 63, 64, 65})
    assert 0.98 * expected <= sum(r.n_links for r in got) <= expected
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0
