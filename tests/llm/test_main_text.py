"""The main text of pages built for the test; all texts are made up."""

import random

import pytest

from tests.llm.test_corpus_operators import sentence
from yieldlens.llm.main_text import extract_main_text, main_text, train_text_model

COMMENTS = ("<section class='comments'><h2>Replies</h2>"
            + "<article><p>I have a long and friendly opinion on this, and here it is in full.</p></article>" * 9 + "</section>")
FURNITURE = ("<div id='cookie-banner'><p>We keep some cookies so that this site works well for you.</p><button>OK</button></div>"
             "<header><h1>The name of the site</h1></header><aside><p>Another story that you may like to read next.</p></aside>"
             "<form><label>Mail</label><input name='q'><p>Write to us here, and we will answer.</p></form>")


def page(rng: random.Random) -> tuple[str, str]:
    """A page and its main text."""
    lines = [sentence(rng, 6)] + [sentence(rng, rng.randint(20, 60)) + "." for _ in range(rng.randint(2, 6))]
    body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line.replace(' ', '  <b>', 1)}<br>" for line in lines[1:])
    links = "".join(f"<li><a href='/{i}'>{sentence(rng, 1)}</a></li>" for i in range(6))
    return (f"<html><head><title>x</title><script>var t='</p>'</script></head><body><nav><ul>{links}</ul></nav>"
            f"<div class='ad'>{sentence(rng, 5)}</div><article>{body}</article><footer>&copy; {sentence(rng, 3)}</footer>", "\n".join(lines))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_text_model(spark.createDataFrame([(page(rng)[0],) for _ in range(80)], "html string"))


@pytest.mark.parametrize("changes", [
    {}, {"</article>": COMMENTS + "</article>"}, {"</article>": "</article>" + COMMENTS}, {"<article>": FURNITURE + "<article>"},
    {"<article>": "<div>", "</article>": "</div>"}, {"<article>": "<main><div class='col'>", "</article>": "</div></main>"},
    {"<article>": "<div>", "</article>": "</div>", "<nav>": "<div>", "</nav>": "</div>"},
])
def test_pages_that_the_model_has_not_seen(model, changes):
    rng, right = random.Random(2), 0
    for _ in range(50):
        html, text = page(rng)
        for old, new in changes.items():
            html = html.replace(old, new)
        right += main_text(html, model) == text
    assert right >= (50 if "<div>" not in changes.values() else 45)


def test_marginals_equal_those_of_all_assignments(model):
    from itertools import product
    from math import exp, log

    from yieldlens.llm.main_text import EVIDENCE, LOOSE, PageTree, article_log_odds
    tree = PageTree("<body><div><p>Some words, that end here.</p><a>link</a></div><div><a>one</a></div><p>More words.</p></body>")
    shapes = dict(tree.shapes())
    totals = [[0.0, 0.0] for _ in tree.kinds]
    for states in product((0, 1), repeat=len(tree.kinds)):
        weight = exp(LOOSE * states[0])
        for node, state in enumerate(states):
            if state and node in shapes:
                weight *= exp(min(1, EVIDENCE / len(shapes)) * model.shapes.get(shapes[node], 0))
            if node:
                parent = tree.parents[node]
                inside = model.follows[False, tree.kinds[parent], tree.kinds[node]][states[parent]]
                weight *= inside if state else 1 - inside
        for node, state in enumerate(states):
            totals[node][state] += weight
    assert article_log_odds(tree, model) == pytest.approx([log(inside / outside) for outside, inside in totals])


def test_odd_pages(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, "<div>" * 30_000 + "deep", 5), (4, "<article>a &lt; b &amp c\n<p> d\t e</p></b></article>", 5),
            (4, "<article>a &lt; b &amp c\n<p> d\t e</p></b></article>", 5), (None, "<article><p>no id<!-- open", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = extract_main_text(pages, model)
    assert found.columns == ["page_id", "text", "n_chars"]
    got = {(r.page_id, r.text, r.n_chars) for r in found.collect()}
    assert found.count() == 6
    assert {(1, "", 0), (2, "", 0), (4, "a < b & c\nd e", 13), (None, "no id", 5)} <= got
    assert extract_main_text(pages.limit(0), model).collect() == []
    untrained = train_text_model(pages.limit(0))
    assert main_text(rows[3][1], untrained) == "a < b & c\nd e"
