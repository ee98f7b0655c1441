import numpy as np

from tessera.llm import main_text
from tessera.llm.example_pages import example_pages


def extract(*pages):
    return main_text.main_texts(list(pages), main_text.main_text_model())


def test_labels_of_pages_not_trained_on():
    model, right, total = main_text.main_text_model(), 0, 0
    for page in example_pages(80, seed=99):
        ends, inside = np.cumsum([len(x) for _, x in page]), [main for main, _ in page]
        found = list(main_text.blocks("".join(x for _, x in page)))
        labels = model.decode(model.scores([f for _, _, f in found]), np.array([len(found)])) == model.labels.index("main")
        right += sum(main == inside[np.searchsorted(ends, at, "right")] for (at, _, _), main in zip(found, labels))
        total += len(found)
    assert right / total > 0.98


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><!-- ad --><div class="ad">Buy this.</div>
<article><h1>A title</h1>{}</article><div class="comments"><p>I do not agree with this at all.</p></div>
<footer>&copy; example &middot; All rights.</footer></body></html>"""


def test_the_article_is_cleaned_and_nothing_else_is_kept():
    assert extract(PAGE.format("<p>One &amp; <b>two</b>\n  three.<br><p>un<i>broken</i> &eacute; 1 &lt; 2</p><p>Last one here.")) == [
        "A title One & two three. unbroken é 1 < 2 Last one here."]


def test_text_after_a_self_closed_drawing_is_kept():
    text = "A title The first paragraph of it. The second paragraph."
    for drawing in ("<svg/>", '<svg class="line" width="9" />', "<svg><text>Not this.</text></svg>"):
        assert extract(PAGE.format(f"<p>The first paragraph of it.</p>{drawing}<p>The second paragraph.</p>")) == [text]


def test_cut_off_odd_and_empty_pages():
    whole = PAGE.format("<p>The first paragraph of it.</p><p>The second paragraph.</p>")
    cut = whole[:whole.index("second") + 3]
    assert extract("", "   ", cut, cut[:cut.index("<p>The sec") + 2]) == [
        "", "", "A title The first paragraph of it. The sec", "A title The first paragraph of it."]
    assert extract("<" * 1000, "<p" * 1000, '<a href="' * 1000, "<script>" * 1000 + "x", "<div>" * 3000 + "deep")


def test_pages_table(spark, tmp_path):
    rows = [(1, "u", PAGE.format("<p>Some text in here.</p>")), (2, None, None), (None, "v", ""), (1, "u", PAGE.format("<p>Some text in here.</p>"))]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = main_text.page_texts(spark, str(tmp_path)).collect()
    text = "A title Some text in here."
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [(1, "u", text, len(text)), (2, None, "", 0), (None, "v", "", 0), (1, "u", text, len(text))]))
