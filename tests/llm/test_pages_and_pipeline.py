"""Wrappers on made-up pages, and the corpus pipeline on odd rows."""

from __future__ import annotations

import corpus_pipeline
from tickerlake.llm import pages

# Made-up pages of one host: menus, adverts, comments, unclosed tags, references.
SHELL = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav>"
         "<div class='ad'>Buy</div>{}<div id=comments><p>Nice!</p></div><footer>&copy; x</footer>")
ARTICLE = "<article><h1>A &amp; B</h1><p>One <b>bold</b>\n text<p>Two<br>lines</article>"


def test_main_text(spark):
    rows = [(1, "http://h.example/1", SHELL.format(ARTICLE)), (2, "http://h.example/2", None),
            (3, "http://h.example/3", ""), (4, None, "<p>No host</p><form>x</form>"),
            (5, "https://g.example/", SHELL.format("<div><p>First</p><p>Second</p></div>"))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in pages.extract(spark, frame).collect()}
    assert found == {1: "A & B\nOne bold text\nTwo lines", 2: "", 3: "", 4: "No host", 5: "First\nSecond"}
    assert pages.extract(spark, frame.limit(0)).count() == 0


def test_alignment_generalises():
    one, two = (pages.wrapper(pages.parse(h))[2] for h in ("<div><p>a<p>b</div>", "<div><h2>t</h2><p>a</div>"))
    assert pages.align(one, two) == [["div", "1", [["h2", "?", [["#text", "1", []]]],
                                                   ["p", "+", [["#text", "1", []]]]]]]


def test_pipeline(spark, tmp_path):
    item = "which of the nine old lamps was lit again after the keeper had gone to sleep"
    body = " ".join(f"word{i * 37 % 101}" for i in range(80))
    rows = [(1, f"first text {body}", "en", "kept"), (2, f"first text {body}", "en", "copy"),
            (2, f"first text {body}", "en", "copy"), (3, f"lead {item} tail", "en", "leak"),
            (4, None, None, None), (5, "12 34", "en", "no letters"), (None, "a text without id", "en", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, place string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns
    assert {(r.doc_id, r.place) for r in stage.collect()} == {(1, "kept"), (None, "kept")}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.decoded for r in result} == {rows[0][1], rows[-1][1]}
    assert function(spark, docs.limit(0), str(tmp_path)).count() == 0
