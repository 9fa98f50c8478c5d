"""Vectors, pages and tool calls, on rows made up for the tests."""

import itertools
import json

import numpy as np

from shoreline.llm.labelled_pages import labelled_pages
from shoreline.llm.main_text import ContentModel, PageTree, extract, features
from shoreline.llm.tool_calls import levels, link_calls


def test_main_text_of_unseen_layouts(spark):
    model = ContentModel().fit(labelled_pages(600))
    right = total = 0
    for page in labelled_pages(100, seed=77):
        nodes = PageTree(page).nodes
        for node, p in zip(nodes, model.marginals(nodes, features(nodes))[0]):
            if node.tag == "#text":
                total, right = total + 1, right + ((p >= 0.5) == node.main)
    assert right / total > 0.96
    page = ("<title>No</title><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  two<b>x</b>.<p>Three.</article>"
            "<footer>&copy; us</footer><script>var t='</p>'</script>")
    rows = spark.createDataFrame([(page,), ("",), (None,), ("<",)], "html string")
    assert [r["text"] for r in extract(rows, model).collect()][:3] == ["A & B One twox. Three.", "", ""]


def test_articles_without_wrapper_and_clutter_inside_articles():
    """The pages are made up for the test."""
    model = ContentModel().fit(labelled_pages())
    first, second = "<p>The town council met on Tuesday to talk about the new bridge.</p>", "<p>Work begins in May and will take two years.</p>"
    text = "The town council met on Tuesday to talk about the new bridge. Work begins in May and will take two years."
    menu, foot = "<nav><a href=x>Home</a> <a href=x>News</a></nav>", "<footer>&copy; 2024 Site</footer>"
    assert " ".join(model.blocks(f"<body>{first}{second}</body>")) == text
    clutter = ["", '<div class="ad">{}</div>', '<div class="ad"><p>{}</p></div>', '<div class="cookie">{}</div>', "<aside>{}</aside>", "<aside><p>{}</p></aside>",
               "<footer>{}</footer>", "<nav>{}</nav>", "<form>{}</form>", "<form><p>{}</p></form>", '<section id="comments"><p>{}</p></section>']
    for part in clutter:
        part = part.format("Buy now and save half the price on all our shoes this week.")
        for page in ("<body>{}{}{}</body>", "<html><head><title>x</title></head><body>" + menu + "{}{}{}" + foot + "</body></html>",
                     "<html><body>" + menu + "<article>{}{}{}</article>" + foot + "</body></html>"):
            assert " ".join(model.blocks(page.format(first, part, second))) == text, page.format(first, part, second)


def test_marginals_equal_all_labellings():
    """Every labelling of a small page is summed up; the page is made up for the test."""
    model = ContentModel().fit(labelled_pages(60), rounds=1)
    nodes = PageTree("<div class=post><p>One two.</p><aside>Three</aside></div><footer>Four</footer>").nodes
    names = features(nodes)
    total, content = 0.0, np.zeros(len(nodes))
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(model.weights.get(f, 0.0) for own, on in zip(names, labels) if on for f in own)
        score += sum(model.pairs[labels[n.parent]][on] for n, on in zip(nodes[1:], labels[1:]))
        total += np.exp(score)
        content += np.exp(score) * np.array(labels)
    assert np.allclose(model.marginals(nodes, names)[0], content / total)


def test_head_without_end_tag_hides_no_text():
    head = "<title>Site</title><meta charset=utf-8><style>p {}</style><script>let a</script>"
    for start in ("</head><body>", "<body>", ""):
        nodes = PageTree(f"<!doctype html><html><head>{head}{start}<article><p>One.<p>Two.</article>").nodes
        assert [n.text for n in nodes if n.tag == "#text"] == ["One.", "Two."]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """The chat turns are made up for the test."""
    call = lambda i, name="add", after=(), **a: {"id": i, "name": name, "arguments": a, "after": list(after)}
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", json.dumps({"tool_calls": [
                call("b", after=["a"], x=2), call("a", x=1), call("c", x="no"), call("d", "gone"), call("e", x=5)]})),
            (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "é"})),
            (1, 3, "tool", json.dumps({"tool_call_id": "b", "content": "2"})),
            (1, 4, "tool", json.dumps({"tool_call_id": "b", "content": "later"})),
            (1, 5, "assistant", json.dumps({"tool_calls": [call("a", x=1), call("f", after=["g"], x=1), call("g", after=["f"], x=1)]})),
            (None, 1, "tool", "{}"), (2, 1, "assistant", "{broken"), (2, 2, None, None)]
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = {(r["turn"], r["call_id"]): r for r in link_calls(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schema).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        (1, "b"): "linked", (1, "a"): "linked", (1, "c"): "invalid", (1, "d"): "unknown_tool", (1, "e"): "unanswered",
        (5, "a"): "repeated_id", (5, "f"): "cyclic", (5, "g"): "cyclic"}
    assert found[1, "b"]["level"] == 1 and found[1, "a"]["level"] == 0
    assert found[1, "a"]["serialised"] == '{"arguments":{"x":1},"id":"a","name":"add","result":"é"}'


def test_calls_follow_the_calls_they_need(spark):
    """The calls are made up for the test."""
    calls = [{"id": i, "after": after} for i, after in (("c", ["b", "a"]), ("b", ["a", "a"]), ("a", None), ("x", ["y"]), ("y", ["x"]), ("z", ["x"]), ("o", ["gone"]))]
    assert levels(calls) == [2, 1, 0, None, None, None, 0]
    message = lambda *calls: json.dumps({"tool_calls": [{"id": i, "name": "t", "arguments": {}, "after": after} for i, after in calls]})
    rows = [(1, n, "assistant", message((str(n), [str(n - 1)]))) for n in range(50)] + [(2, 1, "assistant", message(("p", ["q"]))), (2, 2, "assistant", message(("q", [])))]
    found = link_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"t": {}}).collect()
    assert {(r["conv_id"], r["call_id"]) for r in found if r["status"] == "cyclic"} == {(2, "p")} and len(found) == 52
    assert link_calls(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), {}).count() == 0
