"""Page extraction against a straightforward parse with the standard library.

The pages here are made up for the test."""

import html
from html.parser import HTMLParser

import pytest

from courtside.functions import markup
from courtside.operators.labels import note_link_extract, roster_extract

PAGES = [
    (1, 2001, 200, """<html><head><script>var t="<table><tr><td>Script Guy</td></tr></table>";</script></head>
<body><table class="linescore"><tr><td>North</td><td>99</td></tr></table>
<!-- <table><tr><td>Ghost Entry</td></tr></table> -->
<table id="r1"><thead><tr><th>Starters</th><th>PTS</th></tr></thead><tbody>
<tr><th><a href="/p/1">  Ana   Bell </a></th><td>10</td></tr>
<tr><td>Carl &amp; Co</td><td>3</td></tr>
<tr><th>Reserves</th><td></td></tr>
<tr><th>Dario Kovač&#263;</th><td>4</td></tr>
<tr><th></th><td></td></tr>
<tr><th>Team Totals</th><td>99</td></tr></tbody></table>
<table id="r2"><tr><th>Starters</th></tr><tr><td>Eve &#x107;ox</td></tr><tr><td><b>Fay</b> Gunn</td></tr>
<tr><td>Ana   Bell</td></tr></table>
<table id="leaders"><tr><td>Not Roster</td></tr></table>
<ul><li>Voting opened.</li><li><strong>Did not play</strong>: <a href="/x">Fay Gunn</a> (injury);
replaced by <a href="/y"> Hal &amp; Ivo </a> and <a href="/z"></a></li>
<li>Did not play: <a href="/w">Second Item</a></li></ul></body></html>"""),
    (2, 2002, 503, None),
    (3, 2003, 200, None),
    (4, 2004, 200, "<html><body><table><tr><td>Only</td></tr></table><p>did not play</p></body></html>"),
]


class _Tree(HTMLParser):
    """Collects tables (rows of first-cell texts, outside thead) and list items."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.tables, self.items = [], []
        self._table = None
        self._in_head = self._in_script = False
        self._row_cell = None
        self._cell_depth = 0
        self._item = None
        self._link = None

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self._in_script = True
        if self._in_script:
            return
        if self._item is not None:
            self._item["markup"] += self.get_starttag_text()
        if tag == "table":
            self._table = []
        elif tag == "thead":
            self._in_head = True
        elif tag == "tr" and self._table is not None and not self._in_head:
            self._table.append(None)
        elif tag in ("td", "th") and self._table is not None and not self._in_head:
            if self._table and self._table[-1] is None:
                self._table[-1] = ""
                self._cell_depth = 1
        elif tag == "li":
            self._item = {"markup": "", "links": []}
        elif tag == "a" and self._item is not None:
            self._link = ""

    def handle_endtag(self, tag):
        if tag == "script":
            self._in_script = False
            return
        if self._in_script:
            return
        if tag == "table" and self._table is not None:
            self.tables.append([c for c in self._table if c is not None])
            self._table = None
        elif tag == "thead":
            self._in_head = False
        elif tag in ("td", "th"):
            self._cell_depth = 0
        elif tag == "li" and self._item is not None:
            self.items.append(self._item)
            self._item = None
        elif tag == "a" and self._link is not None:
            self._item["links"].append(self._link)
            self._link = None
        if self._item is not None:
            self._item["markup"] += f"</{tag}>"

    def _text(self, text):
        if self._in_script:
            return
        if self._cell_depth and self._table:
            self._table[-1] += text
        if self._item is not None:
            self._item["markup"] += text
        if self._link is not None:
            self._link += text

    def handle_data(self, data):
        self._text(data)

    def handle_entityref(self, name):
        self._text(f"&{name};")

    def handle_charref(self, name):
        self._text(f"&#{name};")


def _clean(t):
    return html.unescape(t).strip()


def _expected(pages):
    roster, notes = set(), set()
    for page_id, year, status, doc in pages:
        if status != 200 or doc is None:
            continue
        tree = _Tree()
        tree.feed(doc)
        for no, table in enumerate(tree.tables[1:3], start=2):
            for cell in table:
                name = _clean(cell)
                if name and name not in ("Reserves", "Team Totals"):
                    roster.add((page_id, year, no, name))
        items = [i for i in tree.items if "Did not play" in i["markup"]]
        if items:
            for link in items[0]["links"]:
                if _clean(link):
                    notes.add((page_id, year, _clean(link)))
    return roster, notes


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        [(p, y, f"https://example.test/{y}.html", None, s, h) for p, y, s, h in PAGES],
        "page_id bigint, event_year int, url string, fetched_at timestamp_ntz, status_code int, html string")


def test_roster_extract_matches_parser(pages):
    roster, _ = _expected(PAGES)
    got = {tuple(r) for r in roster_extract(pages).collect()}
    assert got == roster
    assert (1, 2001, 2, "Carl & Co") in got and (1, 2001, 2, "Dario Kovačć") in got
    assert (1, 2001, 3, "Eve ćox") in got and (1, 2001, 3, "Fay Gunn") in got


def test_note_links_first_item_only(pages):
    _, notes = _expected(PAGES)
    got = {tuple(r) for r in note_link_extract(pages).collect()}
    assert got == notes == {(1, 2001, "Fay Gunn"), (1, 2001, "Hal & Ivo")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_on_landed_pages(spark, data_dir, folder):
    import os

    from courtside.sources.tables import read_table
    pages = read_table(spark, os.path.join(data_dir, folder), "selection_pages")
    rows = [(r.page_id, r.event_year, r.status_code, r.html) for r in pages.collect()]
    roster, notes = _expected(rows)
    assert {tuple(r) for r in roster_extract(pages).collect()} == roster
    assert {tuple(r) for r in note_link_extract(pages).collect()} == notes


def test_script_and_comment_openers_inside_each_other(spark):
    page = '<script>var a="<!--";</script><p>one</p><!-- <script> --><p>two</p>'
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(markup.visible_markup("html")).first()[0] == "<p>one</p><p>two</p>"


def test_nested_tables_and_lists(spark):
    # Made-up page: a table inside a row of the first roster, a list inside the note.
    page = ("<table><tr><td>Score</td></tr></table>"
            "<table><tr><td>Ann</td><td><table><tr><td>inner</td></tr></table></td></tr><tr><td>Bo</td></tr></table>"
            "<ul><li>Other<li>Did not play: <a>Cy</a><ul><li><a>Di</a></li></ul> and <a>Ed</a></li><li><a>Flo</a></li></ul>")
    pages = spark.createDataFrame([(1, 2001, 200, page)], "page_id long, event_year int, status_code int, html string")
    found = {(r.table_no, r.name) for r in roster_extract(pages).collect()}
    assert {(2, "Ann"), (2, "Bo"), (3, "inner")} <= found and (3, "Bo") not in found
    assert {r.name for r in note_link_extract(pages).collect()} == {"Cy", "Di", "Ed"}
