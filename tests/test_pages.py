"""Extraction from listing and statement pages.  All pages here are made up for the tests."""

import datetime as dt
from quantpanel.plans.news import distinct_page_headlines, rejected_pages
from quantpanel.schemas import STATEMENTS
from quantpanel.sources.pages import StatementPageParser, extract_headlines
from quantpanel.sources.sinks import write_csv_by_ticker
from quantpanel.sources.tables import read_csv_dir

LISTING = """<html><head><script>var x = "<dt><a>not a title</a></dt>";</script></head><body>
<div class="list_body newsflash_body"><ul class="type06_headline">
<li><dl><dt class="photo"><a href="#"><img src="x.jpg" alt="[속보] 알트 텍스트" /></a></dt>
<dt><a href="#">
   [속보] 코스피 2,500.5 돌파&hellip;&quot;환호&quot;
</a></dt><dd>lede</dd></dl></li>
<li><dl><dt><a href="#">A &amp; B <b>bold</b></a></dt></dl></li>
</ul><ul><li><dl><dt><a href="#">third</a></dt></dl></li></ul></div>
<div class="list_body"><ul><li><dl><dt><a href="#">one class only</a></dt></dl></li></ul></div>
<div class="rankingnews"><ul><li><dl><dt><a href="#">많이 본 뉴스</a></dt></dl></li></ul></div>
</body></html>"""


def page_rows(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, field_id int, date string, page int, body string")


def test_headline_selector_and_text(spark):
    out = extract_headlines(page_rows(spark, [(1, 259, "20230105", 1, LISTING)])).orderBy("pos").collect()
    assert [r["pos"] for r in out] == [1, 2, 3]
    assert out[0]["title"] == '\n   [속보] 코스피 2,500.5 돌파…"환호"\n'
    assert out[1]["title"] == "A & B bold"
    assert out[2]["title"] == "third"


def test_listing_pages_to_distinct_headlines(spark):
    rows = [(1, 259, "20230105", 1, LISTING), (2, 259, "20230103", 2, LISTING), (3, 258, "20230109", 1, LISTING),
            (4, 259, "20230101", 1, "<html></html>")]
    got = distinct_page_headlines(extract_headlines(page_rows(spark, rows))).collect()
    by_key = {(r["field"], r["title"]): r["date"] for r in got}
    assert by_key[("금융", "속보 코스피 25005 돌파환호")] == dt.date(2023, 1, 3)
    assert by_key[("증권", "A B bold")] == dt.date(2023, 1, 9)
    assert len(by_key) == 6


def statement_page(fiscal="12월 결산", tables=6, extra_h2=True):
    head = '<div class="corp_group1"><h2>회사</h2>' + (f"<h2>{fiscal}</h2>" if extra_h2 else "") + "</div>"
    income = ("<table><thead><tr><th>IFRS</th><th>2021/12</th><th>2022-12</th><th>2023.03</th><th>전년동기</th>"
              "</tr></thead><tbody>"
              "<tr><th><div>매출액</div></th><td>1,000.5</td><td>2,000</td><td>300</td><td>9</td></tr>"
              "<tr><th>X</th><td>&nbsp;</td><td></td><td>&nbsp;</td><td>5</td></tr>"
              "<tr style='display:none;'><th>X</th><td>1</td><td>2</td><td>3</td><td>4</td></tr>"
              "<tr><th>영업이익계산에 참여한 계정 펼치기</th><td>-5</td><td>6</td><td>7</td><td>8</td></tr>"
              "</tbody></table>")
    quarterly = ("<table><thead><tr><th>IFRS</th><th>2022/12</th><th>2023/03</th></tr></thead><tbody>"
                 "<tr><th>매출액</th><td>10</td><td>11</td></tr><tr><th>X</th><td>20</td><td></td></tr>"
                 "</tbody></table>")
    annual_other = ("<table><thead><tr><th>IFRS</th><th>2022/12</th></tr></thead><tbody>"
                    "<tr><th>매출액</th><td>999</td></tr><tr><th>자본</th><td>50</td></tr></tbody></table>")
    body = [income, quarterly, annual_other, quarterly, annual_other, quarterly][:tables]
    return "<html><body>" + head + "".join(body) + "</body></html>"


def statement_rows(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, code string, fetched_at timestamp, status int, body string")


def test_nested_table_leaves_the_outer_one_whole():
    parser = StatementPageParser()
    parser.feed("<table><tr><td>a<table><tr><td>in</td></tr></table>b</td><td>c</td></tr><tr><td>d</td></tr></table>")
    assert [t["rows"] for t in parser.tables] == [[["ab", "c"], ["d"]], [["in"]]]


def test_headings_of_different_blocks_do_not_add_up():
    parser = StatementPageParser()
    parser.feed("<div class='corp_group1'><h2>a</h2></div><div class='corp_group1'><h2>b</h2></div>")
    assert parser.h2_texts == ["a"]
    parser.feed("<div class='corp_group1'><h2>c</h2><h2>d</h2></div>")
    assert parser.h2_texts == ["c", "d"]


def test_statement_files_keep_odd_texts(spark, scratch):
    day = dt.date(2023, 3, 31)
    texts = ["", " a, \"b\" ", "line\nbreak\r\n", "\\", "it's", "\r"]
    rows = [("005930", text, "q", day, 0.1 + k) for k, text in enumerate(texts)] + [("00088K", "none", "y", day, None)]
    df = spark.createDataFrame(rows, STATEMENTS)
    for _ in range(2):
        write_csv_by_ticker(df, f"{scratch}/files")
        got = read_csv_dir(spark, f"{scratch}/files", STATEMENTS)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_pages_of_unknown_sections_are_rejected_with_a_reason(spark):
    rows = [(1, 259, "20230105", 1, 200, LISTING), (2, 999, "20230105", 1, 200, LISTING), (3, 259, "20230105", 2, 503, "")]
    pages = spark.createDataFrame(rows, "request_id bigint, field_id int, date string, page int, status int, body string")
    assert {(r["request_id"], r["reason"]) for r in rejected_pages(pages).collect()} == {(2, "unknown section"), (3, "fetch failed")}
