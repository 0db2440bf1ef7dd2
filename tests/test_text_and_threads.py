"""Articles, term rankings, postings and thread operators on small hand-made rows."""
from tessera.sources.articles import parse_articles

# Each article mentions the terms whose number divides its own; glued punctuation and other case are no mentions.
TERMS = {"Ruby": 2, "PHP": 3, "MATLAB": 4, "Clojure": 7, "CSS": 50}
ARTICLES = [(n, " ".join(["perl", *(t for t, every in TERMS.items() if n % every == 0), "PHP,", f"chapter{n}"])) for n in range(1, 13)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, line string")


def test_parse_articles_keeps_text_and_rejects_untagged(spark):
    lines = _lines(spark, [
        (1, "<page><title>T</title><text>a  b é</text></page>"),
        (2, "<page><title>T</title></page>"),
        (3, ""),
        (4, "<page><title></title><text></text></page>"),
        (5, "x<page><title>A</title><text>B</title><text>C</text></page>"),
        (6, None),
    ])
    ok, bad = parse_articles(lines)
    assert sorted(map(tuple, ok.collect())) == [(1, "T", "a  b é"), (4, "", ""), (5, "A", "B</title><text>C")]
    assert sorted(r.line_id for r in bad.collect()) == [2, 3, 6]


POSTINGS = ["1,1,,,4,Java", "2,2,,1,7", "2,3,,1,9,", "1,4,,,0,PHP", "2,5,,4,-3", "1,6,,,2,Scala",
            "1,7,,,1,Cobol", "2,8,,7,5", "2,9,,99,1", "2,2,,1,7", "posting_type,id", "1,x,,,1,Java", "2,10,,", ""]
