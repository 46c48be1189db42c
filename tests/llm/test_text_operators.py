"""Extraction, language, personal data and decontamination on made-up rows."""

import re

import pytest

import corpus_pipeline
from reviewlens.llm import decontamination, html_extraction, language_id, pii

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="with-sidebar">
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div class="post-{n}"><h1>Title &amp; more</h1><p>First <b>bold
 text<br><p>Second&nbsp;part<!-- <p>no</p> --></p><form><p>Sign up</p></form>
<div id="comments"><p>I agree with all of this and have much to say about it</p></div></div>
<div>{extra}</div><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\nFirst bold text\nSecond part"


def test_hosts_decide_where_the_article_is(spark):
    loud = "Unmarked text that is longer than the whole article " * 3
    rows = [(i, "http://a.example/x", PAGE.format(n=i, extra="")) for i in range(4)]
    rows += [(4, "http://a.example/y", PAGE.format(n=4, extra=loud)), (5, None, None), (6, "http://b.example", "")]
    rows += [(7, "http://b.example", "<p>plain"), (8, None, "no tags &lt;here"), (9, "http://c.example", "<div " * 2000)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert [texts[i] for i in range(9)] == [TEXT] * 5 + ["", "", "plain", "no tags <here"]
    assert all(r["n_chars"] == len(r["text"]) for r in found) and len(found) == 10


def test_articles_without_article_elements_are_whole(spark):
    body = "<p>" + "Long body of the article. " * 40 + "</p>"
    post = '<body><div class="post">{}<div class="entry">' + body + "</div>{}</div><div class=sidebar>Other posts</div></body>"
    head, last = "<h1><a href='/1'>Title</a></h1>", "<section><p>Last section</p></section>"
    pages = [post.format(head + "<p>Lead</p>", ""), post.format("", last), post.format(head, ""), *[post.format("", "")] * 4]
    pages.append(f"<body><section>{body}</section>{last}</body>")
    rows = [(i, "http://a.example/" if i < 7 else "http://b.example/", page) for i, page in enumerate(pages)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = ("Long body of the article. " * 40).strip()
    expected = [f"Title\nLead\n{text}", f"{text}\nLast section", f"Title\n{text}", *[text] * 4, f"{text}\nLast section"]
    assert [r["text"] for r in sorted(found)] == expected


@pytest.fixture(scope="module")
def labelled(spark):
    english, german = "the cat and the dog went to the house", "der Hund und die Katze gingen nach Hause"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    return spark.createDataFrame([*rows, (90, None, "en"), (91, "und", None)], "doc_id long, text string, lang string")


def test_language_of_odd_texts(spark, labelled):
    model = language_id.fit_language_model(labelled)
    texts = ["THE HOUSE!", "die Katze und", None, "", "12 %%", "the dog " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS score")
    found = language_id.predict_language(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_without_labelled_rows(spark, labelled):
    model = language_id.fit_language_model(labelled.filter("lang = 'xx'"))
    assert {r["lang_pred"] for r in language_id.predict_language(labelled, model).collect()} == {"und"}


def test_documents_stay_without_labels_and_wrong_labels_are_corrected(spark, labelled):
    unlabelled = labelled.selectExpr("doc_id", "text", "cast(null as string) AS lang")
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == dict.fromkeys([*range(40), 91], "und")
    wrong = labelled.union(spark.createDataFrame([(92, "der Hund und die Katze", "en"), (93, "12 %", "en")], labelled.schema))
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, wrong, "").collect()}
    assert found[92] == found[0] == "de" and found[1] == "en" and not {90, 93} & set(found)


# Made-up personal data.
CASES = [
    ("mail a.b@x.example.com@y.org now", ["email:5:22"]),
    ("1.2.3.4.5 and 300.1.1.1", ["ip:0:7"]),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", ["card:5:24"]),
    ("call +1 (803) 555-5351 é", ["phone:5:22"]),
    ("a@b @c.de x@@y.zz +12", []),
    ("", []),
]


@pytest.mark.parametrize(("text", "expected"), CASES)
def test_personal_data_patterns(text, expected):
    assert [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in pii.find_spans(text)] == expected


def test_terms_that_reveal_a_value_are_masked(spark):
    near = "{} Quillfeather {} +1 (803) 555-5351 {}"
    told = [near.format(f"one{i} two{i}", f"three{i}", f"four{i} five{i}") for i in range(4)]
    rows = [(i, t) for i, t in enumerate([*told, *(f"plain words number {i}" for i in range(60)), None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "one0 two0 [TERM] three0 [PHONE] four0 five0"
    assert masked[10] == rows[10][1] and masked[64] is None and masked[65] == ""
    copies = spark.createDataFrame([(i, told[0]) for i in range(9)], "doc_id long, text string")
    assert {r["text"] for r in pii.mask_personal_data(copies).collect()} == {told[0].replace("+1 (803) 555-5351", "[PHONE]")}


def test_revealing_terms_are_found_among_copies_in_signatures_and_far_from_the_value(spark):
    # Made-up letters: a name in the greeting, an address at the end, and a signature line that never changes.
    def words(i, n):
        return " ".join(f"w{i}x{j}" for j in range(n))

    letters = [f"Dear Quillfeather {words(i, 30)} wren@post.example" for i in range(5)]
    signed = [f"{words(i, 40)} Yours Larkspur of Elmhollow +1 (803) 555-5351" for i in range(100, 130)]
    others = [f"Dear all Yours of {words(i, 20)}" for i in range(200, 400)]
    texts = [*letters, *[letters[0]] * 20, *signed, *others, "Quillfeather was seen"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "Larkspur")], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(5)] == [f"Dear [TERM] {words(i, 30)} [EMAIL]" for i in range(5)]
    assert masked[24] == masked[0] and masked[25] == f"{words(100, 40)} Yours [TERM] of [TERM] [PHONE]"
    assert masked[55] == texts[55] and masked[len(texts) - 1] == "[TERM] was seen" and masked[None] == "[TERM]"


def test_terms_never_lie_inside_values_however_many_a_text_holds(spark):
    # Made-up addresses; "wren" stands near the same address in every text, but only as a part of another one.
    filler = " ".join(f"a{i}@list.example" for i in range(1100))
    rows = [(i, f"{filler} note{i} wren.lark@post.example owl@post.example end{i}") for i in range(4)]
    rows += [(i, f"plain words number {i}") for i in range(4, 60)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        values = [s for s in row["spans"] if s["kind"] != pii.KINDS.index("term")]
        terms = [s for s in row["spans"] if s["kind"] == pii.KINDS.index("term")]
        assert len(values) == (1102 if row["doc_id"] < 4 else 0)
        assert not any(t["start"] < v["end"] and v["start"] < t["end"] for t in terms for v in values)


def test_contamination_equals_a_scan_for_every_window(spark):
    item = " ".join(f"w{i}" for i in range(40))
    items = [(1, item), (2, "Short ITEM here"), (3, None), (4, "!!"), (5, item)]
    docs = [
        item,
        "x " * 300 + " ".join(f"W{i}," for i in range(5, 18)),
        " ".join(f"w{i}" for i in range(12)),
        "a short item, here and short item here",
        None,
        "",
        "w1 " * 50,
    ]
    found = decontamination.find_contamination(
        spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    windows = {}
    for key, text in items:
        words = re.findall("[a-z0-9]+", (text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(key))
    expected = []
    for key, text in enumerate(docs):
        words, hit, who = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    who |= owners
        expected.append((key, len(words), len(hit), sorted(who), bool(hit) and 20 * len(hit) >= len(words)))
    assert sorted(map(tuple, found.collect())) == expected
    nothing = decontamination.find_contamination(
        spark.createDataFrame([(1, item)], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    )
    assert [tuple(r) for r in nothing.collect()] == [(1, 40, 0, [], False)]
