"""Operators on single texts: token counts, piece encoding and page text."""

import math
import os
import struct

import pytest

from stockcast.llm import html_text, pieces, token_counts

ODD_TEXTS = [None, "", " ", "a", "the cat's  seat\n\n", "naïve ÉTÉ 中文 🦙", "x" * 3000, "<|endoftext|> twice <|endoftext|>", "a\x1cb\x85c\xa0 1²½", "the cat's  seat\n\n"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_equal_those_of_the_tokenizer_library(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents(spark, ODD_TEXTS), path, limit=5).collect()
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 5)
    assert len(rows) == len(ODD_TEXTS)


def test_pieces_decode_to_the_text_they_came_from(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(documents(spark, ODD_TEXTS), path)
    decoded = {r.doc_id: r for r in pieces.decode_pieces(encoded, path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert decoded[i].text == (text or "") and decoded[i].restored
        assert decoded[i].n_pieces == len(decoded[i].ids)
        assert decoded[i].scores == sorted(decoded[i].scores, reverse=True)


@pytest.mark.parametrize("text", ["theaerst", "the cat", "añ 🦙x"])
def test_best_segmentations_equal_those_of_a_full_search(tokenizers, text):
    model = pieces.PieceModel(os.path.join(tokenizers, "piece_bpe_32k.model"), 4)
    marked = model.prefix + text.replace(" ", pieces.SPACE_MARK)
    totals = []

    def search(at, total):
        if at == len(marked):
            totals.append(total)
        for end in range(at + 1, len(marked) + 1):
            if found := model.score.get(marked[at:end]):
                search(end, total + found[0])
            elif end == at + 1:
                search(end, total + model.character(marked[at])[0])

    search(0, 0.0)
    found = next(model.encode([text]))[1]
    assert all(map(math.isclose, found, sorted(totals, reverse=True)[:4])) and len(found) == min(4, len(totals))


def unigram_model(path, pieces):
    """Write a SentencePiece model file of a few pieces and log-probabilities, in the format's wire encoding."""
    field = lambda number, data: bytes([number << 3 | 2, len(data)]) + data
    piece = lambda text, score, kind: field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))
    special = piece("<unk>", 0, 2) + piece("<s>", 0, 3) + piece("</s>", 0, 3)
    unigram, normalizer = field(2, bytes([3 << 3, 1])), field(3, field(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0, 5 << 3, 1]))
    with open(path, "wb") as f:
        f.write(special + b"".join(piece(p, s, 1) for p, s in pieces.items()) + unigram + normalizer)


def test_segmentations_equal_the_n_best_of_the_library(spark, tmp_folder):
    import sentencepiece

    path = os.path.join(tmp_folder, "small.model")
    unigram_model(path, {"▁": -2.5, "a": -2.25, "b": -2.75, "n": -3.125, "an": -3.5, "ban": -5.875, "▁b": -4.0, "ana": -5.0625, "▁ban": -6.5, "na": -4.53125})
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["banana", "ban an banana", "a", "nanana bab", "", "b" * 20_000]
    encoded = pieces.encode_pieces(documents(spark, texts), path, 5)
    rows = encoded.select("*", *(pieces.segmentation(r).alias(f"s{r}") for r in range(5))).orderBy("doc_id").collect()
    for row, text in zip(rows[:4], texts):
        scores = lambda all_ids: [sum(library.get_score(i) for i in ids) for ids in all_ids]
        own, wanted = [row[f"s{r}"] for r in range(5) if row[f"s{r}"] is not None], library.nbest_encode(text, nbest_size=5)
        assert scores(own) == pytest.approx(row.scores, rel=1e-5) and scores(wanted) == pytest.approx(row.scores, rel=1e-5)
        assert len({tuple(i) for i in own}) == len(own) == len(wanted)
        assert all(library.decode(ids) == text for ids in own)
    assert rows[4].ids == [] and rows[4].scores == [0.0] and rows[5].restored


#: Made up for the test: the same template as on many sites, with every kind of boilerplate.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><ul class="menu"><li><a>Home</a></ul>
<div class="cookie-notice">We use cookies</div><div class="story-%d"><h2>Title &amp; more</h2><p>First   <b>par</b>t<br>goes on <p>Second&nbsp;one
<div class="ad">Buy</div><script>if (a < b) "</p>"</script><form>Mail</form></div><aside>Side</aside>
<div id="comments"><p>A reader wrote much more than the author of the article ever did, on and on</p></div><footer>End</footer><p>broken <a hr"""


def test_page_text_has_the_article_only(spark):
    rows = [(1, "http://www.site.org/a", PAGE % 1), (2, "https://site.org/b?x", PAGE % 22), (3, None, "plain"), (4, "http://site.org", None), (5, "http://site.org", "")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Title & more\nFirst part goes on\nSecond one"
    assert [found[i].text for i in range(1, 6)] == [article, article, "plain", "", ""]
    assert found[1].n_chars == len(article)


def test_pages_of_a_host_outvote_an_odd_one(spark):
    usual = "<body><div class=main><p>%s</p></div><div class=extra><p>short</p></div></body>"
    rows = [(i, "http://h.org/", usual % ("long text " * 9)) for i in range(3)] + [(3, "http://h.org/", usual.replace("short", "a box that is longer here") % "brief")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "brief"


@pytest.mark.parametrize(
    "page",
    [
        "<div class=post><h1>Title</h1><p>lead</p><div class=entry><p>%s</p></div></div>",
        "<article><h1>Title</h1><div class=body><div class=intro>lead</div><div class=part>%s</div></div></article><div class=more>Other</div>",
        "<div class=post><div class=top><h1>Title</h1></div><div class=intro>lead</div><div class=entry>%s</div><ul><li><a>Another page of this site</a></ul></div>",
        "<h1>Title</h1><p>lead</p><div class=entry>%s</div><div class=more>Other</div>",
    ],
)
def test_page_text_has_all_parts_of_a_nested_article(spark, page):
    long = "long text " * 30 + "end"
    rows = [(i, "http://h.org/", f"<body><nav>Home</nav>{page % long}</body>") for i in range(3)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Title\nlead\n{long}"}


def test_parts_of_an_article_stay_whatever_they_are_called(spark):
    page = """<body><div class=header>Site</div><article><div class='article-header'><h1 class='page-header'><a>Title</a></h1></div><p>Text <a class=share>Share</a>
    <section id='related-work'>Others did <a>this</a> before</section><div class=related><p>See <a>another page of this site</a></div>
    <div class=advert>Buy</div><p>End</article></body>"""
    found = html_text.extract_text(spark.createDataFrame([(1, "http://h.org/", page)], "page_id long, url string, html string")).first()
    assert found.text == "Title\nText\nOthers did this before\nEnd"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page has-sidebar'>%s<div class=sidebar>Beside it</div></div>",
        "<form action='/'><input name=q><label>Search</label><select><option>All</select>%s</form>",
        "<form>Your address <input name=a></form><div class=widget>%s</div>",
        "<div class=page-header><h1>Title</h1></div><div class=entry><p>lead</p><p>LONG</p></div><form>Write to us</form>",
    ],
)
def test_names_and_forms_around_a_page_do_not_hide_it(spark, page):
    long = "long text " * 30 + "end"
    page = (page if "LONG" in page else page % "<h1>Title</h1><p>lead</p><p>LONG</p>").replace("LONG", long)
    found = html_text.extract_text(spark.createDataFrame([(1, "http://h.org/", f"<body><nav>Home</nav>{page}</body>")], "page_id long, url string, html string")).first()
    assert found.text == f"Title\nlead\n{long}"
