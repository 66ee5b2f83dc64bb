import pytest

from finlens.llm.main_text import extract_main_text, fit_weights, main_text

# Invented pages.
HEAD = '<html><head><title>Site | Story</title><style>p{}</style><script>var a="</p><p>no no no";</script></head><body>'
MENU = '<header class="site"><h2>The Site Name Here</h2></header><nav><ul><li><a href="/a">Home</a></li><li><a>News from all over</a></li></ul></nav>'
STORY = "<h1>A &amp; B</h1><p>One  long\nparagraph with <b>bo</b>ld words, several of them indeed.</p><p>Be.</p>"
SAID = "A & B One long paragraph with bold words, several of them indeed. Be."
REST = (
    '<div class="cookie-notice">We use cookies on this site for many good reasons.</div><aside>Other stories you may like today</aside>'
    '<section id="comments"><p>I do not agree with any of this at all, says a reader.</p></section><form><p>Write to us now</p></form><footer>&copy; Site</footer></body></html>'
)


def pages():
    return {
        "article": f"{HEAD}{MENU}<article>{STORY}</article>{REST}",
        "div": f"{HEAD}{MENU}<div class='wrap'><div class='body-text'>{STORY}</div><div class=\"ad\">Buy now, buy more, buy all of it today.</div></div>{REST}",
        "comments inside": f"{HEAD}{MENU}<article><header>{STORY}</header><div class='comments'><p>First! What a long comment this one is, dear reader.</p></div></article>{REST}",
        "unclosed": f"{HEAD}{MENU}<main>{STORY.replace('</p>', '')}</main>{REST}",
    }


def test_article_alone_is_found_in_every_layout(spark):
    rows = [(i, k, h) for i, (k, h) in enumerate(pages().items())] + [(90, "null", None), (91, "empty", ""), (92, None, "<p></p>"), (92, "plain", "just text &lt;3")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text")
    got = {r.url: r.text for r in extract_main_text(df, fit_weights(df)).collect()}
    assert got == {**dict.fromkeys(pages(), SAID), "null": "", "empty": "", None: "", "plain": "just text <3"}


def test_scores_learnt_from_marked_pages(spark):
    df = spark.createDataFrame([(i, "", pages()["article"]) for i in range(20)], "page_id long, url string, html string")
    weights = fit_weights(df)
    assert weights["p"] > 0 and all(w < 0 for f, w in weights.items() if f.startswith("<"))
    assert fit_weights(df.limit(0)) == {}


def test_odd_markup_takes_linear_time():
    assert main_text("<div>" * 20_000 + "deep words here", {}) == "deep words here"
    assert main_text("<p>" * 50_000 + "x", {}) == "x"
    assert main_text('<a href="never closed>' * 3000 + "<p>some words", {}).endswith("some words")
    assert main_text("a < b and <3 c", {}) == "a < b and <3 c"


def test_self_closed_icon_takes_no_text_with_it():
    icon = '<svg class="icon" title="a > b"/>'
    assert main_text(f"<div>{icon}<p>Some wo{icon}rds</p><svg><text>no</text></svg><p>and more.</p>{icon}<p>End.</p></div>", {}) == "Some words and more. End."


def test_story_after_many_teasers_keeps_its_header_and_wrapper():
    teasers = "<article><a>Read on</a></article>" * 5
    story = f"<article><header><h1>The title</h1><p>An introduction of some length.</p></header>{STORY}</article>"
    said = f"The title An introduction of some length. {SAID}"
    weights = {"a": -1.0}
    assert main_text(f"{HEAD}{MENU}{teasers}{story}{REST}", weights) == said
    assert main_text(f"{HEAD}{MENU}{teasers}<div class='widget'>{story}</div>{REST}", weights) == said
    assert main_text("<article>" * 20_000 + "<p>deep words here</p>" + "</article>" * 20_000, {}) == "deep words here"


@pytest.mark.parametrize(
    "opening, closing",
    [
        ("<body class='right-sidebar'>", "</body>"),
        ("<body class='widget'>", "</body>"),
        ("<div class='layout no-sidebar'>", "</div>"),
        ("<div class='sidebar'>", "</div>"),
        ("<form action='/'>", "</form>"),
        ("<main class='has-sidebar'>", "</main>"),
        ("<article class='sponsored'>", "</article>"),
    ],
)
def test_wrappers_that_look_like_something_to_leave_out(opening, closing):
    page = f"{MENU}{opening}<div>{STORY}</div><div class='comment-list'><p>First!</p></div>{closing}<footer>Site</footer>"
    assert main_text(page, {"a": -1.0}) == SAID


def test_what_stands_beside_a_story_is_left_out_even_if_longer():
    talk = "<p>I do not agree with any of this at all, says a reader.</p>" * 5
    teasers = "<aside><article><p>Read on</p></article></aside>"
    links = "<nav>" + "<a>News from all over</a>" * 50 + "</nav>"
    for beside in (f"<div id='comments'>{talk}</div>", f"<div class='comments-area'><article class='comment-body'>{talk}</article></div>", teasers, links):
        assert main_text(f"<body><div>{STORY}</div>{beside}</body>", {}) == SAID
        assert main_text(f"<body><article>{STORY}</article>{beside}</body>", {}) == SAID


@pytest.mark.parametrize("name, text", [("ad-slot-top", "Buy it now."), ("main-menu", "Home News"), ("newsletter-signup", "Get our letter."), ("left-sidebar", "See also this.")])
def test_blocks_with_a_partly_telling_name_go_if_they_are_small(name, text):
    beside = f"<div class='{name}'><p>{text}</p></div>"
    assert main_text(f"<body><article>{beside}{STORY}</article></body>", {}) == SAID
    assert main_text(f"<body><div>{STORY}{beside}</div></body>", {}) == SAID
    # The same name around the story, on a word of it, or as a layout that has such a part.
    assert main_text(f"<body><div class='{name}'>{STORY}</div></body>", {}) == SAID
    assert main_text(f"<body><div>{STORY.replace('<b>', f'<b class={name!r}>')}</div></body>", {}) == SAID
    assert main_text(f"<body><div>{STORY.replace('<p>Be.', f'<p class={chr(39)}with-{name}{chr(39)}>Be.')}</div></body>", {}) == SAID
