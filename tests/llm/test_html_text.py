from salesmart.llm.html_text import extract_text, main_text

TEXT = "This is the first paragraph of the story and it has all the little words that are in a text, as one would expect."


def test_marked_article():
    page = f"""<!DOCTYPE html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><article><header><h1>Title &amp; more</h1></header><p>{TEXT}<br>Next&nbsp;line
        <p><b>Short.</b><aside>Read also</aside><form><label>Mail</label></form><p class=ad>Buy<p>End&eacute;.</article>
        <section id="comments"><p>{TEXT}</p></section><footer>&copy; Site</footer>"""
    assert main_text(page) == f"Title & more\n{TEXT} Next line\nShort.\nEndé."


def test_short_blocks_follow_their_neighbours():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><h2>Head</h2><p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p><div><a href=3>Three and four</a></div>"
    assert main_text(page) == f"Head\n{TEXT}\nYes.\n{TEXT}"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "only text", "x"), (5, "<!-- open", "x")], "page_id int, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "<p", 4: "only text", 5: ""}
    assert extract_text(pages.limit(0)).count() == 0


def test_names_do_not_exclude_what_holds_the_main_text():
    comments = f"<ol class=comments><li><article>{TEXT}</article></ol>"
    for wrapper in ("content has-sidebar", "ad-free"):
        assert main_text(f"<div class='{wrapper}'><article><p>{TEXT}</p><p>{TEXT}</p><p class=ad>Buy</p></article></div>{comments}") == f"{TEXT}\n{TEXT}"
        assert main_text(f"<div class='{wrapper}'><p>{TEXT}</p><p>{TEXT}</p><div class=ad>{TEXT}</div></div>") == f"{TEXT}\n{TEXT}"


def test_long_blocks_without_known_stop_words():
    polish = "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przed ratuszem, żeby wspólnie obejrzeć pokaz sztucznych ogni."
    chinese = "昨天晚上，镇上的居民聚集在市政厅前，一起观看烟花表演。" * 4
    menu = "<div>" + "<a href=1>Strona główna serwisu</a> " * 5 + "</div>"
    for text in (polish, chinese):
        assert main_text(f"{menu}<p>{text}</p><p>{text}</p>{menu}") == f"{text}\n{text}"
    code = "total = sum(price[i] * amount[i] for i in range(n)); print(total, mean, variance, median)"
    assert main_text(f"{menu}<p>{TEXT}</p><pre>{code}</pre><p>{TEXT}</p><table><tr><td>{code}</table><p>{TEXT}</p>{menu}") == "\n".join(
        [TEXT, code, TEXT, code, TEXT])
    assert main_text(f"<p>{TEXT}</p><p>{TEXT}</p><p>{polish}</p>") == f"{TEXT}\n{TEXT}"


def test_quotation_marks_are_read_as_browsers_do():
    for tag in ('<p class="a"">', "<p title=it's>", "<p title='a > b' x>", '<p data-x=a="b>', "<p =>", '<p a = "x>y">'):
        assert main_text(f"<article>{tag}{TEXT}</p><p>{TEXT}</p></article>") == f"{TEXT}\n{TEXT}", tag


def test_linked_paragraphs_of_an_article_stay():
    linked = f"See <a href=1>{TEXT}</a> and the notes to it."
    page = f"<article><h1><a href=0>Title</a></h1><p>{TEXT}</p><p>{linked}</p><ul><li><a href=2>Next</a></ul></article>"
    assert main_text(page) == f"Title\n{TEXT}\nSee {TEXT} and the notes to it."


def test_a_megabyte_without_closed_tags():
    """Read in one pass; reading each tag to the end would take hours."""
    for broken in ("<a ", "<! ", "<a b='", "<script ", "</ "):
        main_text(f"<p>{TEXT}</p>" + broken * (1_000_000 // len(broken)))
