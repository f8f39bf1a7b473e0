"""The classifier of page blocks.  All pages here are made up."""

import random

from takedown.llm import html_text

WORDS = "river mill stone bridge summer winter market garden window letter school garden station evening".split()


def made_page(rng, marked):
    """A page with its article's text; unmarked pages have only plain elements."""
    sentence = lambda n: " ".join(rng.choices(WORDS, k=n)).capitalize()
    title, texts = sentence(5), [sentence(rng.randint(12, 60)) + "." for _ in range(rng.randint(2, 5))]
    menu = "".join(f"<li><a href=/x>{sentence(rng.randint(1, 3))}</a></li>" for _ in range(6))
    notice = sentence(rng.randint(4, 7)) + "."
    nav, article, aside = ("nav", "article", "aside") if marked else ("div", "div", "div")
    body = "".join(f"<p>{t}</p>" for t in texts)
    page = f"<body><{nav}><ul>{menu}</ul></{nav}><{aside}>{notice}</{aside}><{article}><h1>{title}</h1>{body}</{article}><{aside}>{notice}</{aside}></body>"
    return page, "\n".join([title, *texts])


def test_marked_pages_teach_to_read_unmarked_ones(spark):
    rng = random.Random(8)
    pages = [made_page(rng, True)[0] for _ in range(60)]
    forms = html_text.learn_forms(spark.createDataFrame([(p,) for p in [*pages, None, ""]], "html string"), "html")
    held_out = [made_page(rng, False) for _ in range(200)]
    right = lambda forms: sum(html_text.main_text(page, forms) == text for page, text in held_out)
    assert right(forms) >= 190 > right(None)


def test_learned_forms_never_cost_a_marked_article_its_text(spark):
    rng = random.Random(9)
    forms = html_text.learn_forms(spark.createDataFrame([(made_page(rng, True)[0],) for _ in range(60)], "html string"), "html")
    page = "<nav><a href=/>Home</a></nav><article><div>Short</div><ul><li><a href=/a>Sources</a></li></ul></article><nav><a href=/>Top</a></nav>"
    assert html_text.main_text(page, forms) == "Short\nSources"


def test_nothing_is_learned_without_both_kinds(spark):
    for rows in ([], [("<p>Text</p>",)], [("<article><p>Text</p></article>",)]):
        assert html_text.learn_forms(spark.createDataFrame(rows, "html string"), "html") == {}
