"""Labelled web pages to train the main-text model on.

Pages are made up from common layouts: banners, menus, notices, adverts, an article,
sidebars, forms, reader comments and footers, in varying markup.  Elements whose text is
main content carry the attribute ``data-main``; every element below one counts as well,
unless it says ``data-main="no"``.
"""

from __future__ import annotations

import random

#: Class names and ids that sites give to the parts of a page.
NAMES = {
    "article": ["article", "post", "entry", "content", "main", "story", "article-body", "post-content", "entry-content", "text"],
    "menu": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "toc", "pagination", "tabs", "navigation"],
    "header": ["header", "top", "masthead", "banner", "site-header", "logo", "branding"],
    "footer": ["footer", "bottom", "site-footer", "copyright", "legal", "colophon"],
    "side": ["sidebar", "aside", "widget", "related", "recommended", "rail", "trending", "tags", "share", "social"],
    "notice": ["cookie", "cookies", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay", "paywall", "subscribe"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor", "banner-ad"],
    "form": ["form", "newsletter", "search", "login", "signup", "contact", "subscribe-form"],
    "comments": ["comments", "comment", "replies", "discussion", "responses", "comment-list", "disqus", "reader-comments"],
}
#: Elements that each part may be made of.
TAGS = {
    "menu": ["nav", "nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "footer", "div"],
    "side": ["aside", "div", "section"], "notice": ["div", "section", "p", "dialog"], "ad": ["div", "aside", "ins", "section"],
    "form": ["form", "form", "div"], "comments": ["section", "div", "ol"],
}
WORDS = "time people year way day thing world life hand part child eye place work week case point company number group".split()


def sentence(rng: random.Random, low: int = 1, high: int = 30) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "?", "", ","])


def prose(rng: random.Random) -> str:
    return " ".join(sentence(rng) for _ in range(rng.choice([1, 1, 1, 2, 3, 6])))


def links(rng: random.Random, n: int) -> str:
    one = lambda: f'<a href="/x">{" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 4)))}</a>'
    style = rng.choice(["<li>{}</li>", "{} ", "<span>{}</span> | "])
    rows = "".join(style.format(one()) for _ in range(n))
    return f"<ul>{rows}</ul>" if style.startswith("<li") else rows


def part(rng: random.Random, kind: str, mark: str = "") -> str:
    """One part of a page that isn't main content."""
    tag = rng.choice(TAGS[kind])
    plain = kind in ("menu", "header", "footer", "side", "form") and tag not in ("div", "section", "p", "ul")
    name = "" if plain and rng.random() < 0.6 else f' {rng.choice(["class", "class", "id"])}="{rng.choice(NAMES[kind])}"'
    inner = {
        "menu": lambda: links(rng, rng.randint(2, 9)),
        "header": lambda: f"<h1>{sentence(rng, 1, 5)}</h1>" * rng.randint(0, 1) + f"<p>{sentence(rng, 1, 9)}</p>",
        "footer": lambda: rng.choice([f"&copy; {sentence(rng, 1, 14)}", f"<p>{prose(rng)}</p>", links(rng, 4) + sentence(rng)]),
        "side": lambda: f"<h3>{sentence(rng, 1, 3)}</h3>" + rng.choice([links(rng, 5), f"<p>{prose(rng)}</p>"]),
        "notice": lambda: rng.choice(["{}", "<p>{}</p>"]).format(prose(rng)) + "<button>OK</button>" * rng.randint(0, 1),
        "ad": lambda: rng.choice(["{}", "<p>{}</p>", '<a href="/x">{}</a>']).format(prose(rng)),
        "form": lambda: rng.choice([f"<label>{sentence(rng, 1, 4)}</label>", prose(rng), f"<p>{prose(rng)}</p>"]) + (
            f"<input><button>{sentence(rng, 1, 2)}</button>" * rng.randint(0, 1)),
        "comments": lambda: f"<h3>{sentence(rng, 1, 2)}</h3>" + "".join(
            rng.choice(['<div class="comment"><p>{}</p></div>', "<li><p>{}</p></li>", "<p>{}</p>"]).format(prose(rng))
            for _ in range(rng.randint(1, 5))),
    }[kind]()
    return f"<{tag}{name}{mark}>{inner}</{tag}>"


def labelled_page(rng: random.Random) -> str:
    """One page with its main content marked."""
    some = lambda kinds, chance, mark="": "".join(part(rng, k, mark) for k in kinds if rng.random() < chance)
    blocks = [f"<h1>{sentence(rng, 1, 12)}</h1>"] if rng.random() < 0.65 else []
    for _ in range(rng.choice([0, 1, 2, 4, 8, 12])):
        blocks.append(rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>",
                                                     "<ul><li>{}</li></ul>", "<div>{}</div>", "<pre>{}</pre>"]).format(prose(rng)))
    if rng.random() < 0.6:
        for kind in ("ad", "side", "form", "notice", "menu", "footer", "header"):
            blocks.insert(rng.randint(0, len(blocks)), some([kind], 0.25, ' data-main="no"'))
    if rng.random() < 0.3:
        blocks.append(part(rng, "comments", ' data-main="no"'))
    if rng.random() < 0.35:  # nothing encloses the article but the page
        around = [some(kinds, chance, ' data-main="no"') for kinds, chance in (
            (["notice", "header", "menu", "ad", "form"], 0.4), (["comments", "side", "ad", "form", "menu", "notice"], 0.25), (["footer"], 0.6))]
        return f"<html><head><title>{sentence(rng)}</title></head><body data-main>{around[0]}{''.join(blocks)}{''.join(around[1:])}</body></html>"
    tag = rng.choice(["article", "article", "article", "main", "div", "section"])
    name = f' class="{rng.choice(NAMES["article"])}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    article = f"<{tag}{name} data-main>{''.join(blocks) or sentence(rng)}</{tag}>"
    if rng.random() < 0.3:
        article = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{article}{some(["side", "comments"], 0.6)}</div>'
    return (f"<html><head><title>{sentence(rng)}</title></head><body>{some(['notice', 'header', 'menu', 'ad', 'form'], 0.6)}"
            f"{article}{some(['comments', 'side', 'ad', 'form', 'menu', 'notice'], 0.35)}{some(['footer'], 0.9)}</body></html>")


def labelled_pages(n: int = 1000, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
