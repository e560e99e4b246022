"""Example pages for the block labeller: common layouts, filled with the words of real pages.

Every page is put together from containers that sites use for their main text and for what
surrounds it, in varying order and nesting. Blocks of main text start with ``MAIN``.
"""

from __future__ import annotations

import random

MAIN = "\ue000"  # a private-use character, which no page shows

BODIES = (
    "article; main; div class=content; div id=content; div class=post-content; div class=entry-content; "
    "div class=article-body; section class=story; div class=text; td class=content; div id=main; div class=post; "
    "div class=page; div; section; article class=post; div role=main"
).split("; ")
# Containers of what is not main text, with phrases that are typical of them.
AROUND = {
    "nav; ul class=menu; div class=nav; div id=menu; div class=navbar; nav class=main-menu; div class=breadcrumbs; div class=pagination; ol class=breadcrumb": (
        "Home; About us; Contact; Products; Blog; News; Startseite; Kontakt; Accueil; Inicio; Next; Previous; Login"
    ),
    "header; div class=header; div id=header; header class=site-header; div class=top-bar; div class=masthead; div class=logo": (
        "Welcome to our site; Daily news; The best of the web; Sign in; Search"
    ),
    "footer; div class=footer; div id=footer; footer class=site-footer; div class=copyright; div class=bottom": (
        "© 2024 All rights reserved; Privacy policy; Terms of use; Impressum; Datenschutz; Mentions légales; Powered by"
    ),
    "aside; div class=sidebar; div id=sidebar; aside class=widget; div class=related; div class=recommended; div class=more-stories; section class=teasers; div class=trending": (
        "Related articles; Read more; You may also like; Most popular; Latest posts; Tags; Archive; Top stories"
    ),
    "div class=ad; div class=ads; div class=advert; div class=advertisement; div class=banner; div class=sponsored; div class=promo; div id=ad-top; ins class=adsbygoogle": (
        "Advertisement; Buy now; Special offer; Sponsored; Click here; Anzeige; Publicité; Only today"
    ),
    "div class=cookie-notice; div id=cookie-banner; div class=notice; div class=gdpr; div class=consent; div class=popup; div class=modal; div role=alert; div class=alert; p class=notice": (
        "We use cookies to improve your experience; Accept all; By continuing you agree; Wir verwenden Cookies; Please enable JavaScript"
    ),
    "form; form class=search; form class=newsletter; div class=login; div class=subscribe; div class=newsletter; form id=signup": (
        "Subscribe to our newsletter; Your email; Submit; Password; Send; Search; Name"
    ),
    "div class=comments; section id=comments; ol class=comment-list; div class=comment; div id=disqus_thread; div class=comment-body; div class=replies; section class=discussion; ul class=reader-comments": (
        "Leave a reply; 3 comments; Anonymous says; Reply; Great post; Posted by; Thanks for sharing; I disagree"
    ),
    "div class=share; div class=social; ul class=share-buttons; div class=author-box; div class=byline-tools; div class=toolbar": (
        "Share on Facebook; Tweet; Follow us; Print; Email this"
    ),
}
KINDS = [(tags.split("; "), phrases.split("; ")) for tags, phrases in AROUND.items()]


def _element(draw: random.Random, opening: str, inside: str) -> str:
    tag, _, rest = opening.partition(" ")
    name, _, value = rest.partition("=")
    extra = f' {name}="{value}"' if name and draw.random() < 0.9 else ""
    return f"<{tag}{extra}>{inside}</{tag}>"


def example_page(draw: random.Random, words: list[str]) -> str:
    """One page, with ``MAIN`` before each block of its main text."""

    def prose(least: int, most: int) -> str:
        return " ".join(draw.choices(words, k=draw.randint(least, most)))

    def around() -> str:
        tags, phrases = draw.choice(KINDS)
        parts = []
        for _ in range(draw.choice([1, 1, 2, 4, 7])):
            text = draw.choice([draw.choice(phrases), prose(1, 4), prose(5, 40)])
            form = draw.choice(["{}", "<p>{}</p>", '<li><a href="/x">{}</a></li>', "<div>{}</div>", "<h3>{}</h3>", '<p><a href="/y">{}</a></p>'])
            parts.append(form.format(text))
        return _element(draw, draw.choice([tags[0], draw.choice(tags)]), "".join(parts))

    def main() -> str:
        parts = [f"<h1>{MAIN}{prose(2, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.choice([1, 2, 4, 8, 14])):
            text = MAIN + prose(*draw.choice([(1, 4), (5, 30), (30, 120)]))
            form = ["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<pre>{}</pre>"]
            parts.append(draw.choice(form).format(text))
            if draw.random() < 0.06:
                parts.append(around())
        return "".join(parts)

    body = _element(draw, draw.choice(BODIES[:2] if draw.random() < 0.4 else BODIES), main())
    if draw.random() < 0.3:
        side = around()
        body = _element(draw, draw.choice(["div class=wrapper", "div class=container", "div", "main"]), draw.choice([side + body, body + side]))
    before = "".join(around() for _ in range(draw.randint(0, 4)))
    after = "".join(around() for _ in range(draw.randint(0, 4)))
    return f"<html><head><title>{prose(2, 8)}</title></head><body>{before}{body}{after}</body></html>"
