"""Web pages with a mark on what is main text, to learn from. They are made up: common
page layouts, filled with invented words."""

from __future__ import annotations

import random

#: Parts of a page that aren't its main text. {line} is a sentence, {words} a few
#: words, {links} a list of links and {text} a paragraph's text.
OTHER_PARTS = [
    "<nav><ul>{links}</ul></nav>",
    '<div class="main-menu"><ul>{links}</ul></div>',
    '<ul class="breadcrumbs">{links}</ul>',
    '<div role="navigation"><a href="#">{words}</a> <a href="#">{words}</a></div>',
    "<header><a href='/'>{words}</a><p>{line}</p></header>",
    '<div id="header"><div class="logo">{words}</div>{words}</div>',
    '<div class="topbar masthead"><p>{line}</p></div>',
    "<footer><p>&copy; {words}</p><p>{line}</p></footer>",
    "<footer>&copy; {words} &middot; {line}</footer>",
    '<div class="site-footer"><ul>{links}</ul><p>{line}</p></div>',
    "<aside><h3>{words}</h3><p>{text}</p><ul>{links}</ul></aside>",
    '<div class="sidebar"><h2>{words}</h2><p>{line}</p><p>{text}</p></div>',
    '<div class="widget related-posts"><h3>{words}</h3><ul>{links}</ul></div>',
    '<div class="cookie-notice"><p>{text}</p><p>{words}</p></div>',
    '<div id="consentBanner">{line}</div>',
    '<div role="alert" class="notice"><p>{line}</p></div>',
    '<section class="newsletter-signup"><h3>{words}</h3><p>{line}</p></section>',
    '<div class="ad">{line}</div>',
    '<div class="advertisement"><p>{line}</p><p>{text}</p></div>',
    '<div class="sponsored promo"><a href="#">{line}</a></div>',
    "<form><p>{line}</p><label>{words}</label><input name='q'></form>",
    '<form class="search"><div>{words}</div></form>',
    '<div class="share-buttons"><a href="#">{words}</a><a href="#">{words}</a></div>',
]
#: What readers wrote below the main text.
COMMENTS = [
    '<section class="comments"><h2>{words}</h2><div><p>{text}</p></div><div><p>{line}</p><p>{text}</p></div></section>',
    '<div id="comments"><article class="comment"><h4>{words}</h4><p>{text}</p></article>'
    '<article class="comment"><p>{line}</p></article></div>',
    '<ol class="comment-list"><li><p>{text}</p></li><li><p>{line}</p></li></ol>',
    '<div class="replies discussion"><p>{text}</p><p>{text}</p></div>',
]
#: Elements that hold the main text; it stands in place of {main}.
HOLDERS = [
    "<article>{main}</article>", "<article>{main}</article>", "<main>{main}</main>", "<main><article>{main}</article></main>",
    '<article class="post"><div class="entry-content">{main}</div></article>', '<div class="content">{main}</div>',
    '<div id="articleBody">{main}</div>', '<section class="story">{main}</section>', "<div><div>{main}</div></div>",
    "<table><tr><td>{main}</td></tr></table>", "{main}",
]
#: Blocks of main text.
MAIN_BLOCKS = [
    "<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{line}</p>", "<p>{words}.</p>", "<h2>{words}</h2>",
    "<ul><li>{line}</li><li>{words}</li><li>{line}</li></ul>", "<blockquote><p>{line}</p></blockquote>", "<pre>{text}</pre>",
    "<figure><img src='x'><figcaption>{line}</figcaption></figure>", "<p>{line} <a href='#'>{words}</a> {line}</p>",
    "<table><tr><th>{words}</th><td>{line}</td></tr></table>", "<div>{text}</div>", "<section><h3>{words}</h3><p>{text}</p></section>",
]


def labelled_pages(n: int = 200, seed: int = 1) -> list[str]:
    """``n`` pages of these parts. The attribute ``data-main-text`` says of an element
    and what it holds whether that is main text (``yes`` or ``no``)."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choice("aeioubdglmnrst") for _ in range(draw.randint(2, 9)))
                        for _ in range(draw.randint(least, most))).capitalize()

    def fill(part: str) -> str:
        for name, make in (("{links}", lambda: "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7)))),
                           ("{words}", lambda: words(1, 4)), ("{line}", lambda: words(4, 14) + "."),
                           ("{text}", lambda: " ".join(words(3, 15) + "." for _ in range(draw.randint(2, 8))))):
            while name in part:
                part = part.replace(name, make(), 1)
        return part

    def others(most: int) -> str:
        parts = [fill(draw.choice(OTHER_PARTS)) for _ in range(draw.randint(0, most))]
        return "".join(f'<div data-main-text="no">{p}</div>' if draw.random() < 0.3 else p.replace(
            " ", ' data-main-text="no" ', 1) if p.index(" ") < p.index(">") else p.replace(">", ' data-main-text="no">', 1)
            for p in parts)

    pages = []
    for _ in range(n):
        blocks = [f"<h1>{words(2, 9)}</h1>", *(fill(draw.choice(MAIN_BLOCKS)) for _ in range(draw.randint(1, 9)))]
        if draw.random() < 0.2:
            blocks[0] = f"<header>{blocks[0]}</header>"
        for _ in range(draw.randint(0, 2)):  # something else in the midst of the text
            blocks.insert(draw.randint(1, len(blocks)), others(1))
        comments = f'<div data-main-text="no">{fill(draw.choice(COMMENTS))}</div>' if draw.random() < 0.4 else ""
        inside = comments if draw.random() < 0.5 else ""
        holder = draw.choice(HOLDERS).replace("{main}", "".join(blocks) + inside)
        pages.append(f'<html><body>{others(4)}<div data-main-text="yes">{holder}</div>{"" if inside else comments}{others(4)}'
                     "</body></html>")
    return pages
