"""Synthetic HTML pages that mimic common site layouts.

They share no code with the layouts that the extractor is trained on.
"""

from random import Random

from tests.llm.support import prose

SITE_KINDS = """magazine blog minified tables short_post interrupted utility_classes paper manual portal
    thread_inside newswire""".split()


def generate_site_page(kind: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    site = _SiteGenerator(f"{kind} {seed}")
    body = getattr(site, kind)()
    head = f"<head><title>{site.main[0]} | Site</title><script>var a = '<p>';</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", " ".join(site.main)


class _SiteGenerator(Random):
    def __init__(self, seed: str) -> None:
        super().__init__(seed)
        self.main: list[str] = []

    def magazine(self) -> str:
        comment = (
            "<li><article><footer><b>{name}</b></footer><p>{text}</p></article></li>"
        )
        return f"""<header><a href="/">{self.other(1, 3)}</a><nav>{self.menu()}</nav></header>
        <div role="dialog"><p>{self.other(10, 40)}</p><button>Accept</button></div>
        <main><article><header>{self.headline()}</header>{self.story()}
        <aside><p>{self.other(10, 50)}</p></aside>{self.story(3)}</article>
        <section><h2>Comments</h2><ol>{self.comments(comment)}</ol>{self.form()}</section></main>
        <aside><h3>Most read</h3>{self.menu(9)}</aside><footer><p>{self.legal()}</p></footer>"""

    def blog(self) -> str:
        comment = """<li class="comment depth-1"><div class="comment-author">{name} says:</div>
        <div class="comment-content"><p>{text}</p></div><a class="reply">Reply</a></li>"""
        return f"""<div id="page" class="site"><div id="masthead"><h1>{self.other(1, 3)}</h1>
        <p>{self.other(4, 9)}</p>{self.menu()}</div><div id="content"><div id="primary">
        <div class="post-17 post category-reviews tag-search">{self.headline()}
        <div class="entry-content">{self.story()}<div class="sharedaddy">Share this:
        {self.menu()}</div></div></div><div id="comments"><ol>{self.comments(comment)}</ol>
        {self.form()}</div></div><div id="secondary"><div class="textwidget"><h2>About</h2>
        <p>{self.other(15, 70)}</p></div>{self.menu(6)}</div></div>
        <div id="colophon">{self.legal()}</div></div>"""

    def minified(self) -> str:
        bar, banner, content, article, thread, sidebar, entry, author = (
            f'<div class="x{self.getrandbits(16)}">' for _ in range(8)
        )
        comment = f"{entry}{author}{{name}}</div><p>{{text}}</p></div>"
        return f"""{bar}{self.menu()}</div>{banner}We use cookies. {self.other(10, 40)}</div>
        {content}{article}{self.headline()}{self.story()}</div>{thread}{self.comments(comment)}</div></div>
        {sidebar}<p>{self.other(10, 40)}</p>{self.menu(8)}</div>{bar}<p>{self.legal()}</p></div>"""

    def tables(self) -> str:
        comment = "<tr><td><b>{name}</b> wrote:</td><td>{text}</td></tr>"
        return f"""<table width="100%"><tr><td colspan="3">{self.other(1, 4)}</td></tr>
        <tr><td width="150">{self.menu()}</td><td>{self.headline()}{self.story()}</td>
        <td width="200">Advertisement<br>{self.other(8, 30)}</td></tr></table>
        <table>{self.comments(comment)}</table><center><small>{self.legal()}</small></center>"""

    def short_post(self) -> str:
        comment = """<div><div><a href="/u">{name}</a> 3 days ago</div><p>{text}</p><p>{text}</p>
        <a href="#">Reply</a></div>"""
        return f"""<div>{self.menu()}</div><div>{self.headline()}<p>{self.text(15, 50)}</p></div>
        <div><h3>12 comments</h3>{self.comments(comment, 12)}{self.form()}</div>
        <div>{self.legal()}</div>"""

    def interrupted(self) -> str:
        return f"""<div>{self.menu()}</div><div>{self.headline()}<div>{self.story(4)}</div>
        <div><small>Advertisement</small><p>{self.other(8, 30)}</p></div><div>{self.story(4)}</div>
        <div><h4>Related articles</h4>{self.menu(9)}</div><div>{self.story(4)}</div>
        {self.form()}</div><div>{self.legal()}</div>"""

    def utility_classes(self) -> str:
        comment = """<div class="flex gap-2"><div class="text-sm font-bold">{name}</div>
        <div class="text-base">{text}</div></div>"""
        return f"""<div class="flex text-white">{self.menu()}</div><div class="mx-auto text-lg">
        {self.headline()}{self.story()}</div><div class="mt-8 text-gray-700"><h2>Discussion</h2>
        {self.comments(comment)}</div><div class="text-xs content-center">{self.legal()}</div>"""

    def paper(self) -> str:
        opening, sections = self.headline(), ""
        for heading in ("Introduction", "Related work", "Results", "Discussion"):
            self.main.append(heading)
            sections += f"<section><h2>{heading}</h2>{self.story(3)}</section>"
        return f"""<nav>{self.menu()}</nav><main><article>{opening}{sections}</article></main>
        <footer>{self.legal()}</footer>"""

    def manual(self) -> str:
        opening = self.headline() + self.story(3)
        rows = "".join(
            f"<tr><td>{self.text(1, 2)}<td>{self.text(3, 25)}" for _ in range(6)
        )
        return f"""<div class="toc">{self.menu(4)}{self.menu(4)}</div><div role="main">{opening}
        <table>{rows}</table>{self.story(3)}</div><div><a>Previous</a> <a>Next</a></div>
        <div role="contentinfo">{self.other(5, 20)}</div>"""

    def portal(self) -> str:
        teaser = '<div><h3><a href="/">{name}</a></h3><p>{text}</p></div>'
        return f"""<div id="top"><h1>{self.other(1, 2)}</h1>{self.menu()}</div><div id="cols">
        <div id="left">{self.comments(teaser)}</div><div id="middle"><h2>{self.text(3, 12)}</h2>
        {self.story()}</div><div id="right">{self.comments(teaser)}{self.form()}</div></div>
        <div id="end"><p>{self.other(8, 30)}</p></div>"""

    def thread_inside(self) -> str:
        comment = '<div class="c"><span>{name}</span><p>{text}</p></div>'
        return f"""<header>{self.menu()}</header><article class="has-comments">{self.headline()}
        {self.story(4)}<ins class="adsbygoogle">{self.other(5, 20)}</ins>{self.story(4)}
        <div><h3>Reader comments</h3>{self.comments(comment)}</div></article>
        <footer>{self.other(5, 30)}</footer>"""

    def newswire(self) -> str:
        opening = self.headline()
        blocks = "".join(
            f"<div><div><p>{self.text(8, 50)}</p></div></div>" for _ in range(9)
        )
        return f"""<div><div>{self.menu()}</div><div><div><div>{opening}</div></div>
        <div>{blocks}</div></div><div><h2>Recommended</h2>{self.menu(12)}</div>
        <div>{self.menu()}<p>{self.legal()}</p></div></div>"""

    def headline(self) -> str:
        return f"<h1>{self.text(3, 12)}</h1>"

    def story(self, max_extra_blocks: int = 10) -> str:
        blocks = [f"<p>{self.text(20, 120)}</p>"]
        for block_type in self.choices(
            "pppppphlqra", k=self.randint(1, max_extra_blocks)
        ):
            if block_type == "h":
                blocks.append(f"<h2>{self.text(2, 7)}</h2><p>{self.text(20, 120)}</p>")
            elif block_type == "l":
                blocks.append(
                    f"<ul>{''.join(f'<li>{self.text(2, 15)}' for _ in range(3))}</ul>"
                )
            elif block_type == "a":
                blocks.append(
                    f"<p>{self.text(4, 30)} <a>{self.text(1, 9)}</a> {self.text(1, 9)}"
                )
            else:
                tag = {"p": "p", "q": "blockquote", "r": "pre"}[block_type]
                blocks.append(f"<{tag}>{self.text(3, 120)}</{tag}>")
        return "".join(blocks)

    def comments(self, template: str, max_comments: int = 6) -> str:
        entries = range(self.randint(2, max_comments))
        return "".join(
            template.format(name=self.other(1, 2), text=self.other(5, 80))
            for _ in entries
        )

    def menu(self, max_words: int = 2) -> str:
        links = (
            f'<li><a href="/">{self.other(1, max_words)}</a>'
            for _ in range(self.randint(3, 9))
        )
        return f"<ul>{''.join(links)}</ul>"

    def form(self) -> str:
        return f"<form><p>{self.other(5, 25)}</p><input name=mail><button>Send</button></form>"

    def legal(self) -> str:
        return f"&copy; 2024 {self.other(2, 40)}"

    def text(self, min_words: int, max_words: int) -> str:
        self.main.append(prose(self, self.randint(min_words, max_words)))
        return self.main[-1]

    def other(self, min_words: int, max_words: int) -> str:
        return prose(self, self.randint(min_words, max_words)).upper()
