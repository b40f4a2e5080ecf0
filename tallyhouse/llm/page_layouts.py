"""Synthetic training pages in varied layouts, with known main text.

Node features ignore the filler words, so these encode the labels: :data:`MAIN_WORD` appears only
in the article. Each page marks its components with semantic tags, descriptive class names,
captions or nothing at all, so the classifier learns to use such hints without relying on them.
"""

from random import Random

MAIN_WORD = "story"
_OTHER_WORD = "other"

# Maps each page component to the semantic tag it may use and its typical class names.
_PAGE_COMPONENTS = {
    "article": (
        "article",
        ["post", "entry-content", "story", "content", "post social"],
    ),
    "main": ("main", ["main", "content", "primary"]),
    "title": ("header", ["entry-header", "post-title"]),
    "body": ("section", ["article-body", "text", "inner"]),
    "wrapper": (
        "div",
        ["page", "container", "row", "layout sidebar-left", "site nav-open"],
    ),
    "header": ("header", ["header", "masthead", "top"]),
    "menu": ("nav", ["nav", "main-menu", "breadcrumbs", "links"]),
    "notice": ("div", ["cookie-notice", "consent", "banner"]),
    "advert": ("div", ["ad", "sponsored", "promo", "article-ad", "sponsored-content"]),
    "sharing": ("div", ["share", "post-tags"]),
    "sidebar": ("aside", ["sidebar", "related-post", "widget"]),
    "form": ("form", ["newsletter", "search"]),
    "comments": ("section", ["comments", "discussion", "post-comments"]),
    "comment": ("article", ["comment", "comment-body", "item"]),
    "footer": ("footer", ["footer", "legal", "bottom"]),
}
_SEMANTIC_COMPONENTS = {
    "article",
    "main",
    "title",
    "header",
    "menu",
    "sidebar",
    "form",
    "footer",
}
# Boilerplate words that may also appear in an article.
_DISTRACTOR_WORDS = ["discussion", "related", "advertising", "says", "cookies", "©"]


def generate_synthetic_page(seed: int) -> str:
    return _PageGenerator(seed).page()


class _PageGenerator(Random):
    def page(self) -> str:
        self.style = self.choice(["tags", "classes", "bare"])
        headline = f"A {self.words(1, 14, MAIN_WORD)}"
        title = f"<title>{headline} - {self.words(1, 3)}</title>" * self.chance(0.7)
        return title + self.body(headline)

    def body(self, headline: str) -> str:
        column = self.some(0.15, self.menu, self.advert) + self.article(headline)
        column += self.some(
            0.3, self.advert, self.sidebar, self.comments, self.comments, self.form
        )
        left = self.some(0.2, self.sidebar)
        right = self.some(0.4, self.sidebar)
        top = self.some(0.55, self.notice, self.header, self.menu, self.advert)
        bottom = self.some(0.85, self.footer) + self.some(
            0.15, self.notice, self.hidden
        )
        if self.chance(0.1):
            return f"<table><tr><td>{top}<tr><td>{left}<td>{column}<td>{right}<tr><td>{bottom}"
        middle = self.maybe_in("wrapper", left + self.maybe_in("main", column) + right)
        html = self.maybe_in("wrapper", top + middle + bottom)
        return self.choices([html, f"<form>{html}</form>", self.story()], [30, 1, 2])[0]

    def article(self, headline: str) -> str:
        level = self.choice([1, 1, 1, 2])
        title = f"<h{level}>{headline}</h{level}>" * self.chance(0.85)
        story = self.maybe_in("body", self.story(), 0.3)
        boilerplate = self.some(
            0.1, self.sharing, self.sidebar, self.comments, self.footer, named=True
        )
        if self.chance(0.3):
            story = story * self.chance(0.3) + self.sections()
        return self.maybe_in(
            "article", self.maybe_in("title", title, 0.2) + story + boilerplate, 0.9
        )

    def sections(self) -> str:
        """Generate article sections, optionally separated by headings or boilerplate."""
        has_headings, html = self.chance(0.5), ""
        for _ in range(self.randint(2, 5)):
            heading = f"<h2>{self.words(1, 4, MAIN_WORD)}{self.sometimes(0.3, *_DISTRACTOR_WORDS)}</h2>"
            inner_html = heading * has_headings + self.story(6)
            html += (
                f"<div>{inner_html}</div>"
                if self.chance(0.5)
                else self.part("body", inner_html)
            )
            html += self.some(
                0.3, self.choice([self.advert, self.sidebar, self.form]), named=True
            )
        return html

    def story(self, max_paragraphs: int = 24) -> str:
        max_words = self.choice([8, 60, 150, 150, 400])
        paragraphs = [
            self.paragraph(MAIN_WORD, max_words)
            for _ in range(self.amount(1, max_paragraphs))
        ]
        template = self.choices(
            ["{}", "<div>{}</div>", "<div><div>{}</div></div>"], [12, 1, 1]
        )[0]
        paragraphs = [template.format(paragraph) for paragraph in paragraphs]
        for _ in range(self.amount(1, 1 + max_paragraphs // 4) - 1):
            builders = [
                self.advert,
                self.sharing,
                self.sidebar,
                self.form,
                self.hidden,
                self.notice,
            ]
            builders.append(self.menu)
            boilerplate = self.some(1, self.choice(builders), named=True)
            position = self.randint(0, len(paragraphs))
            paragraphs.insert(
                position, boilerplate if self.chance(0.5) else self.feature()
            )
        html = "".join(paragraphs)
        with_breaks = html.replace("<p>", "").replace("</p>", "<br>")
        return self.choices([html, html.replace("p>", "div>"), with_breaks], [8, 1, 1])[
            0
        ]

    def feature(self) -> str:
        short_text = self.words(1, 10, MAIN_WORD)
        long_text = self.words(3, 80, MAIN_WORD)
        short_text += self.sometimes(0.1, *_DISTRACTOR_WORDS)
        return self.choice(
            [
                f"<h2>{short_text}</h2>",
                f"<ul>{f'<li>{short_text}</li>' * self.randint(2, 4)}</ul>",
                f"<table>{f'<tr><td>{short_text}</td><td>{short_text}</td></tr>' * 2}</table>",
                f"<blockquote><p>{long_text}</p></blockquote>",
                f"<section><h3>{short_text}</h3><p>{long_text}</p></section>",
                f"<figure><img><figcaption>{short_text}</figcaption></figure>",
                f"<pre>{long_text}</pre>",
                long_text,
            ]
        )

    def header(self) -> str:
        tag = self.choice(["h1", "div", "div", "a", "p"])
        logo = f"<{tag}>{self.words(1, 12)}</{tag}>"
        return self.part("header", logo + self.some(0.4, self.menu))

    def menu(self) -> str:
        return self.part("menu", self.links(3))

    def sharing(self) -> str:
        return self.part("sharing", self.links(2))

    def notice(self) -> str:
        button = f"<button>{_OTHER_WORD}</button>" * self.randint(0, 2)
        return self.part(
            "notice", self.blurb(60, self.sometimes(0.5, "cookies")) + button
        )

    def advert(self) -> str:
        return self.captioned("advert", "advertisement", self.blurb(50))

    def hidden(self) -> str:
        return f"<div hidden>{self.blurb(100)}</div>"

    def sidebar(self) -> str:
        teaser_template = self.choice(
            ["{1}", "{1}", "<article><h4><a>{0}</a></h4>{1}</article>"]
        )
        teasers = [
            (self.words(2, 8), self.blurb(100)) for _ in range(self.randint(0, 3))
        ]
        blurbs = "".join(teaser_template.format(*teaser) for teaser in teasers)
        return self.captioned(
            "sidebar", "related", blurbs + self.links(10) * self.chance(0.7), 0.4
        )

    def form(self) -> str:
        controls = (
            f"<label>{self.words(1, 6)}</label><input><button>{_OTHER_WORD}</button>"
        )
        return self.part("form", self.blurb(40) * self.chance(0.6) + controls)

    def comments(self) -> str:
        author_template = self.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        author_suffix = self.sometimes(0.3, "wrote")
        reply_link = "<a>reply</a>" * self.chance(0.25)
        entry_template = self.choice(
            ["{}", "{}", "{}", "<li>{}</li>", "<tr><td>{}</td></tr>"]
        )
        entries = ""
        for _ in range(self.amount(1, 12)):
            text = "".join(self.blurb(200) for _ in range(self.amount(1, 2)))
            entry = (
                author_template.format(self.words(1, 3) + author_suffix)
                + text
                + reply_link
            )
            entries += entry_template.format(self.part("comment", entry))
        return self.captioned("comments", "comments", entries, 0.4)

    def footer(self) -> str:
        legal_text = self.blurb(50, self.sometimes(0.5, "©"))
        return self.part("footer", legal_text + self.links(2) * self.chance(0.4))

    def captioned(
        self,
        component: str,
        caption: str,
        inner_html: str,
        heading_probability: float = 0,
    ) -> str:
        """Render a component, sometimes with a caption that makes tag and class hints optional."""
        if not self.chance(0.35):
            heading = f"<h3>{self.words(1, 4)}</h3>" * self.chance(heading_probability)
            return self.part(component, heading + inner_html)
        tag = self.choice(["h2", "h3", "div", "p"])
        inner_html = f"<{tag}>{caption}</{tag}>{inner_html}"
        return (
            f"<div>{inner_html}</div>"
            if self.chance(0.5)
            else self.part(component, inner_html)
        )

    def part(self, component: str, inner_html: str) -> str:
        tag, classes = _PAGE_COMPONENTS[component]
        has_class = self.style != "bare"
        if self.style != "tags" or self.chance(0.15):
            tag = "div"
        elif component in _SEMANTIC_COMPONENTS:
            has_class = self.chance(0.3)
        return f'<{tag} class="{self.choice(classes) * has_class}">{inner_html}</{tag}>'

    def maybe_in(
        self, component: str, inner_html: str, probability: float = 0.5
    ) -> str:
        return (
            self.part(component, inner_html) if self.chance(probability) else inner_html
        )

    def some(self, probability: float, *builders, named: bool = False) -> str:
        """Call each builder with the given probability and concatenate the results.

        ``named`` forces class names on bare pages, since boilerplate inside an article can't be
        identified without a markup hint.
        """
        original_style = self.style
        if named and original_style == "bare":
            self.style = "classes"
        html = "".join(build() for build in builders if self.chance(probability))
        self.style = original_style
        return html

    def links(self, max_words: int) -> str:
        links = [
            f"<a>{self.words(1, max_words)}</a>" for _ in range(self.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.5)
            else " | ".join(links)
        )

    def blurb(self, max_words: int, suffix: str = "") -> str:
        if self.chance(0.5):
            return self.paragraph(_OTHER_WORD, max_words, suffix)
        return self.words(2, max_words) + suffix

    def paragraph(self, word: str, max_words: int, suffix: str = "") -> str:
        suffix += f" <a>{self.words(1, 9, word)}</a>" * self.chance(0.15)
        suffix += self.sometimes(0.03, *_DISTRACTOR_WORDS)
        suffix += self.sometimes(0.05, f"<span hidden>{self.words(1, 6)}</span>")
        return f"<p>{self.words(self.choice([1, max_words // 4]), max_words, word)}{suffix}</p>"

    def sometimes(self, probability: float, *words: str) -> str:
        return f" {self.choice(words)}" * self.chance(probability)

    def words(self, min_words: int, max_words: int, word: str = _OTHER_WORD) -> str:
        return " ".join([word] * self.amount(min_words, max_words))

    def amount(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``."""
        return round(low * (high / low) ** self.random())

    def chance(self, probability: float) -> bool:
        return self.random() < probability
