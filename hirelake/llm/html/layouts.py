"""Synthetic web pages with random layouts and known main text, to train the standard extractor."""

from hirelake.llm.examples import RandomTextGenerator

# The semantic HTML tag and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "menu nav navbar main-nav navigation breadcrumbs pagination"),
    "notice": ("div", "cookie-notice consent gdpr-banner popup alert notice"),
    "advert": ("div", "ad ads ad-slot advert sponsored promo sponsored-content"),
    "sidebar": ("aside", "sidebar side-column widget trending"),
    "related": (
        "aside",
        "related related-posts recommended share social-links post-tags",
    ),
    "form": ("form", "newsletter subscribe search login signup"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer foot legal copyright"),
    "main": ("main", "main content main-content page"),
    "article": ("article", "article post story entry content"),
    "body": ("div", "entry-content post-body article-text articleBody prose"),
    "head": ("header", "entry-header post-head article-header"),
    "wrapper": ("div", "container wrapper row column inner layout"),
}


def generate_page(seed: int) -> dict[str, str]:
    """Generate one page and return its ``html`` and ``main_text``."""
    site = _SiteTemplate(seed)
    return {"html": site.page(), "main_text": "\n\n".join(site.blocks)}


class _SiteTemplate(RandomTextGenerator):
    """Page generator for a site using semantic tags, descriptive class names, both or neither."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic = self.choice([0, 0, 0.6, 1, 1])
        self.telling = self.choice([0, 0.6, 1, 1])
        self.paragraph_tag = self.choice(["p"] * 6 + ["div", "br"])
        self.blocks: list[str] = []

    def page(self) -> str:
        """Generate a page with one article, almost always surrounded by boilerplate."""
        if self.chance(0.04):
            return self._article()
        top = self._some(
            {self._header: 0.6, self._menu: 0.8, self._notice: 0.3, self._advert: 0.4}
        )
        after_article = self._some(
            {self._comments: 0.4, self._related: 0.3, self._form: 0.15}
        )
        main_column = self._article() + after_article
        if self.chance(0.5):
            main_column = self._part(
                "main", self._some({self._menu: 0.2, self._advert: 0.15}) + main_column
            )
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self.choice([0, 0, 1, 1, 2]))),
        ]
        self.shuffle(columns)
        middle = "".join(columns)
        if self.chance(0.1):
            middle = f"<table><tr>{_wrap_each_in_tag('td', columns)}</tr></table>"
        bottom = self._some({self._footer: 0.9, self._notice: 0.2, self._advert: 0.2})
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        if self.chance(0.03):
            body = self.choice(
                [f"<form>{body}</form>", f'<div class="has-sidebar">{body}</div>']
            )
        return f"<html><body>{body}</body></html>"

    def _part(self, section: str, inner_html: str, recognisable: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self.chance(self.semantic) else "div"
        use_descriptive_class = self.chance(self.telling) or (
            recognisable and tag in ("div", "section")
        )
        class_name = (
            self.choice(class_names.split())
            if use_descriptive_class
            else f"x{self.randrange(999)}"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self.chance(0.3):
            inner_html = self._part("wrapper", inner_html)
        return inner_html

    def _some(self, probabilities: dict) -> str:
        sections = [
            builder()
            for builder, probability in probabilities.items()
            if self.chance(probability)
        ]
        self.shuffle(sections)
        return "".join(sections)

    def _main(self, text: str) -> str:
        self.blocks.append(text)
        return text

    def _article(self) -> str:
        head = ""
        if self.chance(0.8):
            head = _wrap_each_in_tag(
                self.choice(["h1"] * 5 + ["h2"]), [self._main(self.phrase(1, 12))]
            )
        if self.chance(0.2):
            head += f'<div class="{self.choice(["byline", "post-meta"])}">{self.phrase(2, 5)}</div>'
        if head and self.chance(0.25):
            head = self._part("head", head)
        if self.chance(0.2):
            num_sections = self.randint(2, 4)
            tag = self.choice(["section", "div"])
            body = "".join(
                _wrap_each_in_tag(tag, [self._body(4)]) + self._insert(0.3)
                for _ in range(num_sections)
            )
        else:
            body = self._body(60 if self.chance(0.04) else self.choice([1, 3, 8, 14]))
        if self.chance(0.4):
            body = self._wrapped(self._part("body", body))
        tail = self._insert(0.25) + (self._comments(True) if self.chance(0.1) else "")
        if self.chance(0.05):
            return head + body + tail
        return self._wrapped(self._part("article", head + body + tail))

    def _body(self, max_blocks: int) -> str:
        builders = (
            [self._paragraph] * 14 + [self._subheading] * 2 + [self._list, self._inset]
        )
        extra_blocks = (
            self._insert(0.06) + self.choice(builders)()
            for _ in range(self.randrange(max_blocks))
        )
        return self._paragraph() + "".join(extra_blocks)

    def _paragraph(self) -> str:
        typical_text = self.sentences(1, self.choice([1, 3, 6, 12]))
        edge_case_text = self.choice([self.phrase(1, 150), self.phrase(1, 1) + "."])
        words = self._main(
            edge_case_text if self.chance(0.12) else typical_text
        ).split()
        for _ in range(self.choice([0, 0, 0, 1, 3]) if len(words) > 8 else 0):
            i = self.randrange(len(words))
            words[i] = self.choice(['<a href="/">{}</a>', "<b>{}</b>"]).format(words[i])
        if self.paragraph_tag == "br":
            return " ".join(words) + "<br><br>"
        return _wrap_each_in_tag(self.paragraph_tag, [" ".join(words)])

    def _subheading(self) -> str:
        return (
            _wrap_each_in_tag("h2", [self._main(self.phrase(1, 8))]) + self._paragraph()
        )

    def _list(self) -> str:
        items = (
            self.choice([self.phrase, self.sentences])()
            for _ in range(self.randint(2, 6))
        )
        return (
            f"<ul>{_wrap_each_in_tag('li', [self._main(item) for item in items])}</ul>"
        )

    def _inset(self) -> str:
        if self.chance(0.25):
            rows = [
                _wrap_each_in_tag("td", [self._main(self.phrase(2, 4)) for _ in "ab"])
                for _ in "abc"
            ]
            return f"<table>{_wrap_each_in_tag('tr', rows)}</table>"
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
            "<figure><img><figcaption>{}</figcaption></figure>",
        ]
        return self.choice(templates).format(self._main(self.sentences(1, 3)))

    def _insert(self, probability: float) -> str:
        """With the given probability, return inline boilerplate distinguishable from main text."""
        if not self.chance(probability):
            return ""
        return self.choice(
            [self._advert(True), self._notice(True), self._related(), self._form()]
        )

    def _links(self, min_links: int, max_links: int, max_words: int) -> str:
        num_links = self.randint(min_links, max_links)
        links = [
            f'<a href="/">{self.phrase(1, max_words)}</a>' for _ in range(num_links)
        ]
        variants = [f"<ul>{_wrap_each_in_tag('li', links)}</ul>"] * 3 + [
            " | ".join(links),
            _wrap_each_in_tag("div", links),
        ]
        return self.choice(variants)

    def _blurb(self, max_sentences: int) -> str:
        return _wrap_each_in_tag(
            self.choice(["p", "p", "div", "span"]), [self.sentences(1, max_sentences)]
        )

    def _label(self) -> str:
        return _wrap_each_in_tag(
            self.choice(["h2", "h3", "h4"]), [self.phrase(2, 3)] * self.chance(0.7)
        )

    def _header(self) -> str:
        site_name = self.choice(['<a href="/">{}</a>', "{}"]).format(self.phrase())
        site_name = _wrap_each_in_tag(self.choice(["h1", "div", "div"]), [site_name])
        extra_sections = self._some(
            {self._menu: 0.4, self._form: 0.15, lambda: self._blurb(1): 0.4}
        )
        return self._part("header", self._wrapped(site_name + extra_sections))

    def _menu(self) -> str:
        return self._part("menu", self._links(2, 8, 2))

    def _notice(self, recognisable: bool = False) -> str:
        action = self.choice(["<button>OK</button>", self._links(1, 2, 2), ""])
        return self._part("notice", self._blurb(3) + action, recognisable)

    def _advert(self, recognisable: bool = False) -> str:
        inner_html = self.choice(
            [self.sentences(1, 2), self._blurb(3), self._links(1, 1, 9)]
        )
        return self._part("advert", inner_html, recognisable)

    def _related(self) -> str:
        return self._part(
            "related", self._label() + self._links(2, 5, self.choice([1, 9]))
        )

    def _form(self) -> str:
        return self._part(
            "form", self._label() + self._blurb(2) + "<input><button>Go</button>"
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teaser = self._links(1, 1, 7) + self._blurb(2)
            inner_html = self._label() + self.choice(
                [self._links(2, 6, 6), self._blurb(5), teaser]
            )
            return _wrap_each_in_tag(
                self.choice(["div", "div", "span", "article"]), [inner_html]
            )

        return self._part(
            "sidebar", "".join(build_widget() for _ in range(self.randint(1, 3)))
        )

    def _comments(self, recognisable: bool = False) -> str:
        author_template = self.choice(
            ['<a href="/">{}</a>', "<b>{}</b>", "<div>{}</div>", ""]
        )
        reply_link = self.choice(['<a href="/">Reply</a>', ""])
        comments = [
            author_template.format(self.phrase(2, 2))
            + self._blurb(self.choice([1, 3, 8]))
            + reply_link
            for _ in range(self.randint(1, 6))
        ]
        comments_html = "".join(self._part("comment", comment) for comment in comments)
        comments_html = self.choice(
            [
                comments_html,
                comments_html,
                f"<ol>{_wrap_each_in_tag('li', comments)}</ol>",
            ]
        )
        inner_html = self._label() + comments_html + self._some({self._form: 0.3})
        return self._part("comments", inner_html, recognisable)

    def _footer(self) -> str:
        links = self._links(2, 6, 2) if self.chance(0.5) else ""
        return self._part("footer", self._wrapped(links + self._blurb(3)))


def _wrap_each_in_tag(tag: str, contents: list[str]) -> str:
    return "".join(f"<{tag}>{inner_html}</{tag}>" for inner_html in contents)
