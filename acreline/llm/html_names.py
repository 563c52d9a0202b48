"""Extract content and boilerplate signals, and their reliability, from an element's tag, class, id and role.

A word such as "share" or "cookie" may describe an element's role or only its topic. ``cookie-notice`` describes only
a role, so it is unambiguous (``plain``); ``cookie-recipes`` is only a weak signal.
"""

import re
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_TAGS = ("article", "main")
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Boilerplate keywords in three groups: non-content additions, page layout, and things an article may also contain.
NON_CONTENT_WORDS = frozenset(
    """ad ads advert banner comment consent cookie copyright disqus gdpr masthead newsletter notice promo replies reply
    sponsor subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """aside breadcrumb complementary contentinfo dialog foot footer header menu modal nav navbar navigation pager
    pagination popup sidebar toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert related search share sharing side social widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Words that describe an element's position or shape and do not make a name ambiguous.
_NEUTRAL_WORDS = frozenset(
    """active area author bar block bottom box btn button card col column container desktop form global group holder
    icon info inline inner item layout left link list message meta mobile module outer overlay page panel primary
    reader region right row secondary section signup site slot sticky sub thread title top unit user wrap
    wrapper""".split()
)
_BOILERPLATE_WORDS = NON_CONTENT_WORDS | _LAYOUT_WORDS | _AMBIGUOUS_WORDS
# These stems also match inside longer words, such as "commentlist" or "sitefooter".
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|navbar|sidebar|sponsor"
)
_KNOWN_WORDS = sorted(
    _BOILERPLATE_WORDS | _CONTENT_WORDS | _NEUTRAL_WORDS,
    key=lambda word: (-len(word), word),
)
_PLAIN_WORD = re.compile(
    rf"(?:(?:{'|'.join(_KNOWN_WORDS)})(?:isement|ising|ed|s(?!\w))?)++|\w\w?"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" describe the context or topic, not the element itself.
_QUALIFIER = re.compile(r"(?:category|has|no|tag|with)[-_]")
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’)\]]*\Z""")


class NameFeatures(NamedTuple):
    """An element's name tokens, its boilerplate keywords (``furniture``) and those in unambiguous names (``plain``)."""

    words: frozenset[str] = frozenset()
    furniture: frozenset[str] = frozenset()
    plain: frozenset[str] = frozenset()
    as_content: bool = False

    @property
    def is_sure(self) -> bool:
        """Whether the tag or an unambiguous name explicitly marks the element as boilerplate."""
        return bool(self.plain - _AMBIGUOUS_WORDS)

    def is_label(self, text: str) -> bool:
        """Return whether the text is not a sentence and starts with a ``plain`` keyword, as in "Share this"."""
        return not ends_sentence(text) and not self.plain.isdisjoint(
            split_words(text)[:1]
        )


UNNAMED = NameFeatures()
_CONTENT_BY_TAG = NameFeatures(as_content=True)


def extract_name_features(tag: str, attributes: dict[str, str]) -> NameFeatures:
    """Extract name features, ignoring heading ids (which repeat the text) and body classes (which describe layout)."""
    if tag in ("html", "body") or (
        tag not in BOILERPLATE_TAGS
        and attributes.keys().isdisjoint(("class", "role", "id"))
    ):
        return _CONTENT_BY_TAG if tag in _CONTENT_TAGS else UNNAMED
    attribute_keys = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    words = set()
    boilerplate_words = BOILERPLATE_TAGS & {tag}
    explicit_words = boilerplate_words
    for name in (
        name
        for key in attribute_keys
        for name in attributes.get(key, "").split()
        if not _QUALIFIER.match(name)
    ):
        name_words = split_words(name)
        words.update(name_words)
        if matches := _BOILERPLATE_WORDS.intersection(name_words).union(
            _BOILERPLATE_STEM.findall(name.lower())
        ):
            boilerplate_words |= matches
            explicit_words |= (
                matches if all(map(_PLAIN_WORD.fullmatch, name_words)) else set()
            )
    return NameFeatures(
        frozenset(words),
        boilerplate_words,
        explicit_words,
        tag in _CONTENT_TAGS or bool(words & _CONTENT_WORDS),
    )


def split_words(text: str) -> list[str]:
    """Split text, or an identifier in any case style, into lowercase words."""
    return [word.lower() for word in _WORD.findall(text)]


def ends_sentence(text: str) -> bool:
    """Return whether already trimmed text ends with sentence-ending punctuation."""
    return bool(_SENTENCE_END.search(text[-8:]))
