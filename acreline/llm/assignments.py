"""Parse ``name = literal`` assignments from source code and configuration, and score the literals as secrets.

A single lexer handles the common syntax of Python, JavaScript, Go, Java, PHP, shell, dotenv, INI, YAML, JSON and XML,
because corpus documents are not labeled by language and often embed code in prose.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Confidence that a name with each suffix holds a secret.
_SENSITIVE_SUFFIXES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "pass": 0.8,
    "secret": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "auth": 0.8,
    "authorization": 0.9,
    "access key": 1.0,
    "account key": 1.0,
    "api key": 1.0,
    "auth key": 1.0,
    "encryption key": 1.0,
    "license key": 0.8,
    "master key": 1.0,
    "private key": 1.0,
    "secret key": 1.0,
    "signing key": 1.0,
    "ssh key": 0.9,
    "tls key": 0.9,
}
# Sensitive words earlier in a name are down-weighted, and ignored if the name ends in a metadata word.
_NON_SUFFIX_WEIGHT = 0.8
_SECRET_METADATA_WORDS = frozenset(
    """count dir endpoint env error expiry field file format header hint id label length message method mode name
    path pattern policy prefix prompt provider regex scheme size text timeout ttl type uri url user username""".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)change_?me|example|false|nil|none|null|optional|password|placeholder|redacted|required|secret|string"
    r"|todo|token|true|undefined|your[-_ ].*|<.*>|(.)\1*|(?:~|\.\.?)/.*|[\w./-]+\.(?:key|pem|pub)"
    r"|(?:%(?:\(\w+\))?[dqrsv]\W?)+|%[A-Za-z_][\w.()]*%|%?\{[\w.]*\}|\{\{.*\}\}|\{\s*[\"'\\].*\}"
)
# A literal with more spaces than this is a phrase, unless it is an ASCII-armored private key. A phrase may just be
# prose, so its strength is fixed regardless of length, and it needs a high-confidence name to score above 0.5.
_MAX_SPACES = 3
_PHRASE_STRENGTH = 0.55
_PRIVATE_KEY = re.compile(
    r"\s*+-----BEGIN [A-Z ]{0,20}PRIVATE KEY.*?[A-Za-z0-9+/]{32}", re.DOTALL
)
# Character classes and their sizes, and the estimated entropy in bits at which a value reaches full strength.
_ALPHABETS = [
    (re.compile(pattern), size)
    for pattern, size in (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), (r"[^\w ]", 32))
]
_FULL_STRENGTH_BITS = 56

_NAME = r"[A-Za-z_][\w.-]*+"
_URL_LOGIN = r"://(?P<url_user>[^\s:/@]*+):(?=[^\s/@]++@)"
_ASSIGNMENT_TARGET = re.compile(
    rf"""<(?P<element>{_NAME})>(?=[^<>\n]++</)
    | {_URL_LOGIN}
    | \(\ *["'](?P<argument>{_NAME})["']\ *,\ *
    | (?:\#define|\bENV) [ \t]++ (?P<declared>{_NAME}) [ \t]++ (?![=:])
    | \. (?:set|with) _? (?P<setter>[A-Za-z]\w*+) \(\ *+ (?!["']{_NAME}["']\ *,)
    | (?<!\S) -- (?P<option>{_NAME}) \ ++ (?![-=:+?] | [A-Za-z]++[.,;:!?)]*+(?!\S))
    | ^ [ \t]*+ (?:(?:const|let|var)\ ++)? [(\[]? (?P<names>{_NAME} (?:,\ *+{_NAME})++) [)\]]? \ *+ :?=\ *+ [(\[]?
    | (?<![\w.-]) -{{0,2}} (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: :\ *+ (?:str|bytes|[Ss]tring|&str|Final[\w\[\]]*+) \ *+ = | string\ *+ =
        | := | => | [+?]?=(?![=~]) | :(?![:/]) )
      [ \t]*+""",
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
# Prefixes to skip before a literal value: a wrapper or decoder call, a lookup that uses it as the default,
# or a parenthesis or line break that wraps a long value.
_VALUE_PREFIX = re.compile(
    r"""(?: (?:new\ |\[\])? (?:\w++\.)*+ (?:Secret\w*+|Some|String(?:::from)?|atob|b64decode|bytes?|str) \(\ *+
    | (?:\w++\.)*+ (?:env|fetch|get|getProperty|getenv) \(\ *+ ["'][\w.-]++["'] \ *+,\ *+
    | [\w.]++ (?:[(\[][^()\[\]\n]*+[)\]])? \ *+ (?:\|\||\?[?:]|or\b) \ *+ (?=["'`])
    | "?\$\{\w++:[-=]
    | \( \s*+ (?=[bfru]{0,2} ["'`] [^"'`\n]*+ ["'`] (?!\s*+,))
    | \\? \r?\n [ \t]++ (?=["'`] [^"'`\n]*+ ["'`] (?![ \t]*+[:=]))
    )*+""",
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[bfru]{0,2} (?P<quote>"{3}|'{3}|["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | \$\{? (?P<variable>[A-Za-z_][\w.]*+) \}?
    | (?P<bare>[^\s"'`,;&()<>\[\]{}$]++) (?P<call>[(\[])?""",
    re.VERBOSE | re.ASCII,
)
_LOGIN_URL_SCHEME = re.compile(rf"[\w+]++(?={_URL_LOGIN})", re.ASCII)
_TRIPLE_QUOTED_STRING = re.compile(
    r"""[bfru]{0,2}("{3}|'{3})(?P<string>.*?)\1""", re.DOTALL
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+\+\s*+|\ *+\.\ *+(?=["'$])""")
_ADJACENT_STRING = re.compile(r"""\s*+(?=[bfru]{0,2}["'])""")
_BLOCK_OPENING = re.compile(r"[|>][-+]?[ \t]*+\r?\n")
_BLOCK = re.compile(
    r"(?P<indent> ++)(?P<string>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)
_KEY_INDENT = re.compile(" *+(?:- ++)?")
# String interpolation. Outside an f-string, bare braces count only when set off by delimiters, as in a template.
_INTERPOLATED_NAME = r"([A-Za-z_][\w.]*+)"
_SHELL_INTERPOLATION = (
    rf"\$\{{{_INTERPOLATED_NAME}\}}|(?<![A-Za-z0-9])\$([A-Z_][A-Z0-9_]*+)\b"
)
_INTERPOLATION = re.compile(
    rf"""{_SHELL_INTERPOLATION}|(?<![^\s"'`:/=])\{{{_INTERPOLATED_NAME}\}}(?![^\s:/@;&])""",
    re.ASCII,
)
_F_STRING_INTERPOLATION = re.compile(
    rf"{_SHELL_INTERPOLATION}|\{{{_INTERPOLATED_NAME}\}}", re.ASCII
)
_F_STRING = re.compile("[bru]?f")
# An unquoted value that runs to the end of the line with no further assignment, and a pattern to detect expressions.
_LINE_VALUE = re.compile(
    r"""[^\s"'`$(\[{<|>&*!] (?:(?![&;,]\w++[=:])[^\s"'`])*+ (?<![,;(\[{\\]) (?=[ \t]*+(?:[\#\r\n]|\Z))""",
    re.VERBOSE,
)
_EXPRESSION = re.compile(
    r"^[\w.:>!?-]++(?:\(.*\)|\[.*\]|<.*>)|^[\w.]++[)\]}]++$|\$[{(]|</", re.ASCII
)
_COMMA = re.compile(" *+, *+")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
_LABEL = re.compile(rf"""["']?({_NAME})""", re.ASCII)
_LINE_END = re.compile(r"[ \t]*+(?:[#\r\n]|\Z)")
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class ScoredLiteral(NamedTuple):
    """A literal's span, target name and score, and whether the score was propagated through other names."""

    start: int
    end: int
    target: str
    score: float
    propagated: bool


@dataclass(eq=False)
class _Binding:
    """A single assignment: its literal spans, the names it references, and a summary of its constant value."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    phrases: list[tuple[int, int]] = field(default_factory=list)
    reads: list[str] = field(default_factory=list)
    sources: list["_Binding"] = field(default_factory=list)
    length: int = 0
    alphabets: frozenset[int] = frozenset()
    has_phrase: bool = False


def score_literals(text: str) -> Iterator[ScoredLiteral]:
    """Yield every literal assigned directly or indirectly to a sensitive name, scored from 0 to 1.

    The score is the sensitivity of the name times the strength of its full constant value. It propagates backward
    from the name to the constants that its value was copied, concatenated or interpolated from.
    """
    if not any(
        marker in text for marker in ("=", ":", "</", "(", "--", "#define", "ENV")
    ):
        return
    propagated_scores: dict[_Binding, tuple[float, str]] = {}
    for binding in reversed(_propagate_constants(text, list(_parse_bindings(text)))):
        direct_score = score_name_sensitivity(binding.name) * _score_strength(binding)
        inherited_score, inherited_target = propagated_scores.get(binding, (0.0, ""))
        score, target = (
            (direct_score, binding.name)
            if direct_score >= inherited_score
            else (inherited_score, inherited_target)
        )
        if score > 0:
            for source in binding.sources:
                propagated_scores[source] = max(
                    propagated_scores.get(source, (0.0, "")), (score, target)
                )
            yield from (
                ScoredLiteral(*span, target, score, direct_score < inherited_score)
                for span in binding.literals
            )
            phrase_score = min(score, _PHRASE_STRENGTH * score_name_sensitivity(target))
            yield from (
                ScoredLiteral(
                    *span, target, phrase_score, direct_score < inherited_score
                )
                for span in binding.phrases
            )


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a name in any case style refers to a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _SECRET_METADATA_WORDS:
        return 0.0
    padded_name = f" {' '.join(words)} "
    best_score = 0.0
    for suffix, weight in _SENSITIVE_SUFFIXES.items():
        joined_suffix = suffix.replace(" ", "")
        if padded_name.endswith(f" {suffix} ") or (
            len(joined_suffix) > 4 and words[-1].endswith(joined_suffix)
        ):
            best_score = max(best_score, weight)
        elif f" {suffix} " in padded_name:
            best_score = max(best_score, _NON_SUFFIX_WEIGHT * weight)
    return best_score


def _parse_bindings(text: str) -> Iterator[_Binding]:
    position, bound_names, label = 0, set(), None
    while target := _ASSIGNMENT_TARGET.search(text, position):
        if target.lastgroup == "names":
            tuple_bindings, position = _parse_tuple_assignment(
                text, target, bound_names
            )
            bound_names.update(
                _strip_qualifier(binding.name) for binding in tuple_bindings
            )
            yield from tuple_bindings
            continue
        name = (
            "password" if target.lastgroup == "url_user" else target[target.lastgroup]
        )
        position = target.end()
        # In ``name: API_KEY, value: ...``, the first pair supplies the binding name for the second.
        binding = _Binding(label[1] if label and name == "value" else name)
        label = _LABEL.match(text, position) if name in ("name", "key") else None
        if target.lastgroup == "element":
            binding.literals.append((position, text.index("</", position)))
        elif target.lastgroup == "url_user":
            _read_string(text, position, text.index("@", position), binding)
        elif score_name_sensitivity(binding.name) and (
            line_value := _match_line_value(text, target)
        ):
            binding.literals.append(line_value.span())
            position = line_value.end()
        else:
            position = _read_value(text, position, binding, bound_names)
        if "+=" in target[0]:
            binding.reads.append(name)
        bound_names.add(_strip_qualifier(binding.name))
        yield binding


def _parse_tuple_assignment(
    text: str, target: re.Match, bound_names: set[str]
) -> tuple[list[_Binding], int]:
    """Parse ``a, b = x, y`` into bindings. On a mismatch, resume at the last name so that only it is assigned."""
    bindings = [_Binding(name) for name in _COMMA.split(target["names"])]
    position = target.end()
    for binding in bindings:
        term = _TERM.match(text, position)
        end_match = term and (
            _COMMA.match(text, term.end()) if binding is not bindings[-1] else term
        )
        if not end_match or (term["bare"] and "=" in term["bare"]):
            return [], target.end("names") - len(bindings[-1].name)
        _read_value(text, position, binding, bound_names)
        position = end_match.end()
    return bindings, position


def _read_value(text: str, start: int, binding: _Binding, bound_names: set[str]) -> int:
    """Lex the terms of the expression at ``start`` into the binding, and return the offset to resume scanning from.

    Scanning resumes inside a single string or block, which may contain nested assignments (e.g. a connection
    string), and inside an unquoted URL that contains a password.
    """
    if scheme := _LOGIN_URL_SCHEME.match(text, start):
        return scheme.end()
    if block := _match_block_scalar(text, start):
        _read_string(text, *block.span("string"), binding)
        return start
    is_parenthesized = text.startswith("(", start)
    position = _VALUE_PREFIX.match(text, start).end()
    string_count = 0
    term_count = 0
    while term := _TRIPLE_QUOTED_STRING.match(text, position) or _TERM.match(
        text, position
    ):
        term_count += 1
        if term["string"] is not None:
            string_count += 1
            _read_string(
                text,
                *term.span("string"),
                binding,
                _F_STRING_INTERPOLATION if _F_STRING.match(term[0]) else _INTERPOLATION,
            )
        elif term["variable"]:
            binding.reads.append(term["variable"])
        elif term["call"]:
            return term.end("bare")
        elif _is_reference(
            term["bare"], bound_names, ends_line=bool(_LINE_END.match(text, term.end()))
        ):
            binding.reads.append(term["bare"])
        else:
            binding.literals.append(term.span("bare"))
        concat_match = _CONCAT_OPERATOR.match(text, term.end()) or (
            is_parenthesized and _ADJACENT_STRING.match(text, term.end())
        )
        position = concat_match.end() if concat_match else term.end()
        if (
            not concat_match
            and not term[0].startswith("$")
            and not text.startswith("$", position)
        ):
            break
    return start if string_count == term_count == 1 else position


def _match_block_scalar(text: str, start: int) -> re.Match | None:
    """Match the YAML block scalar (``|`` or ``>``) at ``start``: the following lines indented deeper than its key."""
    if not (header := _BLOCK_OPENING.match(text, start)):
        return None
    key_indent = len(_KEY_INDENT.match(text, text.rfind("\n", 0, start) + 1)[0])
    return (
        _BLOCK.match(text, header.end())
        if text.startswith(" " * (key_indent + 1), header.end())
        else None
    )


def _match_line_value(text: str, target: re.Match) -> re.Match | None:
    """Match the value of a configuration line if it contains characters that would end a source code term."""
    at_word_start = target.start() == 0 or text[target.start() - 1].isspace()
    line_value = at_word_start and _LINE_VALUE.match(text, target.end())
    if not line_value or _EXPRESSION.search(line_value[0]):
        return None
    term = _TERM.match(text, target.end())
    return line_value if term and term.end("bare") < line_value.end() else None


def _read_string(
    text: str,
    start: int,
    end: int,
    binding: _Binding,
    interpolation_pattern: re.Pattern = _INTERPOLATION,
) -> None:
    for interpolation in interpolation_pattern.finditer(text, start, end):
        binding.literals.append((start, interpolation.start()))
        binding.reads.append(interpolation[interpolation.lastindex])
        start = interpolation.end()
    binding.literals.append((start, end))


def _is_reference(token: str, bound_names: set[str], ends_line: bool) -> bool:
    """Check whether an unquoted token is a variable reference or prose, rather than a literal configuration value."""
    if not _IDENTIFIER.fullmatch(token):
        return False
    if _strip_qualifier(token) in bound_names:
        return True
    if any(character.isdigit() for character in token):
        return False
    return not token.isalpha() or not ends_line or score_name_sensitivity(token) > 0


def _propagate_constants(text: str, bindings: list[_Binding]) -> list[_Binding]:
    """Resolve each binding's references, summarize its value, and return the bindings in dependency order.

    A name resolves to its latest preceding assignment, or else to its first assignment with no references,
    so there are no cycles.
    """
    constant_bindings = [binding for binding in bindings if not binding.reads]
    scope = {
        _strip_qualifier(binding.name): binding
        for binding in reversed(constant_bindings)
    }
    for binding in bindings:
        binding.sources = [
            scope[name]
            for name in map(_strip_qualifier, binding.reads)
            if name in scope
        ]
        scope[_strip_qualifier(binding.name)] = binding

    ordered_bindings = constant_bindings + [
        binding for binding in bindings if binding.reads
    ]
    for binding in ordered_bindings:
        spans = [
            span for span in binding.literals if _could_be_secret(text[slice(*span)])
        ]
        binding.literals = [
            span for span in spans if not _is_phrase(text[slice(*span)])
        ]
        literal_text = "".join(text[start:end] for start, end in binding.literals)
        alphabets = frozenset(
            index
            for index, (pattern, _) in enumerate(_ALPHABETS)
            if pattern.search(literal_text)
        )
        binding.alphabets = alphabets.union(
            *(source.alphabets for source in binding.sources)
        )
        # Text around a value known only at runtime, as in "Bearer {token}", is a template and does not count.
        is_resolved = sum(
            bool(source.length or source.has_phrase) for source in binding.sources
        ) == len(binding.reads)
        binding.phrases = [
            span for span in spans if is_resolved and _is_phrase(text[slice(*span)])
        ]
        binding.has_phrase = bool(binding.phrases) or any(
            source.has_phrase for source in binding.sources
        )
        binding.length = min(
            is_resolved * len(literal_text)
            + sum(source.length for source in binding.sources),
            _FULL_STRENGTH_BITS,
        )
    return ordered_bindings


def _could_be_secret(literal: str) -> bool:
    if literal.count(" ") > _MAX_SPACES and literal.lstrip().startswith("-----BEGIN "):
        return bool(_PRIVATE_KEY.match(literal))
    return bool(literal.strip()) and not _PLACEHOLDER.fullmatch(literal)


def _is_phrase(literal: str) -> bool:
    return literal.count(" ") > _MAX_SPACES and not _PRIVATE_KEY.match(literal)


def _score_strength(binding: _Binding) -> float:
    alphabet_size = sum(_ALPHABETS[index][1] for index in binding.alphabets)
    entropy_bits = binding.length * math.log2(alphabet_size or 1)
    return max(
        min(1.0, entropy_bits / _FULL_STRENGTH_BITS),
        _PHRASE_STRENGTH * binding.has_phrase,
    )


def _strip_qualifier(name: str) -> str:
    return name.removeprefix("self.").removeprefix("this.")
