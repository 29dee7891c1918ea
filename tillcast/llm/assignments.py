"""A lexer for source code and configuration assignments that appear anywhere in a text.

The lexer is language-agnostic and recognises these common forms:

- ``name = value``, ``name: value``, ``name := value``, ``"name" => value`` and ``--name=value``
- ``#define NAME value``, ``ENV NAME value`` and ``<name>value</name>``
- ``setName(value)`` and ``put("name", value)``
- an entry whose ``name`` or ``key`` is followed by its ``value``
- ``scheme://user:value@host``, which assigns a password

Each value is parsed as literals and identifiers joined by operators. Literals are consumed in full
regardless of length, and nested assignments, such as those in a URL, are parsed within the
literal's bounds. Outside literals, a value ends where the next begins, which keeps parsing linear.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

# Any text that assigns a literal to a name contains a match for this pattern.
ASSIGNMENT_SIGN = r"""[:=]|#define|ENV[ \t]|</|\(\s*[bfru]*["'`]"""

_TARGET = re.compile(
    r"""
    (?:\#define|^ENV)[ \t]++(?P<macro>\w++)[ \t]++
    | <(?P<tag>[\w.:-]++)>\s*+(?P<content>[^<>\s]++)\s*+</(?P=tag)>
    | ://[^\s:/@]*+:(?P<login>[^\s/@]++)@
    | \b(?i:set|put|add|define|option|config|header)\w*+
      \(\s*+["'](?P<property>[\w.-]++)["']\s*+,\s*+
    | \b(?:[sS]et|[wW]ith)(?P<setter>[A-Z_]\w*+)\(\s*+
    | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)["'\]]*+
      (?::[ ]?[&\w.\[\]]++(?=[ ]=[ ]))?
      [ \t]*+(?P<sign>:=|=>|\+=|=(?!=)|:(?![:/]))(?:(?<==)\s*+(?=["'])|[ \t]*+)
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_NAMING_GROUPS = ("name", "macro", "tag", "property", "setter")
_TERM = re.compile(
    r"""
    (?P<lookup>
      (?:[\w.]|::)*?(?i:env|environ|environ\.get|getproperty)[(\[]["'][\w.]*+["'](?:[)\]]|,[ ]*))
    | (?P<call>[\w.]*+\(\s*+)
    | [|>][-+]?[ \t\r]*+\n(?P<indent>[ \t]++)
    | [bfru]{0,2}(?P<fence>\"\"\"|'{3}|`)(?P<lines>(?s:\\.|(?!(?P=fence))[^\\])*+)(?P=fence)
    | [bfru]{0,2}(?P<quote>["'])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    """,
    re.VERBOSE | re.ASCII,
)
_BLOCK = re.compile(r"([ \t]++)(?P<block>[^\r\n]*+(?:(?:[ \t\r]*+\n)++\1[^\r\n]*+)*+)")
# In ``"password=" + name`` the quote after ``=`` closes a string, and the value follows it.
_CLOSING_QUOTE = re.compile(r"""["'] [+.] """)
_WORD = re.compile(r"""\$\{[\w.]++\}|[^\s,;(){}\[\]<>"'`]*+""", re.ASCII)
_URL_WORD = re.compile(r"""\$\{[\w.]++\}|[^\s,;&(){}\[\]<>"'`]*+""", re.ASCII)
_VARIABLE = re.compile(r"\$\{[\w.]++\}|\$?[\w.-]++", re.ASCII)
_ENTRY_NAME = re.compile(r"[A-Za-z_][\w.:-]*+")
_OPERATOR = re.compile(
    r"""\)*+[ \t]*+(?:(?:\+|\|\||\?\?|\.(?=[ "'$])|or\b)\s*+|(?=["']))"""
)
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)


class Literal(NamedTuple):
    """The text span of a literal value. If ``quoted``, it is known not to be a variable."""

    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """A name and the ``parts`` of its value: literals and referenced assignments."""

    name: str
    parts: list["Literal | Assignment"] = field(default_factory=list, repr=False)

    @property
    def literals(self) -> list[Literal]:
        """The literals that appear directly in this assignment."""
        return [part for part in self.parts if isinstance(part, Literal)]

    @property
    def sources(self) -> list["Assignment"]:
        """The assignments that this assignment references."""
        return [part for part in self.parts if isinstance(part, Assignment)]


class _StringSpan(NamedTuple):
    """The span of a string's content, and its indentation if it is a block scalar."""

    start: int
    end: int
    indent: int = 0


class _ValueParser:
    """Parses assignment values in order, tracking the current binding of each name."""

    def __init__(
        self, text: str, lhs_matches: list[re.Match], targets: list[Assignment]
    ):
        self.text, self.targets = text, targets
        self.starts = [*(lhs.end() for lhs in lhs_matches), len(text) + 1]
        self.latest: dict[str, Assignment] = {}
        self.first = {target.name: target for target in reversed(targets)}
        # Stack of string spans from earlier values that the parser has yet to pass, nearest on top.
        self.ahead = [_StringSpan(0, len(text) + 1)]
        self.last_words = dict.fromkeys([_WORD, _URL_WORD], (0, 0))

    def read(self, target: Assignment, lhs: re.Match) -> None:
        if lhs["sign"] == "+=" and target.name in self.latest:
            target.parts.append(self.latest[target.name])
        while self.ahead[-1].end <= lhs.end():
            self.ahead.pop()
        if lhs["content"] or lhs["login"]:
            self._string(target, *lhs.span("content" if lhs["content"] else "login"))
        elif self.ahead[-1].start <= lhs.end():
            self.ahead += reversed(list(self._value(target, lhs, self.ahead[-1])))
        self.latest[target.name] = target

    def _literal(self, target: Assignment, start: int, end: int, quoted: bool) -> None:
        if start < end:
            target.parts.append(Literal(start, end, quoted))

    def _source(self, ref: str) -> Assignment | None:
        """Resolve a variable reference. Only config-style ``${name}`` allows forward references."""
        name = ref.strip("${}")
        return self.latest.get(name) or (
            self.first.get(name) if ref.startswith("${") else None
        )

    def _string(self, target: Assignment, start: int, end: int) -> None:
        full_span = start, end
        for ref in _INTERPOLATION.finditer(self.text, start, end):
            source = self._source(ref[0])
            # An unresolved ``$word`` inside a longer string may be part of a password.
            if source or ref[1] or ref.span() == full_span:
                self._literal(target, start, ref.start(), quoted=True)
                start = ref.end()
            if source:
                target.parts.append(source)
        self._literal(target, start, end, quoted=True)

    def _word(self, target: Assignment, lhs: re.Match, pos: int, in_code: bool) -> int:
        """Parse an unquoted term, as a variable if ``in_code``, and return its end offset."""
        pattern = _URL_WORD if self.text.endswith(("?", "&"), 0, lhs.start()) else _WORD
        # In ``a=b=c=...`` all values share an end offset, so cache it to avoid rescanning.
        if not self.last_words[pattern][0] <= pos < self.last_words[pattern][1]:
            self.last_words[pattern] = pattern.match(self.text, pos).span()
        end = self.last_words[pattern][1]
        name_match = _VARIABLE.fullmatch(self.text, pos, end)
        is_variable = self.text.startswith("$", pos) or self.text.startswith("[", end)
        if name_match and (source := self._source(name_match[0])):
            target.parts.append(source)
        elif not (is_variable or in_code):
            is_env_assignment = target.name.isupper() and lhs[0] == f"{target.name}="
            self._literal(target, pos, end, quoted=is_env_assignment)
        return end

    def _value(
        self, target: Assignment, lhs: re.Match, enclosing: _StringSpan
    ) -> Iterator[_StringSpan]:
        """Parse a value's terms, yielding string spans and an empty span after each operator."""
        next_index = bisect_right(self.starts, lhs.end())
        end = enclosing.end
        closing_quote = _CLOSING_QUOTE.match(self.text, lhs.end(), end)
        pos = (closing_quote or lhs).end()
        in_code = bool(closing_quote or lhs["setter"] or lhs["property"])
        while pos < self.starts[next_index]:
            if not (term := _TERM.match(self.text, pos, end)):
                if pos == (pos := self._word(target, lhs, pos, in_code)):
                    return
            elif term["quote"] or term["fence"] or term["indent"]:
                if not term["indent"]:
                    span = _StringSpan(
                        *term.span("string" if term["quote"] else "lines")
                    )
                elif len(term["indent"]) > enclosing.indent:
                    term = _BLOCK.match(self.text, term.start("indent"), end)
                    span = _StringSpan(*term.span("block"), indent=len(term[1]))
                else:
                    return
                self._string(target, span.start, span.end)
                yield span
                next_index = bisect_left(self.starts, pos := term.end())
            else:
                pos = term.end()
                if term["call"] or term["lookup"][-1] not in ")]":
                    # A wrapper call's argument or a lookup's default follows without an operator.
                    continue
            if not (operator := _OPERATOR.match(self.text, pos, end)):
                return
            pos = operator.end()
            yield _StringSpan(pos, pos)
        if pos == self.starts[next_index]:
            target.parts.append(self.targets[next_index])


def topological_order(targets: Iterable[Assignment]) -> Iterator[Assignment]:
    """Yield the assignments and all their dependencies, dependencies first except within cycles."""
    visited = set()
    stack = [(target, False) for target in targets][::-1]
    while stack:
        target, sources_done = stack.pop()
        if sources_done:
            yield target
        elif target not in visited:
            visited.add(target)
            stack += [(target, True), *((source, False) for source in target.sources)]


def _merge_key_value_entries(
    text: str, lhs_matches: list[re.Match], targets: list[Assignment]
) -> list[Assignment]:
    """Merge each ``name`` or ``key`` entry and the following ``value`` into one assignment."""
    merged_keys = set()
    for (key, target), lhs in zip(pairwise(targets), lhs_matches[1:]):
        is_entry = (
            key.name.lower() in ("name", "key") and target.name.lower() == "value"
        )
        if is_entry and len(key.parts) == len(key.literals) == 1:
            start, end, _ = key.parts[0]
            if end <= lhs.start() and _ENTRY_NAME.fullmatch(text, start, end):
                target.name = text[start:end]
                merged_keys.add(key)
    return [target for target in targets if target not in merged_keys]


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in a text in source order, with variable references resolved."""
    lhs_matches = list(_TARGET.finditer(text))
    names = [
        next(filter(None, lhs.group(*_NAMING_GROUPS)), "password")
        for lhs in lhs_matches
    ]
    targets = [Assignment(name) for name in names]
    parser = _ValueParser(text, lhs_matches, targets)
    for target, lhs in zip(targets, lhs_matches):
        parser.read(target, lhs)
    return _merge_key_value_entries(text, lhs_matches, targets)
