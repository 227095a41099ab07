"""Extract assignments from source code and configuration, with constant propagation.

The lexer is language-agnostic. Its patterns cover most programming languages as well as shell, INI,
JSON, YAML, XML and connection strings, even when embedded in prose, comments or other strings.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# A prefix of this many characters is enough to classify a value.
PREVIEW_LENGTH = 256

TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.$-]) ([\w.$-]++ (?::[ ]?[&\w.?]++(?=[ ]=))?) ["'\]]*+ [ \t]*+
          (?: := | => | =(?!=) | :(?![:/]) )               # name = , "name": , name: type =
    | \( ["'] ([\w.-]++) ["'] , (?=\s?["'])                # getenv("NAME", "default")
    | \b (?:set|with) ([A-Z_]\w*+) \(                      # setName(
    | \#define [ ]++ (\w++)
    | < ([\w.-]++) > (?=[^\s<>]++</)                       # <name>value</name>
    """,
    re.VERBOSE | re.ASCII,
)
TERM_PATTERN = re.compile(
    r"""
    (?: [ \t] | \\\r?\n | \(\s*+ | [|>][+-]?\r?\n )*+      # also continuations and YAML blocks
    (?: (?i:[bfru]{0,2}) (?P<fence>\"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
      | (?i:[bfru]{0,2}) (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
      | (?P<bare> (?: \$\{\w++\} | (?![?&]\w++=)[^\s,;"'`(){}\[\]<>] )++ ) (?P<call>[(\[])?
    )
    """,
    re.VERBOSE | re.ASCII,
)
CONCATENATION_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ "'$])|\|\|)\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
INTERPOLATION_PATTERN = re.compile(r"\$?\{(\w++)\}|\$(\w++)", re.ASCII)
# A match after an unquoted word means the word is itself a target, as in `a = b = "text"`.
CHAINED_OPERATOR_PATTERN = re.compile(
    r"""(?<=[:=])[ \t]*+["']|(?<=:)[ \t]|[ \t]++(?::=|=>|=(?!=))"""
)


@dataclass(eq=False)
class Value:
    """A resolved expression: the spans of its literals and the earlier values it references."""

    preview: str = ""
    is_quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Value"] = field(default_factory=list)

    def append(self, text: str, is_quoted: bool) -> None:
        self.preview = (self.preview + text)[:PREVIEW_LENGTH]
        self.is_quoted |= is_quoted


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield a (name, value) pair for each assignment target, in source order.

    A name in an expression resolves to its most recently assigned value. A ``value`` target that
    directly follows a ``name`` or ``key`` target is named after that target's value.
    """
    pending_key = None
    for name, value in _parse_range(text, 0, len(text), {}):
        yield (pending_key if pending_key and name.lower() == "value" else name), value
        pending_key = value.preview if name.lower() in ("name", "key") else None


def _parse_range(
    text: str, pos: int, end: int, symbols: dict[str, Value]
) -> Iterator[tuple[str, Value]]:
    while target := TARGET_PATTERN.search(text, pos, end):
        pos, value = target.end(), Value()
        while term := TERM_PATTERN.match(text, pos, end):
            if term["bare"] and CHAINED_OPERATOR_PATTERN.match(text, term.end(), end):
                pos = max(pos, term.end() - PREVIEW_LENGTH)
                break
            if term["call"]:
                pos = term.start("call")
                break
            kind = next(
                kind for kind in ("block", "string", "bare") if term[kind] is not None
            )
            _add_term(value, term[kind], term.span(kind), kind != "bare", symbols)
            if kind != "bare":
                yield from _parse_range(text, *term.span(kind), symbols)
            concat_match = CONCATENATION_PATTERN.match(text, term.end(), end)
            pos = (concat_match or term).end()
            if not concat_match:
                break
        # `a: b = 1` is ambiguous (`label: target` or `target: type`), so treat both as targets.
        for name in target[target.lastindex].split(":"):
            symbols[name := name.lstrip(" $-")] = value
            yield name, value


def _add_term(
    value: Value,
    content: str,
    span: tuple[int, int],
    is_quoted: bool,
    symbols: dict[str, Value],
) -> None:
    names = [] if is_quoted else content.lstrip("$").rstrip("+").split("+")
    if names and all(name in symbols for name in names):
        for name in names:
            value.sources.append(symbols[name])
            value.append(symbols[name].preview, symbols[name].is_quoted)
        return

    def resolve_placeholder(match: re.Match) -> str:
        source = symbols.get(match[1] or match[2])
        if source is None:
            return match[0]
        value.sources.append(source)
        value.is_quoted |= source.is_quoted
        return source.preview

    value.append(INTERPOLATION_PATTERN.sub(resolve_placeholder, content), is_quoted)
    if INTERPOLATION_PATTERN.sub("", content):
        value.literals.append(span)
