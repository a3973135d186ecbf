"""Parse assignments from source code and config files in common syntaxes, and detect hardcoded secrets."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

Span = tuple[int, int]

# Sensitivity weights, matched against each word in a name and each concatenated pair of adjacent words.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "accesskey",
            "privatekey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "credential",
            "credentials",
            "authorization",
            "signingkey",
            "encryptionkey",
        ],
        0.9,
    ),
    **dict.fromkeys(["pwd", "pass", "auth", "bearer"], 0.75),
    **dict.fromkeys(["key", "salt", "signature"], 0.55),
}
# A name ending in one of these words holds metadata about a secret, not the secret itself.
_DESCRIBING_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length limit name path pattern policy "
    "prefix prompt size timeout ttl type uri url".split()
)
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\$\w+|.*(\$\{|\{\{|%\(|%s).*|(your|my|the)[-_ ].*|.*(change.?me|example|placeholder|redacted).*"
    r"|none|null|true|false|undefined|required|optional|string|password|secret|token",
    re.IGNORECASE | re.DOTALL,
)

_NAME = r"[A-Za-z_$][\w$]*(?:(?:\.|-|->|::)[A-Za-z_$][\w$]*)*"
_TEXT_TYPE = (
    r"(?:&|&'static\x20|Optional\[|Final\[)?(?:str|string|String|bytes|Final)[\]?]?"
)
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<>]+</)
    | \b(?:name|key)\s*[=:]\s*["']?(?P<entry>{_NAME})["']?,?\s+value\s*[=:]
    | \b(?:define|setenv|putenv|setProperty|put|set)\(\s*["'](?P<argument>{_NAME})["']\s*,
    | (?:\#define|\bENV)[ \t]+(?P<macro>{_NAME})(?=[ \t])
    | (?<![\w-])--(?P<option>{_NAME})(?=[ \t]+[^\s=-])
    | (?P<url_user>://[^\s:/@"']*:)(?=[^\s/@"']+@)
    | (?<![\w$.])(?<![\w$]-)(?<!->)(?<!::)(?P<variable>{_NAME})(?:\[\d*\]|["']?\]?)[ \t]*+
      (?:(?::[ \t]*|(?<=[ \t])(?=string)){_TEXT_TYPE}[ \t]*(?==))?
      (?P<operator>\+=|\.=|:=|=>|<-|=(?!=)|:(?!:|//))
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    rf"""
    [ \t]*(?:\\?\r?\n[ \t]+(?=["'`]))?(?P<bracket>\(\s*)?(?:
      [bfru]{{0,2}}(?P<fence>\"\"\"|''')(?P<block>[\s\S]*?)(?P=fence)
    | [bfru]{{0,2}}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)
    | {_NAME}\(\s*["']\w+["']\s*,\s*["'](?P<default>[^"'\n]*)["']\s*\)
    | (?:{_NAME}[(\[]["']\w+["'][)\]]|process\.env\.\w+)\s*(?:or|\|\||\?[?:])\s*["'](?P<fallback>[^"'\n]*)["']
    | (?:Bearer[ ]|Basic[ ])?(?P<bare>(?:\$\{{[\w.]+\}}|[^\s"'`,;&()\[\]{{}}<>])+)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*(?:\+\s*|\.[ \t]+(?=[$\"'])|\|\|\s*|(?=[\"']))")
_CONCAT_OPERATOR_IN_BRACKETS = re.compile(rf"\s*+{_CONCAT_OPERATOR.pattern}")
_INDENTED_BLOCK = re.compile(
    r"[ \t]*[|>][+-]?\r?\n([ \t]+)(?P<block>\S[^\r\n]*(?:\r?\n\1[^\r\n]*)*)"
)
_REFERENCE = re.compile(rf"\$?\{{({_NAME})\}}|\$(\w+)")
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

MIN_SECRET_CHARS = 6
# The value score saturates at this many bits of total character entropy.
_HIGH_ENTROPY_BITS = 60
# Truncate folded values, since a few lines of repeated doubling could otherwise exhaust memory.
_MAX_FOLDED_CHARS = 512


class Constant(NamedTuple):
    """A constant-folded value, the spans of its literals, and the earlier constants it references."""

    value: str
    literals: list[Span]
    uses: list["Constant"]


def name_score(name: str) -> float:
    """Score from 0 to 1 how likely the identifier ``name`` is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIBING_WORDS or "public" in words:
        return 0.0
    return max(
        _SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def value_score(value: str) -> float:
    """Score from 0 to 1 how likely ``value`` is to be a real secret rather than a placeholder or a sentence."""
    if len(value) < MIN_SECRET_CHARS or _PLACEHOLDER.fullmatch(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    is_sentence = value.count(" ") > 1 and "\n" not in value
    return (0.25 if is_sentence else 0.5) * (
        1 + min(1.0, entropy_bits / _HIGH_ENTROPY_BITS)
    )


def iter_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each assignment in source order, folding previously defined constants into its value.

    Assignments nested in another value (e.g. a connection string) are parsed only for sensitive names, one level deep.
    """
    constants: dict[str, Constant] = {}
    parsed_end = nested_end = 0
    for target in _TARGET.finditer(text):
        name = next(filter(None, target.groups())).lstrip("$")
        start = target.end()
        if target["url_user"]:
            name = "URL password"
        if start < nested_end or (start < parsed_end and not name_score(name)):
            continue
        if target["element"] or target["url_user"]:
            end = text.index("<" if target["element"] else "@", start)
            terms = [_resolve_literal(text, (start, end), constants)]
        elif name_score(name) and (block := _INDENTED_BLOCK.match(text, start)):
            # Under a non-sensitive name the block may be a script, so its own assignments are parsed instead.
            terms, end = [
                _resolve_literal(text, block.span("block"), constants)
            ], block.end()
        else:
            terms, end = _parse_terms(text, start, constants)
        if target["operator"] in ("+=", ".=") and name in constants:
            terms.insert(0, constants[name])
        parsed_end, nested_end = max(parsed_end, end), end if start < parsed_end else 0
        constants[name] = Constant(
            "".join(term.value for term in terms)[:_MAX_FOLDED_CHARS], [], terms
        )
        yield name, constants[name]


def _parse_terms(
    text: str, position: int, constants: dict[str, Constant]
) -> tuple[list[Constant], int]:
    """Parse the concatenation at ``position``, returning its leading constant terms and the offset reached."""
    terms = []
    end = position
    concat_pattern = _CONCAT_OPERATOR
    while term := _TERM.match(text, position):
        end, names = term.end(), [
            name.lstrip("$") for name in (term["bare"] or "").split("+")
        ]
        if term["call"]:
            break
        if term["bare"] is None:
            terms.append(_resolve_literal(text, term.span(term.lastgroup), constants))
        elif all(name in constants for name in names):
            terms.extend(constants[name] for name in names)
        elif terms or _is_unknown_name(
            term["bare"], spaced=term.start("bare") > position
        ):
            break
        else:
            return [_resolve_literal(text, term.span("bare"), constants)], end
        if term["bracket"]:
            concat_pattern = _CONCAT_OPERATOR_IN_BRACKETS
        if not (concat_match := concat_pattern.match(text, end)):
            break
        position = concat_match.end()
    return terms, end


def _is_unknown_name(value: str, spaced: bool) -> bool:
    """Return whether an unquoted value looks like a variable or prose. ``NAME=value`` is treated as a literal."""
    return spaced and bool(
        re.fullmatch(r"\$?[^\W\d]+(?:(?:\.|->)[^\W\d]+)*[.!?:]*", value)
    )


def _resolve_literal(text: str, span: Span, constants: dict[str, Constant]) -> Constant:
    """Resolve the literal at ``span``, substituting any interpolated references to known constants."""
    start, end = span
    parts, literal_spans, dependencies = [], [], []
    for reference in _REFERENCE.finditer(text, start, end):
        if constant := constants.get(reference[1] or reference[2]):
            parts += [text[start : reference.start()], constant.value]
            literal_spans.append((start, reference.start()))
            dependencies.append(constant)
            start = reference.end()
    return Constant(
        "".join([*parts, text[start:end]])[:_MAX_FOLDED_CHARS],
        [*literal_spans, (start, end)],
        dependencies,
    )


def find_secret_literals(text: str, threshold: float) -> set[Span]:
    """Return the spans of literals flowing into assignments where name score * value score exceeds ``threshold``."""
    stack = [
        constant
        for name, constant in iter_assignments(text)
        if (sensitivity := name_score(name))
        and sensitivity * value_score(constant.value) > threshold
    ]
    visited: dict[int, Constant] = {}
    while stack:
        constant = stack.pop()
        if id(constant) not in visited:
            visited[id(constant)] = constant
            stack += constant.uses
    return {
        (start, end)
        for constant in visited.values()
        for start, end in constant.literals
        if end > start
    }
