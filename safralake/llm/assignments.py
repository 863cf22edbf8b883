"""Extract assignments from text and find the literals assigned to sensitive names.

A corpus mixes prose with source code and configuration in any language, often truncated. Instead of
using a grammar, the lexer matches common assignment patterns and parses the constant expression
after each one. Names in that expression are resolved transitively, with no depth limit.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# Weights for how strongly a word or bigram indicates that a name holds a secret.
SENSITIVE_WORD_WEIGHTS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret", "apikey"], 1.0),
    **dict.fromkeys(
        ["api key", "access key", "private key", "signing key", "account key"], 1.0
    ),
    **dict.fromkeys(
        ["pwd", "token", "credential", "credentials", "authorization"], 0.9
    ),
    **dict.fromkeys(["pass", "auth"], 0.7),
    "key": 0.4,
}
# Suffixes that indicate metadata about a secret, such as its location, rather than its value.
METADATA_WORDS = frozenset(
    "count dir endpoint error field file format header hint id label length limit message method "
    "mode name path pattern policy prompt size timeout type uri url".split()
)

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
# Assignment patterns, in order: XML element, name/value pair, setter with the name as its first
# argument, setter with the name in its method name, directive, command-line flag, and operator.
_TARGET_RE = re.compile(
    rf"""<({_NAME_PATTERN})>(?=[^<\n]*+</)
    | \b(?i:name|key)["']?\s*+[:=]\s*+["']?({_NAME_PATTERN})["']?[\s,]++["']?(?i:value)["']?\s*+[:=]
    | (?<=\w)\(\s*+["']({_NAME_PATTERN})["']\s*+,
    | \b(?:set|with)((?:_|[A-Z])\w*+)\(
    | (?m:^)[ \t]*+(?:\#define|ENV|setenv)[ \t]++({_NAME_PATTERN})[ \t]
    | (?<![\w-])--({_NAME_PATTERN})(?:=|[ ](?!-))
    | (?<![\w.-])({_NAME_PATTERN})["']?\]?[ \t]*+
      (?:(?::[ \t]*+[\w.&<>\[\]]++[ \t]++)?(?::?=>?+(?![=~])|\+=|\.=|<-)|:(?![:/]))""",
    re.VERBOSE | re.ASCII,
)
_OPERAND_RE = re.compile(
    r"""[ \t]*+(?:\(\s*+)?(?:
      (?P<format>[fF$])?[bBrRuU@]{0,2}
      (?: (?P<fence>"{3}|'{3})(?P<lines>(?s:.)*?)(?P=fence)
        | (?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote))
    | [|>][-+]?\r?\n(?P<indent>[ \t]++)(?P<block>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    | (?:&\w++[ ]++)?(?P<bare>(?:\$\{[\w.-]++\}|[$%]\(\w++\)|[^\s"'`,;(){}\[\]<>])++)
    )""",
    re.VERBOSE,
)
_OPERATOR_RE = re.compile(
    r"""\s*+(?:\+|\.\.|\.(?= *+["'$])|\|\||\?\?|or\b)\s*+|[ \t]*+(?=["'])"""
)
# Variable interpolation inside a literal, in shell, template and configuration file syntax.
_PLACEHOLDER_RE = re.compile(
    rf"[$#]\{{({_NAME_PATTERN})\}}|\{{\{{ *({_NAME_PATTERN}) *\}}\}}|%\((\w++)\)s|\$\((\w++)\)|\{{({_NAME_PATTERN})\}}"
    r"|\$([A-Za-z_]\w*+)",
    re.ASCII,
)
# Dummy values that are not real secrets: empty strings, masks, prompts, keywords and sample values.
_DUMMY_VALUE_RE = re.compile(
    r"|(.)\1*+|<.*>|none|null|nil|true|false|todo|redacted|change.?me|(your|example|dummy)[\W_].*",
    re.IGNORECASE | re.DOTALL,
)
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CONVINCING_LENGTH, _CONVINCING_VARIETY = 8, 5


@dataclass(eq=False, slots=True)
class Assignment:
    """An assignment to ``name`` at offset ``position``.

    ``literals`` holds the spans of its literal operands and ``uses`` the names it references.
    """

    name: str
    position: int
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[str] = field(default_factory=list)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name is to hold a secret, in any naming convention."""
    words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    ngrams = words + list(map(" ".join, zip(words, words[1:])))
    return max(SENSITIVE_WORD_WEIGHTS.get(ngram, 0.0) for ngram in ngrams)


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in text order, including those in comments and connection strings."""
    targets = list(_TARGET_RE.finditer(text))
    known_names = {target[target.lastindex] for target in targets}
    assignments, unquoted_end = [], 0
    for target in targets:
        # An unquoted value extends to the next whitespace; an "=" inside it is not an assignment.
        if target.end() > unquoted_end:
            assignment = Assignment(target[target.lastindex], target.start())
            if target[0].endswith(("+=", ".=")):
                assignment.uses.append(assignment.name)
            unquoted_end = _parse_expression(
                text, target.end(), known_names, assignment
            )
            assignments.append(assignment)
    return assignments


def _parse_expression(
    text: str, offset: int, known_names: set[str], assignment: Assignment
) -> int:
    """Parse operands from ``offset`` into ``assignment``; return the last unquoted one's end."""
    unquoted_end = 0
    while operand := _OPERAND_RE.match(text, offset):
        kind = operand.lastgroup
        (start, end), value = operand.span(kind), operand[kind]
        unquoted_end = end if kind == "bare" else unquoted_end
        # The result of a function call or subscript is not a constant.
        if kind == "bare" and text.startswith(("(", "["), end):
            break
        is_word = kind == "bare" and re.fullmatch(
            r"[^\W\d]++(?:[.-][^\W\d]++)*+[.!?:]?", value
        )
        if is_word or kind == "bare" and value in known_names:
            assignment.uses.append(value)
        else:
            for placeholder in _PLACEHOLDER_RE.finditer(text, start, end):
                name = placeholder[placeholder.lastindex]
                # $name and {name} are ambiguous: they could also be part of a password.
                if (
                    placeholder.lastindex < 5
                    or operand["format"]
                    or name in known_names
                    or placeholder[0] == value
                ):
                    assignment.uses.append(name)
                    assignment.literals.append((start, placeholder.start()))
                    start = placeholder.end()
            assignment.literals.append((start, end))
        if not (operator_match := _OPERATOR_RE.match(text, operand.end())):
            break
        offset = operator_match.end()
    assignment.literals = [
        span
        for span in assignment.literals
        if not _DUMMY_VALUE_RE.fullmatch(text, *span)
    ]
    return unquoted_end


def _resolve_references(
    assignments: list[Assignment],
) -> dict[Assignment, list[Assignment]]:
    """Map each assignment to the assignments it references.

    A name resolves to its latest preceding binding, or to its first binding if none precedes it.
    """
    by_name = defaultdict(list)
    for assignment in assignments:
        by_name[assignment.name].append(assignment)

    def find_reaching_definition(name: str, position: int) -> Assignment:
        bindings = by_name[name]
        return bindings[
            max(
                bisect_left(bindings, position, key=lambda binding: binding.position)
                - 1,
                0,
            )
        ]

    return {
        node: [
            find_reaching_definition(name, node.position)
            for name in node.uses
            if name in by_name
        ]
        for node in assignments
    }


def _score_folded_values(
    text: str, dependencies: dict[Assignment, list[Assignment]]
) -> dict[Assignment, float]:
    """Score each constant-folded value from 0 to 1 by its length and distinct character count.

    Both measures are capped at what the score needs, so values that grow exponentially through
    references stay cheap to track. Circular references contribute nothing.
    """
    value_stats = {}
    visited = set()
    stack = list(dependencies)[::-1]
    while stack:
        if (node := stack[-1]) not in visited:
            visited.add(node)
            stack += [dep for dep in dependencies[node] if dep not in visited]
        elif stack.pop() not in value_stats:
            parts = [
                (end - start, set(text[start:end])) for start, end in node.literals
            ]
            parts += [
                value_stats[dep] for dep in dependencies[node] if dep in value_stats
            ]
            distinct_chars = sorted(set().union(*(part[1] for part in parts)))[
                :_CONVINCING_VARIETY
            ]
            value_stats[node] = (
                min(sum(part[0] for part in parts), _CONVINCING_LENGTH),
                distinct_chars,
            )
    return {
        node: length / _CONVINCING_LENGTH * len(distinct_chars) / _CONVINCING_VARIETY
        for node, (length, distinct_chars) in value_stats.items()
    }


def find_sensitive_literals(text: str, min_score: float) -> Iterator[dict]:
    """Yield each literal that flows into a sensitive ``name``, with its highest ``score``.

    The score is :func:`score_name_sensitivity` of the name, scaled down for short or repetitive
    values. ``kind`` is ``literal`` for a direct assignment and ``propagated`` if the literal
    reaches the name through other variables.
    """
    dependencies = _resolve_references(lex_assignments(text))
    value_scores = _score_folded_values(text, dependencies)
    scores = {
        node: score_name_sensitivity(node.name) * value_score
        for node, value_score in value_scores.items()
    }
    reported = set()
    for target in sorted(scores, key=lambda node: (-scores[node], node.position)):
        pending = [target] if scores[target] > 0 and scores[target] >= min_score else []
        while pending:
            if (node := pending.pop()) not in reported:
                reported.add(node)
                pending += dependencies[node]
                target_info = {"name": target.name, "score": scores[target]}
                for start, end in node.literals:
                    kind = "literal" if node is target else "propagated"
                    yield {"kind": kind, "start": start, "end": end} | target_info
