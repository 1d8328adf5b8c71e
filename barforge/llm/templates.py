"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value; ``{% for m in messages %} ... {% endfor %}``,
``{% if c %} ... {% elif c %} ... {% else %} ... {% endif %}`` and
``{% generation %} ... {% endgeneration %}`` (text that a model is trained on)
enclose parts. Expressions know names, fields (``m.role``), strings, numbers,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and parentheses. There are no
calls and no attributes of Python objects, so a template can only read what it
is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"\s*(?:(\d+)|'((?:[^'\\]|\\.)*)'|\"((?:[^\"\\]|\\.)*)\"|([A-Za-z_]\w*)|(==|!=|[+().]))")
_ESCAPES = {"n": "\n", "t": "\t"}

#: Syntax trees are tuples: a kind and its parts.
Node = tuple
#: What rendering yields: text, whether it was a template's own, whether it is trained on.
Piece = tuple[str, bool, bool]


class TemplateError(ValueError):
    """The template's text is not well formed."""


class _Expression:
    """Parser of one expression, from loosest to tightest operator."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, object]] = []
        at = 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            number, single, double, name, sign = m.groups()
            if number:
                self.tokens.append(("value", int(number)))
            elif name:
                self.tokens.append(("word", name))
            elif sign:
                self.tokens.append(("sign", sign))
            else:
                text = single if single is not None else double
                self.tokens.append(("value", re.sub(r"\\(.)", lambda x: _ESCAPES.get(x[1], x[1]), text, flags=re.S)))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "value" and self.tokens[self.at][1] in wanted:
            self.at += 1
            return str(self.tokens[self.at - 1][1])
        return None

    def parse(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in expression")
        return node

    def chain(self, below: Callable[[], Node], *signs: str) -> Node:
        node = below()
        while sign := self.take(*signs):
            node = (sign, node, below())
        return node

    def either(self) -> Node:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> Node:
        if self.take("not"):
            return ("not", self.negated())
        return self.chain(lambda: self.chain(self.operand, "+"), "==", "!=")

    def operand(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return node
        if self.at >= len(self.tokens) or self.tokens[self.at][0] == "sign":
            raise TemplateError("an expression lacks an operand")
        kind, value = self.tokens[self.at]
        self.at += 1
        node: Node = ("value", value) if kind == "value" else ("name", value)
        while self.take("."):
            if self.at >= len(self.tokens) or self.tokens[self.at][0] != "word":
                raise TemplateError("a dot must be followed by a field's name")
            node = ("field", node, self.tokens[self.at][1])
            self.at += 1
        return node


def parse(source: str) -> list[Node]:
    """The template's syntax tree: a list of text, write, if, for and generation nodes."""
    parts = [x for x in _PARTS.split(source) if x]
    at = 0

    def block(*ends: str) -> tuple[list[Node], str, str]:
        nonlocal at
        nodes: list[Node] = []
        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{"):
                nodes.append(("write", _Expression(part[2:-2]).parse()))
                continue
            if not part.startswith("{%"):
                nodes.append(("text", part))
                continue
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return nodes, word, rest
            if word == "if":
                branches, condition = [], _Expression(rest).parse()
                while True:
                    body, end, rest = block("elif", "else", "endif")
                    branches.append((condition, body))
                    if end == "endif":
                        break
                    condition = _Expression(rest).parse() if end == "elif" else ("value", True)
                nodes.append(("if", branches))
            elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
                nodes.append(("for", m[1], _Expression(m[2]).parse(), block("endfor")[0]))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag: {part}")
        if ends:
            raise TemplateError(f"the template ends before {ends[-1]}")
        return nodes, "", ""

    return block()[0]


def fold(node: Node) -> Node:
    """An expression with every part that needs no input replaced by its value."""
    if node[0] in ("value", "name"):
        return node
    parts = [fold(x) if isinstance(x, tuple) else x for x in node[1:]]
    if node[0] != "field" and all(x[0] == "value" for x in parts):
        return ("value", _compute((node[0], *parts))({}))
    return (node[0], *parts)


def fold_block(nodes: list[Node]) -> list[Node]:
    """A tree without branches that are never taken, neighbouring texts joined."""
    out: list[Node] = []
    for node in nodes:
        kind = node[0]
        if kind == "write":
            value = fold(node[1])
            new = [("text", _text(value[1]))] if value[0] == "value" else [("write", value)]
        elif kind == "if":
            branches = []
            for condition, body in node[1]:
                condition = fold(condition)
                if condition[0] == "value" and not condition[1]:
                    continue
                branches.append((condition, fold_block(body)))
                if condition[0] == "value":
                    break
            taken = branches and branches[0][0][0] == "value"
            new = branches[0][1] if taken else [("if", branches)] if branches else []
        elif kind == "for":
            new = [("for", node[1], fold(node[2]), fold_block(node[3]))]
        elif kind == "generation":
            new = [("generation", fold_block(node[1]))]
        else:
            new = [node]
        for x in new:
            if x[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + x[1])
            else:
                out.append(x)
    return out


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _field(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, Mapping) else None


def _add(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _compute(node: Node) -> Callable[[Mapping], object]:
    """The closure that computes an expression from the names in scope."""
    kind = node[0]
    if kind == "value":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, name=node[1]: names.get(name)
    a = _compute(node[1])
    if kind == "field":
        return lambda names, name=node[2]: _field(a(names), name)
    if kind == "not":
        return lambda names: not a(names)
    b = _compute(node[2])
    return {
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "+": lambda names: _add(a(names), b(names)),
        "and": lambda names: a(names) and b(names),
        "or": lambda names: a(names) or b(names),
    }[kind]


def _render(nodes: list[Node], trained: bool) -> Callable[[Mapping], Iterator[Piece]]:
    """The closure that writes a block piece by piece."""
    steps: list[Callable[[Mapping], Iterator[Piece]]] = []
    for node in nodes:
        kind = node[0]
        if kind == "text":
            steps.append(lambda names, piece=(node[1], True, trained): iter((piece,)))
        elif kind == "write":
            steps.append(lambda names, value=_compute(node[1]): iter(((_text(value(names)), False, trained),)))
        elif kind == "generation":
            steps.append(_render(node[1], True))
        elif kind == "if":
            branches = [(_compute(c), _render(body, trained)) for c, body in node[1]]
            steps.append(
                lambda names, branches=branches: next((body(names) for c, body in branches if c(names)), iter(()))
            )
        else:

            def loop(names, name=node[1], items=_compute(node[2]), body=_render(node[3], trained)):
                for item in items(names) or ():
                    yield from body({**names, name: item})

            steps.append(loop)

    def render(names: Mapping) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return render


def compile_template(source: str) -> Callable[[Mapping], Iterator[Piece]]:
    """Parse, fold and compile a template. The result takes the names the template
    may read and yields (text, is the template's own, is trained on). Loops take
    any iterable and hold one item at a time."""
    return _render(fold_block(parse(source)), False)
