"""A small, sandboxed template language for chat formats.

``{{ expression }}`` prints, ``{% for x in xs %}``, ``{% if %} {% elif %} {% else %}`` control, and
``{% generation %} ... {% endgeneration %}`` marks what a model should learn to write. Expressions
know strings, names, keys (``turn.role``), ``==``, ``!=``, ``and``, ``or``, ``not``, ``~`` (join) and
filters (``| trim``). There are no calls and no Python attributes, so a template can read nothing
but its variables. Templates are parsed to a tree, constants are folded, and the tree is turned
into Python closures that print piece by piece, so a conversation of any length streams through.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[.|~()]))""", re.DOTALL)
ESCAPES = {"n": "\n", "t": "\t"}

Piece = tuple[str, bool]
Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template has a mistake."""


def escape(text: str) -> str:
    """Break up control strings (``<|``) inside a text; ``unescape`` restores it exactly."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "title": str.title}


class _Expression:
    """Parses one expression by recursive descent into nested tuples."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            text, name, sign = found.groups()
            self.tokens.append(("text", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1])) if text else ("name", name) if name else ("sign", sign))
            at = found.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def whole(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take("~"):
            node = ("~", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.single()
        while sign := self.take(".", "|"):
            name = self.name()
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = (sign, node, name)
        return node

    def single(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a ) is missing")
            return node
        if self.tokens and self.tokens[0][0] == "text":
            return ("constant", self.tokens.pop(0)[1])
        return ("variable", self.name())


def parse(source: str) -> list[tuple]:
    """The template's syntax tree: a list of nodes."""
    parts, at = [], 0
    for tag in TAG.finditer(source):
        parts += [("print", ("constant", source[at : tag.start()]))] if tag.start() > at else []
        parts.append(("print", _Expression(tag[1]).whole()) if tag[1] is not None else ("tag", tag[2].strip()))
        at = tag.end()
    parts += [("print", ("constant", source[at:]))] if at < len(source) else []

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            node = parts.pop(0)
            if node[0] == "print":
                nodes.append(node)
                continue
            word, _, rest = node[1].partition(" ")
            if word in ends:
                return nodes, node[1]
            if word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            elif word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                nodes.append(("for", loop[1], _Expression(loop[2]).whole(), block("endfor")[0]))
            elif word == "if":
                branches, said = [], node[1]
                while not said.startswith(("else", "endif")):
                    test = _Expression(said.partition(" ")[2]).whole()
                    body, said = block("elif", "else", "endif")
                    branches.append((test, body))
                nodes.append(("if", branches, block("endif")[0] if said == "else" else []))
            else:
                raise TemplateError(f"unexpected tag {node[1]!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    return block()[0]


def _value(node: tuple) -> Callable[[Scope], Any]:
    kind, *rest = node
    if kind == "constant":
        return lambda scope: rest[0]
    if kind == "variable":
        return lambda scope: scope.get(rest[0], "")
    first = _value(rest[0])
    if kind == ".":
        return lambda scope: (first(scope) or {}).get(rest[1], "")
    if kind == "|":
        return lambda scope, act=FILTERS[rest[1]]: act(str(first(scope)))
    if kind == "not":
        return lambda scope: not first(scope)
    second = _value(rest[1])
    return {
        "==": lambda scope: first(scope) == second(scope),
        "!=": lambda scope: first(scope) != second(scope),
        "and": lambda scope: first(scope) and second(scope),
        "or": lambda scope: first(scope) or second(scope),
        "~": lambda scope: str(first(scope)) + str(second(scope)),
    }[kind]


def _folded(node: tuple) -> tuple:
    """An expression without variables becomes its value."""
    if node[0] in ("constant", "variable"):
        return node
    parts = [_folded(x) if isinstance(x, tuple) else x for x in node[1:]]
    node = (node[0], *parts)
    return ("constant", _value(node)({})) if all(x[0] == "constant" for x in parts if isinstance(x, tuple)) else node


def fold(nodes: list[tuple]) -> list[tuple]:
    """Compute constant expressions, decide constant tests, and join neighbouring constant texts."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "print":
            node = ("print", _folded(node[1]))
            if node[1][0] == "constant" and out and out[-1][0] == "print" and out[-1][1][0] == "constant":
                node = ("print", ("constant", str(out.pop()[1][1]) + str(node[1][1])))
        elif node[0] == "if":
            branches = [(_folded(test), fold(body)) for test, body in node[1]]
            branches = [b for b in branches if b[0][0] != "constant" or b[0][1]]
            known = next((i for i, b in enumerate(branches) if b[0][0] == "constant"), None)
            rest = fold(node[2]) if known is None else branches[known][1]
            branches = branches[:known]
            if not branches:
                out = fold(out + rest)
                continue
            node = ("if", branches, rest)
        else:
            node = (*node[:-1], fold(node[-1]))
            if node[0] == "for":
                node = ("for", node[1], _folded(node[2]), node[3])
        out.append(node)
    return out


def _printer(node: tuple, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    kind, *rest = node
    if kind == "print":
        if rest[0][0] == "constant":
            piece = (str(rest[0][1]), learned)
            return lambda scope: iter((piece,))
        value = _value(rest[0])
        return lambda scope: iter(((str(value(scope)), learned),))
    if kind == "generation":
        return _body(rest[0], True)
    if kind == "for":
        name, items, body = rest[0], _value(rest[1]), _body(rest[2], learned)

        def repeat(scope: Scope) -> Iterator[Piece]:
            for i, item in enumerate(items(scope)):
                yield from body({**scope, name: item, "loop": {"index": i + 1, "first": i == 0}})

        return repeat
    branches, other = [(_value(test), _body(body, learned)) for test, body in rest[0]], _body(rest[1], learned)

    def choose(scope: Scope) -> Iterator[Piece]:
        return next((body for test, body in branches if test(scope)), other)(scope)

    return choose


def _body(nodes: list[tuple], learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    printers = [_printer(node, learned) for node in nodes]

    def run(scope: Scope) -> Iterator[Piece]:
        for printer in printers:
            yield from printer(scope)

    return run


def compile_template(source: str) -> Callable[[Scope], Iterator[Piece]]:
    """A function from variables to pieces of text, each marked whether a model should learn it."""
    return _body(fold(parse(source)), False)
