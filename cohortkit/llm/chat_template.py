"""A small template language for conversations, compiled to Python closures.

``compile_template`` parses a template into a syntax tree, folds constant expressions and
branches, and turns the tree into closures that render a conversation piece by piece.
Templates see only what they are given: there are no calls, imports or private names.

    {{ expression }}                         text, "=="/"!=", "and"/"or"/"not", "+", a.b, "| escape"
    {% for message in messages %} ... {% endfor %}      with loop.first, loop.last, loop.index
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %} text that a model is trained to write
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """The template can't be parsed, or names something that it isn't given."""


class Text(NamedTuple):
    text: str


class Value(NamedTuple):
    """A constant."""

    value: Any


class Field(NamedTuple):
    """A given name and the fields taken from it."""

    path: tuple[str, ...]


class Operation(NamedTuple):
    name: str
    arguments: tuple


class Output(NamedTuple):
    expression: Any


class If(NamedTuple):
    condition: Any
    then: tuple
    otherwise: tuple


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class Generation(NamedTuple):
    body: tuple


Names = Mapping[str, Any]
Piece = tuple[str, bool]
Filters = Mapping[str, Callable[[str], str]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.S)
_SYMBOL = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z]\w*)|(==|!=|[+|().]))""")
_OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


class _Expression:
    """Recursive descent over one expression; each level binds more tightly than the one before."""

    def __init__(self, source: str, filters: Filters) -> None:
        self._source, self._filters = source, filters
        self._symbols: list[tuple[str, str]] = []
        at, end = 0, len(source.rstrip())
        while at < end:
            if not (found := _SYMBOL.match(source, at)):
                raise TemplateError(f"can't read {source.strip()!r}")
            kind = ("text", "number", "name", "sign")[found.lastindex - 1]
            self._symbols.append((kind, found[found.lastindex]))
            at = found.end()

    def parse(self) -> Any:
        tree = self._binary(0)
        if self._symbols:
            raise TemplateError(f"unexpected {self._symbols[0][1]!r} in {self._source.strip()!r}")
        return tree

    def _accept(self, *texts: str) -> str | None:
        if self._symbols and self._symbols[0][0] != "text" and self._symbols[0][1] in texts:
            return self._symbols.pop(0)[1]
        return None

    def _binary(self, level: int) -> Any:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self._filtered()
        if level == 2 and self._accept("not"):
            return folded("not", self._binary(2))
        tree = self._binary(level + 1)
        while sign := self._accept(*levels[level]):
            tree = folded(sign, tree, self._binary(level + 1))
        return tree

    def _filtered(self) -> Any:
        tree = self._single()
        while self._accept("|"):
            name = self._symbols.pop(0)[1] if self._symbols else ""
            if name not in self._filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = folded(name, tree, filters=self._filters)
        return tree

    def _single(self) -> Any:
        if self._accept("("):
            tree = self._binary(0)
            if not self._accept(")"):
                raise TemplateError(f"missing ) in {self._source.strip()!r}")
            return tree
        kind, text = self._symbols.pop(0) if self._symbols else ("end", "")
        if kind == "text":
            return Value(text[1:-1])
        if kind == "number":
            return Value(int(text))
        if kind != "name":
            raise TemplateError(f"unexpected {text!r} in {self._source.strip()!r}")
        path = [text]
        while self._accept("."):
            path.append(self._symbols.pop(0)[1] if self._symbols else "")
        return Field(tuple(path))


def folded(name: str, *arguments: Any, filters: Filters | None = None) -> Any:
    """The operation's tree, or its value if all arguments are constants."""
    if all(isinstance(a, Value) for a in arguments):
        return Value((filters or _OPERATIONS)[name](*[a.value for a in arguments]))
    return Operation(name, arguments)


def parse(source: str, filters: Filters) -> tuple:
    """The syntax tree of a template, constants folded and neighbouring texts joined."""
    steps: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(source):
        steps.append(("text", source[at : tag.start()]))
        if tag.lastindex:
            steps.append((("output", "statement")[tag.lastindex - 1], tag[tag.lastindex].strip()))
        at = tag.end()
    steps.append(("text", source[at:]))
    tree, end = _body(iter(steps), filters, ())
    return tree


def _body(steps: Iterator[tuple[str, str]], filters: Filters, ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Nodes up to a statement that begins with one of ``ends``, and that statement."""
    nodes: list[Any] = []
    for kind, text in steps:
        word, _, rest = text.partition(" ")
        if kind == "text":
            nodes.append(Text(text))
        elif kind == "output":
            tree = _Expression(text, filters).parse()
            nodes.append(Text(str(tree.value)) if isinstance(tree, Value) else Output(tree))
        elif word in ends:
            return _joined(nodes), text
        elif word == "generation":
            nodes.append(Generation(_body(steps, filters, ("endgeneration",))[0]))
        elif word == "if":
            nodes.extend(_branches(rest, steps, filters))
        elif word == "for" and (parts := re.fullmatch(r"([A-Za-z]\w*)\s+in\s+(.+)", rest)):
            body, _ = _body(steps, filters, ("endfor",))
            nodes.append(For(parts[1], _Expression(parts[2], filters).parse(), body))
        else:
            raise TemplateError(f"unexpected statement {text!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return _joined(nodes), ""


def _branches(condition: str, steps: Iterator[tuple[str, str]], filters: Filters) -> tuple:
    """An ``if`` statement; only the branch taken when its condition is constant."""
    tree = _Expression(condition, filters).parse()
    then, end = _body(steps, filters, ("elif", "else", "endif"))
    otherwise: tuple = ()
    if end.startswith("elif"):
        otherwise = _branches(end[4:], steps, filters)
    elif end == "else":
        otherwise, _ = _body(steps, filters, ("endif",))
    if isinstance(tree, Value):
        return then if tree.value else otherwise
    return (If(tree, then, otherwise),)


def _joined(nodes: list[Any]) -> tuple:
    result: list[Any] = []
    for node in nodes:
        if isinstance(node, Text) and result and isinstance(result[-1], Text):
            result[-1] = Text(result[-1].text + node.text)
        elif node != Text(""):
            result.append(node)
    return tuple(result)


def _evaluator(tree: Any, filters: Filters) -> Callable[[Names], Any]:
    if isinstance(tree, Value):
        return lambda names: tree.value
    if isinstance(tree, Field):
        first, *rest = tree.path

        def field(names: Names) -> Any:
            try:
                value = names[first]
                for name in rest:
                    value = value[name]
            except (KeyError, TypeError):
                raise TemplateError(f"no {'.'.join(tree.path)} is given") from None
            return value

        return field
    operation = filters.get(tree.name) or _OPERATIONS[tree.name]
    arguments = [_evaluator(a, filters) for a in tree.arguments]
    return lambda names: operation(*[a(names) for a in arguments])


def _renderer(nodes: tuple, filters: Filters, trained: bool = False) -> Callable[[Names], Iterator[Piece]]:
    parts = [_node_renderer(n, filters, trained) for n in nodes]

    def render(names: Names) -> Iterator[Piece]:
        for part in parts:
            yield from part(names)

    return render


def _node_renderer(node: Any, filters: Filters, trained: bool) -> Callable[[Names], Iterable[Piece]]:
    if isinstance(node, Text):
        fixed = ((node.text, trained),)
        return lambda names: fixed
    if isinstance(node, Output):
        value = _evaluator(node.expression, filters)
        return lambda names: ((str(value(names)), trained),)
    if isinstance(node, Generation):
        return _renderer(node.body, filters, True)
    if isinstance(node, If):
        condition = _evaluator(node.condition, filters)
        then, otherwise = (_renderer(b, filters, trained) for b in (node.then, node.otherwise))
        return lambda names: then(names) if condition(names) else otherwise(names)
    items, body = _evaluator(node.items, filters), _renderer(node.body, filters, trained)

    def loop(names: Names) -> Iterator[Piece]:
        # One item is read ahead, so that any number of them can stream through.
        rest = iter(items(names))
        item, index = next(rest, None), 0
        while item is not None:
            after, index = next(rest, None), index + 1
            state = {"first": index == 1, "last": after is None, "index": index}
            yield from body({**names, node.name: item, "loop": state})
            item = after

    return loop


def compile_template(source: str, filters: Filters) -> Callable[[Names], Iterator[Piece]]:
    """A function from given names to pieces ``(text, whether it is trained on)``."""
    return _renderer(parse(source, filters), filters)
