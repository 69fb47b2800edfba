"""Formatting conversations with chat templates.

``compile_template`` turns a small template language into Python closures.  A template sees
only the values it is given: names, keys of mappings, strings, numbers, comparisons and the
filters below; it cannot call anything or reach Python attributes.

    {{ message.text | escape }}                  output, with filters
    {% for message in messages %} {% endfor %}
    {% if message.role == 'user' %} {% elif ... %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}         what a model is trained to produce

The source is parsed to a syntax tree, constant parts of the tree are folded, and each node
becomes a closure that yields (text, in_generation) pieces.  Messages are read one by one,
so a conversation of any length needs the memory of its longest message.

``escape`` breaks up control strings such as ``<|im_end|>`` inside texts, and
``unescape`` restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHATML = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape | one_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash inside every ``<|`` and before every backslash."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` and ``one_line`` were given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "one_line": lambda text: text.replace("\n", "\\n"),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}
Pieces = Iterator[tuple[str, bool]]
_SOURCE = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_WORDS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[.|()+]))""")


class TemplateError(ValueError):
    """A template that does not follow the grammar."""


class _Expression:
    """Recursive descent over one expression; trees are tuples with the node's name first."""

    def __init__(self, source: str):
        self.words, at = [], 0
        while source[at:].strip():
            if not (word := _WORDS.match(source, at)):
                raise TemplateError(f"unexpected {source[at:].strip()!r}")
            self.words.append(word[0].strip())
            at = word.end()

    def take(self, *wanted: str) -> str:
        return self.words.pop(0) if self.words and self.words[0] in wanted else ""

    def parse(self) -> tuple:
        tree = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[0]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            name = self.words.pop(0) if self.words else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = ("filter", name, tree)
        return tree

    def value(self) -> tuple:
        word = self.words.pop(0) if self.words else ""
        if word == "(":
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        if word[:1] in ("'", '"') and word:
            return ("constant", word[1:-1])
        if word.isdigit():
            return ("constant", int(word))
        if not word.isidentifier():
            raise TemplateError(f"expected a value, found {word!r}")
        tree = ("name", word)
        while self.take("."):
            tree = ("key", tree, self.words.pop(0) if self.words else "")
        return tree


_OPERATIONS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}",
}


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0], "")
    if kind == "key":
        inner = _evaluator(parts[0])
        return lambda scope: found.get(parts[1], "") if isinstance(found := inner(scope), dict) else ""
    if kind == "filter":
        change, inner = FILTERS[parts[0]], _evaluator(parts[1])
        return lambda scope: change(str(inner(scope)))
    operation, inner = _OPERATIONS[kind], [_evaluator(part) for part in parts]
    return lambda scope: operation(*[value(scope) for value in inner])


def _fold(tree: tuple) -> tuple:
    """The expression with every part that has no names replaced by its value."""
    tree = tuple(_fold(part) if isinstance(part, tuple) else part for part in tree)
    parts = [part for part in tree[1:] if isinstance(part, tuple)]
    if parts and all(part[0] == "constant" for part in parts):
        return ("constant", _evaluator(tree)({}))
    return tree


def parse_template(source: str) -> list[tuple]:
    """The syntax tree of a template, folded: neighbouring texts joined, decided branches chosen."""
    parts, at = [], 0
    for code in _SOURCE.finditer(source):
        parts += [("text", source[at : code.start()]), ("tag", code[1]) if code[1] is not None else ("output", code[2])]
        at = code.end()
    parts.append(("text", source[at:]))

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            kind, value = parts.pop(0)
            if kind == "output":
                tree = _fold(_Expression(value).parse())
                kind, value = ("text", str(tree[1])) if tree[0] == "constant" else ("output", tree)
            if kind == "text":
                if value and nodes and nodes[-1][0] == "text":
                    nodes[-1] = ("text", nodes[-1][1] + value)
                elif value:
                    nodes.append(("text", value))
            elif kind == "output":
                nodes.append((kind, value))
            elif (word := value.split(" ", 1)[0]) in ends:
                return nodes, value
            elif word == "generation":
                nodes.append(("generation", block(("endgeneration",))[0]))
            elif loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", value):
                nodes.append(("for", loop[1], _fold(_Expression(loop[2]).parse()), block(("endfor",))[0]))
            elif word == "if":
                chosen = branches(value[2:])
                if chosen and chosen[0][0] == "text" and nodes and nodes[-1][0] == "text":
                    chosen[0] = ("text", nodes.pop()[1] + chosen[0][1])
                nodes += chosen
            else:
                raise TemplateError(f"unexpected tag {value!r}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return nodes, ""

    def branches(condition: str) -> list[tuple]:
        test = _fold(_Expression(condition).parse())
        then, end = block(("endif", "else", "elif"))
        other = branches(end[4:]) if end.startswith("elif") else block(("endif",))[0] if end == "else" else []
        if test[0] == "constant":
            return then if test[1] else other
        return [("if", test, then, other)]

    return block(())[0]


def _renderer(nodes: list[tuple]) -> Callable[[dict, bool], Pieces]:
    def step(kind: str, *parts) -> Callable[[dict, bool], Pieces]:
        if kind == "text":
            return lambda scope, learn: iter(((parts[0], learn),))
        if kind == "output":
            value = _evaluator(parts[0])
            return lambda scope, learn: iter(((str(value(scope)), learn),))
        if kind == "generation":
            inner = _renderer(parts[0])
            return lambda scope, learn: inner(scope, True)
        if kind == "if":
            test, then, other = _evaluator(parts[0]), _renderer(parts[1]), _renderer(parts[2])
            return lambda scope, learn: (then if test(scope) else other)(scope, learn)
        name, values, inner = parts[0], _evaluator(parts[1]), _renderer(parts[2])
        return lambda scope, learn: (piece for item in values(scope) for piece in inner({**scope, name: item}, learn))

    steps = [step(*node) for node in nodes]
    return lambda scope, learn: (piece for render in steps for piece in render(scope, learn))


def compile_template(source: str) -> Callable[[dict], Pieces]:
    """A function from the values a template may name to its (text, in_generation) pieces."""
    render = _renderer(parse_template(source))
    return lambda scope: render(scope, False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``chars`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(value) for value in row if isinstance(value, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def format_conversations(turns: DataFrame, template: str = CHATML) -> DataFrame:
    """``conv_id, piece, in_generation``: the formatted conversations, piece by piece.

    Pieces of a conversation follow each other within one partition; joined, they are its
    formatted text.  Turns are ordered by ``turn``, ties by role and text, nulls first.  A
    null role or text is empty, repeated rows are turns of their own, turns without
    ``conv_id`` form one conversation, and an empty table gives an empty result.
    """
    parse_template(template)  # reports errors before any task starts
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.string()), ("in_generation", pa.bool_())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compile_template(template)
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        return _batches(
            (
                (conv_id, text, learn)
                for conv_id, rows in conversations
                for text, learn in pieces({"messages": ({"role": role or "", "text": text or ""} for _, role, text in rows)})
            ),
            schema,
        )

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, "conv_id long, piece string, in_generation boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what the pieces of ``format_conversations`` say in ``CHATML``.

    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break of every turn),
    ``loss_chars, loss_sha256`` (the text a model is trained on) and ``formatted_chars``.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def digest(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        rest = ""
        for _, piece, learn in rows:
            chars += len(piece)
            rest += piece
            if learn:
                text = unescape(piece)
                loss.update(text.encode())
                loss_chars += len(text)
            while turn := _TURN.match(rest):
                turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                n_turns += 1
                rest = rest[turn.end() :]
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0])), schema)

    return formatted.select("conv_id", "piece", "in_generation").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
