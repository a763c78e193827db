"""A small sandboxed language for chat templates, compiled to Python closures.

    {{ value }}                                      outputs a value
    {% if a %} {% elif b %} {% else %} {% endif %}   renders conditionally
    {% for message in messages %} {% endfor %}       loops over the turns; required exactly once, at the top level
    {% generation %} {% endgeneration %}             marks the text the model is trained to generate
    {# comment #}                                    is omitted from the output

A dash inside a delimiter, as in `{%- ... -%}`, strips the whitespace on that side. Values are literals,
the template's constants, and inside the loop `message.role`, `message.content`, `loop.index`, `loop.index0`,
`loop.first`, `loop.last` and `loop.length`. Expressions support `+`, `-`, `%`, comparisons, `in`, `and`, `or`,
`not`, `a if b else c`, and the functions `trim`, `upper`, `lower`, `title` and `length`.

Templates only handle strings, integers, booleans and tuples of these. They cannot access Python attributes,
nest loops or multiply strings, so output size is linear in the conversation length. No state is carried
between turns, so chunks of a long conversation can be rendered on different machines.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Constant(NamedTuple):
    value: Any


class Field(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: list["Value"]


class Conditional(NamedTuple):
    test: "Value"
    then: "Value"
    otherwise: "Value"


class Write(NamedTuple):
    value: "Value"


class If(NamedTuple):
    test: "Value"
    then: list["Statement"]
    otherwise: list["Statement"]


class Generation(NamedTuple):
    body: list["Statement"]


class Loop(NamedTuple):
    body: list["Statement"]


type Value = Constant | Field | Call | Conditional
type Statement = Write | If | Generation | Loop
type Fields = Mapping[str, Any]


class RenderBuffer:
    """Accumulates rendered text and its generation spans (code point offsets, end exclusive)."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Template:
    """A compiled template. `tree` is its syntax tree after constant folding."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.tree = _fold_block(_Parser(source, constants or {}).parse())
        loop_indices = [
            i for i, statement in enumerate(self.tree) if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over messages, at its top level"
            )
        sections = (
            self.tree[: loop_indices[0]],
            self.tree[loop_indices[0]].body,
            self.tree[loop_indices[0] + 1 :],
        )
        self._head, self._turn, self._tail = map(_compile_block, sections)

    def render(
        self, turns: Iterable[tuple[str, str]], start_index: int, total_turns: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and generation spans for (role, content) turns starting at `start_index` of `total_turns`."""
        out, turn_number = RenderBuffer(), start_index
        if start_index == 0:
            self._head({}, out)
        for turn_number, (role, content) in enumerate(turns, start_index + 1):
            loop_fields = zip(
                _LOOP_FIELDS,
                (
                    turn_number,
                    turn_number - 1,
                    turn_number == 1,
                    turn_number == total_turns,
                    total_turns,
                ),
            )
            self._turn(dict(loop_fields, role=role, content=content), out)
        if turn_number == total_turns:
            self._tail({}, out)
        return "".join(out.pieces), out.spans


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, text) tokens. The kind is "" for plain text, "{{" for an expression, or the tag's keyword."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2:3] == "-" else text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", tag_content
        elif tag.startswith("{%"):
            keyword, _, rest = tag_content.partition(" ")
            yield keyword or "{%", rest.strip()


class _Parser:
    """Recursive descent parser that resolves names as it builds the syntax tree."""

    def __init__(self, source: str, constants: Mapping[str, Any]):
        if not all(isinstance(value, str | int) for value in constants.values()):
            raise TemplateError("Constants must be strings, integers or booleans")
        self._tokens = _tokens(source)
        self._names = {
            name: Constant(value)
            for name, value in {"true": True, "false": False, **constants}.items()
        }

    def parse(self) -> list[Statement]:
        return self._block()[0]

    def _block(self, *end_tags: str) -> tuple[list[Statement], str, str]:
        """Parse statements up to one of `end_tags` and return them with that tag's keyword and text."""
        body = []
        for kind, text in self._tokens:
            match kind:
                case "":
                    body.append(Write(Constant(text)))
                case "{{":
                    body.append(Write(self._expression(text)))
                case "if":
                    body.append(self._branches(text))
                case "for":
                    body.append(self._loop(text))
                case "generation":
                    body.append(Generation(self._block("endgeneration")[0]))
                case _ if kind in end_tags:
                    return body, kind, text
                case _:
                    raise TemplateError(f"Unexpected tag {kind!r}")
        if end_tags:
            raise TemplateError(f"The tag {end_tags[-1]!r} is missing")
        return body, "", ""

    def _branches(self, condition: str) -> If:
        test = self._expression(condition)
        then, end_tag, text = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return If(test, then, [self._branches(text)])
        return If(test, then, self._block("endif")[0] if end_tag == "else" else [])

    def _loop(self, header: str) -> Loop:
        header_match = re.fullmatch(r"(\w+)\s+in\s+messages", header)
        if not header_match:
            raise TemplateError("A loop must read 'for <name> in messages'")
        outer_scope = self._names
        fields = [
            (header_match[1], "role"),
            (header_match[1], "content"),
            *(("loop", name) for name in _LOOP_FIELDS),
        ]
        self._names = outer_scope | {
            f"{variable}.{name}": Field(name) for variable, name in fields
        }
        body = self._block("endfor")[0]
        self._names = outer_scope
        return Loop(body)

    def _expression(self, text: str) -> Value:
        try:
            return self._value(ast.parse(f"({text})" if text else "", mode="eval").body)
        except (SyntaxError, RecursionError) as error:
            raise TemplateError(f"Malformed expression {text!r}") from error

    def _value(self, node: ast.expr) -> Value:
        """Convert a Python AST node to a `Value`. Only the forms below are allowed, and none is passed to `eval`."""
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._names:
                return self._names[name]
            case ast.Attribute(ast.Name(variable), name) | ast.Subscript(
                ast.Name(variable), ast.Constant(name)
            ):
                if f"{variable}.{name}" in self._names:
                    return self._names[f"{variable}.{name}"]
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(
                    _OPERATORS[type(op)], [self._value(left), self._value(right)]
                )
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Call(_OPERATORS[type(op)], [self._value(operand)])
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return Call(_FUNCTIONS[name], [self._value(argument)])
            case ast.Tuple(items) | ast.List(items):
                return Call(lambda *values: values, list(map(self._value, items)))
            case ast.BoolOp(op, operands):
                return Call(
                    _first_truthy if isinstance(op, ast.Or) else _first_falsy,
                    list(map(self._value, operands)),
                )
            case ast.IfExp(test, then, otherwise):
                return Conditional(
                    self._value(test), self._value(then), self._value(otherwise)
                )
        raise TemplateError(f"{ast.unparse(node)!r} is unknown or not allowed here")


def _first_truthy(*values: Any) -> Any:
    return next((value for value in values if value), values[-1])


def _first_falsy(*values: Any) -> Any:
    return next((value for value in values if not value), values[-1])


def _fold_value(value: Value) -> Value:
    match value:
        case Call(function, arguments):
            arguments = list(map(_fold_value, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional():
            test, then, otherwise = map(_fold_value, value)
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
    return value


def _fold_statement(statement: Statement) -> list[Statement]:
    match statement:
        case Write(value):
            return [Write(_fold_value(value))]
        case If(test, then, otherwise):
            test = _fold_value(test)
            if isinstance(test, Constant):
                return _fold_block(then if test.value else otherwise)
            return [If(test, _fold_block(then), _fold_block(otherwise))]
    return [statement._replace(body=_fold_block(statement.body))]


def _fold_block(block: list[Statement]) -> list[Statement]:
    """Fold constants, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for statement in (
        simplified for original in block for simplified in _fold_statement(original)
    ):
        match folded[-1:], statement:
            case _, Write(Constant("")):
                continue
            case [Write(Constant(previous_text))], Write(Constant(text)):
                folded[-1] = Write(Constant(f"{previous_text}{text}"))
            case _:
                folded.append(statement)
    return folded


def _compile_value(value: Value) -> Callable[[Fields], Any]:
    match value:
        case Constant(constant):
            return lambda fields: constant
        case Field(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            compiled_arguments = list(map(_compile_value, arguments))
            return lambda fields: function(
                *[argument(fields) for argument in compiled_arguments]
            )
    test, then, otherwise = map(_compile_value, value)
    return lambda fields: then(fields) if test(fields) else otherwise(fields)


def _compile_statement(statement: Statement) -> Callable[[Fields, RenderBuffer], None]:
    match statement:
        case Write(value):
            evaluate = _compile_value(value)
            return lambda fields, out: out.write(str(evaluate(fields)))
        case If(test, then, otherwise):
            condition = _compile_value(test)
            render_then = _compile_block(then)
            render_else = _compile_block(otherwise)
            return lambda fields, out: (
                render_then if condition(fields) else render_else
            )(fields, out)
        case Generation(body):
            render_body = _compile_block(body)

            def render_generation(fields: Fields, out: RenderBuffer) -> None:
                start = out.length
                previous_span_count = len(out.spans)
                render_body(fields, out)
                out.spans[previous_span_count:] = [(start, out.length)]

            return render_generation
    raise TemplateError("A loop may stand only at the top level")


def _compile_block(block: list[Statement]) -> Callable[[Fields, RenderBuffer], None]:
    renderers = list(map(_compile_statement, block))

    def render_block(fields: Fields, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(fields, out)

    return render_block
