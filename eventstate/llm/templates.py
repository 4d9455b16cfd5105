"""Chat template engine: parses templates to an AST, folds constants and compiles to closures.

A template is text with these tags, where a ``-`` inside a delimiter strips adjacent whitespace::

    {{ expression }}                                     writes a value
    {% for message in messages %} ... {% endfor %}       once, at the top level
    {% if x %} ... {% elif y %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}             includes its output in the loss mask
    {# comment #}

Expressions use Python syntax, restricted to strings, integers, booleans, tuples, the names in
``VARIABLES``, caller-supplied constants, the ``FUNCTIONS``, ``+`` (string concatenation), ``%``,
``==``, ``!=``, ``in``, ``not``, ``and``, ``or`` and ``x if test else y``. Nothing is passed to
``eval`` and no attribute lookup is performed, so a template cannot access anything else.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

VARIABLES = ("message.role", "message.text", "loop.index", "loop.first", "loop.last")
FUNCTIONS = {
    "trim": lambda value: str(value).strip(),
    "lower": lambda value: str(value).lower(),
    "upper": lambda value: str(value).upper(),
    "quote": lambda value: quote(str(value)),
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: list[Statement]
    otherwise: list[Statement]


@dataclass(frozen=True)
class Generation:
    body: list[Statement]


Expression = Constant | Variable | Apply
Statement = Write | Branch | Generation
Scope = Mapping[str, object]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its loss mask spans, as code point offsets."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Scope, RenderBuffer], None]


def _concat(*values: object) -> str:
    return "".join(map(str, values))


def _if_else(test: object, then: object, otherwise: object) -> object:
    return then if test else otherwise


_OPERATORS = {
    ast.Add: _concat,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.In: lambda value, values: value in values,
    ast.NotIn: lambda value, values: value not in values,
    ast.Not: operator.not_,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}
_CODE_PATTERN = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(?:\s*\{{\{{-|\{{\{{)(?P<value>{_CODE_PATTERN})(?:-\}}\}}\s*|\}}\}})"
    rf"|(?:\s*\{{%-|\{{%)\s*(?P<keyword>\w+)(?P<rest>{_CODE_PATTERN})(?:-%\}}\s*|%\}})"
    r"|\{#.*?#\}",
    re.DOTALL,
)


def parse(source: str) -> tuple[list[Statement], list[Statement], list[Statement]]:
    """Parse a template into the statements before, inside and after the message loop."""
    tokens = deque(_tokenize(source))
    prefix, _, loop_header = _block(tokens, (), "for")
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError(
            f"The only loop is 'for message in messages', not 'for {loop_header}'"
        )
    return (
        prefix,
        _block(tokens, VARIABLES, "endfor")[0],
        _block(tokens, (), "the end")[0],
    )


def fold_constants(statements: list[Statement], constants: Scope) -> list[Statement]:
    """Evaluate expressions that do not depend on a message, and merge adjacent writes."""
    folded: list[Statement] = []
    for statement in (
        part for original in statements for part in _fold_statement(original, constants)
    ):
        match folded[-1:], statement:
            case [Write(previous)], Write(value) if _is_constant(
                previous
            ) == _is_constant(value):
                folded[-1] = Write(
                    _fold_expression(Apply(_concat, (previous, value)), constants)
                )
            case _:
                folded.append(statement)
    return folded


def compile_renderer(
    statements: list[Statement], escape: Callable[[str], str]
) -> Renderer:
    """Compile folded statements into a renderer that escapes all non-constant output."""
    steps = [_compile_statement(statement, escape) for statement in statements]

    def render(scope: Scope, output: RenderBuffer) -> None:
        for step in steps:
            step(scope, output)

    return render


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    position = 0
    for tag in _TAG_PATTERN.finditer(source):
        yield "plain text", source[position : tag.start()]
        if tag["keyword"]:
            yield tag["keyword"], tag["rest"].strip()
        elif tag["value"] is not None:
            yield "a value", tag["value"]
        position = tag.end()
    yield from [("plain text", source[position:]), ("the end", "")]


def _block(
    tokens: deque, variables: tuple, *terminators: str
) -> tuple[list[Statement], str, str]:
    """Parse up to a terminator; return the statements, the terminator and the rest of its tag."""
    statements: list[Statement] = []
    while True:
        match tokens.popleft():
            case keyword, rest if keyword in terminators:
                return statements, keyword, rest
            case "plain text", text if not re.search(r"\{[{%#]", text):
                statements.append(Write(Constant(text)))
            case "a value", code:
                statements.append(Write(_parse_expression(code, variables)))
            case "if", code:
                statements.append(_parse_branch(code, tokens, variables))
            case "generation", "":
                statements.append(
                    Generation(_block(tokens, variables, "endgeneration")[0])
                )
            case keyword, rest:
                raise TemplateError(
                    f"Expected {' or '.join(terminators)}, found {keyword} {rest!r}"
                )


def _parse_branch(code: str, tokens: deque, variables: tuple) -> Branch:
    then, terminator, rest = _block(tokens, variables, "elif", "else", "endif")
    otherwise: list[Statement] = []
    if terminator == "elif":
        otherwise = [_parse_branch(rest, tokens, variables)]
    elif terminator == "else":
        otherwise = _block(tokens, variables, "endif")[0]
    return Branch(_parse_expression(code, variables), then, otherwise)


def _parse_expression(code: str, variables: tuple) -> Expression:
    def apply(function: Callable, *nodes: ast.expr) -> Apply:
        return Apply(function, tuple(map(convert, nodes)))

    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name):
                return Variable(name)
            case ast.Attribute() if ast.unparse(node) in variables:
                return Variable(ast.unparse(node))
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return apply(FUNCTIONS[name], argument)
            case ast.Tuple(items):
                return apply(lambda *values: values, *items)
            case ast.IfExp(test, then, otherwise):
                return apply(_if_else, test, then, otherwise)
            case ast.BoolOp(op, values):
                return apply(_OPERATORS[type(op)], *values)
            case ast.UnaryOp(op, value) if type(op) in _OPERATORS:
                return apply(_OPERATORS[type(op)], value)
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return apply(_OPERATORS[type(op)], a, b)
        raise TemplateError(f"Not allowed here: {ast.unparse(node)}")

    try:
        return convert(ast.parse(code.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {code!r}") from error


def _is_constant(expression: Expression) -> bool:
    return isinstance(expression, Constant)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if name not in VARIABLES:
            if name not in constants:
                raise TemplateError(f"No constant is named {name}")
            return Constant(constants[name])
        case Apply(function, arguments):
            folded = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if function is _if_else and _is_constant(folded[0]):
                return _if_else(folded[0].value, *folded[1:])
            if all(map(_is_constant, folded)):
                return Constant(function(*(argument.value for argument in folded)))
            return Apply(function, folded)
    return expression


def _fold_statement(statement: Statement, constants: Scope) -> list[Statement]:
    """Constant-fold a statement.

    Concatenations and conditionals are split up so that the template's own markers are not escaped.
    """
    match statement:
        case Write(Apply(function, arguments)) if function is _concat:
            return fold_constants(
                [Write(argument) for argument in arguments], constants
            )
        case Write(Apply(function, (test, then, otherwise))) if function is _if_else:
            return fold_constants(
                [Branch(test, [Write(then)], [Write(otherwise)])], constants
            )
        case Write(value):
            value = _fold_expression(value, constants)
            return [] if value == Constant("") else [Write(value)]
        case Branch(test, then, otherwise):
            test = _fold_expression(test, constants)
            branches = fold_constants(then, constants), fold_constants(
                otherwise, constants
            )
            return (
                _if_else(test.value, *branches)
                if _is_constant(test)
                else [Branch(test, *branches)]
            )
    return [Generation(fold_constants(statement.body, constants))]


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
    function = expression.function
    arguments = list(map(_compile_expression, expression.arguments))
    return lambda scope: function(*(argument(scope) for argument in arguments))


def _compile_statement(statement: Statement, escape: Callable[[str], str]) -> Renderer:
    match statement:
        case Write(Constant(value)):
            return lambda scope, output: output.write(str(value))
        case Write(value):
            evaluate = _compile_expression(value)
            return lambda scope, output: output.write(escape(str(evaluate(scope))))
        case Branch(test, then, otherwise):
            condition = _compile_expression(test)
            branches = compile_renderer(then, escape), compile_renderer(
                otherwise, escape
            )
            return lambda scope, output: _if_else(condition(scope), *branches)(
                scope, output
            )
    body = compile_renderer(statement.body, escape)

    def render_with_loss_mask(scope: Scope, output: RenderBuffer) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        body(scope, output)
        output.spans[num_prior_spans:] = [(start, output.length)]

    return render_with_loss_mask
