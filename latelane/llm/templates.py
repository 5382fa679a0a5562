"""Chat template compiler: parses source into an AST, folds constants, and compiles it to Python closures.

    {{ expression }}                                   writes a value
    {% if x %} .. {% elif y %} .. {% else %} .. {% endif %}
    {% for name in list %} .. {% endfor %}             exposes loop.index, index0, first, last and length
    {% set name = expression %}                        inside a loop, scoped to the current iteration
    {% generation %} .. {% endgeneration %}            marks the text the model is trained to generate
    {# comment #}                                      a dash, as in {%- and -%}, strips adjacent whitespace

Expressions use Python syntax for literals, lists, comparisons, `and`, `or`, `not`, `+`, `-`, `%` and
`a if b else c`. They are never passed to `eval`. Dot access is only a key lookup, and only functions passed to
the compiler can be called, so a template cannot access host objects.

A template must loop over `messages` exactly once, at the top level, and iterations share no state.
This allows separate tasks to render different parts of the same conversation.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

Scope = dict[str, object]
Functions = Mapping[str, Callable]

_CODE = r"""((?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[^"'])*?)"""
_VALUE_TAG = r"(?:\s*\{\{-|\{\{)" + _CODE + r"(?:-\}\}\s*|\}\})"
_STATEMENT_TAG = r"(?:\s*\{%-|\{%)" + _CODE + r"(?:-%\}\s*|%\})"
_TAG = re.compile("|".join([_VALUE_TAG, _STATEMENT_TAG, r"\{#.*?#\}"]), re.DOTALL)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "length": len,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Node:
    """A statement node: write, if, for, set or generation. Literal text is a write of a constant."""

    kind: str
    value: ast.expr | None = None
    name: str = ""
    body: Sequence[Node] = ()
    otherwise: Sequence[Node] = ()


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the spans of its generation blocks, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Statement = Callable[[Scope, RenderBuffer], None]


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    parts = _TAG.split(source) + [None, None]
    for text, value, statement in zip(parts[::3], parts[1::3], parts[2::3]):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"Unclosed tag: {unclosed[0]}")
        if text:
            yield "write", repr(text)
        if value is not None:
            yield "write", value
        if statement is not None:
            yield re.fullmatch(r"\s*(\w*)(.*)", statement, re.DOTALL).groups()


def _parse_expression(code: str) -> ast.expr:
    try:
        return ast.parse(code.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {code.strip()!r}") from error


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    body, keyword, rest = _parse_block(tokens, "elif", "else", "endif")
    else_body = [_parse_if(tokens, rest)] if keyword == "elif" else []
    if keyword == "else":
        else_body = _parse_block(tokens, "endif")[0]
    return Node("if", _parse_expression(condition), body=body, otherwise=else_body)


def _parse_block(
    tokens: Iterator[tuple[str, str]], *end_tags: str
) -> tuple[list[Node], str, str]:
    """Parse up to one of `end_tags` and return the statements, that tag's keyword and its remaining text."""
    nodes = []
    for keyword, rest in tokens:
        if keyword in end_tags:
            return nodes, keyword, rest
        if keyword == "write":
            nodes.append(Node("write", _parse_expression(rest)))
        elif keyword == "if":
            nodes.append(_parse_if(tokens, rest))
        elif keyword == "for" and (
            loop := re.fullmatch(r"\s+(\w+)\s+in\b(.*)", rest, re.DOTALL)
        ):
            nodes.append(
                Node(
                    "for",
                    _parse_expression(loop[2]),
                    loop[1],
                    _parse_block(tokens, "endfor")[0],
                )
            )
        elif keyword == "set" and (
            assignment := re.fullmatch(r"\s+(\w+)\s*=(.*)", rest, re.DOTALL)
        ):
            nodes.append(Node("set", _parse_expression(assignment[2]), assignment[1]))
        elif keyword == "generation":
            nodes.append(
                Node("generation", body=_parse_block(tokens, "endgeneration")[0])
            )
        else:
            raise TemplateError(f"Unexpected tag: {keyword}{rest}")
    if end_tags:
        raise TemplateError(f"Missing tag: {end_tags[-1]}")
    return nodes, "", ""


def parse(source: str) -> list[Node]:
    return _parse_block(_tokens(source))[0]


def _compile_expression(
    tree: ast.expr, names: set[str], functions: Functions
) -> Callable[[Scope], object]:
    """Compile an expression to a closure, rejecting any syntax that is not explicitly allowed."""

    def compile_call(
        function: Callable, *operands: ast.expr
    ) -> Callable[[Scope], object]:
        evaluators = [
            _compile_expression(operand, names, functions) for operand in operands
        ]
        return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])

    def compile_conditional(*operands: ast.expr) -> Callable[[Scope], object]:
        test, if_true, if_false = (
            _compile_expression(operand, names, functions) for operand in operands
        )
        return lambda scope: if_true(scope) if test(scope) else if_false(scope)

    def compile_short_circuit(
        stop_on: bool, *operands: ast.expr
    ) -> Callable[[Scope], object]:
        first, rest = (
            _compile_expression(operand, names, functions) for operand in operands
        )
        return lambda scope: (
            result if bool(result := first(scope)) == stop_on else rest(scope)
        )

    match tree:
        case ast.Constant(value):
            return lambda scope: value
        case ast.Name(name) if name in names:
            return lambda scope: scope.get(name)
        case ast.Attribute(container, key) if not key.startswith("_"):
            return compile_call(operator.itemgetter(key), container)
        case ast.Subscript(container, key):
            return compile_call(operator.getitem, container, key)
        case ast.List(items) | ast.Tuple(items):
            return compile_call(lambda *values: values, *items)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return compile_call(_OPERATORS[type(op)], left, right)
        case ast.Call(ast.Name(name), arguments, []) if name in functions:
            return compile_call(functions[name], *arguments)
        case ast.IfExp(test, if_true, if_false):
            return compile_conditional(test, if_true, if_false)
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            return compile_short_circuit(isinstance(op, ast.Or), first, rest)
    raise TemplateError(f"Not allowed here: {ast.unparse(tree)}")


class _ConstantFolder(ast.NodeTransformer):
    """Replaces subexpressions that can be evaluated at compile time with their values."""

    def __init__(self, constants: Mapping[str, object], functions: Functions):
        self._constants = constants
        self._functions = functions

    def visit(self, tree: ast.AST) -> ast.AST:
        match self.generic_visit(tree):
            case ast.Name(name):
                return (
                    ast.Constant(self._constants[name])
                    if name in self._constants
                    else tree
                )
            case ast.IfExp(ast.Constant(test), if_true, if_false):
                return if_true if test else if_false
            case ast.BoolOp(op, [ast.Constant(first), *_]) if bool(first) == isinstance(
                op, ast.Or
            ):
                return tree.values[0]
        operands = (
            tree.args if isinstance(tree, ast.Call) else ast.iter_child_nodes(tree)
        )
        all_constant = all(
            isinstance(operand, ast.Constant)
            for operand in operands
            if isinstance(operand, ast.expr)
        )
        if isinstance(tree, ast.expr) and all_constant:
            try:
                return ast.Constant(
                    _compile_expression(tree, set(), self._functions)({})
                )
            except (ArithmeticError, LookupError, TypeError) as error:
                raise TemplateError(f"Has no value: {ast.unparse(tree)}") from error
        return tree


def _stringify(value: object) -> str:
    return "" if value is None else str(value)


def fold_constants(
    nodes: Sequence[Node],
    constants: Mapping[str, object],
    functions: Functions = FUNCTIONS,
) -> list[Node]:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent literal text."""
    folded: list[Node] = []
    for node in nodes:
        if node.name in constants:
            raise TemplateError(f"{node.name} is a constant.")
        value = node.value and _ConstantFolder(constants, functions).visit(node.value)
        if node.kind == "if" and isinstance(value, ast.Constant):
            live_nodes = fold_constants(
                node.body if value.value else node.otherwise, constants, functions
            )
        else:
            body, else_body = (
                fold_constants(block, constants, functions)
                for block in (node.body, node.otherwise)
            )
            live_nodes = [replace(node, value=value, body=body, otherwise=else_body)]
        for next_node in live_nodes:
            match folded[-1:], next_node:
                case [Node("write", ast.Constant(left))], Node(
                    "write", ast.Constant(right)
                ):
                    folded[-1] = Node(
                        "write", ast.Constant(_stringify(left) + _stringify(right))
                    )
                case _:
                    folded.append(next_node)
    return folded


def _iter_loop_scopes(
    scope: Scope, name: str, items: Sequence, offset: int, total: int
) -> Iterator[Scope]:
    for index, item in enumerate(items, offset):
        loop = {
            "index0": index,
            "index": index + 1,
            "first": index == 0,
            "last": index == total - 1,
            "length": total,
        }
        yield {**scope, name: item, "loop": loop}


def _compile_statement(node: Node, names: set[str], functions: Functions) -> Statement:
    evaluate = node.value and _compile_expression(node.value, names, functions)
    name = node.name
    body = _compile_block(
        node.body, names | {name, "loop"} if node.kind == "for" else names, functions
    )
    else_body = _compile_block(node.otherwise, names, functions)

    def run_write(scope: Scope, out: RenderBuffer) -> None:
        out.pieces.append(text := _stringify(evaluate(scope)))
        out.length += len(text)

    def run_if(scope: Scope, out: RenderBuffer) -> None:
        (body if evaluate(scope) else else_body)(scope, out)

    def run_for(scope: Scope, out: RenderBuffer) -> None:
        items = evaluate(scope)
        for loop_scope in _iter_loop_scopes(scope, name, items, 0, len(items)):
            body(loop_scope, out)

    def run_set(scope: Scope, out: RenderBuffer) -> None:
        scope[name] = evaluate(scope)

    def run_generation(scope: Scope, out: RenderBuffer) -> None:
        start, span_count = out.length, len(out.spans)
        body(scope, out)
        out.spans[span_count:] = [(start, out.length)]

    if node.kind == "set":
        names.add(name)
    return {
        "write": run_write,
        "if": run_if,
        "for": run_for,
        "set": run_set,
        "generation": run_generation,
    }[node.kind]


def _compile_block(
    nodes: Sequence[Node], names: set[str], functions: Functions
) -> Statement:
    statements = [_compile_statement(node, names, functions) for node in nodes]

    def run_block(scope: Scope, out: RenderBuffer) -> None:
        for statement in statements:
            statement(scope, out)

    return run_block


class Template:
    """A compiled template. `functions` must be pure, because calls with constant arguments run at compile time."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        functions: Functions = FUNCTIONS,
    ):
        nodes = fold_constants(parse(source), constants or {}, functions)
        names = set()
        loop_indices = [
            i
            for i, node in enumerate(nodes)
            if node.kind == "for" and ast.unparse(node.value) == "messages"
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template must loop over messages exactly once, at its top level."
            )
        [loop_index] = loop_indices
        self._name = nodes[loop_index].name
        self._opening = _compile_block(nodes[:loop_index], names, functions)
        self._turn = _compile_block(
            nodes[loop_index].body, names | {self._name, "loop"}, functions
        )
        self._closing = _compile_block(nodes[loop_index + 1 :], names, functions)

    def render(
        self, messages: Sequence[Mapping], offset: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a full conversation, or a slice starting at `offset` in a conversation of `total` messages."""
        scope = {}
        out = RenderBuffer()
        total = len(messages) if total is None else total
        self._opening(scope, RenderBuffer() if offset else out)
        for loop_scope in _iter_loop_scopes(scope, self._name, messages, offset, total):
            self._turn(loop_scope, out)
        if offset + len(messages) == total:
            self._closing(scope, out)
        return out
