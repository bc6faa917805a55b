"""Spark SQL expression builders for operators that run without Python UDFs."""


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for ``body``, evaluating each once, in order.

    Spark does not eliminate common subexpressions inside lambdas, so it would otherwise recompute them.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def index_range(count: str) -> str:
    """Build an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def is_blank(line: str) -> str:
    """Build a predicate for lines that are empty or contain only ASCII whitespace."""
    return rf"(btrim({line}, ' \t\r\u000B\u000C') = '')"
