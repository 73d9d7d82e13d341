"""SQL expression builders for array columns."""

from collections.abc import Mapping

_BLOCK_SIZE = 256


def let(bindings: Mapping[str, str], body: str) -> str:
    """Bind names to expressions for use in ``body``. Each binding may reference earlier ones.

    Each expression is evaluated once. A column alias does not guarantee this: the optimizer may inline
    it into a lambda, which then re-evaluates it for every element.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def total(array_expr: str) -> str:
    """Sum an integer array."""
    return f"aggregate({array_expr}, 0L, (so_far, number) -> so_far + number)"


def prefix_sums(array_expr: str) -> str:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks to keep long arrays cheap.
    """

    def running_sums(array: str, initial: str) -> str:
        return f"aggregate({array}, array({initial}), (sums, next) -> array_append(sums, element_at(sums, -1) + next))"

    return let(
        {
            "terms": array_expr,
            "blocks": f"transform(sequence(0, size(terms), {_BLOCK_SIZE}), at -> slice(terms, at + 1, {_BLOCK_SIZE}))",
            "bases": running_sums(
                f"transform(blocks, block -> {total('block')})", "0L"
            ),
        },
        f"flatten(transform(blocks, (block, b) -> slice({running_sums('block', 'bases[b]')}, 2, {_BLOCK_SIZE})))",
    )
