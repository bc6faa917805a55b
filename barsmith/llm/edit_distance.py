"""SQL that decides whether two strings are within a few edits of each other.

The check is Myers' bit-vector algorithm on a diagonal band, after Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances" (2003). An edit inserts, deletes or replaces one code point.
"""

from collections.abc import Callable

from barsmith.llm.expressions import index_range, let

# The band has two diagonals per edit and one more, and must fit a 64-bit number along with a carry.
MAX_EDITS = 30


def within_edits(left: str, right: str, edits: int) -> str:
    """Whether at most ``edits`` edits turn one string into the other. Their common ends are set aside first."""
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"between 0 and {MAX_EDITS} edits can be checked, not {edits}")
    head = _common_affix_length(
        "shorter", lambda text: f"substring({text}, agreed + 1, step)", left, right
    )
    tail = _common_affix_length(
        "shorter - head",
        lambda text: f"substring({text}, -agreed - step, step)",
        left,
        right,
    )
    checked = let(
        f"if(shorter = head + tail, true, {_banded_edit_distance('left_core', 'right_core', edits)})",
        shorter=f"least(length({left}), length({right}))",
        head=head,
        tail=tail,
        left_core=f"substring({left}, head + 1, length({left}) - head - tail)",
        right_core=f"substring({right}, head + 1, length({right}) - head - tail)",
    )
    return f"if(abs(length({left}) - length({right})) > {edits}, false, {checked})"


def bigram_parity(text: str) -> str:
    """64 bits, of which every pair of neighbouring characters flips one. See ``may_be_within_edits``."""
    flip = "bits ^ shiftleft(1L, hash(characters[i], characters[i + 1]))"
    pairs = index_range("size(characters) - 1")
    return let(
        f"aggregate({pairs}, 0L, (bits, i) -> {flip})", characters=f"split({text}, '')"
    )


def may_be_within_edits(left_parity: str, right_parity: str, edits: int) -> str:
    """False only for strings that are further apart: an edit takes away two pairs and adds two at most."""
    return f"bit_count({left_parity} ^ {right_parity}) <= {4 * edits}"


def projection_hashes(text: str, edits: int) -> str:
    """Hashes of what is left of a text in each of ``2 * edits + 1`` classes of characters.

    An edit touches two classes at most, so strings within ``edits`` edits have one of these hashes in common.
    """
    classes = 2 * edits + 1
    projection = f"xxhash64(class, filter(points, point -> point % {classes} = class))"
    points = f"transform(split({text}, ''), character -> ascii(character))"
    return let(
        f"transform(sequence(0, {classes - 1}), class -> {projection})", points=points
    )


def _common_affix_length(
    limit: str, stretch: Callable[[str], str], left: str, right: str
) -> str:
    """Binary search for how far two strings agree; ``stretch`` gives the ``step`` characters after those ``agreed``."""
    steps = "transform(sequence(int(log2(shorter + 1)), 0, -1), power -> shiftleft(1, power))"
    longer = f"step <= {limit} - agreed AND {stretch(left)} = {stretch(right)}"
    return (
        f"aggregate({steps}, 0, (agreed, step) -> if({longer}, agreed + step, agreed))"
    )


def _banded_edit_distance(rows: str, columns: str, edits: int) -> str:
    """One step per column of the distance matrix. In column ``j``, bit ``k`` stands for row ``j + k - edits``.

    ``rises`` and ``falls`` mark the cells that are one more and one less than the cell above. ``cost`` follows the
    diagonal that ends in the last cell; it never falls, so once it is too high the remaining steps do nothing.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1
    above_first_row = (1 << edits) - 1
    matches = " | ".join(
        f"if(get(down, j + {k - edits}) = across[j], {1 << k}L, 0L)"
        for k in range(width)
    )
    grows = "(state.falls | ~(level | state.rises))"
    step = let(
        f"""named_struct(
            'rises', ((level & state.rises) | ~(shiftright(level, 1) | {grows})) & {band}L,
            'falls', shiftright(level, 1) & {grows},
            'cost', state.cost + 1 - getbit(level, {edits} + size(down) - size(across)))""",
        matches=matches,
        level=f"((((matches & state.rises) + state.rises) ^ state.rises) | matches | state.falls) & {band}L",
    )
    start = f"""named_struct(
        'rises', {band ^ above_first_row}L, 'falls', {above_first_row}L, 'cost', abs(size(down) - size(across)))"""
    walk = f"aggregate({index_range('size(across)')}, {start}, (state, j) -> if(state.cost > {edits}, state, {step}))"
    return let(
        f"{walk}.cost <= {edits}",
        down=f"split({rows}, '')",
        across=f"split({columns}, '')",
    )
