"""Bitmap sets of densely numbered people, with union, intersection and difference operations.

A set is stored as one row per ``bucket`` of 32,768 IDs, with one bit per ID in ``words``. Each bucket takes 4 KB
regardless of cardinality, set operations process 64 IDs at a time, and no set has to fit in a single task.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known

WORDS_PER_BUCKET = 512

# A set name, or a single operation mapped to its operands, such as {"difference": ["a", {"union": ["b", "c"]}]}.
SetExpression = str | Mapping[str, Sequence[object]]

_SET_OPERATIONS = {
    "union": lambda left, right: left.bitwiseOR(right),
    "intersection": lambda left, right: left.bitwiseAND(right),
    "difference": lambda left, right: left.bitwiseAND(F.bitwise_not(right)),
}


def to_bitmaps(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of the zero-based ``member_no`` values for each key. Duplicate members count once."""
    # Spark fills a bitmap from its first byte, but words are parsed as big-endian, so XOR 56 reverses the byte order.
    bitmap = F.bitmap_construct_agg(
        (F.col("member_no") % (64 * WORDS_PER_BUCKET)).bitwiseXOR(56)
    )
    word_sql = "bigint(conv(hex(substring(bitmap, 8 * word + 1, 8)), 16, -10))"
    return (
        members.groupBy(
            *keys, F.expr(f"member_no DIV {64 * WORDS_PER_BUCKET} AS bucket")
        )
        .agg(bitmap.alias("bitmap"))
        .selectExpr(
            *keys,
            "bucket",
            f"transform(sequence(0, {WORDS_PER_BUCKET - 1}), word -> {word_sql}) AS words",
        )
    )


def cardinality() -> Column:
    """Return an aggregate expression that counts the members of a bitmap."""
    return F.expr(
        "sum(aggregate(words, 0, (members, word) -> members + bit_count(word)))"
    )


def explode_nonzero_words(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Explode nonzero words into ``word_no`` and ``bits`` columns. Bit b of word w is member ``64 * w + b``."""
    words = bitmaps.select(
        *keys, "bucket", F.posexplode("words").alias("word", "bits")
    ).where("bits != 0")
    return words.selectExpr(
        *keys, f"bucket * {WORDS_PER_BUCKET} + word AS word_no", "bits"
    )


def explode_members(bitmaps: DataFrame) -> DataFrame:
    bits = explode_nonzero_words(bitmaps).selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    )
    return bits.where("getbit(bits, bit) = 1").selectExpr(
        "64 * word_no + bit AS member_no"
    )


def weighted_cardinalities(
    words: DataFrame, people: DataFrame, keys: Sequence[str], sets: Sequence[str]
) -> DataFrame:
    """Compute ``<set>_members`` and ``<set>_weight`` per key for each bitmask column in ``sets``.

    ``people`` has ``member_no``, ``weight`` and any keys the weight depends on; members missing from it have weight 0.
    The join and the partial aggregation run in the same task, so the joined per-member rows are never shuffled.
    """
    indexed = people.withColumns(
        {"word_no": F.expr("member_no DIV 64"), "bit": F.expr("int(member_no % 64)")}
    )
    joined = words.join(
        indexed.hint("merge"),
        ["word_no", *(key for key in keys if key in people.columns)],
    )
    weights = joined.groupBy(*keys).agg(
        *[F.expr(f"sum(weight * getbit({col}, bit)) AS {col}_weight") for col in sets]
    )
    counts = words.groupBy(*keys).agg(
        *[F.sum(F.bit_count(col)).alias(f"{col}_members") for col in sets]
    )
    return counts.join(weights, list(keys), "left").fillna(
        0.0, weights.columns[len(keys) :]
    )


def evaluate_set_expression(
    expression: SetExpression, get_bits: Callable[[str], Column]
) -> Column:
    """Evaluate a set expression for one word, using ``get_bits`` to get the corresponding word of each named set."""
    if isinstance(expression, str):
        return F.zeroifnull(get_bits(expression))
    operation, operands = _parse_set_expression(expression)
    return reduce(
        _SET_OPERATIONS[operation],
        [evaluate_set_expression(operand, get_bits) for operand in operands],
    )


def iter_set_names(expression: SetExpression) -> Iterator[str]:
    if isinstance(expression, str):
        yield expression
    else:
        for operand in _parse_set_expression(expression)[1]:
            yield from iter_set_names(operand)


def _parse_set_expression(expression: object) -> tuple[str, Sequence[SetExpression]]:
    if isinstance(expression, Mapping) and len(expression) == 1:
        require_known("set operation", expression, _SET_OPERATIONS)
        ((operation, operands),) = expression.items()
        if isinstance(operands, (list, tuple)) and operands:
            return operation, operands
    raise RequestError(
        f"{expression!r} is neither a name nor one operation with a list of operands"
    )
