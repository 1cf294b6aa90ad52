"""Blocking keys for fuzzy joins, guaranteed to match strings within a given edit distance."""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_CLASSES_PER_SIGNATURE = 3


def edit_signatures(text_col: str, max_edits: int) -> Column:
    """Return an array of hashes such that any two strings within ``max_edits`` edits share at least one.

    Characters are partitioned into classes, and the string is split into one subsequence per class. An edit affects
    at most two classes, so at least three of the ``2 * max_edits + 3`` classes are unchanged. Each combination of
    three classes yields one signature. Signatures sample the entire string, so common suffixes do not cause hot keys.
    """
    num_classes = 2 * max_edits + _CLASSES_PER_SIGNATURE
    char_codes_sql = f"transform(split(`{text_col}`, ''), letter -> ascii(letter))"
    digests_sql = ", ".join(
        f"xxhash64({i}, filter(letters, letter -> letter % {num_classes} = {i}))"
        for i in range(num_classes)
    )
    class_combos = combinations(range(num_classes), _CLASSES_PER_SIGNATURE)
    signatures_sql = ", ".join(
        f"xxhash64({', '.join(f'digests[{i}]' for i in combo)})"
        for combo in class_combos
    )
    # Bind both intermediate results to lambda variables via single-element arrays, so each is evaluated only once.
    wrapped_digests_sql = (
        f"transform(array({char_codes_sql}), letters -> array({digests_sql}))"
    )
    return expr(
        f"transform({wrapped_digests_sql}, digests -> array({signatures_sql}))[0]"
    )
