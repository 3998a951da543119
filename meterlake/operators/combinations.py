"""Count rows by the combination of conditions they satisfy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterlake.functions.sql import named, concat_true_condition_names

BITS_PER_MASK = 63


def count_combinations(
    df: DataFrame, conditions: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group and observed combination of true ``conditions`` (named SQL predicates).

    ``names`` is the sorted, comma-separated list of true conditions, or 'none'. ``size`` is the
    number of true conditions and ``n`` is the row count. Combinations are grouped as bitmasks and
    decoded to names only after aggregation.
    """
    terms_by_mask: dict[str, list[str]] = {}
    bit_predicates = {}
    for position, name in enumerate(sorted(conditions)):
        mask, bit = f"mask_{position // BITS_PER_MASK}", 1 << position % BITS_PER_MASK
        terms_by_mask.setdefault(mask, []).append(f"IF({conditions[name]}, {bit}L, 0L)")
        bit_predicates[name] = f"{mask} & {bit}L > 0"
    mask_exprs = {mask: " + ".join(terms) for mask, terms in terms_by_mask.items()}
    size_expr = " + ".join(f"bit_count({mask})" for mask in mask_exprs)
    names_expr = (
        f"IF({size_expr} = 0, 'none', {concat_true_condition_names(bit_predicates)})"
    )
    counts_df = df.groupBy(*by, *named(**mask_exprs)).agg(*named(n="count(*)"))
    return counts_df.select(*by, *named(names=names_expr, size=size_expr), "n")
