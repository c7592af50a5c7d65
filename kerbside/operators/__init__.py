"""DataFrame operators: ``DataFrame -> DataFrame`` steps built from Spark built-ins."""

from kerbside.operators.aggregates import group_count, group_count_distinct, order_by_keys
from kerbside.operators.cleaning import (
    drop_columns,
    drop_sparse_columns,
    fill_nulls,
    filter_equals,
    null_fractions,
    reject_digit_cities,
    reject_matching,
    rename_columns,
    require_not_null,
    select_columns,
    set_where_in,
    sparse_columns,
    stamp_snapshot_date,
)
from kerbside.operators.dedup import distinct_rows, first_per_key, last_per_key, latest_per_key
from kerbside.operators.joins import left_lookup_join, overwrite_from_first
from kerbside.operators.nested import attach_struct_fields, component_pieces, explode_keep_empty, flatten_struct
from kerbside.operators.quantiles import (
    exact_quantile,
    filter_below_quantile,
    grouped_approx_quantiles,
    grouped_quantiles,
    quantile_value,
)

__all__ = [
    "attach_struct_fields", "component_pieces", "distinct_rows", "drop_columns",
    "drop_sparse_columns", "exact_quantile", "explode_keep_empty", "fill_nulls", "filter_below_quantile",
    "filter_equals", "first_per_key", "flatten_struct", "group_count", "group_count_distinct",
    "grouped_approx_quantiles", "grouped_quantiles", "last_per_key", "latest_per_key",
    "left_lookup_join", "null_fractions", "order_by_keys", "overwrite_from_first", "quantile_value",
    "reject_digit_cities", "reject_matching", "rename_columns", "require_not_null",
    "select_columns", "set_where_in", "sparse_columns", "stamp_snapshot_date",
]
