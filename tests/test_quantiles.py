"""Test exact quantiles, IQR outlier fences and median imputation."""

from decimal import Decimal
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from faretide.operators import outliers
from faretide.operators.imputation import impute_group_median
from faretide.operators.quantiles import exact_quantiles
from faretide.sources.scratch import inline_table
from tests.support import assert_same_rows, collect_column, rows

PROBABILITIES = [Decimal(p) for p in ("0", "0.25", "0.5", "0.9999", "1")]
MAX_DECIMAL = Decimal("999999999999.999999")


def compute_reference_quantile(values, p):
    values = sorted(values)
    lower_index, fraction = divmod(p * (len(values) - 1), 1)
    return values[int(lower_index)] * (1 - fraction) + (
        values[int(lower_index) + 1] * fraction if fraction else 0
    )


def assert_quantiles(spark, groups, weight=None):
    df = inline_table(
        spark,
        [(g, v) for g in groups for v in groups[g]],
        "g string, value decimal(18,6)",
    )
    df = df.groupBy("g", "value").count() if weight else df.repartition(3)
    assert_same_rows(
        rows(exact_quantiles(df, ["g"], PROBABILITIES, weight)),
        [
            (g, p, len(groups[g]), compute_reference_quantile(groups[g], p))
            for g in groups
            for p in PROBABILITIES
        ],
    )


def create_decimal_df(spark, *values):
    return inline_table(
        spark, [(None if v is None else Decimal(v),) for v in values], "x decimal(18,6)"
    )


@settings(max_examples=5)
@given(
    st.dictionaries(
        st.sampled_from([None, "", "a"]),
        st.lists(
            st.decimals(-MAX_DECIMAL, MAX_DECIMAL, places=6), min_size=1, max_size=30
        ),
    )
)
@example({"extremes": [-MAX_DECIMAL, MAX_DECIMAL, Decimal(0)], None: [Decimal(7)] * 5})
def test_quantiles_match_sort_based_reference(spark, groups):
    assert_quantiles(spark, groups)


def test_quantiles_distinguish_values_closer_than_first_pass_resolution(spark):
    rng = Random(1)
    clustered_values = [
        Decimal(10**17 + rng.randrange(10 ** rng.randrange(1, 13))).scaleb(-6)
        for _ in range(400)
    ]
    assert_quantiles(
        spark,
        {
            "crowded": clustered_values,
            None: [-value for value in clustered_values],
            "plain": [Decimal(1)],
        },
    )


def test_quantiles_treat_weights_as_frequencies(spark):
    assert_quantiles(
        spark, {"a": [Decimal(v) for v in [1] * 50 + [2] * 49 + [3, 4]]}, weight="count"
    )


def test_quantiles_support_high_cardinality_group_keys(spark):
    assert_quantiles(spark, {str(g): [Decimal(g), Decimal(g * g)] for g in range(1000)})


def test_quartiles_are_interpolated(spark):
    fences = outliers.iqr_fences(create_decimal_df(spark, 1, 2, 3, 4, None), ["x"])
    assert rows(outliers.fence_report(spark, fences)) == [
        ("x", 1.75, 3.25, 1.5, -0.5, 5.5)
    ]


def test_lower_fence_is_clamped_to_floor(spark):
    fences = outliers.iqr_fences(
        create_decimal_df(spark, 1, 2, 3, 4, 100), ["x"], {"x": Decimal(0)}
    )["x"]
    assert (fences.lower, fences.upper) == (0, 7)


@pytest.mark.parametrize(("largest", "becomes"), [("7", 7), ("7.000001", None)])
def test_nullifies_only_values_strictly_outside_fences(spark, largest, becomes):
    df = create_decimal_df(spark, 1, 2, 3, 4, largest)
    assert collect_column(
        outliers.nullify_out_of_range(df, outliers.iqr_fences(df, ["x"])), "x"
    ) == [1, 2, 3, 4, becomes]


def test_limits_with_larger_decimal_scale_are_compared_exactly(spark):
    limits = {"x": outliers.Limits(Decimal("1.0000001"), Decimal("1.0000019"))}
    result_df = outliers.nullify_out_of_range(
        create_decimal_df(spark, "1", "1.000001", "1.000002"), limits
    )
    assert collect_column(result_df, "x") == [None, Decimal("1.000001"), None]


def test_all_null_column_has_no_fences(spark):
    all_null_df = create_decimal_df(spark, None)
    floors = {"x": Decimal(0)}
    assert rows(
        outliers.fence_report(spark, outliers.iqr_fences(all_null_df, ["x"], floors))
    ) == [("x", *[None] * 5)]
    assert rows(outliers.approx_fence_report(all_null_df, ["x"], floors)) == [
        ("x", 0, *[None] * 4)
    ]
    assert rows(outliers.iterated_fences(all_null_df, ["x"], floors)) == []


def test_second_iqr_pass_can_remove_more_outliers(spark):
    passes_df = outliers.iterated_fences(
        create_decimal_df(spark, 1, 2, 3, 4, 5, 9, 100), ["x"]
    )
    assert rows(passes_df) == [
        ("x", 1, 7, -4.25, 13.75, 1),
        ("x", 2, 6, -1.5, 8.5, 1),
        ("x", 3, 5, -1.0, 7.0, 0),
    ]


def test_zeros_become_null(spark):
    assert collect_column(
        outliers.nullify_zeros(create_decimal_df(spark, 0, 1, None), ["x"]), "x"
    ) == [None, 1, None]


def test_median_imputation_skips_null_keys_and_all_null_groups(spark):
    records = [("a", 2), ("a", 5), ("a", None), ("b", None), (None, 5), (None, None)]
    imputed_df = impute_group_median(
        inline_table(spark, records, "g string, x decimal(18,6)"), ["x"], "g"
    )
    assert_same_rows(
        rows(imputed_df), [*records[:2], ("a", Decimal("3.5")), *records[3:]]
    )
