from holdfast.operators.cleaning import MAX_FEATURES
from holdfast.operators.vocabulary import encode_sparse, fit_vocabulary
from holdfast.plans.preparation import encode_wide_categories
from holdfast.sources.tables import materialize, read_table
from tests.rows import export_lines, month


def test_sparse_encoding_handles_high_cardinality_and_skew(spark):
    num_rows = 2 * MAX_FEATURES
    df = spark.range(num_rows).selectExpr(
        "id", "lpad(id, 6, '0') AS wide", "if(id % 2 = 0, 'hot', NULL) AS common"
    )
    encoded_df = encode_sparse(
        df,
        materialize(fit_vocabulary(df, ["wide", "common"])),
        ["wide", "common"],
        "id",
    )
    is_correct_expr = f"vector_size = {num_rows + 1} AND active_positions = if(id % 2 = 0, array(0, id + 1), array(id + 1))"
    assert encoded_df.selectExpr(
        "count(*)", f"count_if({is_correct_expr})"
    ).first() == (num_rows, num_rows)


def test_categories_match_exactly_and_saved_vocabulary_preserves_indices(
    spark, tables, tmp_path
):
    # The last two values sort differently by code point than by UTF-16 code unit.
    categories = ["", " ", "A", "a", "é", "\xe9", "Ａ", "\U0001f600"]
    later_month = {"month_start": month("2020-02")}
    export_rows = export_lines(
        *({"industry": category} for category in [*categories, None]),
        later_month | {"industry": "new"},
    )
    encoded_rows = encode_wide_categories(
        spark, tables(feature_export=export_rows), tmp_path, columns=["industry"]
    ).collect()
    expected_encodings = [
        (8, [index], [f"industry_{category}"], 0)
        for index, category in enumerate(categories)
    ]
    assert [row[1:] for row in sorted(encoded_rows)] == [
        *expected_encodings,
        (8, [], [], 0),
        (8, [], [], 1),
    ]

    input_dir = tables(
        feature_export=export_lines({"industry": "a"}, {"industry": "0"})
    )
    second_run_rows = encode_wide_categories(
        spark, input_dir, columns=["industry"], vocabulary_dir=tmp_path
    ).collect()
    assert [row[1:] for row in sorted(second_run_rows)] == [
        expected_encodings[3],
        (8, [], [], 1),
    ]
    assert encode_wide_categories(
        spark, tables(feature_export=export_lines(later_month))
    ).collect() == [(1, 0, [], [], 3)]


def test_colliding_indicator_names_keep_distinct_indices(spark):
    df = spark.createDataFrame([(1, "b_c", "c")], "id long, a string, a_b string")
    (row,) = encode_sparse(
        df, materialize(fit_vocabulary(df, ["a", "a_b"])), ["a", "a_b"], "id"
    ).collect()
    assert (row.active_positions, row.active_names) == ([0, 1], ["a_b_c"] * 2)
