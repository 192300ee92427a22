"""Test cell casting and type inference against a pure-Python reference implementation."""

import itertools

import pytest

from filequay.functions.cells import fit_mask, narrowest_type, try_cast_cell
from filequay.functions.sql import literal, quote
from filequay.layout import plan_fields
from filequay.operators.inference import collect_types, infer_column_types
from tests.support import CELL_TYPES, reference_cast_cell

EDGE_CASE_CELLS = [
    None,
    *"2147483647 2147483648 -2147483648 -2147483649 0000000000000000001 000000000002147483".split(),
    *"999999999999999999 9999999999999999999 1e99 1e100 1.5E-07 NaN Infinity 1d 0x1 ١٢".split(),
    *"2020-02-29 2021-02-29 1900-01-01 1899-12-31 9999-12-31 2020-13-01 2020-00-10 2020".split(),
    *["1\n", "2020-01-31\n", "2020-01-31T00", "1,450", "12.5%"],
]
SHORT_TEXTS = [
    "".join(t) for n in range(5) for t in itertools.product("-+01.e ", repeat=n)
]


def test_cast_values_and_inferred_types_match_reference(spark):
    cells = spark.createDataFrame(
        [(cell,) for cell in EDGE_CASE_CELLS + SHORT_TEXTS], "cell string"
    )
    cast_exprs = (try_cast_cell("cell", cell_type) for cell_type in CELL_TYPES)
    cells_with_mask = cells.selectExpr("cell", f"{fit_mask('cell')} AS mask")
    results = cells_with_mask.selectExpr("cell", narrowest_type("mask"), *cast_exprs)
    for cell, inferred, *actual in results.collect():
        expected = [reference_cast_cell(cell, cell_type) for cell_type in CELL_TYPES]
        compatible_types = [
            cell_type
            for cell_type, value in zip(CELL_TYPES, expected)
            if value is not None
        ]
        assert (actual, inferred) == (
            expected,
            (compatible_types or ["string"])[0],
        ), repr(cell)


def test_single_cell_widens_column_type(spark):
    columns = {
        "int": ["0001001", "", None],
        "bigint": ["1", "2147483648", "3"],
        "double": ["1", "2147483648", "1e3"],
        "date": ["2020-01-31", None, ""],
        "mixed": ["2020-01-31", "1", None],
        "empty": [None, "", None],
    }
    df = spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"{n} string" for n in columns)
    )
    assert list(collect_types(infer_column_types(df)).values()) == [
        *CELL_TYPES,
        "string",
    ]
    assert set(collect_types(infer_column_types(df.limit(0))).values()) == {"string"}


def test_wide_table_type_inference_accounts_for_rare_values(spark):
    common_values = [
        None,
        "1",
        "0000000001",
        "2147483648",
        "12345678901",
        "1.5",
        "2020-01-31",
        "x",
    ]
    rare_values = [
        *EDGE_CASE_CELLS,
        "1",
        "1;1",
        ";",
        "2020-04-31",
        "2020-02-30",
        "2020-12-31",
    ]
    pairs = list(itertools.product(common_values, rare_values))
    common_row = [common for common, _ in pairs]
    outlier_rows = [
        [*common_row[:i], rare, *common_row[i + 1 :]]
        for i, (_, rare) in enumerate(pairs)
    ]
    rows = [common_row] * 500 + outlier_rows
    schema = ", ".join(f"c{i} string" for i in range(len(pairs)))
    inferred = collect_types(infer_column_types(spark.createDataFrame(rows, schema)))
    for pair, actual in zip(pairs, inferred.values(), strict=True):
        cells = [cell for cell in pair if cell]
        compatible_types = (
            t
            for t in CELL_TYPES
            if all(reference_cast_cell(c, t) is not None for c in cells)
        )
        assert actual == (next(compatible_types) if cells else "string"), pair


def test_unknown_type_raises_value_error():
    with pytest.raises(ValueError, match="decimal"):
        try_cast_cell("cell", "decimal")


def test_special_characters_round_trip_in_sql_literals_and_identifiers(spark):
    texts = [
        "it's",
        "\\",
        "\\%",
        "\\u0041",
        "a\nb",
        "${env:HOME}",
        "`",
        "'); DROP TABLE t; --",
    ]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, texts), f"1 AS {quote('a.b`c d')}")
        .first()
    )
    assert list(row) == [*texts, 1] and row.__fields__[-1] == "a.b`c d"


def test_source_names_are_sanitized_to_unique_column_names():
    names = ["a", "A", "a.b", "a b", "", "load_dt", "__id"]
    columns = [field.column for field in plan_fields(dict.fromkeys(names, "string"))]
    assert columns == ["a", "A_2", "a_b", "a_b_2", "unnamed", "load_dt_2", "_id"]


def test_canonical_name_takes_precedence_on_column_collision():
    fields = plan_fields(
        dict.fromkeys(["Homes_Sold", "homes sold", "homes_sold"], "string")
    )
    assert [field.column for field in fields] == [
        "Homes_Sold_2",
        "homes_sold_3",
        "homes_sold",
    ]


def test_schema_hints_preserve_raw_text_when_inferred_type_is_lossy():
    inferred = {"name": "int", "count": "double", "price": "int"}
    fields = plan_fields(
        inferred, {"name": "string", "count": "bigint", "price": "double"}
    )
    assert [field.keeps_text for field in fields] == [True, True, False]
    assert [field.stored_type for field in fields] == list(inferred.values())
