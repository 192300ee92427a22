"""Compare the line parsers with Python reference parsers. The malformed lines are synthetic."""

import itertools
import json
import random
import re

import pytest

from filequay import rows_to_xml
from filequay.functions.csv_text import csv_cells
from filequay.operators.documents import explode_json_array, explode_json_map
from filequay.operators.inference import (
    collect_types,
    infer_csv_line_types,
    infer_json_types,
)
from filequay.operators.records import (
    parse_csv_lines,
    parse_json_lines,
    parse_xml_lines,
    select_text_records,
    select_typed_records,
)
from filequay.operators.xml_repair import repair_xml_lines
from filequay.sources.files import parse_csv_files, read_lines
from tests.support import to_multiset, create_lines_df, get_executed_plan, write


def _reject_json_constant(name):
    raise ValueError(name)


def reference_parse_json_members(line):
    """Return (key, cell) pairs if the line is one strictly valid JSON object, otherwise None."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    try:
        if not isinstance(decoder.decode(line), dict):
            return None
    except ValueError:
        return None
    members, pos = [], 0
    while (pos := line.find('"', pos)) >= 0:
        key, pos = decoder.raw_decode(line, pos)
        start = re.compile(r"\s*:\s*").match(line, pos).end()
        value, pos = decoder.raw_decode(line, start)
        members.append(
            (key, value if isinstance(value, str | None) else line[start:pos])
        )
    return members


def generate_random_json_lines(count):
    rng = random.Random(7)
    strings = [
        '"a"',
        '"b"',
        '""',
        '"a,"',
        '":"',
        '"}"',
        '"{["',
        '"é🏠"',
        '"null"',
        '" x "',
    ]
    strings += [
        '"\\""',
        '"\\\\"',
        '"\\u0061"',
        '"\\u0001\\u0002"',
        '"\\":"',
        '",\\""',
        '"$1"',
    ]
    scalars = [
        *strings,
        *"0 -0 1.50 2E+3 12345678901234567890.0 true false null".split(),
    ]

    def generate_value(depth, space):
        if depth == 0 or rng.random() < 0.5:
            return rng.choice(scalars)
        if rng.random() < 0.5:
            return generate_object(depth - 1, space)
        elements = (generate_value(depth - 1, space) for _ in range(rng.randint(0, 2)))
        return "[" + f",{space}".join(elements) + "]"

    def generate_object(depth, space):
        members = (
            f"{rng.choice(strings)}{space}:{space}{generate_value(depth, space)}"
            for _ in range(rng.randint(0, 3))
        )
        return "{" + space + f"{space},".join(members) + space + "}"

    for _ in range(count):
        space = rng.choice(["", "", " ", "\t"])
        line = space + generate_object(rng.choice([0, 0, 2, 9]), space) + space
        if rng.random() < 0.4:
            pos = rng.choice([rng.randint(0, len(line)), len(line)])
            mutation = rng.choice(
                [*'{}[]",:\\0 x\t\x01\x02\x0c', "", "NaN", ',"a":1}', "{}"]
            )
            line = line[:pos] + mutation + line[pos + rng.randint(0, 1) :]
        yield line


def test_json_parser_matches_strict_reference_parser(spark):
    nested_line = '{"a":' + "[" * 200 + "1.0" + "]" * 200 + "}"
    lines_df = create_lines_df(
        spark, {"f": [nested_line, *generate_random_json_lines(6000)]}
    )
    kinds = set()
    for row in parse_json_lines(lines_df).collect():
        actual = list(zip(row.names, row.cells))[::-1] if row.kind == "record" else None
        assert actual == reference_parse_json_members(row.line_text), row.line_text
        kinds.add(row.kind)
    assert kinds >= {"record", "broken"}


def test_duplicate_json_key_uses_last_value(spark):
    parsed_df = parse_json_lines(
        create_lines_df(spark, {"f": ['{"a":"x","b":1,"a":2,"b":null}']})
    )
    assert list(to_multiset(select_text_records(parsed_df, ["a", "b", "A"]))) == [
        ("2", None, None)
    ]
    types_df = infer_json_types(parsed_df).drop("place")
    assert set(to_multiset(types_df)) == {("a", "bigint", 1), ("b", "string", 0)}


def test_json_type_inference_considers_all_values(spark):
    lines = [
        '{"n":1,"d":1,"big":1234567890123456789,"b":true,"s":{},"a":[],"q":"1","m":1}',
        '{"n":-2,"d":1.0,"b":null,"m":true}',
    ]
    types = collect_types(
        infer_json_types(parse_json_lines(create_lines_df(spark, {"f": lines})))
    )
    assert (
        " ".join(types.values())
        == "bigint double double boolean struct array string string"
    )


def test_filter_does_not_reparse_lines(spark, landing):
    parsed_df = parse_json_lines(read_lines(spark, write(landing / "a.json", "{}")))
    records_df = select_typed_records(
        parsed_df.filter("kind = 'record'"), {"a": "int", "b": "double"}
    )
    assert get_executed_plan(records_df).count("aggregate(regexp_extract_all") == 1


def reference_parse_csv_line(line):
    cells, pos = [], 0
    while True:
        match = re.compile(r'"((?:[^"]|"")*)"(?=,|\Z)|([^",]*)(?=,|\Z)').match(
            line, pos
        )
        if not match:
            return None
        cells.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        pos = match.end() + 1
        if pos > len(line):
            return cells


def test_csv_cells_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('",$\\', repeat=n)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, cells in df.selectExpr("line", csv_cells("line")).collect():
        assert cells == reference_parse_csv_line(line), line


def test_very_long_cells_do_not_overflow_the_stack(spark):
    text = 'a"&,\\' * 100_000
    csv_line = '"' + text.replace('"', '""') + '"'
    xml_line = f"<row><v>{text.replace('&', '&amp;')}</v></row>"
    parsed_dfs = [
        parse_csv_lines(create_lines_df(spark, {"f": ["v", csv_line]})),
        parse_json_lines(create_lines_df(spark, {"f": [json.dumps({"v": text})]})),
        parse_xml_lines(create_lines_df(spark, {"f": [xml_line]})),
    ]
    assert all(
        df.filter("kind = 'record'").first().cells == [text] for df in parsed_dfs
    )


def test_csv_files_keep_their_headers_across_splits(spark, landing, settings):
    settings("spark.sql.files.maxPartitionBytes", "200")
    write(landing / "1.csv", "a,b", *(f"{i},x" for i in range(300)), "a,b", "", "1")
    write(landing / "2.csv", "b,a", *(f"y,{i}" for i in range(300)), end="\r\n")
    parsed_df = parse_csv_files(read_lines(spark, str(landing)))
    assert to_multiset(parsed_df, "kind") == {
        ("record",): 601,
        ("header",): 2,
        ("blank",): 1,
        ("broken",): 1,
    }
    records_df = select_typed_records(
        parsed_df.filter("kind = 'record'"), {"a": "int", "b": "string"}
    )
    assert set(to_multiset(records_df)) == {
        (i, b) for i in range(300) for b in "xy"
    } | {(None, "b")}
    assert collect_types(infer_csv_line_types(parsed_df))["a"] == "int"
    assert collect_types(infer_csv_line_types(parsed_df, False))["a"] == "string"


def test_rows_to_xml_escapes_once_unless_disabled(spark):
    row = ("A&B <x>\r\n&amp;", None, "", 1.5)
    df = spark.createDataFrame([row], "v string, n int, e string, d double")
    suffix = "</v><n></n><e></e><d>1.5</d></row>"
    assert (
        rows_to_xml(df).first().value
        == "<row><v>A&amp;B &lt;x&gt;&#13;&#10;&amp;amp;" + suffix
    )
    assert (
        rows_to_xml(df, escape=False).first().value
        == "<row><v>A&B <x>\r\n&amp;" + suffix
    )


def test_xml_repair_recovers_unescaped_values(spark):
    rng = random.Random(3)
    cells = [
        "&" + "".join(rng.choices("&<>a\n", k=rng.randint(0, 8))) for _ in range(200)
    ]
    unescaped_rows = [
        f"<row><n>{n}</n><v>{cell}</v></row>" for n, cell in enumerate(cells)
    ]
    valid_and_malformed = "\n<row><n>0</n><v>sound</v></row>\njunk\n<row><n>cut off\n"
    lines = valid_and_malformed.join(unescaped_rows).split("\n")
    files = {"a": [*lines, "<row><n>"], "b": ["</n><v></v></row>"]}
    repaired_df = repair_xml_lines(create_lines_df(spark, files), ["n", "v"])
    assert sorted(to_multiset(repaired_df, "int(n)", "v").elements()) == list(
        enumerate(cells)
    )


def test_valid_xml_line_terminates_unclosed_fragment(spark):
    truncated = "<row><n>AA</n><v>cut"
    valid = "<row><n>1</n><v>x</v></row>"
    orphan = "BB's</v></row>"
    lines_df = create_lines_df(
        spark, {"f": [truncated, valid, orphan, "<row><n>CC</n><v>", "c</v></row>"]}
    )
    assert list(to_multiset(repair_xml_lines(lines_df, ["n", "v"]), "n", "v")) == [
        ("CC", "\nc")
    ]


def test_json_explode_preserves_numeric_literals_at_any_depth(spark):
    numbers = ["1e400", "0.12345678901234567890123", "1.50", "-0", "7", "1" * 30]
    array = f"""[{", ".join(numbers)}, "1.50, ", null, {{"a b": [ 1.10 , "2.0" ]}}]"""
    expected = [(text,) for text in [*numbers, "1.50, ", None, '{"a b":[1.10,"2.0"]}']]
    invalid = ["[01.5]", "[1.]", "[1.5 2.5]", '{1.5:["a"]}', '{"k":1.5}']
    texts = [array, f'{{"k":{array},"k":[2.0]}}', *invalid]
    documents_df = spark.createDataFrame([(text,) for text in texts], "document string")
    assert explode_json_array(documents_df).collect() == expected
    assert explode_json_map(documents_df).select("field").collect() == [
        *expected,
        ("2.0",),
    ]


@pytest.mark.parametrize("name", ["1st", "a b", "a<b", ""])
def test_rejects_invalid_xml_element_names(spark, name):
    with pytest.raises(ValueError, match="XML element names"):
        rows_to_xml(spark.range(1).toDF(name))
