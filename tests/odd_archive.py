"""Build a copy of an archive with edge-case rows added. All malformed text here is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from filequay.plans.housing import SERIES_TYPES

HEADER = ",".join(SERIES_TYPES)
EDGE_CASE_STRINGS = [
    ' "quoted", padded ',
    "back\\slash\\",
    '\\"',
    "a\r\nb\n\nc\rd\r",
    "&amp; &lt; & < > </footnote></row>",
    "\\N",
    "null",
    "#first",
    "🏠 é \u2028 \x85 ${env:HOME}",
    "",
    None,
]


def _build_series_rows():
    rows = [{}, {}, dict.fromkeys(SERIES_TYPES, "")]
    rows += [{"region_name": text, "footnote": text} for text in EDGE_CASE_STRINGS]
    dates = [
        "2021-02-29",
        "1899-12-31",
        "2020-02-29",
        "9999-12-31",
        " 2020-01-31",
        "2020-1-31",
    ]
    rows += [
        {"period_end": period_end, "region_code": "0000042"} for period_end in dates
    ]
    # Repeat four times so each zip part gets one: integers mixed with decimals infer as double.
    counts = ["12.0", "999999999999999999", "1e2", "-0"]
    rows += [
        {"homes_sold": count, "listings": "2147483648"}
        for count in counts
        for _ in range(4)
    ]
    duplicate_row = {
        "period_end": "2020-01-31",
        "region_code": "77",
        "median_price": "0.0",
    }
    rows += [duplicate_row] * 40 + [
        duplicate_row | {"region_code": "077", "median_price": "001.50E+2"}
    ]
    return rows


_JSON_FILES = {
    "odd [a]+b%20 {c}.json": [
        '{"period_end":"2020-01-31","region_code":77,"median_price":1.50,"listings":-0}',
        ' { "period_end" : "2020-01-31", "region_code" : "077", "median_price" : 2E+3 }\t',
        '{"listings":1,"listings":null,"homes_sold":null,"homes_sold":"","footnote":"a,"}',
        '{"period\\u005fend":"2031-01-31","footnote":"\\"\\\\\\n\\u00e9\\ud83c\\udfe0"}',
        '{"footnote":":x","region_name":"null","value_index":1234567890123456789012}',
        "{}",
        "{ }",
        " \t",
        '{"listings":1} tail',
        '{"listings":1}{"listings":2}',
        '{"listings":1,}',
        '{"listings":NaN}',
        '{"listings":01}',
        "{'listings':1}",
        '[{"listings":1}]',
        "null",
    ],
    "_late: keys.json": [
        '{"Listings":5,"load_dt":"x","":1,"a.b`c":true,"__cell0":0,"only_null":null}',
        '{"deep": {"a": [[[[[{"b": [1.50, "]"]}]]]]]} , "mixed":[1],"kind":"k","names":[]}',
        '{"mixed":{"a":1},"a_b_c":false,"it\'s ${x}":2}',
    ],
    "junk.json.gz": ["", "no record here"],
}

_CSV_FILES = {
    "odd [a]+b.csv": [
        HEADER,
        '2020-01-31,77,"a ""b"", c",1,2,3,4,5,6,7,8,""',
        '"2020-01-31","077",,x,y,,,,,,,back\\',
        HEADER,
        ",,,,,,,,,,,",
        '2020-01-31,77,a"b,1,2,3,4,5,6,7,8,',
        '2020-01-31,77,"a"b,1,2,3,4,5,6,7,8,',
        "2020-01-31,77,short",
        " \t",
    ],
    "twice.csv": [
        'value_index,"listings",listings,Footnote,,load_dt',
        "x,y,1,f,e,d",
        "1,2,z,,,",
    ],
    "blank header.csv": ["", "a", HEADER],
    ".broken header.csv": ['"period_end,region_code', "2020-01-31,77"],
    "copy 1.csv": ["region_code", "1", "2", "2"],
    "copy 2.csv": ["region_code", "1", "2", "2"],
    "shuffled.csv": ["region_code", "2", "1", "2"],
}

_XML_FILES = {
    "odd [a]+b.xml": [
        "<row></row>",
        "<row><row>r</row><listings>1</listings><listings>2</listings><x_1></x_1></row>",
        "<row><footnote>&amp;lt; a>b &#10;&#13;&lt;/footnote&gt;</footnote></row>",
        "<row><footnote>&quot;</footnote></row>",
        "<row><listings>1</homes_sold></row>",
        "<row><Listings>1</Listings></row>",
        "<row></row> ",
        "",
    ],
    "empty.xml": [""],
    "also empty.xml": [""],
}

_CATALOG_FILES = {
    "metrics_[1].json": [
        '["list',
        'ings", null, 7, "7", {"a": [1, true]}, " x ", "s\\"q"]',
        "",
    ],
    "metrics_tail.json": ['["a"] ["b"]'],
    "metrics_comma.json": ['["a",]'],
    "metrics_empty.json": ["[]"],
    "fields_odd: 1.json": [
        '{"zip":["7",8,null,""],"Zip":["a"],"zip":[["n"]],"city":null,"":[]}'
    ],
    "fields_blank.json": ["", " "],
    "fields_tail.json": ['{"zip":["a"]}}'],
    "fields_shape.json": ['{"zip":["a"],"city":"b"}'],
    "other.json": ['["ignored"]'],
}


def _build_line_rows(files: dict[str, list[str]]):
    """Build line rows. The first file's arrivals span the start of 2023; the others arrive last."""
    rows = []
    for file_index, (name, lines) in enumerate(files.items()):
        start = (
            datetime(2023, 12, 31, 23, 0)
            if file_index
            else datetime(2022, 12, 31, 23, 59, 59)
        )
        for line_index, text in enumerate(lines):
            position = 10**12 + len(rows) * 700_000
            arrived_at = start + timedelta(seconds=(line_index * 2) % 3)
            rows.append(
                dict(
                    line_pos=position,
                    file_name=name,
                    arrived_at=arrived_at,
                    line_text=text,
                )
            )
    return rows


def _build_edge_case_rows():
    series = _build_series_rows()
    doubles = [float("nan"), float("inf"), float("-inf"), 5e-324, 0.1 + 0.2, 1e23, None]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1500, 2, 28),
        datetime.max,
        None,
    ]
    return {
        "zip_series": [
            row | {"row_pos": 10**15 + 3 * i} for i, row in enumerate(series)
        ],
        **dict.fromkeys(
            ["county_series", "state_series", "city_series", "metro_series"], series
        ),
        "county_crosswalk": [{}, {"county_code": "1001", "county_name": ""}],
        "city_crosswalk": [{}, {"city_key": "77"}, {"city_key": ""}],
        "data_dictionary": [{}, {"variable_name": "7", "definition": "seven"}],
        "county_json_lines": _build_line_rows(_JSON_FILES),
        "neighborhood_csv_lines": _build_line_rows(_CSV_FILES),
        "state_xml_lines": _build_line_rows(_XML_FILES),
        "metadata_lines": _build_line_rows(_CATALOG_FILES),
        "orders": [{"o_orderkey": key} for key in (-(2**63), -5, 2**63 - 1)],
        "documents": [
            {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "events": [{"event_id": 2**63 - 1, "value": value} for value in doubles]
        + [
            {"event_id": 1, "user_id": -(2**63), "ts": timestamp}
            for timestamp in timestamps
        ]
        + [
            {"event_id": 2, "event_type": text, "props": text}
            for text in EDGE_CASE_STRINGS
        ],
    }


def write_edge_case_archive(archive: Path, target: Path) -> str:
    for name, rows in _build_edge_case_rows().items():
        table = pq.read_table(archive / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases[::-1], table]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_archive(archive: Path, target: Path) -> str:
    for name in _build_edge_case_rows():
        empty_table = pq.read_schema(archive / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, target / f"{name}.parquet")
    return str(target)
