"""Small tables of edge-case values. All data, including the malformed lines, is synthetic.

The tables are skewed, with one hot key holding about a third of the rows, and contain many exact duplicates.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.datasets.tables import SCHEMAS
from tallyframe.literals import to_struct_type

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**62 + 1

TEXTS = [
    None,
    "",
    " ",
    "ALL",
    "all",
    "All",
    "NaN",
    "null",
    "007",
    "a,b",
    'say "hi"',
    "it's",
    "back\\",
    "#1",
]
TEXTS += [
    "a/b=c",
    "50%2F+1",
    "é",
    "\U0001f600",
    "\N{FULLWIDTH TILDE}",
    " pad\t",
    "two\nlines",
    "cr\r\nlf",
]

SCORES = [
    None,
    "",
    "NaN",
    "absent",
    "-",
    "7O",
    "-5",
    "+5",
    "1000",
    "5.0",
    "\t5",
    "5\n",
    " 007 ",
    "0",
    "100",
]
SCORES += ["\N{ARABIC-INDIC DIGIT FIVE}", "8", "65", "65", "55", "999"]

TIMES = [
    None,
    datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime.datetime(2011, 3, 13, 2, 30),
    datetime.datetime(2011, 6, 30, 23, 59, 59, 999999),
    datetime.datetime(2011, 7, 1),
    datetime.datetime(2011, 8, 1),
    datetime.datetime(2011, 12, 30, 12),
]

CSV_LINES = [
    "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count",
    "dest_country_name,origin_country_name,count",
    "",
    " ",
    "A,B,1",
    " A , B ,-0",
    ",,",
    '"","",""',
    '"A, and B","say ""hi""","12"',
    '"""",B,007',
    "A\\,B\\,3",
    '"A\\",B,3',
    "A,B",
    "A,B,1,",
    "A;B;1",
    'A,"B',
    'A"x,B,1',
    '"A"x,B,1',
    ' "A",B,1',
    '"A"",B,1',
    "A,B, 1",
    "A,B,+1",
    "A,B,1.0",
    "A,B,1\n",
    "A,B,-",
    "A,B,-999999999999999999",
    "A,B,1000000000000000000",
    'A,B,"1,204"',
    '"' + 'x"",' * 20_000 + '",B,2',
]

JSON_LINES = [
    '{"DEST_COUNTRY_NAME":"A","ORIGIN_COUNTRY_NAME":"B","count":1}',
    ' { "count" : -0 , "DEST_COUNTRY_NAME" : "" }\t',
    '{"DEST_COUNTRY_NAME":"say \\"hi\\" \\\\","ORIGIN_COUNTRY_NAME":" s\\n$1","count":2}',
    '{"DEST_COUNTRY_NAME":"\\' + 'u00e9","c\\' + 'u006funt":3}',
    '{"DEST_COUNTRY_NAME":null,"count":9223372036854775807}',
    '{"count":-9223372036854775808,"fleet":{"count":"x","count":2},"stops":[1,"a"],"gate":null}',
    '{"count":9223372036854775808,"huge":9223372036854775808}',
    '{"count":"1","share":1,"charter":true}',
    '{"count":1.0,"share":0.5,"charter":false}',
    '{"count":1e3,"mixed":[1],"far":1e999}',
    '{"count":true,"mixed":{}}',
    '{"count":null,"":1,"a.b":"{"}',
    '{"Count":1,"dest_country_name":5}',
    '{"DEST_COUNTRY_NAME":5}',
    '{"DEST_COUNTRY_NAME":["A"],"count":1}',
    '{"count":4,"end":0,"items":[],"unparsed":"x"}',
    '{"count":5,"remark":"' + '\\"long\\" ' * 20_000 + '"}',
    "{}",
    "",
    "   ",
    "\t",
    "null",
    "12",
    '"text"',
    '[{"count":1}]',
    '{"count":1} trailing',
    '{"count":1}{"count":2}',
    '{"count":1},{"end":0}',
    '{"count":1},{"end":0}]}',
    '{"count":1}]}',
    '{"count":1,}',
    '{"count":01}',
    '{"count":1,"lost":NaN}',
    "{'count':1}",
    "{count:1}",
    '{"count":1,"lost":"a\tb"}',
    '{"count":1,"lost":"\\q"}',
    '{"count":1,"lost":{"deep":["\\q"]}}',
    '{"count":1,"lost":"cut',
    "export interrupted",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table to the data directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(to_struct_type(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows for every table."""
    rng = random.Random(7)
    choice = rng.choice

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def add_duplicates(rows):
        return rows + rows[::5] + rows[:1] * 20

    def make_retail_line():
        typical_time = datetime.datetime(2011, 6, 20) + datetime.timedelta(
            hours=rng.randrange(24 * 25)
        )
        invoice_time = choice(TIMES) if rng.random() < 0.2 else typical_time
        delay = datetime.timedelta(days=choice([0, 0, 0, 1, 7, 8, 40, -1]))
        return (
            skewed_choice(BIG_ID, [None, *range(-2, 60)]),
            choice(TEXTS),
            choice([*TEXTS, "red  mug", "Red mug\tmug", "word " * 3000]),
            (
                choice([None, 0, 1, 2, 3, 12, -1, -4])
                if rng.random() < 0.998
                else -(2**31)
            ),
            invoice_time,
            choice([None, NAN, INF, -INF, 0.0, -0.0, -1.5, 0.25, 2.5, 4.75, 1024.0]),
            skewed_choice(BIG_ID, [None, 0, -1, *range(1, 12)]),
            skewed_choice("Hubland", TEXTS),
            (invoice_time or typical_time).date() + delay,
        )

    countries = [*TEXTS, "Valdressia ", "VALDRESSIA", "Ostrevane", "Quillmark"]
    flights = [
        (
            rng.randrange(5),
            choice([2009, 2010, 2012, 2015, 2016]),
            skewed_choice("Valdressia", countries),
            choice(["Valdressia", *countries]),
            choice([None, 0, -3, 1, 1, 1, 2, 50, 2**40]),
        )
        for _ in range(400)
    ]
    stops = ["Valdressia", "One", "Two", "Three", "One"]
    flights += [
        (9, 2011, dest, origin, 1)
        for origin, dest in zip(stops, stops[1:], strict=False)
    ]
    flights += [
        (9, 2011, "Unflown", "Three", 0),
        (9, 2013, "Uncounted", "Island", None),
    ]

    def make_score_row():
        factors = [
            skewed_choice("female", TEXTS),
            choice(TEXTS[:5]),
            choice(["no", None]),
            choice(["no", "all"]),
        ]
        return (
            *factors,
            choice(["no", "attended", None]),
            choice(SCORES),
            choice(SCORES),
            None,
        )

    names = [*TEXTS, " Ada  \U0001d504b c"]
    program_ids = [None, 0, BIG_ID, *range(1, 15)]
    status_lists = [
        None,
        [],
        [None],
        [1],
        [2, 1, 2],
        [3, None, 99, BIG_ID],
        list(range(300)),
    ]
    quantities = [None, NAN, INF, 1.0, 2.5, 40.0]
    codes = [None, -1, 0, 12]

    def make_line_item():
        order_fields = (
            skewed_choice(5, range(40)),
            choice(quantities),
            choice(TEXTS[:4]),
            choice("FO"),
        )
        return (
            *order_fields,
            skewed_choice(2, [None, *range(10)]),
            skewed_choice(0, [None, *range(6)]),
            choice(codes),
            choice(TIMES),
        )

    return {
        "student_scores": add_duplicates([make_score_row() for _ in range(500)]),
        "retail_lines": add_duplicates([make_retail_line() for _ in range(1500)]),
        "flight_routes": add_duplicates(flights),
        "flight_csv_lines": [
            (name, line_no, text)
            for name in "ab"
            for line_no, text in enumerate(CSV_LINES, 1)
        ],
        "flight_json_lines": [
            (name, line_no, text)
            for name in "ab"
            for line_no, text in enumerate(JSON_LINES, 1)
        ],
        "people": [
            (
                BIG_ID + i,
                choice(names),
                skewed_choice(3, program_ids[:-4]),
                choice(status_lists),
            )
            for i in range(300)
        ],
        "graduate_programs": add_duplicates(
            [
                (
                    choice([*program_ids[4:], None, 0]),
                    degree,
                    choice(TEXTS),
                    choice([*TEXTS, "long " * 8000]),
                )
                for degree in [
                    None,
                    "Doctorate",
                    "Doctorate ",
                    "doctorate",
                    "Doctorates",
                ]
                * 8
            ]
        ),
        "member_statuses": [
            (1, "Scribe"),
            (2, "Scribe"),
            (3, ""),
            (BIG_ID, "it's"),
            (1000, "Unheld"),
        ],
        "professors": [
            (i**9, skewed_choice("it's", TEXTS), choice(TEXTS)) for i in range(-60, 60)
        ],
        "departments": add_duplicates(
            [
                (
                    name,
                    choice(
                        [None, datetime.date(2015, 12, 31), datetime.date(2016, 1, 1)]
                    ),
                )
                for name in TEXTS[:-3] * 2
            ]
        ),
        "lineitem": add_duplicates([make_line_item() for _ in range(300)]),
        "orders": [
            (
                i,
                skewed_choice(1, [None, *range(8)]),
                choice(["F", None]),
                choice("12"),
                choice(TIMES),
            )
            for i in range(35)
        ],
        "customer": [(i, choice(TEXTS[:4]), choice(codes)) for i in range(6)],
        "part": [
            (i, choice(TEXTS), choice(TEXTS[:3]), "plain", choice(codes))
            for i in range(9)
        ],
        "supplier": [(i, choice(codes)) for i in range(5)],
    }
