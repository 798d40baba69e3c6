"""Small test tables. All rows are synthetic, and much of the text is intentionally malformed."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kibblefit.domain import NUMERIC_COLUMNS
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT, DOG_CSV_LAYOUT, TABLE_SCHEMAS

# The last two sort differently by code point than by UTF-16 code unit.
BREEDS = [
    "Labrador Retriever",
    "Labrador Retriever ",
    "labrador retriever",
    "Chihuahua",
    "Dackel, rau",
    "",
    " ",
    "NA",
    "H\N{LATIN SMALL LETTER U WITH DIAERESIS}ter",
    "Hu\N{COMBINING DIAERESIS}ter",
    f"Odd{chr(0xFFFF)}hound",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{DOG}",
]
AGE_CLASSES = ["11-20", "41-50", "91-100"]
SHELTER_OWNER_ID = 7


def write_table(path, name, rows):
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        ),
        path,
    )


def write_tables(output_dir, **rows):
    """Write all tables from lists of dicts. Omitted tables are empty and omitted columns are null."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(output_dir)


def read_rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def edge_case_rows():
    """Generate rows for every table, including nulls, non-finite numbers and orphaned foreign keys.

    Keys are skewed: one owner, cereal, dog and message each account for a third of the relevant rows.
    """
    rng = random.Random(5)
    return {
        "dog_register": [
            {"entry_id": 3 * index - 50, **_random_dog(rng)} for index in range(600)
        ],
        "dog_arrivals": _random_feed(
            rng,
            "arrival_id",
            "registered_at",
            lambda: _random_dog(rng, [*BREEDS, "Unheard-of"]),
        ),
        "age_scores": _random_feed(
            rng, "score_id", "scored_at", lambda: _random_logged_scores(rng)
        ),
        "cereals": [
            {"cereal_id": index, **_random_cereal(rng)} for index in range(600)
        ],
        "cereal_submissions": _random_feed(
            rng, "submission_id", "submitted_at", lambda: _random_cereal(rng, reach=3)
        ),
        "rating_estimates": _random_feed(
            rng, "estimate_id", "estimated_at", lambda: _random_estimate(rng)
        ),
        "dog_csv_lines": _random_csv_lines(
            rng, DOG_CSV_LAYOUT, lambda: _random_dog_with_typos(rng)
        ),
        "cereal_csv_lines": _random_csv_lines(
            rng, CEREAL_CSV_LAYOUT, lambda: _random_cereal_with_typos(rng)
        ),
    }


def _random_dog(rng, breeds=BREEDS):
    return {
        "halter_id": rng.choice(
            [
                SHELTER_OWNER_ID,
                rng.randrange(-5, 120),
                rng.choice([None, 0, 2**63 - 1, rng.getrandbits(40)]),
            ]
        ),
        "alter_halter": rng.choice([*AGE_CLASSES, None]),
        "rasse1": rng.choice([*breeds, None, None]),
        "rasse1_mischling": rng.choice([None, None, None, "Mischling", ""]),
        "rasse2": rng.choice([None, rng.choice(breeds)]),
        "rasse2_mischling": rng.choice([None, None, "x"]),
        "geburtsjahr_hund": rng.choice(
            ["2015", "2020", "2021", "09", "unbekannt", "1234567890", None]
        ),
        "geschlecht_hund": rng.choice(["m", "w", "W", None]),
        "hundefarbe": rng.choice(["braun", "gold, schwarz", None]),
        "bemerkung": rng.choice([None, None, "", "null", "lang " * 900]),
    }


def _random_cereal(rng, reach=1):
    """Generate a random cereal record.

    Manufacturer FLAT has constant features, TWIN has two collinear features, and SAME has a constant rating.
    """
    manufacturer = rng.choice(
        ["BIG"] * 4
        + ["FLAT", "FLAT", "TWIN", "TWIN", "SAME", None, f"small {rng.randrange(9)}"]
    )
    cereal = {
        "cereal_name": rng.choice(["Oat  Rings ", "Teff, Toasted", "#1 Bran", None]),
        "mfr": manufacturer,
    }
    cereal["cereal_type"] = rng.choice(["C", "H", None])
    for name in NUMERIC_COLUMNS[:-1]:
        is_integer = CEREAL_CSV_LAYOUT.types[name] == "int"
        cereal[name] = (
            rng.randrange(-reach, 25 * reach)
            if is_integer
            else round(rng.uniform(0, 9 * reach), 2)
        )
    cereal["calories"] = cereal["calories"] * 4 + rng.randrange(reach)
    if manufacturer == "FLAT":
        cereal.update(weight=0.1, vitamins=25)
    if manufacturer == "TWIN":
        cereal["fat"] = 2 * cereal["protein"] + 1
    trend = 50 + cereal["calories"] / 9 + 3 * cereal["fiber"] - cereal["sugars"]
    cereal["rating"] = (
        33.3
        if manufacturer == "SAME"
        else round(trend + rng.gauss(0, rng.choice([2] * 19 + [40])), 4)
    )
    for name in rng.sample(NUMERIC_COLUMNS, rng.choice([0] * 12 + [1, 1, 2])):
        cereal[name] = (
            None
            if CEREAL_CSV_LAYOUT.types[name] == "int"
            else rng.choice([None, math.nan, math.inf, -math.inf])
        )
    return cereal


def _random_logged_scores(rng):
    invalid = [
        None,
        [],
        [1.0],
        [0.0, None, 1.0],
        [math.nan, 1.0, 2.0],
        [math.inf, 0.0, 0.0],
        [1.0, 2.0, 3.0, 4.0],
    ]
    extreme = [
        [2.0, 2.0, 1.0],
        [-0.0, 0.0, -1.0],
        [900.0, -900.0, 899.0],
        [-1e30, -1e30, -2e30],
    ]
    return {
        "entry_id": rng.choice(
            [
                4,
                3 * rng.randrange(600) - 50,
                rng.choice([None, 2, 3 * rng.randrange(600) - 50]),
            ]
        ),
        "model_name": rng.choice(["net", "Net", None]),
        "scores": rng.choice(
            [
                rng.choice(invalid),
                rng.choice(extreme),
                *[[rng.gauss(0, 2) for _ in AGE_CLASSES]] * 3,
            ]
        ),
    }


def _random_estimate(rng):
    cereal_id = rng.choice(
        [3, rng.randrange(600), rng.choice([None, 9999, rng.randrange(600)])]
    )
    return {
        "cereal_id": cereal_id,
        "model_name": rng.choice(
            [
                "amber",
                "Amber",
                None,
                {3: "one cereal only", 9999: "never judged"}.get(cereal_id),
            ]
        ),
        "prediction": rng.choice(
            [rng.uniform(-20, 120)] * 4 + [50.0] * 3 + [None, math.nan, math.inf]
        ),
    }


def _random_feed(rng, id_column, time_column, make_payload):
    messages = []
    for message_id in range(300):
        event_time = datetime(2024, 2, 28, 23, 59) + timedelta(
            seconds=rng.randrange(4 * 86400)
        )
        sent_at = event_time + timedelta(days=rng.choice([0, 0, 0, 20]))
        event_time = rng.choice([event_time] * 9 + [None])
        messages.append(
            {
                id_column: message_id,
                time_column: event_time,
                "sent_at": sent_at,
                **make_payload(),
            }
        )
    messages += rng.sample(messages, 40) + [messages[1]] * 170
    rng.shuffle(messages)
    return messages


def _random_dog_with_typos(rng):
    dog = _random_dog(rng)
    typos = ["007", "7 ", "offen", "NULL", "\N{ARABIC-INDIC DIGIT THREE}"]
    return {**dog, "halter_id": rng.choice([dog["halter_id"]] * 20 + typos)}


def _random_cereal_with_typos(rng):
    typos = [
        {"calories": "many"},
        {"protein": "2.5"},
        {"sodium": 2**40},
        {"sugars": "+3"},
        {"potass": 2**70},
    ]
    typos += [
        {"fiber": "1e1"},
        {"fiber": ".5"},
        {"carbo": " 4"},
        {"cups": "1d"},
        {"rating": "NaN"},
    ]
    return {**_random_cereal(rng), **rng.choice([{}] * 90 + typos)}


def _random_csv_lines(rng, layout, make_record):
    """Generate raw lines for three CSV files, the first of which is header-only.

    Includes quoted cells and blank, short, long and duplicate lines.
    """

    def format_cell(value):
        text = "" if value is None else str(value)
        return f'"{text}"' if "," in text or rng.random() < 0.05 else text

    lines = []
    for file_name, n_records, line_ending in (
        ("a.csv", 0, ""),
        ("b.csv", 400, "\r"),
        ("c.csv", 100, ""),
    ):
        texts = [",".join(layout.header)]
        for _ in range(n_records):
            cells = [format_cell(value) for value in make_record().values()]
            text = ",".join(
                rng.choice(
                    [cells] * 20
                    + [cells[:4], cells[:-1], [*cells, ""], [*cells, "0", "0"]]
                )
            )
            texts += rng.choice(
                [[text]] * 20 + [[text, text], [text, ""], ["  ", text], [text, ",,"]]
            )
        for line_no, text in enumerate(texts, start=1):
            line = {
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text + line_ending,
            }
            lines.append({"line_id": len(lines) + 1, **line})
    return lines


def write_csv_files(output_dir, lines):
    """Reconstruct CSV files on disk from a table of raw lines."""
    output_dir.mkdir()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with open(
            output_dir / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\n")
    return str(output_dir)
